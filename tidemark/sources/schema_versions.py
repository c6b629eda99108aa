"""Which versions of a record schema can read the files of which others."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.avro import read_avro

# Types that a value of each type may be read as, besides its own.
PROMOTIONS = {"int": {"long", "float", "double"}, "long": {"float", "double"}, "float": {"double"},
              "string": {"bytes"}, "bytes": {"string"}}


def _branches(avro_type: str | list[str]) -> list[str]:
    return avro_type if isinstance(avro_type, list) else [avro_type]


def unreadable_fields(writer: dict, reader: dict) -> list[str]:
    """The fields of ``reader`` that records of ``writer`` can't fill, in order of their names.

    A field is filled by the writer's field of its name or of one of its
    aliases, whose type must be the same or promote to the reader's, or else by
    its default. Every branch of a writer's union must be readable.
    """
    written = {f["name"]: f["type"] for f in writer["fields"]}
    problems = []
    for field in reader["fields"]:
        source = next((written[n] for n in (field["name"], *field.get("aliases", ())) if n in written), None)
        wanted = set(_branches(field["type"]))
        if source is None:
            readable = "default" in field
        else:
            readable = all(wanted & {t, *PROMOTIONS.get(t, ())} for t in _branches(source))
        if not readable:
            problems.append(field["name"])
    return sorted(problems)


def schema_compatibility(spark: SparkSession, files: dict[str, tuple[dict, str]]) -> DataFrame:
    """A verdict for every pair of versions, confirmed by reading real files.

    ``files`` gives the schema of each version and a folder of files written
    under it. Raises an error if a verdict and the files disagree.
    """
    rows = []
    for written, (writer, path) in files.items():
        total = read_avro(spark, path, writer).count()
        for read, (reader, _) in files.items():
            problems = unreadable_fields(writer, reader)
            try:
                found = read_avro(spark, path, reader).count()
            except Py4JJavaError as error:
                if "AvroTypeException" not in str(error):
                    raise
                found = None
            # Files without records can be opened under any schema.
            if total and found != (None if problems else total):
                raise ValueError(f"files of {written} read as {read}: {found} of {total} records, but fields {problems} can't be filled")
            rows.append((written, read, not problems, problems, None if problems else total))
    return spark.createDataFrame(rows, "writer_version string, reader_version string, compatible boolean, "
                                       "problem_fields array<string>, rows_read bigint")
