"""Typed reads of fields from JSON payload text.

Two ways in: ``read_fields`` parses a payload once into a struct of text
fields (the fast path for staging views), and ``parse`` turns it into a
variant for checks that need each value's JSON type. Rules shared by every
staging view:

* fields are read by exact, case-sensitive name;
* text stays as given, and a JSON number read as text is its decimal text;
* a JSON null, an absent field, or a value that does not convert gives NULL;
* decimals round half away from zero to their scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH_DATE = "1970-01-01"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def parse(col: str | Column = "record_value") -> Column:
    """Parse JSON text into a variant; text that is not JSON gives NULL."""
    return F.try_parse_json(F.col(col) if isinstance(col, str) else col)


def _path(name: str) -> str:
    return "$." + name


def _get(v: Column, name: str, type_name: str) -> Column:
    return F.try_variant_get(v, _path(name), type_name)


def text(v: Column, name: str) -> Column:
    """A field as text; numbers become their decimal text."""
    return _get(v, name, "string")


def long(v: Column, name: str) -> Column:
    """A field as a 64-bit integer, from a JSON integer or integer text."""
    return _get(v, name, "bigint")


def double(v: Column, name: str) -> Column:
    """A field as a double, from a JSON number or numeric text."""
    return _get(v, name, "double")


def value(v: Column, name: str) -> Column:
    """A field as a variant (NULL when absent)."""
    return _get(v, name, "variant")


def json_type(v: Column, name: str) -> Column:
    """The JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, ..."""
    return F.schema_of_variant(value(v, name))


def iso_date(s: Column) -> Column:
    """'YYYY-MM-DD' text as a date; anything else NULL."""
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_timestamp(s, F.lit("yyyy-MM-dd")).cast("date"))


def date_from_text(s: Column) -> Column:
    """'YYYY-MM-DD' or 'yyyyMMdd' text as a date; anything else NULL."""
    return (F.when(s.rlike(r"^[0-9]{8}$"),
                   F.try_to_timestamp(s, F.lit("yyyyMMdd")).cast("date"))
            .when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_timestamp(s, F.lit("yyyy-MM-dd")).cast("date")))


def read_fields(col: str | Column, names: list[str], variant_names: tuple[str, ...] = ()) -> Column:
    """Parse JSON text once into a struct of the named top-level fields.

    Fields are text (numbers as their JSON text), except ``variant_names``,
    which keep their JSON value. Text that is not a JSON object gives NULLs.
    """
    schema = T.StructType([
        T.StructField(n, T.VariantType() if n in variant_names else T.StringType())
        for n in names])
    return F.from_json(F.col(col) if isinstance(col, str) else col, schema)


def as_long(s: Column) -> Column:
    """Text as a 64-bit integer, also if zeros follow a decimal point; NULL when it does not convert."""
    return F.when(s.contains("."), F.regexp_replace(s, r"^(-?[0-9]+)\.0+$", "$1")).otherwise(s).try_cast("bigint")


def as_double(s: Column) -> Column:
    """Text as a double; a type suffix, as in '1d', isn't part of a number."""
    return F.when(~s.rlike("[dDfF]$"), s.try_cast("double"))


def as_decimal(s: Column, precision: int, scale: int) -> Column:
    """Text as a decimal, rounded half away from zero to ``scale``."""
    return s.try_cast(f"decimal({precision},{scale})")


def as_timestamp(v: Column) -> Column:
    """A variant timestamp: ISO-8601 text without zone, or an integer of epoch microseconds; anything else NULL."""
    kind, iso = F.schema_of_variant(v), F.try_variant_get(v, "$", "string")
    return (F.when((kind == F.lit("STRING")) & iso.rlike(ISO_TIMESTAMP), iso.try_cast("timestamp_ntz"))
            .when(kind == F.lit("BIGINT"),
                  F.timestamp_micros(F.try_variant_get(v, "$", "bigint")).cast("timestamp_ntz")))


def as_date(v: Column) -> Column:
    """A variant date: 'YYYY-MM-DD' or 'yyyyMMdd' text, or an integer count of days; anything else NULL."""
    kind = F.schema_of_variant(v)
    return (F.when(kind == F.lit("STRING"), date_from_text(F.try_variant_get(v, "$", "string")))
            .when(kind == F.lit("BIGINT"), F.date_add(F.lit(EPOCH_DATE).cast("date"),
                                                      F.try_variant_get(v, "$", "int"))))
