"""Broker messages whose values are Avro records framed with a schema id.

A value is a zero byte, the id of its schema as four bytes, highest first, and
the record in Avro's binary encoding. Spark's own Avro functions need a class
that not every build carries, so values are decoded here in Arrow batches: one
field at a time for all messages of a batch, with a reading position for each.

Schemas are records of the primitives string, int, long and double, each also
as a union with null.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.avro import field_specs, sql_type

FRAME = 5
UNFRAMED, UNKNOWN, BROKEN = "not framed", "unknown schema", "broken body"
_ARROW = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64()}


def _branches(avro_type: str | list[str]) -> list[str]:
    return avro_type if isinstance(avro_type, list) else [avro_type]


# --- Encoding ------------------------------------------------------------------

def _zigzag(number: int) -> bytes:
    """A whole number in groups of seven bits, lowest first, with its sign in the lowest bit."""
    rest, out = (number << 1) ^ (number >> 63), bytearray()
    while rest > 127:
        out.append(rest & 127 | 128)
        rest >>= 7
    return bytes([*out, rest])


def _text(value: str) -> bytes:
    data = value.encode()
    return _zigzag(len(data)) + data


_ENCODE: dict[str, Callable[..., bytes]] = {
    "string": _text, "int": _zigzag, "long": _zigzag, "double": struct.Struct("<d").pack, "null": lambda _: b""}


def _encode(value: object, avro_type: str | list[str]) -> bytes:
    if not isinstance(avro_type, list):
        return _ENCODE[avro_type](value)
    kind = "null" if value is None else next(t for t in avro_type if t != "null")
    return _zigzag(avro_type.index(kind)) + _ENCODE[kind](value)


def encode_values(records: DataFrame, schema: dict, schema_id: int) -> DataFrame:
    """``records`` with the fields of ``schema`` replaced by ``value``, the framed message value.

    The fields must have the schema's types, and those it requires must not be
    null. Other columns are kept.
    """
    names = [f["name"] for f in schema["fields"]]
    kept = [c for c in records.columns if c not in names]
    types = [f["type"] for f in schema["fields"]]
    head = struct.pack(">bI", 0, schema_id)
    typed = records.select(*kept, F.struct(*(F.col(n).cast(sql_type(t)) for n, t, _ in field_specs(schema))).alias("_record"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_pylist() for c in batch.column("_record").flatten()]
            values = [head + b"".join(map(_encode, row, types)) for row in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(values, pa.binary())], [*kept, "value"])
    return typed.mapInArrow(encode, records.select(*kept, F.lit(b"").alias("value")).schema)


# --- Decoding ------------------------------------------------------------------

class _Reader:
    """Reading positions in many encoded records at once; ``ok`` marks those still sound."""

    def __init__(self, data: np.ndarray, at: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end = data, at.copy(), end
        self.ok = np.ones(len(at), bool)

    def whole(self, wanted: np.ndarray) -> np.ndarray:
        """The next whole number of the ``wanted`` records; 0 for others."""
        value, more = np.zeros(len(self.at), np.uint64), wanted & self.ok
        for shift in range(0, 70, 7):
            self.ok &= ~(more & (self.at >= self.end))
            rows = np.flatnonzero(more & self.ok)
            if not len(rows):
                break
            part = self.data[self.at[rows]]
            self.at[rows] += 1
            value[rows] |= (part & 127).astype(np.uint64) << np.uint64(shift)
            more = np.zeros_like(more)
            more[rows[part > 127]] = True
        self.ok &= ~more
        return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)

    def bytes_of(self, wanted: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next ``sizes`` bytes of the ``wanted`` records in one array, and where each record's start."""
        self.ok &= ~(wanted & ((sizes < 0) | (sizes > self.end - self.at)))
        sizes = np.where(wanted & self.ok, sizes, 0)
        starts = np.r_[0, np.cumsum(sizes)]
        places = np.repeat(self.at - starts[:-1], sizes) + np.arange(starts[-1])
        self.at += sizes
        return self.data[places], starts

    def primitive(self, kind: str, wanted: np.ndarray) -> pa.Array:
        """The next value of this type; null for records that are not ``wanted`` or unsound."""
        if kind == "double":
            found, _ = self.bytes_of(wanted, np.full(len(self.at), 8))
            values = np.zeros(len(self.at))
            values[wanted & self.ok] = found.view("<f8")
            return pa.array(values, mask=~(wanted & self.ok))
        numbers = self.whole(wanted)
        if kind == "string":
            found, starts = self.bytes_of(wanted, numbers)
            texts = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(self.at), [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(found.tobytes())])
            try:
                texts = texts.cast(pa.large_string())
            except pa.ArrowInvalid:  # Some record is not UTF-8.
                texts = pa.array([_utf8(t.as_py()) for t in texts], pa.large_string())
                self.ok &= texts.is_valid().to_numpy(zero_copy_only=False)
            return _only(texts.cast(pa.string()), wanted & self.ok)
        if kind == "int":
            self.ok &= np.abs(numbers + (numbers < 0)) < 2 ** 31
        return _only(pa.array(np.where(self.ok, numbers, 0)).cast(_ARROW[kind]), wanted & self.ok)

    def field(self, avro_type: str | list[str]) -> pa.Array:
        """The next field of all records."""
        if not isinstance(avro_type, list):
            return self.primitive(avro_type, np.ones(len(self.at), bool))
        branch = self.whole(np.ones(len(self.at), bool))
        self.ok &= (branch >= 0) & (branch < len(avro_type))
        place = next(k for k, t in enumerate(avro_type) if t != "null")
        return self.primitive(avro_type[place], branch == place)


def _utf8(data: bytes) -> str | None:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None


def _only(values: pa.Array, wanted: np.ndarray) -> pa.Array:
    return pa.compute.if_else(pa.array(wanted), values, pa.scalar(None, values.type))


def decode_bodies(values: pa.Array, schema: dict) -> tuple[pa.StructArray, np.ndarray]:
    """The records in framed ``values``, which all have this schema, and which of them are sound."""
    ends = np.cumsum(pa.compute.binary_length(values).to_numpy())
    data = np.frombuffer(b"".join(values.to_pylist()), np.uint8)
    reader = _Reader(data, np.r_[0, ends[:-1]] + FRAME, ends)
    fields = [reader.field(f["type"]) for f in schema["fields"]]
    sound = reader.ok & (reader.at == ends)  # A record fills its message to the end.
    return pa.StructArray.from_arrays(fields, [f["name"] for f in schema["fields"]], mask=pa.array(~sound)), sound


def decode_values(messages: DataFrame, schemas: dict[int, dict]) -> DataFrame:
    """``messages`` with ``record`` (the value's record as JSON text) and ``problem``.

    ``schemas`` gives the schema of each id. A null or too short value, one that
    does not start with a zero byte, an unknown id, and a body that its schema
    can't read to its very end have a null record and say why in ``problem``.
    Works on batches and streams.
    """
    known = {i: f"_record_{i}" for i in schemas}
    kept = [c for c in messages.columns if c not in ("record", "problem", *known.values())]
    types = {i: pa.struct([(n, _ARROW[t]) for n, t, _ in field_specs(s)]) for i, s in schemas.items()}
    ddl = {i: "struct<" + ", ".join(f"`{n}`: {sql_type(t)}" for n, t, _ in field_specs(s)) + ">" for i, s in schemas.items()}
    schema = messages.select(*kept, F.lit("").alias("problem"), *(
        F.lit(None).cast(ddl[i]).alias(name) for i, name in known.items())).schema
    schema["problem"].nullable = True

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("value").cast(pa.binary())
            heads = [(v.as_py() or b"")[:FRAME] for v in values]
            ids = np.array([int.from_bytes(h[1:], "big") if len(h) == FRAME and not h[0] else -1 for h in heads], np.int64)
            problems = np.where(ids < 0, UNFRAMED, np.where(np.isin(ids, list(known)), "", UNKNOWN)).astype(object)
            records = []
            for i in known:
                rows = np.flatnonzero(ids == i)
                found, sound = decode_bodies(values.take(pa.array(rows)), schemas[i]) if len(rows) else (pa.array([], types[i]), [])
                problems[rows[~np.asarray(sound, bool)]] = BROKEN
                place = np.full(len(ids), -1)
                place[rows] = np.arange(len(rows))
                records.append(found.take(pa.array(place, mask=place < 0)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([p or None for p in problems], pa.string()), *records],
                [*kept, "problem", *known.values()])
    texts = (F.to_json(name, {"ignoreNullFields": "false"}) for name in known.values())
    return messages.select(*kept).mapInArrow(decode, schema).withColumn(
        "record", F.coalesce(*texts, F.lit(None).cast("string"))).drop(*known.values())
