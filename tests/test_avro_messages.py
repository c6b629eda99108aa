"""Framed Avro messages: known bytes, round trips and broken values. All values are made up for the test."""

import json
import random
import struct

import pytest
from tidemark.sources.avro_messages import decode_values, encode_values

SMALL = {"type": "record", "name": "r", "fields": [
    {"name": "s", "type": "string"}, {"name": "n", "type": ["null", "string"]}, {"name": "i", "type": "int"},
    {"name": "l", "type": ["long", "null"]}, {"name": "d", "type": "double"}]}
ROW = "s string, n string, i int, l bigint, d double, place int"
# 'é', null, -1, 300 and 1.5 by the rules of the format
BODY = b"\x04\xc3\xa9" + b"\x00" + b"\x01" + b"\x00\xd8\x04" + struct.pack("<d", 1.5)
HEAD = b"\x00\x00\x00\x01\x02"


def decoded(spark, values, schemas):
    rows = spark.createDataFrame(list(enumerate(values)), "place int, value binary").coalesce(1)
    return [(r.record and json.loads(r.record), r.problem) for r in decode_values(rows, schemas).orderBy("place").collect()]


def test_known_bytes(spark):
    record = {"s": "é", "n": None, "i": -1, "l": 300, "d": 1.5}
    rows = spark.createDataFrame([(*record.values(), 7)], ROW)
    assert [(r.place, bytes(r.value)) for r in encode_values(rows, SMALL, 258).collect()] == [(7, HEAD + BODY)]
    assert decoded(spark, [HEAD + BODY], {258: SMALL}) == [(record, None)]


def test_random_records_come_back(spark):
    rng = random.Random(3)
    whole = lambda bits: rng.choice([0, -1, 1, 2 ** (bits - 1) - 1, -2 ** (bits - 1), rng.randint(-9999, 9999)])
    text = lambda: "".join(rng.choices("aé漢😀\n\"\0", k=rng.choice([0, 1, 5, 70, 9000])))
    records = [{"s": text(), "n": rng.choice([None, text()]), "i": whole(32), "l": rng.choice([None, whole(64)]),
                "d": rng.choice([0.0, -2.5, 1e300, rng.random()])} for _ in range(300)]
    rows = spark.createDataFrame([(*r.values(), k) for k, r in enumerate(records)], ROW).coalesce(1)
    values = [bytes(r.value) for r in encode_values(rows, SMALL, 1).orderBy("place").collect()]
    assert decoded(spark, values, {1: SMALL}) == [(r, None) for r in records]


@pytest.mark.parametrize("body", [
    BODY[:-1], BODY + b"\x00", b"", b"\x01" + BODY[1:], b"\x04\xc3\x28" + BODY[3:], BODY[:3] + b"\x04" + BODY[4:],
    BODY[:4] + b"\xff\xff\xff\xff\xff\x01" + BODY[5:], b"\xff" * 30],
    ids=["cut off", "too long", "empty", "negative length", "not UTF-8", "no such branch", "int too large", "endless number"])
def test_broken_bodies_leave_their_neighbours_alone(spark, body):
    good = decoded(spark, [HEAD + BODY], {258: SMALL})
    assert decoded(spark, [HEAD + BODY, HEAD + body, HEAD + BODY], {258: SMALL}) == [*good, (None, "broken body"), *good]
