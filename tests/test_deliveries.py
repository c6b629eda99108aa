"""Lost and repeated broker messages. All rows are made up for the test."""

import random

from tidemark.operators.deliveries import missing_offset_ranges
from tidemark.sources.tables import TOPIC_MESSAGE_SCHEMA, stream_raw
from tidemark.streaming.jobs import store_once
from tidemark.streaming.sinks import OnceTable
from tests.conftest import envelope, ts


def messages(spark, rows):
    return spark.createDataFrame([(None, None, t, p, o, ts("2024-07-01 00:00:00")) for t, p, o in rows], TOPIC_MESSAGE_SCHEMA)


def test_gaps_between_known_offsets(spark):
    raw = envelope(spark, [("{}", 0, 5, "2024-01-02 00:00:00"), ("{}", 0, 5, "2024-01-01 00:00:00"), ("{}", 0, 8, "2024-01-01 00:00:00"),
                           ("{}", 1, 3, "2024-01-01 00:00:00")])
    waiting = messages(spark, [("t", 0, 9), ("t", 0, 11), ("t", 1, 4), ("u", 0, 1), ("u", 0, 3)])
    found = missing_offset_ranges([raw, raw], waiting).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("t", 0, 6, 7, 2, ts("2024-01-01 00:00:00")), ("t", 0, 10, 10, 1, None), ("u", 0, 2, 2, 1, None)], key=str)
    assert missing_offset_ranges([raw.limit(0)], waiting.limit(0)).collect() == []


def test_gaps_across_blocks_equal_a_plain_search(spark):
    offsets = random.Random(5).sample(range(300), 90)
    waiting = messages(spark, [("t", 0, o) for o in offsets])
    expected, known = [], sorted(offsets)
    for a, b in zip(known, known[1:]):
        if b > a + 1:
            expected.append((a + 1, b - 1, b - a - 1))
    found = missing_offset_ranges([envelope(spark, [])], waiting, block=7)
    assert sorted((r.first_offset, r.last_offset, r.messages) for r in found.collect()) == expected


def test_messages_are_stored_once_across_batches_and_restarts(spark, tmp_path):
    rng = random.Random(6)
    sent = [(f'{{"n": {o % 4}}}', o % 2, o * 40, "2024-01-01 00:00:00") for o in range(30)]
    folder = tmp_path / "in" / "raw_fb_ads.parquet"
    for part in range(4):
        again = rng.choices(sent, k=20) if part else sent[:15]
        rows = again + sent[15:] if part == 2 else again
        envelope(spark, rows).coalesce(1).write.mode("append").parquet(str(folder))
        if part == 2:  # the first two parts arrive in one run, the others in later ones
            continue
        store_once([stream_raw(spark, str(tmp_path / "in"), "raw_fb_ads", files_per_batch=1)],
                   str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    table = OnceTable(str(tmp_path / "out"))
    stored = [(r.record_value, r.kafka_partition, r.kafka_offset) for r in table.read(spark).collect()]
    assert sorted(stored, key=str) == sorted((r[:3] for r in sent), key=str)
    # A batch that runs again after a stop stores the same messages.
    table.merge(envelope(spark, sent[:15]), 0)
    assert table.read(spark).count() == len(sent)
    table.merge(envelope(spark, []), 99)
    assert table.read(spark).count() == len(sent)
