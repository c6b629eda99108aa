"""Slicing of Arrow batches."""

import pyarrow as pa

from tidemark.llm.arrow import add_columns, slices


def test_slices_are_small_and_hold_every_row_in_order():
    texts = ["x" * n for n in (5, 4000, 0, 70, 9000, 1, 1, 1)] + [None] + ["y" * 300] * 40
    batch = pa.RecordBatch.from_pydict({"text": texts})
    parts = list(slices(batch, 1000))
    assert [t for p in parts for t in p.column("text").to_pylist()] == texts
    assert len(parts) > 10 and all(p.num_rows == 1 or p.nbytes <= 1000 for p in parts)
    assert [p.num_rows for p in slices(batch.slice(0, 0), 1000)] == [0]


def test_new_columns_are_derived_from_one_slice_at_a_time(spark):
    docs = spark.range(500, numPartitions=1).selectExpr("id", "repeat('z', 100) AS text")

    def compute(batch):
        return [pa.array([batch.nbytes] * batch.num_rows, pa.int64())]
    rows = add_columns(docs, "seen long", compute, 5000).collect()
    assert [r.id for r in rows] == list(range(500)) and max(r.seen for r in rows) <= 5000
