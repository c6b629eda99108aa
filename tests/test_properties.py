"""Property tests: random inputs against plain-Python versions of the rules."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.metrics import guarded_ratio
from tidemark.operators import staging as S
from tidemark.operators.latest import latest_per_key
from tests.conftest import envelope

# Random change rows: few keys, few load times, so ties and copies are common.
row = st.tuples(st.sampled_from([1, 2, 3, None]),            # customer_id
                st.sampled_from(["true", "false", None]),     # __deleted
                st.integers(0, 2),                             # partition
                st.integers(0, 5),                             # offset
                st.integers(0, 3))                             # load second


def python_current(rows, apply_deletes):
    best = {}
    for cid, deleted, part, off, sec in rows:
        key = None if cid is None else str(cid)
        order = (sec, part, off)
        if key not in best or order > best[key][0]:
            best[key] = (order, deleted)
    return sorted((k is None, k or "", o) for k, (o, d) in best.items()
                  if not (apply_deletes and d == "true"))


@settings(max_examples=25, deadline=None)
@given(st.lists(row, min_size=0, max_size=12))
def test_newest_version_per_key(spark, rows):
    # Copies of one message (same partition, offset and load time) share a payload.
    payload = {}
    data = []
    for cid, deleted, part, off, sec in rows:
        body = payload.setdefault((part, off, sec), {"customer_id": cid, "__deleted": deleted})
        data.append((body, part, off, f"2024-01-01 00:00:0{sec}"))
    canon = [(b["customer_id"], b["__deleted"], p, o, int(t[-1])) for b, p, o, t in data]
    raw = envelope(spark, data)
    for apply_deletes in (False, True):
        rows_out = latest_per_key(S.customer_versions(raw), ["customer_id"])
        if apply_deletes:
            rows_out = rows_out.filter(~F.coalesce(F.col("_deleted") == "true", F.lit(False)))
        got = sorted((r.customer_id is None, r.customer_id or "",
                      (r.loaded_at.second, r.kafka_partition, r.kafka_offset))
                     for r in rows_out.collect())
        assert got == python_current(canon, apply_deletes)


@settings(max_examples=40, deadline=None)
@given(st.integers(-10**9, 10**9), st.integers(-10**4, 10**6), st.sampled_from([2, 4]))
def test_guarded_ratio_matches_decimal_arithmetic(spark, num_cents, den, places):
    num = Decimal(num_cents) / 100
    got = spark.range(1).select(guarded_ratio(F.lit(num).cast("decimal(22,2)"), F.lit(den),
                                              places).alias("r")).first().r
    if den <= 0:
        assert got == 0.0
    else:
        q = (num / Decimal(den)).quantize(Decimal(1).scaleb(-10), rounding=ROUND_HALF_UP)
        want = float(q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))
        assert got == want
