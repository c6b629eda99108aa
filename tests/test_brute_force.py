"""Queries without reference SQL, checked against plain-Python versions of their rules."""

import json
import re

import pyarrow.parquet as pq

from tidemark.operators import history as H
from tidemark.operators import staging as S
from tidemark.plans import queries as q

INT_TEXT = re.compile(r"-?[0-9]+")
RANGES = {"int": (-2**31, 2**31 - 1), "long": (-2**63, 2**63 - 1)}


def python_current(rows, run_time):
    """Current customers from rows landed before run_time, deletes dropped."""
    latest = {}
    for r in rows:
        if r["loaded_at"] >= run_time:
            continue
        order = (r["loaded_at"], r["kafka_partition"], r["kafka_offset"])
        if r["customer_id"] not in latest or order > latest[r["customer_id"]][0]:
            latest[r["customer_id"]] = (order, r)
    return {k: r for k, (_, r) in latest.items() if r["_deleted"] != "true"}


def python_history(rows, run_times):
    versions, open_v, last_close = [], {}, {}
    for t in run_times:
        src = python_current(rows, t)
        for k, v in list(open_v.items()):
            if k not in src:
                v["valid_to"] = t
                last_close[k] = t
                del open_v[k]
        for k, r in src.items():
            o = open_v.get(k)
            if o is None:
                start = r["updated_at"]
                if k in last_close:
                    start = max(x for x in (r["updated_at"], last_close[k]) if x is not None)
                new = {**r, "valid_from": start, "valid_to": None}
            elif (r["updated_at"] is not None and o["updated_at"] is not None
                  and r["updated_at"] > o["updated_at"]):
                o["valid_to"] = r["updated_at"]
                new = {**r, "valid_from": r["updated_at"], "valid_to": None}
            else:
                continue
            versions.append(new)
            open_v[k] = new
    return sorted((v["customer_id"], v["email"], v["updated_at"], v["valid_from"], v["valid_to"])
                  for v in versions)


def test_snapshot_and_replay_brute_force(spark, data_dir):
    from datetime import datetime
    base = f"{data_dir}/sf0.01"
    raw = spark.read.parquet(f"{base}/raw_crm_customers.parquet")
    rows = [r.asDict() for r in S.customer_versions(raw).collect()]
    two = ["2024-04-01 00:00:00", "2024-07-01 00:00:00"]
    runs = [datetime.fromisoformat(t) for t in two]
    got = sorted((r.customer_id, r.email, r.updated_at, r.valid_from, r.valid_to)
                 for r in q.crm_customer_snapshot(spark, base).collect())
    assert got == python_history(rows, runs)
    monthly = H.monthly_run_times("2018-02-01", "2024-07-01")
    got = sorted((r.customer_id, r.email, r.updated_at, r.valid_from, r.valid_to)
                 for r in q.crm_customer_history_replay(spark, base).collect())
    assert got == python_history(rows, [datetime.fromisoformat(t) for t in monthly])
