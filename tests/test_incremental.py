"""Incremental loads of the stored daily fact: high-water mark, lookback and upsert."""

import os

from tidemark.operators import ads as A
from tidemark.operators import incremental as I
from tidemark.operators import staging as S
from tests.test_ads import google_row
from tests.conftest import envelope


def unified(spark, rows):
    g = envelope(spark, rows)
    return A.unify(S.stg_google_ads(g), S.stg_fb_ads(envelope(spark, [])), with_ratios=False)


def files_of(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = os.path.getmtime(full)
    return out


def test_strict_load_admits_only_new_days(spark, tmp_path):
    target = str(tmp_path / "daily")
    first = unified(spark, [(google_row(f"2024-01-{d:02d}"), 0, d, "2024-01-11 00:00:00")
                            for d in range(1, 11)])
    I.incremental_daily_load(spark, target, first, str(tmp_path / "s1"))
    assert I.read_daily(spark, target).count() == 10
    before = files_of(target)
    late = unified(spark, [(google_row(f"2024-01-{d:02d}", conv=9.0), 0, 100 + d,
                            "2024-01-12 00:00:00") for d in (9, 10, 11)])
    I.incremental_daily_load(spark, target, late, str(tmp_path / "s2"))
    rows = {str(r.ad_date): r for r in I.read_daily(spark, target).collect()}
    assert len(rows) == 11
    assert rows["2024-01-10"].conversions == 1.0 and rows["2024-01-11"].conversions == 9.0
    # Earlier days' files are untouched; a repeated run changes nothing.
    after = files_of(target)
    assert all(after.get(p) == t for p, t in before.items())
    I.incremental_daily_load(spark, target, late, str(tmp_path / "s3"))
    assert files_of(target) == after


def test_lookback_restates_recent_days(spark, tmp_path):
    target = str(tmp_path / "daily")
    first = unified(spark, [(google_row(f"2024-01-{d:02d}"), 0, d, "2024-01-11 00:00:00")
                            for d in range(1, 11)])
    I.incremental_daily_load(spark, target, first, str(tmp_path / "s1"))
    restated = unified(spark, [(google_row(f"2024-01-{d:02d}", conv=9.0), 0, 100 + d,
                                "2024-01-12 00:00:00") for d in (7, 8, 9, 10)])
    I.incremental_daily_load(spark, target, restated, str(tmp_path / "s2"), lookback_days=3)
    conv = {str(r.ad_date): r.conversions for r in I.read_daily(spark, target).collect()}
    assert conv["2024-01-07"] == 1.0 and conv["2024-01-08"] == 9.0 and conv["2024-01-10"] == 9.0


def test_upsert_replaces_same_key_and_keeps_others(spark, tmp_path):
    target = str(tmp_path / "daily")
    base = unified(spark, [(google_row("2024-01-01", group="a"), 0, 1, "2024-01-02 00:00:00"),
                           (google_row("2024-01-01", group="b"), 0, 2, "2024-01-02 00:00:00"),
                           (google_row("2024-01-02", group=None), 0, 3, "2024-01-03 00:00:00")])
    I.write_daily(A.daily_rollup(base), target)
    delta = A.daily_rollup(unified(spark, [
        (google_row("2024-01-01", group="a", name="Renamed", conv=5.0), 0, 4, "2024-01-05 00:00:00"),
        (google_row("2024-01-02", group=None, conv=7.0), 0, 5, "2024-01-05 00:00:00")]))
    I.upsert_daily(spark, target, delta, str(tmp_path / "s1"))
    rows = {(str(r.ad_date), r.ad_set_id): r for r in I.read_daily(spark, target).collect()}
    assert len(rows) == 3
    assert rows[("2024-01-01", "a")].campaign_name == "Renamed"
    assert rows[("2024-01-01", "b")].conversions == 1.0
    assert rows[("2024-01-02", None)].conversions == 7.0


def test_day_by_day_loads_equal_a_full_build_for_in_order_input(spark, tmp_path):
    # Made-up rows: each day's report lands once, the morning after.
    rows = [(google_row(f"2024-01-{d:02d}", group=g, conv=float(d + i)), i, 10 * d + i,
             f"2024-01-{d + 1:02d} 06:00:00") for d in range(1, 8) for i, g in enumerate("ab")]
    all_rows = A.unify(S.stg_google_ads(envelope(spark, rows)), S.stg_fb_ads(envelope(spark, [])),
                       keep=["loaded_at"], with_ratios=False)
    target = str(tmp_path / "daily")
    for d in range(1, 8):
        landed = all_rows.filter(f"loaded_at < timestamp'2024-01-{d + 1:02d} 12:00:00'")
        I.incremental_daily_load(spark, target, landed, str(tmp_path / f"s{d}"))
    full = A.daily_rollup(all_rows).select(*A.DAILY_COLUMNS)
    assert sorted(map(tuple, I.read_daily(spark, target).collect()), key=str) == \
        sorted(map(tuple, full.collect()), key=str)


def test_a_full_build_removes_old_days_and_a_failed_write_changes_nothing(spark, tmp_path):
    target = str(tmp_path / "daily")
    I.write_daily(A.daily_rollup(unified(spark, [(google_row(f"2024-01-{d:02d}"), 0, d, "2024-01-11 00:00:00")
                                                 for d in range(1, 4)])), target)
    one = A.daily_rollup(unified(spark, [(google_row("2024-01-02"), 0, 9, "2024-01-11 00:00:00")]))
    # Files of a version whose list of days was never written, as after a crash.
    one.select(*A.DAILY_COLUMNS).write.partitionBy("ad_date").parquet(f"{target}/version=000001")
    assert I.read_daily(spark, target).count() == 3
    I.write_daily(one, target)
    assert [str(r.ad_date) for r in I.read_daily(spark, target).collect()] == ["2024-01-02"]
