"""Incremental maintenance of the daily ad fact, stored partitioned by ad_date.

* The strict load admits only days after the stored table's newest day (its
  high-water mark); ``lookback_days`` re-admits the last days before it so
  restated metrics are picked up.
* The upsert replaces rows with the same fact key (ad_date, platform,
  campaign_id, ad_set_id; NULL equal to NULL). It rewrites only the ad_date
  partitions the batch touches, each with its surviving and new rows, and
  leaves every other partition as it is.

Each write goes to a new version folder. A small list of which version holds
each day is written last, and readers follow the newest complete list. So a run
that dies midway changes nothing, and a full build leaves no old day behind.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ads import DAILY_COLUMNS, DAILY_DDL, FACT_KEY, daily_rollup
from tidemark.storage import list_dirs, newest_complete

DAY = "ad_date="
NO_DAY = DAY + "__HIVE_DEFAULT_PARTITION__"


def _list_path(spark: SparkSession, path: str) -> str | None:
    return newest_complete(spark, f"{path}/_days", "v")


def _stored_days(spark: SparkSession, path: str) -> dict[str, str]:
    """The version folder that holds each day's folder; one entry a calendar day."""
    newest = _list_path(spark, path)
    return {r.day: r.version for r in spark.read.parquet(newest).collect()} if newest else {}


def _commit(spark: SparkSession, path: str, daily: DataFrame, replaced: list[str] | None) -> None:
    """Store ``daily`` as a new version; it stands for the ``replaced`` days, or for all (None)."""
    newest = _list_path(spark, path)
    number = int(newest.rpartition("/v")[2]) + 1 if newest else 0
    kept = {} if replaced is None else {d: v for d, v in _stored_days(spark, path).items() if d not in replaced}
    version = f"version={number:06d}"
    # Adaptive execution cuts a large day into several tasks of a rebalance.
    (daily.select(*DAILY_COLUMNS).hint("rebalance", "ad_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("ad_date").parquet(f"{path}/{version}"))
    days = kept | {d: version for d in list_dirs(spark, f"{path}/{version}") if d.startswith(DAY)}
    spark.createDataFrame(sorted(days.items()), "day string, version string").coalesce(1) \
        .write.mode("overwrite").parquet(f"{path}/_days/v{number:06d}")


def write_daily(daily: DataFrame, path: str) -> None:
    """Write a full build of the daily fact, replacing the stored table."""
    _commit(daily.sparkSession, path, daily, None)


def read_daily(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """The stored daily fact, or only the folders of ``days``; columns in their declared order."""
    folders = [f"{path}/{version}/{day}" for day, version in _stored_days(spark, path).items()
               if days is None or day in days]
    if not folders:
        return spark.createDataFrame([], DAILY_DDL).select(*DAILY_COLUMNS)
    return spark.read.schema(DAILY_DDL).option("basePath", path).parquet(*folders).select(*DAILY_COLUMNS)


def high_water_mark(spark: SparkSession, path: str) -> date | None:
    """The stored table's newest ad_date, or None when absent or empty."""
    days = [d.removeprefix(DAY) for d in _stored_days(spark, path) if d != NO_DAY]
    return date.fromisoformat(max(days)) if days else None


def day_folders(rows: DataFrame) -> list[str]:
    """The folder names of the days in ``rows``: at most one a calendar day."""
    return [NO_DAY if r[0] is None else f"{DAY}{r[0]}" for r in rows.select("ad_date").distinct().collect()]


def replace_days(spark: SparkSession, path: str, daily: DataFrame, days: list[str]) -> None:
    """Let ``daily`` stand for ``days`` in the stored fact; other days stay as they are."""
    if days:
        _commit(spark, path, daily, days)


def upsert_daily(spark: SparkSession, path: str, delta: DataFrame, staging: str) -> int:
    """Merge ``delta`` into the stored daily fact; returns the number of days rewritten."""
    delta.select(*DAILY_COLUMNS).write.mode("overwrite").parquet(f"{staging}/delta")
    staged = spark.read.schema(DAILY_DDL).parquet(f"{staging}/delta").select(*DAILY_COLUMNS)
    days = day_folders(staged)
    touched = read_daily(spark, path, days)
    same_key = reduce(lambda a, b: a & b,
                      [touched[k].eqNullSafe(staged[k]) for k in FACT_KEY])
    replace_days(spark, path, touched.join(staged, same_key, "left_anti").unionByName(staged), days)
    return len(days)


def admitted_rows(unified: DataFrame, mark, lookback_days: int = 0) -> DataFrame:
    """Unified rows the load admits: days after ``mark`` minus ``lookback_days``."""
    if mark is None:
        return unified
    cutoff = F.date_sub(F.lit(mark).cast("date"), lookback_days)
    return unified.filter(F.col("ad_date") > cutoff)


def incremental_daily_load(spark: SparkSession, path: str, unified: DataFrame, staging: str,
                           lookback_days: int = 0) -> int:
    """One incremental run: admit by high-water mark, roll up, upsert.

    An absent or empty stored table counts as a first run and admits all.
    A repeated strict run admits nothing and changes nothing.
    """
    mark = high_water_mark(spark, path)
    delta = daily_rollup(admitted_rows(unified, mark, lookback_days))
    return upsert_daily(spark, path, delta, staging)
