"""Data tests over the marts and source freshness.

Each check returns a DataFrame of violations, so checks run as Spark jobs over
whole tables and can be stored or joined like any other result. NULL passes
the accepted-values and range tests; the uniqueness test ignores NULL keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.metrics import ENGAGEMENT_STATUSES, PERFORMANCE_TIERS, VALUE_TIERS

PLATFORMS = ("google_ads", "facebook_ads")


@dataclass(frozen=True)
class Test:
    """One declared data test on a mart column."""
    model: str
    column: str
    kind: str  # not_null, unique, accepted_values or between
    values: tuple = ()
    low: int | None = None
    high: int | None = None


# The declared tests on the marts.
DECLARED_TESTS = (
    Test("customer_360", "customer_id", "not_null"),
    Test("customer_360", "customer_id", "unique"),
    Test("customer_360", "value_tier", "accepted_values", VALUE_TIERS),
    Test("customer_360", "engagement_status", "accepted_values", ENGAGEMENT_STATUSES),
    Test("customer_360", "customer_health_score", "between", low=0, high=100),
    Test("ad_performance_daily", "platform", "accepted_values", PLATFORMS),
    Test("ad_performance_daily", "impressions", "between", low=0),
    Test("campaign_roi", "campaign_name", "not_null"),
    Test("campaign_roi", "performance_tier", "accepted_values", PERFORMANCE_TIERS),
    Test("marketing_attribution", "session_date", "not_null"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def not_null_failures(table: DataFrame, model: str, column: str) -> DataFrame:
    """One row: how many rows hold NULL in ``column``."""
    return table.agg(F.count(F.lit(1)).alias("_n"), F.count(column).alias("_filled")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column"),
        (F.col("_n") - F.col("_filled")).alias("failing_rows"))


def duplicate_keys(table: DataFrame, key: str) -> DataFrame:
    """Non-null key values held by more than one row, with their row counts."""
    return (table.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1))


def unaccepted_values(table: DataFrame, model: str, column: str, values) -> DataFrame:
    """Offending values of ``column`` outside ``values`` (exact match), with counts."""
    bad = table.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return bad.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column"), "value", "rows")


def out_of_range(table: DataFrame, model: str, column: str,
                 low: int | None = None, high: int | None = None) -> DataFrame:
    """Offending values of ``column`` outside [low, high], with counts."""
    col = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (col < low)
    if high is not None:
        cond = cond | (col > high)
    bad = table.filter(col.isNotNull() & cond)
    return bad.groupBy(col.cast("bigint").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column"), "value", "rows")


def _of_kind(kind: str) -> list[Test]:
    return [t for t in DECLARED_TESTS if t.kind == kind]


def check_not_null(marts: dict[str, DataFrame]) -> DataFrame:
    """Every not-null test, passing ones included, with its NULL count."""
    return _union([not_null_failures(marts[t.model], t.model, t.column)
                   for t in _of_kind("not_null")])


def check_unique(marts: dict[str, DataFrame]) -> DataFrame:
    """Customer ids held by more than one profile row."""
    t = _of_kind("unique")[0]
    return duplicate_keys(marts[t.model], t.column)


def check_accepted_values(marts: dict[str, DataFrame]) -> DataFrame:
    """Values outside the accepted sets of the label columns."""
    return _union([unaccepted_values(marts[t.model], t.model, t.column, t.values)
                   for t in _of_kind("accepted_values")])


def check_between(marts: dict[str, DataFrame]) -> DataFrame:
    """Values outside the declared ranges."""
    return _union([out_of_range(marts[t.model], t.model, t.column, t.low, t.high)
                   for t in _of_kind("between")])


def _broken(t: Test) -> Column:
    """Whether a row breaks a test that looks at one row at a time."""
    value = F.col(t.column)
    if t.kind == "not_null":
        return value.isNull()
    if t.kind == "accepted_values":
        return ~value.isin(*t.values)
    low = F.lit(False) if t.low is None else value < t.low
    return low if t.high is None else low | (value > t.high)


def data_tests_run(marts: dict[str, DataFrame]) -> DataFrame:
    """Run every declared test; one row per test with failures and pass/fail.

    A mart is read once for all its tests but uniqueness, which groups by the key.
    """
    results = []
    for model in dict.fromkeys(t.model for t in DECLARED_TESTS):
        single = [t for t in DECLARED_TESTS if t.model == model and t.kind != "unique"]
        counts = marts[model].agg(*(F.count_if(_broken(t)).alias(f"t{k}") for k, t in enumerate(single)))
        results.append(counts.select(F.inline(F.array(*(
            F.struct(F.lit(model).alias("model"), F.lit(t.column).alias("column"), F.lit(t.kind).alias("test"),
                     F.col(f"t{k}").alias("failures")) for k, t in enumerate(single))))))
    for t in _of_kind("unique"):
        results.append(duplicate_keys(marts[t.model], t.column).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("failures")).select(
            F.lit(t.model).alias("model"), F.lit(t.column).alias("column"), F.lit(t.kind).alias("test"), "failures"))
    return _union(results).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def source_freshness(raw: DataFrame, as_of: str = "2024-07-01 00:00:00",
                     warn_after_hours: int = 1, error_after_hours: int = 6) -> DataFrame:
    """Age of the newest landed row against warning and error limits."""
    now = F.lit(as_of).cast("timestamp_ntz")
    newest = raw.agg(F.max("loaded_at").alias("max_loaded_at"))
    age_us = F.unix_micros(now.cast("timestamp")) - F.unix_micros(
        F.col("max_loaded_at").cast("timestamp"))
    return newest.select(
        "max_loaded_at",
        F.floor(age_us / F.lit(60_000_000)).cast("bigint").alias("age_minutes"),
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(age_us > F.lit(error_after_hours * 3_600_000_000), "error")
        .when(age_us > F.lit(warn_after_hours * 3_600_000_000), "warn")
        .otherwise("pass").alias("status"))
