"""Slowly changing history (type 2) of CRM customers.

A snapshot run compares the current customers with the open versions of the
history table:

* a key without an open version opens one;
* a key whose ``updated_at`` is strictly later than its open version's closes
  that version and opens a new one;
* an open key missing from the source is closed at the run time;
* anything else changes nothing, so repeating a run changes nothing.

Intervals are half-open: a closed version's ``valid_to`` is the next version's
``valid_from``, or the run time that found the key gone; open versions have a
NULL ``valid_to``. ``valid_from`` is ``updated_at``, or for a key returning
after a close, the later of ``updated_at`` and its last ``valid_to``.

``snapshot_run`` applies one run to a stored history table. ``replay_history``
computes the history of many runs in one pass with windows, for backfills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.latest import latest_per_key

FIELDS = ["customer_id", "email", "first_name", "last_name", "company", "industry",
          "segment", "lifecycle_stage", "lead_source", "created_at", "updated_at"]
HISTORY_COLUMNS = ["scd_id", *FIELDS, "valid_from", "valid_to"]
HISTORY_DDL = ("scd_id string, customer_id string, email string, first_name string, "
               "last_name string, company string, industry string, segment string, "
               "lifecycle_stage string, lead_source string, created_at timestamp_ntz, "
               "updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz")


def _scd_id(key: Column, valid_from: Column) -> Column:
    return F.md5(F.concat_ws("|", key, valid_from.cast("string")))


def _finish(versions: DataFrame) -> DataFrame:
    return versions.select(_scd_id(F.col("customer_id"), F.col("valid_from")).alias("scd_id"),
                           *FIELDS, "valid_from", "valid_to")


def snapshot_run(history: DataFrame | None, source: DataFrame, run_time: str) -> DataFrame:
    """Apply one snapshot run of ``source`` (current customers) at ``run_time``.

    Closed versions pass through untouched. Open versions meet the source in
    one null-safe full outer join; each joined row yields its (possibly closed)
    old version and, when the key changed or is new, its new version.
    """
    now = F.lit(run_time).cast("timestamp_ntz")
    src = source.select(*FIELDS)
    if history is None:
        return _finish(src.select(*FIELDS, F.col("updated_at").alias("valid_from"),
                                  F.lit(None).cast("timestamp_ntz").alias("valid_to")))
    closed = history.filter(F.col("valid_to").isNotNull())
    last_close = closed.groupBy("customer_id").agg(F.max("valid_to").alias("last_valid_to"))
    o = (history.filter(F.col("valid_to").isNull())
         .select(*[F.col(c).alias("o_" + c) for c in FIELDS + ["valid_from"]],
                 F.lit(True).alias("_open")))
    s = (src.join(last_close, src["customer_id"].eqNullSafe(last_close["customer_id"]), "left")
         .select(*[src[c].alias("s_" + c) for c in FIELDS], "last_valid_to",
                 F.lit(True).alias("_source")))
    j = o.join(s, o["o_customer_id"].eqNullSafe(s["s_customer_id"]), "full_outer")

    has_open = F.col("_open").isNotNull()
    in_source = F.col("_source").isNotNull()
    changed = has_open & in_source & (F.col("s_updated_at") > F.col("o_updated_at"))
    gone = has_open & ~in_source
    new_valid_from = F.when(~has_open & F.col("last_valid_to").isNotNull(),
                            F.greatest(F.col("s_updated_at"), F.col("last_valid_to"))
                            ).otherwise(F.col("s_updated_at"))
    old = F.when(has_open, F.struct(
        *[F.col("o_" + c).alias(c) for c in FIELDS],
        F.col("o_valid_from").alias("valid_from"),
        F.when(changed, new_valid_from).when(gone, now)
        .otherwise(F.lit(None).cast("timestamp_ntz")).alias("valid_to")))
    new = F.when(changed | (in_source & ~has_open), F.struct(
        *[F.col("s_" + c).alias(c) for c in FIELDS],
        new_valid_from.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to")))
    touched = (j.select(F.explode(F.filter(F.array(old, new), lambda x: x.isNotNull()))
                        .alias("r")).select("r.*"))
    return _finish(closed.select(*FIELDS, "valid_from", "valid_to").unionByName(touched))


def monthly_run_times(first: str, last: str) -> list[str]:
    """The first instant of every month from ``first`` to ``last`` (inclusive)."""
    y, m = int(first[:4]), int(first[5:7])
    end = (int(last[:4]), int(last[5:7]))
    out = []
    while (y, m) <= end:
        out.append(f"{y:04d}-{m:02d}-01 00:00:00")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def replay_history(versions: DataFrame, run_times: list[str]) -> DataFrame:
    """History after snapshot runs at each of ``run_times``, in one pass.

    ``versions`` holds every landed customer row (typed, with ``_deleted`` and
    the envelope order columns). Each row is assigned to the first run after
    it landed; only the newest row of each key and run matters, because rows
    of a later run always landed later. That cuts every key to at most one
    state per run before the per-key windows, so a key with very many rows
    never lands whole in one task. The run list is a parameter, bounded by
    the caller (one entry per run).
    """
    runs = F.array(*[F.lit(t).cast("timestamp_ntz") for t in sorted(run_times)])
    landed = versions.withColumn(
        "run_time", F.try_element_at(F.filter(runs, lambda t: t > F.col("loaded_at")), F.lit(1)))
    states = (latest_per_key(landed.filter(F.col("run_time").isNotNull()),
                             ["customer_id", "run_time"])
              .withColumn("_gone", F.coalesce(F.col("_deleted") == "true", F.lit(False))))
    by_key = Window.partitionBy("customer_id").orderBy("run_time")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    prev_gone = F.lag("_gone").over(by_key)
    states = (states
              .withColumn("_closes", F.col("_gone") & (prev_gone == F.lit(False)))
              .withColumn("_streak", F.sum(F.col("_gone").cast("int")).over(
                  by_key.rowsBetween(Window.unboundedPreceding, 0))))
    states = states.withColumn(
        "_last_close", F.max(F.when(F.col("_closes"), F.col("run_time"))).over(before))

    present = states.filter(~F.col("_gone"))
    by_streak = Window.partitionBy("customer_id", "_streak").orderBy("run_time")
    first_u = F.first("updated_at").over(by_streak)
    prior_max_u = F.max("updated_at").over(by_streak.rowsBetween(Window.unboundedPreceding, -1))
    is_first = F.row_number().over(by_streak) == 1
    present = present.withColumn("_first", is_first).withColumn(
        "_opens", F.col("_first") | (first_u.isNotNull() & (F.col("updated_at") > prior_max_u)))
    opened = present.filter(F.col("_opens")).select(
        *FIELDS, "run_time",
        F.when(F.col("_first") & F.col("_last_close").isNotNull(),
               F.greatest(F.col("updated_at"), F.col("_last_close")))
        .otherwise(F.col("updated_at")).alias("valid_from"),
        F.lit(False).alias("_is_close"))
    closes = states.filter(F.col("_closes")).select(
        *[F.lit(None).cast(versions.schema[c].dataType).alias(c) if c != "customer_id"
          else F.col(c) for c in FIELDS],
        "run_time", F.col("run_time").alias("valid_from"), F.lit(True).alias("_is_close"))
    events = opened.unionByName(closes)
    next_start = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("run_time"))
    with_end = events.withColumn("valid_to", next_start)
    return _finish(with_end.filter(~F.col("_is_close")))


# Profile fields whose edits the change audit counts.
AUDITED_FIELDS = ("email", "first_name", "last_name", "company", "industry", "segment",
                  "lifecycle_stage", "lead_source")


def history_changes(history: DataFrame, fields: tuple[str, ...] = AUDITED_FIELDS) -> DataFrame:
    """Per customer: versions held, and how often each audited field changed.

    A change is a version whose field differs (NULL-aware) from the previous
    version of the same customer. Per-key windows see only that key's
    versions, which the snapshot bounds by the number of runs.
    """
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    has_prev = F.row_number().over(w) > 1
    flagged = history.select(
        "customer_id", "valid_from", "valid_to",
        *[(has_prev & ~F.col(f).eqNullSafe(F.lag(f).over(w))).cast("int").alias(f"_{f}")
          for f in fields])
    return flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
        F.max(F.col("valid_to").isNull().cast("int")).cast("boolean").alias("is_open"),
        *[F.sum(f"_{f}").cast("bigint").alias(f"{f}_changes") for f in fields])
