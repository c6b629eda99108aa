"""The nightly refresh: current state, marts, customer history and data tests.

A warehouse folder persists across nights. Each run, tagged by its run time:

1. finds the load dates that have new rows, by their numbers of rows, and
   updates the stored current state of customers, orders and order lines and
   the engagement counts from only those, instead of re-ranking every version
   ever landed;
2. recomputes the order summary only for emails whose orders or lines
   changed, rebuilds the customer profile, campaign return and channel rollup,
   and recomputes each day of the daily ad fact that new report rows touch,
   late and restated ones included;
3. applies one snapshot run to the stored customer history;
4. runs every data test over the stored marts.

Every output of a run goes to new ``run=<tag>`` folders. Its test results are
stored last and mark the run as finished. A run reads only the folders of the
newest finished run before it, so what a failed run has stored is ignored, its
rows are picked up by the next night, and rerunning a tag reproduces it. The
daily fact is shared by all runs: every day that was touched since the newest
finished run is recomputed from the report rows, whatever is stored for it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ads, channels, customers, history, incremental, quality, staging
from tidemark.operators.latest import latest_per_key
from tidemark.sources.tables import read_landed, read_raw
from tidemark.storage import newest_complete

RUN = "run="

# Change table -> (raw table, typed versions, key, staging columns).
CURRENT_STATE = {
    "crm_customers": ("raw_crm_customers", staging.customer_versions, "customer_id",
                      staging.CUSTOMER_COLUMNS),
    "ecom_orders": ("raw_ecom_orders", staging.order_versions, "order_id",
                    staging.ORDER_COLUMNS),
    "ecom_order_items": ("raw_ecom_order_items", staging.order_item_versions, "order_item_id",
                         staging.ORDER_ITEM_COLUMNS),
}


def finished_run(spark: SparkSession, warehouse: str, before: str | None = None) -> str | None:
    """The folder name of the newest finished run, or of the newest before a tag."""
    path = newest_complete(spark, f"{warehouse}/data_tests", RUN, before)
    return path and path.rpartition("/")[2]


def run_tag(run_time: str) -> str:
    """A sortable folder tag for a run time ('2024-07-01 00:00:00' -> '20240701T000000')."""
    return run_time.replace("-", "").replace(":", "").replace(" ", "T")


@dataclass
class Refreshed:
    """A refreshed current-state table, the state before it, and the changed keys.

    ``before`` and ``changed`` are None on a first run (everything is new).
    """
    now: DataFrame
    before: DataFrame | None
    changed: DataFrame | None


def refresh_current_state(spark: SparkSession, read_since, changed: list[date] | None, versions,
                          key: str, root: str, tag: str, finished: str | None) -> Refreshed:
    """Merge newly landed versions into the stored newest-version-per-key table.

    ``read_since(mark)`` returns the raw rows loaded at or after ``mark``
    (all rows for ``None``); only those of ``changed`` load dates are typed and
    ranked with the stored state.
    """
    path = f"{root}/{RUN}{tag}"
    if finished is None or changed is None:
        latest_per_key(versions(read_since(None)), [key]).write.mode("overwrite").parquet(path)
        return Refreshed(spark.read.parquet(path), None, None)
    previous = spark.read.parquet(f"{root}/{finished}")
    mark = datetime.combine(min(changed), time.min) if changed else None
    fresh = versions(read_since(mark).where(F.to_date("loaded_at").isin(changed)))
    latest_per_key(previous.unionByName(fresh), [key]).write.mode("overwrite").parquet(path)
    return Refreshed(spark.read.parquet(path), previous, fresh.select(key).distinct())


def refresh_order_summary(spark: SparkSession, orders: Refreshed, items: Refreshed,
                          root: str, tag: str, finished: str | None) -> DataFrame:
    """The per-email order summary, recomputed only for emails whose orders changed.

    An email's summary depends on its completed orders and their lines, so
    only emails of orders that changed, or whose lines changed, since the last
    run (their old and their new email) are recomputed; every other email's
    row is kept from the stored summary.
    """
    order_cols = staging.ORDER_COLUMNS
    completed = staging.completed_orders(orders.now.select(*order_cols))
    lines = items.now.select(*staging.ORDER_ITEM_COLUMNS)
    if finished is None or orders.changed is None or items.changed is None:
        summary = customers.customer_order_summary(completed, customers.order_items_agg(lines))
        return _store(summary, f"{root}/{RUN}{tag}")
    item_sides = [items.now]
    if items.before is not None:
        item_sides.append(items.before)
    touched = orders.changed.select("order_id")
    for side in item_sides:
        touched = touched.unionByName(
            side.join(items.changed, "order_item_id", "left_semi").select("order_id"))
    order_sides = orders.now.select("order_id", "customer_email")
    if orders.before is not None:
        order_sides = order_sides.unionByName(orders.before.select("order_id", "customer_email"))
    affected = (order_sides.join(touched.distinct(), "order_id", "left_semi")
                .select("customer_email").distinct())
    same_email = completed["customer_email"].eqNullSafe(affected["customer_email"])
    redo_orders = completed.join(affected, same_email, "left_semi")
    redo_lines = lines.join(redo_orders.select("order_id"), "order_id", "left_semi")
    redone = customers.customer_order_summary(redo_orders, customers.order_items_agg(redo_lines))
    stored = spark.read.parquet(f"{root}/{finished}")
    kept = stored.join(affected, stored["customer_email"].eqNullSafe(affected["customer_email"]),
                       "left_anti")
    return _store(kept.unionByName(redone.select(*stored.columns)), f"{root}/{RUN}{tag}")


def changed_load_dates(rows: DataFrame, root: str, tag: str, finished: str | None) -> list[date] | None:
    """The load dates on which rows were added since the newest ``finished`` run; None without one.

    Landed tables only grow, so a date has new rows exactly when its number of
    rows has changed. That also finds a batch that was committed after a run
    began but carries an earlier stamp.
    """
    now = _store(rows.groupBy(F.to_date("loaded_at").alias("load_date")).agg(F.count("*").alias("n")),
                 f"{root}/{RUN}{tag}")
    if finished is None:
        return None
    before = rows.sparkSession.read.parquet(f"{root}/{finished}").withColumnRenamed("n", "was")
    changed = now.join(before, "load_date", "left").where("was is null or n != was")
    return [r.load_date for r in changed.collect()]


def refresh_engagement_state(spark: SparkSession, rows: DataFrame, changed: list[date] | None,
                             root: str, tag: str, finished: str | None) -> DataFrame:
    """Response counts and latest response per load date, customer and campaign.

    Counts include every landed row, repeated deliveries too. Load dates with
    new rows are counted afresh; the other ones keep their stored counts.
    """
    load_date = F.to_date("loaded_at")
    if changed is not None and finished is not None:
        rows = rows.where(load_date.isin(changed))
    fresh = (customers.response_rows(rows, keep=["loaded_at"])
             .groupBy(load_date.alias("load_date"), "customer_id", "campaign_id")
             .agg(F.count(F.lit(1)).alias("responses"),
                  F.max("responded_at").alias("last_response")))
    if changed is not None and finished is not None:
        fresh = spark.read.parquet(f"{root}/{finished}").where(~F.col("load_date").isin(changed)).unionByName(fresh)
    return _store(fresh, f"{root}/{RUN}{tag}")


def refresh_daily_fact(spark: SparkSession, path: str, google: DataFrame, fb: DataFrame,
                       root: str, tag: str, finished: str | None) -> None:
    """Recompute every day of the stored daily fact for which report rows have landed."""
    changed = [changed_load_dates(rows, f"{root}/{name}", tag, finished)
               for name, rows in (("google_ads", google), ("fb_ads", fb))]

    def unified(google: DataFrame, fb: DataFrame) -> DataFrame:
        return ads.unify(staging.stg_google_ads(google), staging.stg_fb_ads(fb), with_ratios=False)

    if None in changed:
        incremental.write_daily(ads.daily_rollup(unified(google, fb)), path)
        return
    fresh = [rows.where(F.to_date("loaded_at").isin(dates)) for rows, dates in zip((google, fb), changed, strict=True)]
    days = incremental.day_folders(unified(*fresh))
    dated = [d.removeprefix(incremental.DAY) for d in days if d != incremental.NO_DAY]
    touched = F.col("ad_date").isin([date.fromisoformat(d) for d in dated])
    if incremental.NO_DAY in days:
        touched = touched | F.col("ad_date").isNull()
    incremental.replace_days(spark, path, ads.daily_rollup(unified(google, fb).where(touched)), days)


def engagement_from_state(state: DataFrame) -> DataFrame:
    """Per-customer response count, distinct campaigns and latest response."""
    return state.groupBy("customer_id").agg(
        F.sum("responses").cast("bigint").alias("campaign_responses"),
        F.count_distinct("campaign_id").alias("campaigns_engaged"),
        F.max("last_response").alias("last_campaign_response"))


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def nightly_refresh(spark: SparkSession, base: str, warehouse: str,
                    run_time: str = "2024-07-01 00:00:00", as_of: str = "2024-07-01",
                    layout: str = "tables") -> DataFrame:
    """One nightly run over the raw tables in ``base``; returns the data test results.

    ``layout`` "tables" reads ``<base>/<table>.parquet``; "landed" reads a
    landing folder written by ``tidemark.streaming.jobs.land_messages``, where
    reads of recent loads prune whole load-date folders.
    """
    tag = run_tag(run_time)
    finished = finished_run(spark, warehouse, before=tag)
    cutoff = F.lit(run_time).cast("timestamp_ntz")

    def landed(name: str, since=None) -> DataFrame:
        if layout == "landed":
            rows = read_landed(spark, base, name, since)
        else:
            rows = read_raw(spark, base, name)
            if since is not None:
                rows = rows.filter(F.col("loaded_at") >= F.lit(since))
        return rows.filter(F.col("loaded_at") < cutoff)

    refreshed = {}
    for name, (raw_name, versions, key, columns) in CURRENT_STATE.items():
        refreshed[name] = refresh_current_state(
            spark, lambda since, t=raw_name: landed(t, since),
            changed_load_dates(landed(raw_name), f"{warehouse}/loads/{name}", tag, finished),
            versions, key, f"{warehouse}/state/{name}", tag, finished)
        refreshed[name].now.select(*columns).createOrReplaceTempView(f"stg_{name}")
    state = {name: r.now for name, r in refreshed.items()}

    crm = state["crm_customers"].select(*staging.CUSTOMER_COLUMNS)
    summary = refresh_order_summary(spark, refreshed["ecom_orders"],
                                    refreshed["ecom_order_items"],
                                    f"{warehouse}/customer_order_summary", tag, finished)

    response_log = landed("raw_crm_campaign_responses")
    engagement = refresh_engagement_state(
        spark, response_log, changed_load_dates(response_log, f"{warehouse}/loads/campaign_responses", tag, finished),
        f"{warehouse}/state/campaign_responses", tag, finished)
    responses = engagement_from_state(engagement)
    marts = {"customer_360": _store(customers.customer_360(crm, summary, responses, as_of),
                                    f"{warehouse}/customer_360/{RUN}{tag}")}

    daily_path = f"{warehouse}/ad_performance_daily"
    refresh_daily_fact(spark, daily_path, landed("raw_google_ads"), landed("raw_fb_ads"),
                       f"{warehouse}/loads", tag, finished)
    marts["ad_performance_daily"] = incremental.read_daily(spark, daily_path)
    marts["campaign_roi"] = _store(
        ads.campaign_roi(marts["ad_performance_daily"]).select(*ads.ROI_COLUMNS),
        f"{warehouse}/campaign_roi/{RUN}{tag}")
    marts["marketing_attribution"] = _store(
        channels.marketing_attribution(landed("raw_ga_sessions")),
        f"{warehouse}/marketing_attribution/{RUN}{tag}")

    history_root = f"{warehouse}/crm_customer_history"
    stored = spark.read.schema(history.HISTORY_DDL).parquet(f"{history_root}/{finished}") if finished else None
    current_customers = state["crm_customers"].filter(
        ~F.coalesce(F.col("_deleted") == "true", F.lit(False)))
    _store(history.snapshot_run(stored, current_customers, run_time),
           f"{history_root}/{RUN}{tag}")

    return _store(quality.data_tests_run(marts), f"{warehouse}/data_tests/{RUN}{tag}")


def stored_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """The last finished run's customer history."""
    return spark.read.schema(history.HISTORY_DDL).parquet(
        f"{warehouse}/crm_customer_history/{finished_run(spark, warehouse)}")


def stored_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """The last finished run's per-email order summary."""
    return spark.read.parquet(f"{warehouse}/customer_order_summary/{finished_run(spark, warehouse)}")


def stored_state(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The last finished run's current state of a change table, as its staging view."""
    columns = CURRENT_STATE[name][3]
    return spark.read.parquet(f"{warehouse}/state/{name}/{finished_run(spark, warehouse)}").select(
        *columns)
