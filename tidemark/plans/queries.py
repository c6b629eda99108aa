"""Every job as a function of (spark, base): the folder holding the input tables.

Jobs that store a table write it under a fresh run folder inside the shared
checkpoint folder (see ``tidemark.storage``) and return it as read back.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import (access, ads, buying, channels, customers, erasure, history, purchases, quality,
                                removal, restatements, staging, summaries)
from tidemark.operators.components import stored
from tidemark.plans import nightly
from tidemark.plans.marts import MARTS, Inputs, LandedInputs, build_marts
from tidemark.session import apply_job_conf
from tidemark.sources import reports
from tidemark.sources.tables import (CHANGE_TABLES, RAW_TABLES, read_api_responses,
                                     read_messages, read_raw, stream_messages, stream_raw)
from tidemark.storage import list_dirs, run_dir
from tidemark.streaming import jobs as streams
from tidemark.streaming.sinks import OnceTable

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, base: str) -> Inputs:
    apply_job_conf(spark)
    return Inputs(spark, base)


# --- Staging views -------------------------------------------------------------

def stg_crm_customers(spark: SparkSession, base: str) -> DataFrame:
    """Current typed state of each CRM customer (newest landed row; deletes kept)."""
    return _inputs(spark, base).customers()


def stg_ecom_orders(spark: SparkSession, base: str) -> DataFrame:
    """Current typed state of each shop order (newest landed row; deletes kept)."""
    return _inputs(spark, base).orders()


def stg_ecom_order_items(spark: SparkSession, base: str) -> DataFrame:
    """Current typed state of each order line, with its line total."""
    return _inputs(spark, base).items()


def stg_ga_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Typed analytics session rows; every landed copy kept."""
    return staging.stg_ga_sessions(_inputs(spark, base).raw("raw_ga_sessions"))


def stg_google_ads(spark: SparkSession, base: str) -> DataFrame:
    """Typed search-ads daily rows, cost converted from micros; every copy kept."""
    return staging.stg_google_ads(_inputs(spark, base).raw("raw_google_ads"))


def stg_fb_ads(spark: SparkSession, base: str) -> DataFrame:
    """Typed social-ads daily rows, spend as cost and actions as conversions."""
    return staging.stg_fb_ads(_inputs(spark, base).raw("raw_fb_ads"))


def current_customers_without_deletes(spark: SparkSession, base: str) -> DataFrame:
    """Current CRM customers without those whose newest row is a delete."""
    return _inputs(spark, base).customers(apply_deletes=True)


def completed_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose current status is exactly 'completed'."""
    return _inputs(spark, base).completed()


def customers_as_of(spark: SparkSession, base: str, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """Current CRM customers as they stood from the rows landed before ``as_of``."""
    return staging.customers_as_of(_inputs(spark, base).raw("raw_crm_customers"), as_of)


# --- Customers -----------------------------------------------------------------

def order_items_agg(spark: SparkSession, base: str) -> DataFrame:
    """Per-order line totals, line count and distinct products."""
    return customers.order_items_agg(_inputs(spark, base).items())


def campaign_response_agg(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer response count, distinct campaigns and latest response."""
    return _inputs(spark, base).responses()


def approx_campaigns_engaged(spark: SparkSession, base: str) -> DataFrame:
    """Distinct campaigns per customer for engagement scoring at scale."""
    return customers.approx_campaigns_engaged(
        _inputs(spark, base).raw("raw_crm_campaign_responses"))


def customer_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-email lifetime purchase metrics from completed orders and their items."""
    return _inputs(spark, base).order_summary()


def customer_order_summary_normalized(spark: SparkSession, base: str) -> DataFrame:
    """Per-email purchase metrics with emails lower-cased before grouping."""
    return _inputs(spark, base).order_summary(normalize_email=True)


def customer_360(spark: SparkSession, base: str, as_of: str = "2024-07-01") -> DataFrame:
    """The customer profile, written as a table replaced on every run."""
    warehouse = run_dir(spark, "customer_360")
    return build_marts(spark, base, warehouse, ("customer_360",), as_of)["customer_360"]


def customer_360_normalized_email(spark: SparkSession, base: str, as_of: str = "2024-07-01") -> DataFrame:
    """Customer profile with one row per CRM customer (lower-cased shop emails)."""
    return _inputs(spark, base).profile(as_of, normalize_email=True)


def unmatched_shop_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Shop buyers whose email matches no CRM customer."""
    src = _inputs(spark, base)
    return customers.unmatched_shop_buyers(src.completed(), src.customers())


def ambiguous_email_matches(spark: SparkSession, base: str) -> DataFrame:
    """CRM customers matching several distinct shop email spellings."""
    src = _inputs(spark, base)
    return customers.ambiguous_email_matches(src.customers(), src.completed())


def approx_distinct_buyers_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct buyers per purchase channel and order month."""
    return customers.approx_distinct_buyers_by_channel(_inputs(spark, base).completed())


def value_tier_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Customers and average health score per value tier."""
    return customers.value_tier_breakdown(_inputs(spark, base).profile())


def channel_revenue_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Order revenue per shop channel and day beside sessions per analytics channel group."""
    src = _inputs(spark, base)
    return channels.channel_revenue_attribution(
        src.completed(), channels.marketing_attribution_deduped(src.raw("raw_ga_sessions")))


def product_revenue_mix(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, lines, units and share of revenue per product over completed orders."""
    src = _inputs(spark, base)
    lines = staging.stg_ecom_order_items(src.raw("raw_ecom_order_items"), apply_deletes=True)
    return customers.product_revenue_mix(src.completed(), lines)


def retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly buyer retention by the month of each buyer's first completed order."""
    return customers.retention_cohorts(_inputs(spark, base).completed())


def campaign_response_conversion(spark: SparkSession, base: str,
                                 within_days: int = 30) -> DataFrame:
    """Per campaign, responding customers and those completing an order within 30 days."""
    src = _inputs(spark, base)
    return customers.campaign_response_conversion(
        src.raw("raw_crm_campaign_responses"), src.customers(), src.completed(), within_days)


def headline_kpis(spark: SparkSession, base: str, as_of: str = "2024-06-30") -> DataFrame:
    """Dashboard headline: customers, month-to-date spend, blended ROAS."""
    src = _inputs(spark, base)
    return summaries.headline_kpis(src.profile(), src.daily(), as_of)


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Product pairs bought in the same completed order, with lift."""
    src = _inputs(spark, base)
    lines = staging.stg_ecom_order_items(src.raw("raw_ecom_order_items"), apply_deletes=True)
    return buying.products_bought_together(src.completed(), lines)


def campaign_revenue_attribution(spark: SparkSession, base: str, window_days: int = 30) -> DataFrame:
    """Completed-order revenue credited to campaigns by last touch and in equal parts."""
    src = _inputs(spark, base)
    responses = buying.current_responses(src.raw("raw_crm_campaign_responses"))
    return buying.campaign_revenue_attribution(src.completed(), src.customers(), responses, window_days)


def campaign_removal_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Completed-order revenue credited to campaigns by the conversions that would be lost without each."""
    src = _inputs(spark, base)
    responses = buying.current_responses(src.raw("raw_crm_campaign_responses"))
    events = stored(removal.path_events(src.completed(), src.customers(), responses), run_dir(spark, "path_events"))
    return removal.campaign_removal_attribution(events, src.completed())


def revenue_as_reported(spark: SparkSession, base: str) -> DataFrame:
    """Completed-order revenue per order month, as it was known at each month end."""
    return restatements.revenue_as_reported(staging.order_versions(_inputs(spark, base).raw("raw_ecom_orders")))


def customer_data_export(spark: SparkSession, base: str) -> DataFrame:
    """Every landed message about each customer, stored so that one customer can be read alone."""
    src = _inputs(spark, base)
    export = access.customer_data_export(*map(src.raw, (
        "raw_crm_customers", "raw_crm_campaign_responses", "raw_ecom_orders", "raw_ecom_order_items")))
    return access.write_export(export, run_dir(spark, "customer_data")).select(*access.EXPORT_COLUMNS)


def repurchase_scores(spark: SparkSession, base: str, cutoff: str = "2024-04-01") -> DataFrame:
    """Each known buyer's chance of ordering again within 90 days of ``cutoff``."""
    return buying.repurchase_scores(_inputs(spark, base).completed(), cutoff)


# --- Ads -----------------------------------------------------------------------

def unified_ad_performance(spark: SparkSession, base: str) -> DataFrame:
    """Both ad platforms' daily rows in one shape with per-row ratios."""
    src = _inputs(spark, base)
    return ads.unified_ad_performance(src.raw("raw_google_ads"), src.raw("raw_fb_ads"))


def ad_performance_daily(spark: SparkSession, base: str) -> DataFrame:
    """The full build of the daily fact, stored partitioned by ad_date."""
    warehouse = run_dir(spark, "ad_performance_daily")
    return build_marts(spark, base, warehouse, ("ad_performance_daily",))["ad_performance_daily"]


def ad_performance_daily_deduped(spark: SparkSession, base: str) -> DataFrame:
    """Daily ad fact counting each report row once, from its newest copy."""
    src = _inputs(spark, base)
    return ads.ad_performance_daily_deduped(src.raw("raw_google_ads"), src.raw("raw_fb_ads"))


def ad_daily_key_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Daily fact keys held by more than one row (renames within a day)."""
    return ads.ad_daily_key_duplicates(_inputs(spark, base).daily())


def campaign_roi(spark: SparkSession, base: str) -> DataFrame:
    """Campaign return, read from the stored daily fact and stored itself."""
    warehouse = run_dir(spark, "campaign_roi")
    return build_marts(spark, base, warehouse, ("campaign_roi",))["campaign_roi"]


def campaign_roi_deduped(spark: SparkSession, base: str) -> DataFrame:
    """Campaign return over deduplicated report rows."""
    src = _inputs(spark, base)
    daily = ads.ad_performance_daily_deduped(src.raw("raw_google_ads"), src.raw("raw_fb_ads"))
    return ads.campaign_roi(daily)


def top_campaigns(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k campaigns with the highest return on ad spend."""
    return ads.top_campaigns(ads.campaign_roi(_inputs(spark, base).daily()), k)


def restated_report_rows(spark: SparkSession, base: str) -> DataFrame:
    """Ad report rows whose metrics changed between fetches."""
    src = _inputs(spark, base)
    return ads.restated_report_rows(src.raw("raw_google_ads"), src.raw("raw_fb_ads"))


def campaign_spend_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Weekly spend, delivery and ROAS per platform and campaign name."""
    return ads.campaign_spend_by_week(_inputs(spark, base).daily())


# --- Channels ------------------------------------------------------------------

def marketing_attribution(spark: SparkSession, base: str) -> DataFrame:
    """The channel rollup, written as a table replaced on every run."""
    warehouse = run_dir(spark, "marketing_attribution")
    return build_marts(spark, base, warehouse, ("marketing_attribution",))[
        "marketing_attribution"]


def marketing_attribution_deduped(spark: SparkSession, base: str) -> DataFrame:
    """Channel rollup counting each analytics row once, from its newest copy."""
    return channels.marketing_attribution_deduped(_inputs(spark, base).raw("raw_ga_sessions"))


# --- Data tests and freshness --------------------------------------------------

def _marts_for(spark: SparkSession, base: str, models) -> DataFrame:
    apply_job_conf(spark)
    return build_marts(spark, base, run_dir(spark, "marts"), models)


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts of the declared not-null tests on the marts."""
    return quality.check_not_null(
        _marts_for(spark, base, ("customer_360", "marketing_attribution", "campaign_roi")))


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids held by more than one profile row."""
    return quality.check_unique(_marts_for(spark, base, ("customer_360",)))


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    """Values outside the accepted sets of the mart label columns."""
    return quality.check_accepted_values(
        _marts_for(spark, base, ("customer_360", "ad_performance_daily", "campaign_roi")))


def check_between(spark: SparkSession, base: str) -> DataFrame:
    """Mart values outside their declared ranges."""
    return quality.check_between(
        _marts_for(spark, base, ("customer_360", "ad_performance_daily")))


def data_tests_run(spark: SparkSession, base: str) -> DataFrame:
    """Build every mart, then run every declared data test over the stored marts."""
    return quality.data_tests_run(_marts_for(spark, base, _mart_models()))


def _mart_models():
    return tuple(sorted({t.model for t in quality.DECLARED_TESTS}))


def source_freshness(spark: SparkSession, base: str, as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """Staleness of the landed CRM customer table against warn and error limits."""
    return quality.source_freshness(_inputs(spark, base).raw("raw_crm_customers"), as_of)


# --- Landing and raw-table checks ---------------------------------------------

def cdc_events_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Landed change rows per hour of load time."""
    src = _inputs(spark, base)
    return summaries.cdc_events_per_hour([src.raw(t) for t in CHANGE_TABLES])


REPORT_SCHEMAS = {
                  }


# --- Report extraction ---------------------------------------------------------

def flatten_ga_report(spark: SparkSession, base: str) -> DataFrame:
    """Analytics session records from saved report responses."""
    apply_job_conf(spark)
    return reports.flatten_ga_report(read_api_responses(spark, base))


def flatten_google_ads_report(spark: SparkSession, base: str) -> DataFrame:
    """Search-ads ad-group-day records from saved report responses."""
    apply_job_conf(spark)
    return reports.flatten_google_ads_report(read_api_responses(spark, base))


def flatten_fb_insights(spark: SparkSession, base: str) -> DataFrame:
    """Social-ads ad-set-day records from saved, paged insight responses."""
    apply_job_conf(spark)
    return reports.flatten_fb_insights(read_api_responses(spark, base))


def _iso_utc(ts):
    """ISO-8601 text in UTC with a +00:00 offset; fractions only when non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.concat(whole, F.when(frac != "000000", F.concat(F.lit("."), frac))
                    .otherwise(F.lit("")), F.lit("+00:00"))


# --- Customer history ----------------------------------------------------------

def _history_source(raw: DataFrame, run_time: str) -> DataFrame:
    return staging.customers_as_of(raw, run_time)


def crm_customer_snapshot(spark: SparkSession, base: str,
                          run_times: tuple[str, ...] = ("2024-04-01 00:00:00",
                                                        "2024-07-01 00:00:00")) -> DataFrame:
    """Snapshot runs at each run time over what had landed by then, stored per run."""
    src = _inputs(spark, base)
    raw = src.raw("raw_crm_customers")
    root = run_dir(spark, "crm_customer_snapshot")
    hist = None
    for i, t in enumerate(run_times):
        hist = history.snapshot_run(hist, _history_source(raw, t), t)
        path = f"{root}/run={i:04d}"
        hist.write.mode("overwrite").parquet(path)
        hist = spark.read.schema(history.HISTORY_DDL).parquet(path)
    return hist


def crm_customer_history_replay(spark: SparkSession, base: str, first: str = "2018-02-01",
                                last: str = "2024-07-01") -> DataFrame:
    """History as if a snapshot ran at the start of every month, in one pass."""
    src = _inputs(spark, base)
    versions = staging.customer_versions(src.raw("raw_crm_customers"))
    return history.replay_history(versions, history.monthly_run_times(first, last))


def customer_history_changes(spark: SparkSession, base: str, first: str = "2018-02-01", last: str = "2024-07-01") -> DataFrame:
    """How often each customer's profile fields changed across the monthly history."""
    return history.history_changes(crm_customer_history_replay(spark, base, first, last))


def report_extraction_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Days of each extraction run's window a report source returned nothing for."""
    apply_job_conf(spark)
    return reports.extraction_gaps(read_api_responses(spark, base))


# --- Streams -------------------------------------------------------------------

def _stream_table(spark: SparkSession, name: str, result: DataFrame,
                  keys: list[str]) -> DataFrame:
    root = run_dir(spark, name)
    streams.run_to_table(result, keys, f"{root}/table", f"{root}/checkpoint")
    return streams.KeyedTable(f"{root}/table", keys).latest(spark)


def streaming_latest_customers(spark: SparkSession, base: str) -> DataFrame:
    """Current state per CRM customer, maintained by a stream."""
    apply_job_conf(spark)
    result = streams.latest_customers_stream(stream_raw(spark, base, "raw_crm_customers"))
    return _stream_table(spark, "streaming_latest_customers", result,
                         streams.KEYS["latest_customers"]).select(*staging.CUSTOMER_COLUMNS)


def streaming_channel_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Traffic-channel rollup maintained by a stream."""
    apply_job_conf(spark)
    result = streams.channel_sessions_stream(stream_raw(spark, base, "raw_ga_sessions"))
    return _stream_table(spark, "streaming_channel_sessions", result,
                         streams.KEYS["channel_sessions"]).select(*channels.ATTRIBUTION_COLUMNS)


def streaming_campaign_spend(spark: SparkSession, base: str) -> DataFrame:
    """Campaign return maintained by a stream over both ad report topics."""
    apply_job_conf(spark)
    result = streams.campaign_spend_stream(stream_raw(spark, base, "raw_google_ads"),
                                           stream_raw(spark, base, "raw_fb_ads"))
    return _stream_table(spark, "streaming_campaign_spend", result,
                         streams.KEYS["campaign_spend"]).select(*ads.ROI_COLUMNS)


def cdc_events_per_hour_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running change-message counts per hour from the broker stream."""
    apply_job_conf(spark)
    result = streams.change_messages_per_hour_stream(stream_messages(spark, base))
    return _stream_table(spark, "cdc_events_per_hour_stream", result,
                         streams.KEYS["change_messages_per_hour"])


# --- Nightly refresh -------------------------------------------------------------

def refresh_all_marts(spark: SparkSession, base: str, warehouse: str | None = None,
                      run_time: str = "2024-07-01 00:00:00", as_of: str = "2024-07-01") -> DataFrame:
    """Nightly entry point: current state, marts, history, then the data tests.

    Pass the same ``warehouse`` every night to refresh incrementally; without
    one, a fresh folder is used and everything is built from the raw tables.
    Returns the data test results of the run.
    """
    apply_job_conf(spark)
    warehouse = warehouse or run_dir(spark, "refresh_all_marts")
    return nightly.nightly_refresh(spark, base, warehouse, run_time, as_of)


def land_and_refresh_marts(spark: SparkSession, base: str, warehouse: str | None = None,
                           as_of: str = "2024-07-01") -> DataFrame:
    """Land the waiting broker messages, then build all marts over old and new rows.

    Pass the same ``warehouse`` again to go on from the last landed message.
    Returns the rows of each mart and the total of its main measure.
    """
    apply_job_conf(spark)
    root = warehouse or run_dir(spark, "land_and_refresh_marts")
    streams.land_messages(stream_messages(spark, base), f"{root}/raw", f"{root}/rejected", f"{root}/checkpoint")
    marts = build_marts(spark, base, f"{root}/marts", MARTS, as_of, LandedInputs(spark, base, f"{root}/raw"))
    measures = {"customer_360": "lifetime_revenue", "ad_performance_daily": "cost",
                "campaign_roi": "total_spend", "marketing_attribution": "sessions"}
    totals = None
    for name, measure in measures.items():
        row = marts[name].agg(F.count("*").alias("rows"), F.coalesce(
            F.sum(F.col(measure).cast("decimal(28,2)")), F.lit(0)).cast("decimal(38,2)").alias("total"))
        row = row.select(F.lit(name).alias("model"), "rows", "total")
        totals = row if totals is None else totals.union(row)
    return totals


# --- Deliveries and buyers over time ----------------------------------------------

def deduplicated_raw_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each message of the raw tables once, stored by a stream that follows them."""
    apply_job_conf(spark)
    root = run_dir(spark, "deduplicated_raw_stream")
    streams.store_once([stream_raw(spark, base, name) for name in RAW_TABLES], f"{root}/messages", f"{root}/checkpoint")
    return OnceTable(f"{root}/messages").read(spark).select(
        "kafka_topic", "kafka_partition", "kafka_offset", "record_key", "record_value", "loaded_at")


def orders_with_customer_at_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Completed orders with the CRM customer as they were on the day of purchase."""
    src = _inputs(spark, base)
    versions = staging.customer_versions(src.raw("raw_crm_customers"))
    return purchases.orders_with_customer_at_purchase(src.completed(), src.customers(), versions)


def active_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct buyers in windows of 1 to 90 days, from one stored summary a day."""
    daily = stored(buying.daily_buyers(_inputs(spark, base).completed()), f"{run_dir(spark, 'active_buyers')}/daily")
    return buying.active_buyers(daily)
