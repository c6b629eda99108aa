"""Ad performance: unified rows, the daily fact, campaign return and report hygiene.

Lineage: search-ads and social-ads staging -> unified rows -> daily fact
(partitioned by ``ad_date``) -> campaign return. Report rows are not
deduplicated by default (every landed copy counts); the ``*_deduped`` variants
keep the newest landed copy of each natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import payload as P
from tidemark.functions.metrics import ad_ratios, guarded_ratio, performance_tier
from tidemark.operators.latest import latest_per_key
from tidemark.operators.staging import stg_fb_ads, stg_google_ads

UNIFIED_COLUMNS = ["ad_date", "campaign_id", "campaign_name", "ad_set_id", "ad_set_name",
                   "impressions", "clicks", "cost", "conversions", "conversion_value",
                   "reach", "frequency", "platform", "ctr", "cpc", "cpm", "cpa", "roas"]
DAILY_KEYS = ["ad_date", "platform", "campaign_id", "campaign_name", "ad_set_id", "ad_set_name"]
FACT_KEY = ["ad_date", "platform", "campaign_id", "ad_set_id"]
DAILY_MEASURES = ["impressions", "clicks", "cost", "conversions", "conversion_value", "reach"]
DAILY_COLUMNS = DAILY_KEYS + DAILY_MEASURES + ["ctr", "cpc", "cpm", "cpa", "roas"]
DAILY_DDL = ("ad_date date, platform string, campaign_id string, campaign_name string, "
             "ad_set_id string, ad_set_name string, impressions bigint, clicks bigint, "
             "cost decimal(22,2), conversions double, conversion_value double, reach bigint, "
             "ctr double, cpc double, cpm double, cpa double, roas double")
ROI_COLUMNS = ["campaign_name", "platform", "campaign_start", "campaign_end", "campaign_days",
               "total_spend", "total_impressions", "total_clicks", "total_conversions",
               "total_conversion_value", "roi_pct", "roas", "cost_per_acquisition",
               "cost_per_click", "daily_spend", "performance_tier"]

# Natural keys of report rows, as payload field names.
GOOGLE_ADS_NATURAL_KEY = ("date", "campaign_id", "ad_group_id")
FB_ADS_NATURAL_KEY = ("date", "campaign_id", "adset_id")


def _unified_shape(rows: DataFrame, ad_set_id: str, ad_set_name: str, with_reach: bool,
                   keep: list[str]) -> DataFrame:
    reach = F.col("reach") if with_reach else F.lit(None).cast("bigint")
    frequency = F.col("frequency") if with_reach else F.lit(None).cast("double")
    return rows.select(
        "ad_date", "campaign_id", "campaign_name",
        F.col(ad_set_id).alias("ad_set_id"), F.col(ad_set_name).alias("ad_set_name"),
        "impressions", "clicks", "cost", F.col("conversions").cast("double").alias("conversions"),
        "conversion_value", reach.alias("reach"), frequency.alias("frequency"), "platform",
        *keep)


def unify(google: DataFrame, fb: DataFrame, keep: list[str] | None = None,
          with_ratios: bool = True) -> DataFrame:
    """Union staged search and social rows into one shape (duplicates kept).

    ``keep`` carries extra staging columns (such as ``loaded_at``) through.
    """
    keep = keep or []
    rows = (_unified_shape(google, "ad_group_id", "ad_group_name", False, keep)
            .unionByName(_unified_shape(fb, "adset_id", "adset_name", True, keep)))
    if not with_ratios:
        return rows
    c = F.col
    return rows.select(*UNIFIED_COLUMNS[:13],
                       *ad_ratios(c("impressions"), c("clicks"), c("cost"),
                                  c("conversions"), c("conversion_value")),
                       *keep)


def unified_ad_performance(raw_google: DataFrame, raw_fb: DataFrame) -> DataFrame:
    """Both platforms' daily rows in one shape, with per-row ratios."""
    return unify(stg_google_ads(raw_google), stg_fb_ads(raw_fb))


def daily_rollup(unified: DataFrame) -> DataFrame:
    """Sum unified rows per day, platform, campaign and ad set; recompute ratios.

    NULL key values form their own groups; search-ad reach stays NULL and
    frequency is dropped. Partial aggregation runs before the shuffle.
    """
    sums = unified.groupBy(*DAILY_KEYS).agg(
        *[F.sum(m).alias(m) for m in DAILY_MEASURES])
    c = F.col
    return sums.select(*DAILY_KEYS, *DAILY_MEASURES,
                       *ad_ratios(c("impressions"), c("clicks"), c("cost"),
                                  c("conversions"), c("conversion_value")))


def ad_performance_daily(raw_google: DataFrame, raw_fb: DataFrame) -> DataFrame:
    """The full build of the daily ad fact, every landed copy counted."""
    return daily_rollup(unify(stg_google_ads(raw_google), stg_fb_ads(raw_fb), with_ratios=False))


def latest_report_rows(raw: DataFrame, natural_key: tuple[str, ...]) -> DataFrame:
    """Keep the newest landed copy of each report row's natural key.

    Key parts are payload text, NULL equal to NULL; newest is highest
    loaded_at, then partition, then offset.
    """
    j = P.read_fields("record_value", list(natural_key))
    keyed = raw.select("*", *[j[k].alias(f"_nk_{k}") for k in natural_key])
    latest = latest_per_key(keyed, [f"_nk_{k}" for k in natural_key])
    return latest.select(*raw.columns)


def ad_performance_daily_deduped(raw_google: DataFrame, raw_fb: DataFrame) -> DataFrame:
    """Daily ad fact counting each report row once, from its newest fetch."""
    google = stg_google_ads(latest_report_rows(raw_google, GOOGLE_ADS_NATURAL_KEY))
    fb = stg_fb_ads(latest_report_rows(raw_fb, FB_ADS_NATURAL_KEY))
    return daily_rollup(unify(google, fb, with_ratios=False))


def campaign_roi(daily: DataFrame) -> DataFrame:
    """Lifetime return per campaign name and platform, with a performance tier.

    Campaign ids that share a name merge; a NULL name is one group.
    """
    totals = daily.groupBy("campaign_name", "platform").agg(
        F.min("ad_date").alias("campaign_start"),
        F.max("ad_date").alias("campaign_end"),
        F.sum("cost").cast("decimal(32,2)").alias("total_spend"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
        F.sum("conversion_value").alias("total_conversion_value"),
    )
    return roi_metrics(totals)


def roi_metrics(totals: DataFrame) -> DataFrame:
    """Ratios and tier from campaign totals (shared by batch and streaming)."""
    c = F.col
    spend, value = c("total_spend"), c("total_conversion_value")
    # Fewer whole digits leave a quotient by a long count over ten decimal places.
    money = spend.try_cast("decimal(26,2)")
    days = (F.datediff(c("campaign_end"), c("campaign_start")) + 1).cast("int")
    return totals.select(
        "campaign_name", "platform", "campaign_start", "campaign_end",
        days.alias("campaign_days"),
        "total_spend", "total_impressions", "total_clicks", "total_conversions",
        "total_conversion_value",
        guarded_ratio(value - spend, spend, 2, 100).alias("roi_pct"),
        guarded_ratio(value, spend, 2).alias("roas"),
        guarded_ratio(money, c("total_conversions"), 2).alias("cost_per_acquisition"),
        guarded_ratio(money, c("total_clicks"), 2).alias("cost_per_click"),
        guarded_ratio(money, days, 2).alias("daily_spend"),
        performance_tier(value, spend).alias("performance_tier"),
    )


def top_campaigns(roi: DataFrame, k: int = 5) -> DataFrame:
    """The k campaigns with the highest rounded ROAS, ranked 1..k.

    Ordering is roas descending, then campaign_name ascending with NULL last,
    then platform. ``limit`` plans a per-partition top-k and a k-row merge, so
    only k rows ever reach one task.
    """
    order = [F.col("roas").desc_nulls_last(), F.col("campaign_name").asc_nulls_last(),
             F.col("platform").asc_nulls_last()]
    top = roi.select("campaign_name", "platform", "roas", "total_spend",
                     "performance_tier").orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "campaign_name", "platform", "roas", "total_spend",
                         "performance_tier")


def ad_daily_key_duplicates(daily: DataFrame) -> DataFrame:
    """Fact keys held by more than one daily row (a rename within a day)."""
    return (daily.groupBy(*FACT_KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct("campaign_name", "ad_set_name")).alias("names"))
            .filter(F.col("rows") > 1))


def late_ad_rows(unified_late: DataFrame, high_water_mark) -> DataFrame:
    """Rows a strict incremental load drops: their day is at or before the mark.

    ``unified_late`` holds the unified rows landed after the target was built;
    ``high_water_mark`` is the target's maximum ``ad_date`` (a date or string).
    """
    hwm = F.lit(high_water_mark).cast("date")
    dropped = unified_late.filter(F.col("ad_date") <= hwm)
    return (dropped.groupBy("platform", "ad_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("cost").alias("cost"))
            .select("platform", "ad_date", F.col("rows").alias("dropped_rows"),
                    F.col("cost").cast("decimal(22,2)").alias("dropped_cost")))


def restated_report_rows(raw_google: DataFrame, raw_fb: DataFrame) -> DataFrame:
    """Ad report rows fetched more than once whose metrics changed between fetches."""
    def keyed(raw, platform, ad_set, cost, conversions):
        v = F.col("v")

        def metric(name):
            return F.to_json(P.value(v, name))

        return raw.select(P.parse("record_value").alias("v")).select(
            F.lit(platform).alias("platform"),
            P.text(v, "date").alias("ad_date"),
            P.text(v, "campaign_id").alias("campaign_id"),
            P.text(v, ad_set).alias("ad_set_id"),
            P.text(v, "extracted_at").alias("fetch"),
            F.struct(metric("impressions"), metric("clicks"), metric(cost),
                     metric(conversions)).alias("version"),
            P.double(v, conversions).alias("conversions"))

    rows = (keyed(raw_google, "google_ads", "ad_group_id", "cost_micros", "conversions")
            .unionByName(keyed(raw_fb, "facebook_ads", "adset_id", "spend", "actions")))
    return (rows.groupBy("platform", "ad_date", "campaign_id", "ad_set_id")
            .agg(F.count_distinct("fetch").alias("fetches"),
                 F.count_distinct("version").alias("versions"),
                 F.min("conversions").alias("min_conversions"),
                 F.max("conversions").alias("max_conversions"))
            .filter(F.col("versions") > 1))


def campaign_spend_by_week(daily: DataFrame) -> DataFrame:
    """Weekly totals per platform and campaign name from the daily fact.

    Weeks start on Monday. Spend and return are summed over the week's daily
    rows, and ROAS is recomputed from the weekly sums (guarded, 2 places).
    """
    week = F.date_trunc("week", F.col("ad_date")).cast("date")
    totals = daily.groupBy(week.alias("week_start"), "platform", "campaign_name").agg(
        F.sum("cost").cast("decimal(32,2)").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"),
        F.sum("conversion_value").alias("conversion_value"))
    return totals.withColumn(
        "roas", guarded_ratio(F.col("conversion_value"), F.col("spend"), 2))
