"""Flatten saved report API responses into report records.

Each extraction run asks a report API for the 8 days before it and saves the
responses. A response counts when it succeeded (HTTP 200) and is the newest
save of its run, source and page; the pages of a run together form its
result. Bodies are parsed with declared schemas whose leaves are all text,
then cast, so a quoted number and a bare number read the same.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.payload import date_from_text
from tidemark.operators.latest import latest_per_key

S = T.StringType()


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


GA_BODY = _struct(rows=T.ArrayType(_struct(
    dimensionValues=T.ArrayType(_struct(value=S)),
    metricValues=T.ArrayType(_struct(value=S)))))

GOOGLE_ADS_BODY = T.ArrayType(_struct(results=T.ArrayType(_struct(
    segments=_struct(date=S),
    campaign=_struct(id=S, name=S),
    adGroup=_struct(id=S, name=S),
    metrics=_struct(impressions=S, clicks=S, costMicros=S, conversions=S,
                    conversionsValue=S)))))

ACTIONS = T.ArrayType(_struct(action_type=S, value=S))
FB_BODY = _struct(
    data=T.ArrayType(_struct(date_start=S, campaign_id=S, campaign_name=S, adset_id=S,
                             adset_name=S, impressions=S, clicks=S, spend=S, reach=S,
                             frequency=S, actions=ACTIONS, action_values=ACTIONS)),
    paging=_struct(next=S))

# The action type counted as a conversion in social-ads insights.
OFFSITE_CONVERSION = "offsite_conversion"
NOT_SET = "(not set)"


def extraction_window(as_of: str, days_back: int = 7) -> tuple[str, str]:
    """The dates a run on ``as_of`` asks for: yesterday and the ``days_back`` days before.

    With the default that is 8 days, inclusive; re-fetching recent days lets
    restated metrics arrive.
    """
    end = date.fromisoformat(as_of) - timedelta(days=1)
    return (end - timedelta(days=days_back)).isoformat(), end.isoformat()


def counted_responses(responses: DataFrame, source: str) -> DataFrame:
    """Ids of the successful responses of ``source``, newest save per run and page.

    Adds ``extracted_at``: the earliest fetch among the run's counted responses.
    """
    ok = (responses.filter((F.col("source") == source) & (F.col("http_status") == 200))
          .select("response_id", "run_id", "source", "page", "fetched_at"))
    latest = latest_per_key(ok, ["run_id", "source", "page"],
                            order=("fetched_at", "response_id"))
    first_fetch = F.min("fetched_at").over(Window.partitionBy("source", "run_id"))
    return latest.select("response_id", first_fetch.alias("extracted_at"))


def _counted_items(responses: DataFrame, source: str, items: Column) -> DataFrame:
    """The items (column ``r``) in the bodies of counted responses.

    Bodies are parsed where they are read, so only items are shuffled. The
    place of an item tells rows of a response that was stored twice apart from
    equal items in one body.
    """
    parsed = (responses.filter((F.col("source") == source) & (F.col("http_status") == 200))
              .select("response_id", "run_id", "window_start", "window_end",
                      F.posexplode(items).alias("place", "r")))
    return (parsed.join(counted_responses(responses, source), "response_id")
            .dropDuplicates(["response_id", "place"]))


def _in_window(day: Column) -> Column:
    return day.between(F.col("window_start").cast("date"), F.col("window_end").cast("date"))


def _num(s: Column, sql_type: str) -> Column:
    return s.try_cast(sql_type)


def flatten_ga_report(responses: DataFrame) -> DataFrame:
    """One analytics session record per report row, by dimension and metric position."""
    rows = _counted_items(responses, "google_analytics", F.from_json("body", GA_BODY)["rows"])

    def dim(i):
        return F.try_element_at(F.col("r.dimensionValues"), F.lit(i + 1))["value"]

    def met(i):
        return F.try_element_at(F.col("r.metricValues"), F.lit(i + 1))["value"]

    flat = rows.select(
        "run_id", "window_start", "window_end",
        dim(0).alias("date"), dim(1).alias("source"), dim(2).alias("medium"),
        F.nullif(dim(3), F.lit(NOT_SET)).alias("campaign"),
        _num(met(0), "int").alias("sessions"), _num(met(1), "int").alias("users"),
        _num(met(2), "int").alias("new_users"), _num(met(3), "int").alias("pageviews"),
        _num(met(4), "double").alias("bounce_rate"),
        _num(met(5), "double").alias("avg_session_duration"),
        _num(met(6), "int").alias("goal_completions"),
        "extracted_at")
    return flat.filter(_in_window(date_from_text(F.col("date")))).drop(
        "window_start", "window_end")


def flatten_google_ads_report(responses: DataFrame) -> DataFrame:
    """One search-ads ad-group-day record per result row."""
    batches = F.from_json("body", GOOGLE_ADS_BODY)
    found = F.flatten(F.transform(batches, lambda b: F.coalesce(b["results"], F.array())))
    results = _counted_items(responses, "google_ads", found)
    flat = results.select(
        "run_id", "window_start", "window_end",
        F.col("r.segments.date").alias("date"),
        F.col("r.campaign.id").alias("campaign_id"),
        F.col("r.campaign.name").alias("campaign_name"),
        F.col("r.adGroup.id").alias("ad_group_id"),
        F.col("r.adGroup.name").alias("ad_group_name"),
        _num(F.col("r.metrics.impressions"), "bigint").alias("impressions"),
        _num(F.col("r.metrics.clicks"), "bigint").alias("clicks"),
        _num(F.col("r.metrics.costMicros"), "bigint").alias("cost_micros"),
        _num(F.col("r.metrics.conversions"), "double").alias("conversions"),
        _num(F.col("r.metrics.conversionsValue"), "double").alias("conversion_value"),
        "extracted_at")
    return flat.filter(_in_window(date_from_text(F.col("date")))).drop(
        "window_start", "window_end")


def action_sum(actions: Column, sql_type: str) -> Column:
    """Sum the values of entries whose action type is exactly the conversion type."""
    hits = F.filter(F.coalesce(actions, F.array()),
                    lambda a: a["action_type"] == F.lit(OFFSITE_CONVERSION))
    zero = F.lit(0).cast(sql_type)
    return F.aggregate(hits, zero,
                       lambda acc, a: acc + F.coalesce(a["value"].try_cast(sql_type), zero))


def flatten_fb_insights(responses: DataFrame) -> DataFrame:
    """One social-ads ad-set-day record per data row over all pages of a run."""
    rows = _counted_items(responses, "facebook_ads", F.from_json("body", FB_BODY)["data"])

    def d(field):
        return F.col("r." + field)

    flat = rows.select(
        "run_id", "window_start", "window_end",
        d("date_start").alias("date"), d("campaign_id").alias("campaign_id"),
        d("campaign_name").alias("campaign_name"), d("adset_id").alias("adset_id"),
        d("adset_name").alias("adset_name"),
        _num(d("impressions"), "bigint").alias("impressions"),
        _num(d("clicks"), "bigint").alias("clicks"),
        _num(d("spend"), "double").alias("spend"),
        action_sum(d("actions"), "bigint").alias("actions"),
        action_sum(d("action_values"), "double").alias("action_values"),
        F.coalesce(_num(d("reach"), "bigint"), F.lit(0).cast("bigint")).alias("reach"),
        F.coalesce(_num(d("frequency"), "double"), F.lit(0.0)).alias("frequency"),
        "extracted_at")
    return flat.filter(_in_window(date_from_text(F.col("date")))).drop(
        "window_start", "window_end")


FLATTENERS = {"google_analytics": flatten_ga_report, "google_ads": flatten_google_ads_report,
              "facebook_ads": flatten_fb_insights}


def extraction_gaps(responses: DataFrame) -> DataFrame:
    """Days inside each extraction run's window for which a source returned no rows.

    Runs and windows come from every saved response, failed ones included, so
    a run whose calls all failed shows its whole window as missing. Expected
    days are the window's dates (bounded by the window length); a day is
    present when any counted response row of that run and source carries it.
    """
    runs = responses.select("source", "run_id", "window_start", "window_end").distinct()
    expected = runs.select(
        "source", "run_id",
        F.explode(F.sequence(F.col("window_start").cast("date"),
                             F.col("window_end").cast("date"))).alias("missing_date"))
    present = None
    for source, flatten in FLATTENERS.items():
        days = flatten(responses).select(
            F.lit(source).alias("source"), "run_id",
            date_from_text(F.col("date")).alias("missing_date")).distinct()
        present = days if present is None else present.unionByName(days)
    return expected.join(present, ["source", "run_id", "missing_date"], "left_anti")
