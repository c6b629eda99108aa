"""Flattening saved report API responses, and Avro records under reader schemas."""

import json
from datetime import datetime

from tidemark.sources import reports as R
from tidemark.sources.tables import API_RESPONSE_SCHEMA


def response(rid, source, run, page, body, status=200, fetched="2024-06-05 06:00:00"):
    return (rid, source, run, page, "2024-05-28", "2024-06-04",
            datetime.fromisoformat(fetched), status, json.dumps(body))


def ga_row(day, campaign="spring"):
    return {"dimensionValues": [{"value": day}, {"value": "google"}, {"value": "cpc"},
                                {"value": campaign}],
            "metricValues": [{"value": v} for v in ("10", "8", "3", "25", "0.5", "61.5", "2")]}


def test_flatten_ga(spark):
    # Made-up saved responses: a retried page, an error, a body without rows.
    rows = [response(1, "google_analytics", 1, 1, {"rows": [ga_row("20240601"),
                                                            ga_row("20240605", "(not set)")]},
                     fetched="2024-06-05 06:00:00"),
            response(2, "google_analytics", 1, 1, {"rows": [ga_row("20240602", "(not set)")]},
                     fetched="2024-06-05 06:01:00"),
            response(3, "google_analytics", 1, 2, {"error": "quota"}, status=429),
            response(4, "google_analytics", 1, 3, {}, fetched="2024-06-05 05:59:00")]
    df = R.flatten_ga_report(spark.createDataFrame(rows, API_RESPONSE_SCHEMA))
    out = df.collect()
    assert len(out) == 1
    r = out[0]
    assert (r.date, r.campaign, r.sessions, r.bounce_rate) == ("20240602", None, 10, 0.5)
    assert r.extracted_at == datetime(2024, 6, 5, 5, 59)


def test_flatten_google_ads(spark):
    result = {"segments": {"date": "2024-06-01"}, "campaign": {"id": "7", "name": "Brand"},
              "adGroup": {"id": "8", "name": "G"},
              "metrics": {"impressions": "100", "clicks": "5", "costMicros": "1230000",
                          "conversions": "1.5", "conversionsValue": "9.5"}}
    body = [{"results": [result, {**result, "segments": {"date": "2024-06-05"}}]}, {}]
    df = R.flatten_google_ads_report(spark.createDataFrame(
        [response(1, "google_ads", 3, 1, body)], API_RESPONSE_SCHEMA))
    out = df.collect()
    assert [(r.run_id, r.campaign_id, r.cost_micros, r.conversions) for r in out] == \
        [(3, "7", 1230000, 1.5)]


def test_flatten_fb_pages(spark):
    def row(day, **extra):
        base = {"date_start": day, "campaign_id": "2", "campaign_name": "C", "adset_id": "3",
                "adset_name": "S", "impressions": "50", "clicks": "5", "spend": "4.5"}
        return {**base, **extra}
    page1 = {"data": [row("2024-06-01", reach="40", frequency="1.5",
                          actions=[{"action_type": "offsite_conversion", "value": "2"},
                                   {"action_type": "link_click", "value": "5"},
                                   {"action_type": "offsite_conversion.purchase", "value": "7"}],
                          action_values=[{"action_type": "offsite_conversion", "value": "3.5"}])],
             "paging": {"next": "page2"}}
    page2 = {"data": [row("2024-06-02")]}
    df = R.flatten_fb_insights(spark.createDataFrame(
        [response(1, "facebook_ads", 5, 1, page1), response(2, "facebook_ads", 5, 2, page2)],
        API_RESPONSE_SCHEMA))
    out = {r.date: r for r in df.collect()}
    assert (out["2024-06-01"].actions, out["2024-06-01"].action_values) == (2, 3.5)
    assert (out["2024-06-02"].actions, out["2024-06-02"].reach, out["2024-06-02"].frequency) == \
        (0, 0, 0.0)


def test_extraction_gaps_cover_failed_runs(spark):
    rows = [response(1, "google_analytics", 1, 1, {"rows": [ga_row("20240601")]}),
            response(2, "google_ads", 1, 1, {"error": "down"}, status=500)]
    gaps = R.extraction_gaps(spark.createDataFrame(rows, API_RESPONSE_SCHEMA)).collect()
    by_source = {}
    for g in gaps:
        by_source.setdefault(g.source, []).append(str(g.missing_date))
    assert len(by_source["google_ads"]) == 8
    assert len(by_source["google_analytics"]) == 7 and "2024-06-01" not in by_source["google_analytics"]
