"""Every declared data test on made-up marts, once sound and once with planted faults."""

from tidemark.operators import quality as Q

SCHEMAS = {
    "customer_360": "customer_id string, value_tier string, engagement_status string, customer_health_score int",
    "ad_performance_daily": "platform string, impressions bigint",
    "campaign_roi": "campaign_name string, performance_tier string",
    "marketing_attribution": "session_date string",
}
TIER, STATUS, PLATFORM, RETURN = Q.VALUE_TIERS[0], Q.ENGAGEMENT_STATUSES[0], Q.PLATFORMS[0], Q.PERFORMANCE_TIERS[0]
SOUND = {
    "customer_360": [("1", TIER, STATUS, 0), ("2", None, None, 100), ("3", TIER, STATUS, None)],
    "ad_performance_daily": [(PLATFORM, 0), (None, None)],
    "campaign_roi": [("a", RETURN), ("", None)],
    "marketing_attribution": [("2024-01-01",)],
}
FAULTS = {
    "customer_360": [("1", TIER.upper(), "?", -1), ("1", "?", STATUS, 101), (None, "?", STATUS, 101), (None, TIER, STATUS, 5)],
    "ad_performance_daily": [("?", -5)],
    "campaign_roi": [(None, "?")],
    "marketing_attribution": [(None,), (None,)],
}


def marts(spark, *parts):
    return {m: spark.createDataFrame([r for p in parts for r in p[m]], ddl) for m, ddl in SCHEMAS.items()}


def test_sound_marts_pass_every_test(spark):
    sound = marts(spark, SOUND)
    ran = Q.data_tests_run(sound).collect()
    assert len(ran) == len(Q.DECLARED_TESTS) and {(r.failures, r.status) for r in ran} == {(0, "pass")}
    assert {r.failing_rows for r in Q.check_not_null(sound).collect()} == {0}
    assert not any(check(sound).count() for check in (Q.check_unique, Q.check_accepted_values, Q.check_between))


def test_planted_faults_fail_every_test(spark):
    broken = marts(spark, SOUND, FAULTS)
    ran = Q.data_tests_run(broken).collect()
    assert {r.status for r in ran} == {"fail"}
    assert {(r.model, r.column, r.test): r.failures for r in ran} == {
        ("customer_360", "customer_id", "not_null"): 2, ("customer_360", "customer_id", "unique"): 3,
        ("customer_360", "value_tier", "accepted_values"): 3, ("customer_360", "engagement_status", "accepted_values"): 1,
        ("customer_360", "customer_health_score", "between"): 3, ("ad_performance_daily", "platform", "accepted_values"): 1,
        ("ad_performance_daily", "impressions", "between"): 1, ("campaign_roi", "campaign_name", "not_null"): 1,
        ("campaign_roi", "performance_tier", "accepted_values"): 1, ("marketing_attribution", "session_date", "not_null"): 2}
    assert sorted(r.failing_rows for r in Q.check_not_null(broken).collect()) == [1, 2, 2]
    assert [tuple(r) for r in Q.check_unique(broken).collect()] == [("1", 3)]
    assert {(r.column, r.value): r.rows for r in Q.check_accepted_values(broken).collect()} == {
        ("value_tier", TIER.upper()): 1, ("value_tier", "?"): 2, ("engagement_status", "?"): 1,
        ("platform", "?"): 1, ("performance_tier", "?"): 1}
    assert {(r.column, r.value): r.rows for r in Q.check_between(broken).collect()} == {
        ("customer_health_score", -1): 1, ("customer_health_score", 101): 2, ("impressions", -5): 1}
