"""Known answers for the ratio, label and score rules."""

from pyspark.sql import functions as F

from tidemark.functions import metrics as M


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first()["x"]


def test_value_tiers(spark):
    cases = {10000: "platinum", 5000: "platinum", 4999.99: "gold", 2500: "gold", 1000: "gold",
             500: "silver", 250: "silver", 50: "bronze", 0.01: "bronze", 0: "prospect"}
    for revenue, tier in cases.items():
        assert one(spark, M.value_tier(F.lit(revenue))) == tier
    assert one(spark, M.value_tier(F.lit(None).cast("double"))) == "prospect"


def test_health_score_vectors(spark):
    def score(orders, revenue, responses, active):
        return one(spark, M.health_score(F.lit(orders), F.lit(revenue).cast("decimal(22,2)"),
                                         F.lit(responses), F.lit(active)))
    assert score(0, 0, 0, False) == 0
    assert score(20, 10000, 10, True) == 100
    assert score(5, 500, 2, True) == 56
    # 2 orders, 350.00 revenue, 2 responses, active: raw 39.5 rounds half up to 40.
    assert score(2, 350, 2, True) == 40
    # One old order of -1000.00: no lower clamp.
    assert score(1, -1000, 0, False) == -5


def test_ad_ratios(spark):
    c = M.ad_ratios(F.lit(10000), F.lit(250), F.lit(1000).cast("decimal(12,2)"), F.lit(20.0),
                    F.lit(5000.0))
    row = spark.range(1).select(*c).first()
    assert (row.ctr, row.cpc, row.cpm, row.cpa, row.roas) == (2.5, 4.0, 100.0, 50.0, 5.0)
    zeros = M.ad_ratios(F.lit(0), F.lit(None).cast("bigint"), F.lit(0).cast("decimal(12,2)"),
                        F.lit(-1.0), F.lit(5.0))
    assert tuple(spark.range(1).select(*zeros).first()) == (0.0, 0.0, 0.0, 0.0, 0.0)


def test_guarded_ratio_null_numerator_stays_null(spark):
    assert one(spark, M.guarded_ratio(F.lit(None).cast("double"), F.lit(2.0), 2)) is None


def test_performance_tier_uses_unrounded_roas(spark):
    assert one(spark, M.performance_tier(F.lit(4996.0), F.lit(1000.0))) == "good"
    assert one(spark, M.guarded_ratio(F.lit(4996.0), F.lit(1000.0), 2)) == 5.0
    assert one(spark, M.performance_tier(F.lit(10.0), F.lit(0.0))) == "underperforming"


def test_channel_groups(spark):
    cases = [("facebook", "cpc", "paid_search"), ("facebook", "social", "paid_social"),
             ("twitter", "social", "organic_social"), ("(direct)", "(none)", "direct"),
             ("google", "CPC", "other"), ("google", "organic", "organic_search"),
             ("news", "email", "email"), ("blog", "referral", "referral"),
             ("x", "paid_social", "paid_social"), ("instagram", "referral", "paid_social")]
    for source, medium, group in cases:
        assert one(spark, M.channel_group(F.lit(source), F.lit(medium))) == group


def test_engagement_status_boundaries(spark):
    expected = {30: "active", 31: "cooling", 90: "cooling", 91: "at_risk", 180: "at_risk",
                181: "churned"}
    as_of = F.lit("2024-06-30").cast("date")
    for days, status in expected.items():
        assert one(spark, M.engagement_status(F.date_sub(as_of, days), as_of)) == status
    assert one(spark, M.engagement_status(F.lit(None).cast("date"), as_of)) == "never_purchased"


def test_engagement_levels(spark):
    for n, level in {5: "highly_engaged", 4: "engaged", 2: "engaged", 1: "responsive",
                     0: "unresponsive"}.items():
        assert one(spark, M.engagement_level(F.lit(n))) == level


def test_full_name_null_part(spark):
    assert one(spark, M.full_name(F.lit("Ann"), F.lit("Lee"))) == "Ann Lee"
    assert one(spark, M.full_name(F.lit("Ann"), F.lit(None).cast("string"))) is None
