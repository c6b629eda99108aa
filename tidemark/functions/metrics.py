"""Ratios, labels and scores shared by the marts.

A guarded ratio is 0 when its denominator is NULL, zero or negative; a NULL
numerator over a positive denominator stays NULL. A quotient is first taken to
10 decimal places and then rounded half away from zero, which makes results
independent of whether the operands were decimals or doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTIENT = "decimal(38,10)"


def round_half_away(x: Column, places: int) -> Column:
    """Round half away from zero after fixing the value to 10 places."""
    return F.round(x.try_cast(QUOTIENT), places).cast("double")


def guarded_ratio(num: Column, den: Column, places: int, scale: float = 1) -> Column:
    """num / den × scale, rounded; 0 when den is NULL or not positive."""
    quotient = num / den
    if scale != 1:
        quotient = quotient * F.lit(scale)
    return F.when(den > 0, round_half_away(quotient, places)).otherwise(F.lit(0.0))


# Ad delivery ratios (per row, and again from daily sums).
def ad_ratios(impressions: Column, clicks: Column, cost: Column,
              conversions: Column, conversion_value: Column) -> list[Column]:
    """ctr (4 places), cpc, cpm, cpa and roas (2 places)."""
    return [
        guarded_ratio(clicks, impressions, 4, 100).alias("ctr"),
        guarded_ratio(cost, clicks, 2).alias("cpc"),
        guarded_ratio(cost, impressions, 2, 1000).alias("cpm"),
        guarded_ratio(cost, conversions, 2).alias("cpa"),
        guarded_ratio(conversion_value, cost, 2).alias("roas"),
    ]


# Performance tier thresholds on unrounded return on ad spend.
PERFORMANCE_TIERS = ("excellent", "good", "break_even", "underperforming")


def performance_tier(value: Column, spend: Column) -> Column:
    """>= 5 excellent, >= 3 good, >= 1 break_even, else underperforming."""
    roas = F.when(spend > 0, value / spend)
    return (F.when(roas >= 5, "excellent")
            .when(roas >= 3, "good")
            .when(roas >= 1, "break_even")
            .otherwise("underperforming"))


# Traffic channel rules, first match wins, exact and case-sensitive.
PAID_SEARCH_MEDIA = ("cpc", "ppc")
PAID_SOCIAL_SOURCES = ("facebook", "instagram", "linkedin")
CHANNEL_GROUPS = ("paid_search", "paid_social", "email", "organic_search",
                  "organic_social", "referral", "direct", "other")


def channel_group(source: Column, medium: Column) -> Column:
    """Classify a session's source and medium into a channel group."""
    return (F.when(medium.isin(*PAID_SEARCH_MEDIA), "paid_search")
            .when((medium == "paid_social") | source.isin(*PAID_SOCIAL_SOURCES), "paid_social")
            .when(medium == "email", "email")
            .when(medium == "organic", "organic_search")
            .when(medium == "social", "organic_social")
            .when(medium == "referral", "referral")
            .when(source == "(direct)", "direct")
            .otherwise("other"))


# Customer labels.
VALUE_TIERS = ("platinum", "gold", "silver", "bronze", "prospect")
ENGAGEMENT_STATUSES = ("active", "cooling", "at_risk", "churned", "never_purchased")
ENGAGEMENT_LEVELS = ("highly_engaged", "engaged", "responsive", "unresponsive")


def value_tier(revenue: Column) -> Column:
    """>= 5000 platinum, >= 1000 gold, >= 250 silver, > 0 bronze, else prospect."""
    return (F.when(revenue >= 5000, "platinum")
            .when(revenue >= 1000, "gold")
            .when(revenue >= 250, "silver")
            .when(revenue > 0, "bronze")
            .otherwise("prospect"))


def engagement_status(last_order: Column, as_of: Column) -> Column:
    """Last order within 30 days active, 90 cooling, 180 at_risk, else churned."""
    return (F.when(last_order.isNull(), "never_purchased")
            .when(last_order >= F.date_sub(as_of, 30), "active")
            .when(last_order >= F.date_sub(as_of, 90), "cooling")
            .when(last_order >= F.date_sub(as_of, 180), "at_risk")
            .otherwise("churned"))


def engagement_level(responses: Column) -> Column:
    """>= 5 highly_engaged, >= 2 engaged, >= 1 responsive, else unresponsive."""
    return (F.when(responses >= 5, "highly_engaged")
            .when(responses >= 2, "engaged")
            .when(responses >= 1, "responsive")
            .otherwise("unresponsive"))


def health_score(orders: Column, revenue: Column, responses: Column, active: Column) -> Column:
    """min(100, 5×orders + min(revenue/100, 30) + 3×responses + 20 if active), rounded half up."""
    raw = (F.coalesce(orders, F.lit(0)) * 5
           + F.least(F.coalesce(revenue, F.lit(0)) / 100, F.lit(30))
           + F.coalesce(responses, F.lit(0)) * 3
           + F.when(active, 20).otherwise(0))
    return F.floor(F.least(raw, F.lit(100)) + F.lit(0.5).cast("decimal(2,1)")).cast("int")


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def calendar_days(start: Column, end: Column) -> Column:
    """Whole calendar days from ``start`` to ``end``."""
    return F.datediff(end.cast("date"), start.cast("date"))
