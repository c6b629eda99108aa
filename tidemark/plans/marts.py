"""Build and store the four marts, in dependency order.

Marts are written to a warehouse folder and read back, so later steps (the
campaign rollup, data tests, dashboards) read stored tables rather than
re-running the lineage, exactly as a nightly refresh would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import ads, channels, customers, staging
from tidemark.operators.incremental import read_daily, write_daily
from tidemark.sources.tables import read_landed, read_raw
from tidemark.storage import list_dirs

MARTS = ("ad_performance_daily", "campaign_roi", "marketing_attribution", "customer_360")


class Inputs:
    """The raw tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base, name)

    # Staging views.
    def customers(self, apply_deletes: bool = False) -> DataFrame:
        return staging.stg_crm_customers(self.raw("raw_crm_customers"), apply_deletes)

    def orders(self) -> DataFrame:
        return staging.stg_ecom_orders(self.raw("raw_ecom_orders"))

    def completed(self) -> DataFrame:
        return staging.completed_orders(self.orders())

    def items(self) -> DataFrame:
        return staging.stg_ecom_order_items(self.raw("raw_ecom_order_items"))

    def order_summary(self, normalize_email: bool = False) -> DataFrame:
        return customers.customer_order_summary(
            self.completed(), customers.order_items_agg(self.items()), normalize_email)

    def responses(self) -> DataFrame:
        return customers.campaign_response_agg(self.raw("raw_crm_campaign_responses"))

    def profile(self, as_of: str = "2024-07-01", normalize_email: bool = False) -> DataFrame:
        return customers.customer_360(self.customers(), self.order_summary(normalize_email),
                                      self.responses(), as_of,
                                      summary_is_lowercase=normalize_email)

    def daily(self) -> DataFrame:
        return ads.ad_performance_daily(self.raw("raw_google_ads"), self.raw("raw_fb_ads"))

    def attribution(self) -> DataFrame:
        return channels.marketing_attribution(self.raw("raw_ga_sessions"))


class LandedInputs(Inputs):
    """The raw tables under one folder, with the rows that a stream has landed in another."""

    def __init__(self, spark: SparkSession, base: str, landed: str):
        super().__init__(spark, base)
        self.landed, self.tables = landed, set(list_dirs(spark, landed))

    def raw(self, name: str) -> DataFrame:
        stored = super().raw(name)
        if f"raw_table={name}" not in self.tables:
            return stored
        return stored.unionByName(read_landed(self.spark, self.landed, name))


def build_marts(spark: SparkSession, base: str, warehouse: str,
                models: tuple[str, ...] = MARTS, as_of: str = "2024-07-01",
                inputs: Inputs | None = None) -> dict[str, DataFrame]:
    """Build the requested marts into ``warehouse`` and return them as stored.

    The campaign rollup reads the stored daily fact, so asking for it also
    builds the daily fact. ``inputs`` replaces the raw tables under ``base``.
    """
    src = inputs or Inputs(spark, base)
    out: dict[str, DataFrame] = {}
    if "ad_performance_daily" in models or "campaign_roi" in models:
        write_daily(src.daily(), f"{warehouse}/ad_performance_daily")
        out["ad_performance_daily"] = read_daily(spark, f"{warehouse}/ad_performance_daily")
    if "campaign_roi" in models:
        roi = ads.campaign_roi(out["ad_performance_daily"]).select(*ads.ROI_COLUMNS)
        roi.write.mode("overwrite").parquet(f"{warehouse}/campaign_roi")
        out["campaign_roi"] = spark.read.parquet(f"{warehouse}/campaign_roi")
    if "marketing_attribution" in models:
        src.attribution().write.mode("overwrite").parquet(f"{warehouse}/marketing_attribution")
        out["marketing_attribution"] = spark.read.parquet(f"{warehouse}/marketing_attribution")
    if "customer_360" in models:
        src.profile(as_of).write.mode("overwrite").parquet(f"{warehouse}/customer_360")
        out["customer_360"] = spark.read.parquet(f"{warehouse}/customer_360")
    return out


def register_staging_views(spark: SparkSession, base: str) -> list[str]:
    """Expose the staging views as temporary views for SQL users; returns their names."""
    src = Inputs(spark, base)
    views = {
        "stg_crm_customers": src.customers(),
        "stg_ecom_orders": src.orders(),
        "stg_ecom_order_items": src.items(),
        "stg_ga_sessions": staging.stg_ga_sessions(src.raw("raw_ga_sessions")),
        "stg_google_ads": staging.stg_google_ads(src.raw("raw_google_ads")),
        "stg_fb_ads": staging.stg_fb_ads(src.raw("raw_fb_ads")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
