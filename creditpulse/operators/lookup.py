"""The merchant risk lookup: change feed upsert and seeding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUP_COLUMNS = ("mcc", "category_name", "risk_score", "risk_category")


def upsert_merchant_risk(merchant_risk: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the change feed: per exact code, the update with the greatest update_seq wins."""
    latest = (updates.filter(F.col("mcc").isNotNull())
              .groupBy("mcc")
              .agg(F.max_by(F.struct("category_name", "risk_score", "risk_category"), F.col("update_seq")).alias("_u"))
              .select("mcc", "_u.category_name", "_u.risk_score", "_u.risk_category"))
    kept = merchant_risk.join(latest.select("mcc"), "mcc", "left_anti")
    return kept.select(*LOOKUP_COLUMNS).unionByName(latest.select(*LOOKUP_COLUMNS))


def seed_merchant_risk(merchant_risk: DataFrame, seed_rows: DataFrame) -> DataFrame:
    """Insert-if-absent in update_seq order: new codes get their first row, existing codes never change."""
    first = (seed_rows.filter(F.col("mcc").isNotNull())
             .groupBy("mcc")
             .agg(F.min_by(F.struct("category_name", "risk_score", "risk_category"), F.col("update_seq")).alias("_u"))
             .select("mcc", "_u.category_name", "_u.risk_score", "_u.risk_category"))
    new = first.join(merchant_risk.select("mcc"), "mcc", "left_anti")
    return merchant_risk.select(*LOOKUP_COLUMNS).unionByName(new.select(*LOOKUP_COLUMNS))
