"""Feature store: offline history, the online store of newest rows, and as-of lookups.

Two views share the history table: ``streaming`` (eight 7-day features, TTL
7 days) and ``batch`` (three nightly features, TTL 30 days).  A history row
belongs to a view when at least one of the view's features is non-NULL; a
row can belong to both.  Within a view and customer the newest row wins,
and at equal times the greatest row by the view's features in column order,
NULL lowest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpulse.config import BATCH_FEATURES, SERVICE, STREAMING_FEATURES, FeatureService, FeatureView
from creditpulse.functions.timecols import from_millis, to_millis, ts_literal

ALL_FEATURES = STREAMING_FEATURES + BATCH_FEATURES
STORE_COLUMNS = ("view", "customer_id", "feature_timestamp") + ALL_FEATURES


def in_view(view: FeatureView) -> Column:
    return F.greatest(*[F.col(c).isNotNull() for c in view.features])


def _rank(view: FeatureView, service: FeatureService) -> Column:
    """(feature_timestamp, the view's features...) in one type shared by all views.

    Features are widened to decimal(38,10), which keeps their order, and the
    shorter views are padded with NULLs.
    """
    width = max(len(v.features) for v in service.views)
    fields = [F.col("feature_timestamp").alias("t")]
    fields += [F.col(c).cast("decimal(38,10)").alias(f"f{i}") for i, c in enumerate(view.features)]
    fields += [F.lit(None).cast("decimal(38,10)").alias(f"f{i}") for i in range(len(view.features), width)]
    return F.struct(*fields)


def view_rows(history: DataFrame, service: FeatureService = SERVICE) -> DataFrame:
    """History exploded into (view, row) pairs, with the other view's columns NULL.

    The result has ``_rank``, the struct that orders rows within a view and
    customer: (feature_timestamp, the view's features...).
    """
    parts = []
    for v in service.views:
        cols = [F.col(c) if c in v.features else F.lit(None).cast(history.schema[c].dataType).alias(c)
                for c in ALL_FEATURES]
        parts.append(F.when(in_view(v), F.struct(
            F.lit(v.name).alias("view"), F.col("feature_timestamp"), *[c for c in cols],
            _rank(v, service).alias("_rank"))))
    exploded = history.select("customer_id", F.explode(F.array(*parts)).alias("_v")).filter(F.col("_v").isNotNull())
    return exploded.select("_v.view", "customer_id", "_v.feature_timestamp",
                           *[f"_v.{c}" for c in ALL_FEATURES], "_v._rank")


def _ttl_ms(service: FeatureService) -> Column:
    expr = None
    for v in service.views:
        expr = (F.when(F.col("view") == v.name, F.lit(v.ttl_ms)) if expr is None
                else expr.when(F.col("view") == v.name, F.lit(v.ttl_ms)))
    return expr


def newest_per_view(rows: DataFrame) -> DataFrame:
    """One row per (view, customer): the greatest by ``_rank``; a map-side combining aggregate."""
    best = F.max_by(F.struct("feature_timestamp", *ALL_FEATURES), F.col("_rank"))
    return (rows.groupBy("view", "customer_id").agg(best.alias("_b"))
            .select("view", "customer_id", "_b.feature_timestamp", *[f"_b.{c}" for c in ALL_FEATURES]))


def materialize(history: DataFrame, end: dt.datetime, start: dt.datetime | None = None,
                service: FeatureService = SERVICE) -> DataFrame:
    """Newest row per (view, customer) with feature_timestamp in [start, end].

    A first run (``start`` None) starts one TTL back from ``end`` in each view.
    """
    end_lit = ts_literal(end)
    widest = max(v.ttl_ms for v in service.views)
    first = start if start is not None else end - dt.timedelta(milliseconds=widest)
    # A plain range on the stored column first, so the scan skips older files and row groups.
    rows = view_rows(history.filter((F.col("feature_timestamp") >= ts_literal(first))
                                    & (F.col("feature_timestamp") <= end_lit)), service)
    lower = (ts_literal(start) if start is not None
             else from_millis(F.lit(to_millis(end)) - _ttl_ms(service)))
    inside = rows.filter((F.col("feature_timestamp") <= end_lit) & (F.col("feature_timestamp") >= lower))
    return newest_per_view(inside).select(*STORE_COLUMNS)


def upsert_store(current: DataFrame, incoming: DataFrame, service: FeatureService = SERVICE) -> DataFrame:
    """Merge rows into an online store; the same newest-row rule decides per (view, customer)."""
    both = store_rows(current, service).unionByName(store_rows(incoming, service))
    return newest_per_view(both).select(*STORE_COLUMNS)


def store_rows(store: DataFrame, service: FeatureService = SERVICE) -> DataFrame:
    """Store-shaped rows with the ordering struct of their view."""
    rank = None
    for v in service.views:
        r = _rank(v, service)
        rank = F.when(F.col("view") == v.name, r) if rank is None else rank.when(F.col("view") == v.name, r)
    return store.select(*STORE_COLUMNS, rank.alias("_rank"))


def expire_store(store: DataFrame, as_of: dt.datetime, service: FeatureService = SERVICE) -> DataFrame:
    """Drop rows older than their view's TTL at ``as_of``."""
    lower = from_millis(F.lit(to_millis(as_of)) - _ttl_ms(service))
    return store.filter(F.col("feature_timestamp") >= lower)


def lookup_online_features(store: DataFrame, customers: DataFrame) -> DataFrame:
    """The seven scoring features per customer from the store; missing views give NULLs."""
    def pick(view: str, col: str, typ: str) -> Column:
        return F.max(F.when(F.col("view") == view, F.col(col))).cast(typ).alias(col)

    per_customer = store.groupBy("customer_id").agg(
        pick("streaming", "discretionary_spend_7d", "double"),
        pick("streaming", "atm_withdrawals_count_7d", "bigint"),
        pick("streaming", "lending_app_txn_count_7d", "bigint"),
        pick("streaming", "weighted_lending_risk_7d", "double"),
        pick("streaming", "failed_autodebits_count_7d", "bigint"),
        pick("batch", "salary_delay_days", "bigint"),
        pick("batch", "utility_payment_avg_delay_days", "double"),
    )
    return customers.select("customer_id").join(per_customer, "customer_id", "left")


LOOKUP_COLUMNS = ("customer_id", "discretionary_spend_7d", "atm_withdrawals_count_7d", "lending_app_txn_count_7d",
                  "weighted_lending_risk_7d", "failed_autodebits_count_7d", "salary_delay_days",
                  "utility_payment_avg_delay_days")


def point_in_time_features(history: DataFrame, customers: DataFrame, instants: list[dt.datetime],
                           service: FeatureService = SERVICE) -> DataFrame:
    """For every customer and probe instant t, per view the newest row in [t - TTL, t].

    The probe instants are a fixed list, so each history row is sent to the
    (few) probes whose TTL window holds it and reduced per (customer, probe,
    view) with a combining aggregate; rows after t never reach probe t.
    """
    widest = max(v.ttl_ms for v in service.views)
    lo, hi = min(instants) - dt.timedelta(milliseconds=widest), max(instants)
    rows = view_rows(history.filter((F.col("feature_timestamp") >= ts_literal(lo))
                                    & (F.col("feature_timestamp") <= ts_literal(hi))), service)
    probe_ms = F.array(*[F.lit(to_millis(t)) for t in instants])
    at = F.unix_micros("feature_timestamp")
    ttl = _ttl_ms(service)
    served = rows.select(
        "*", F.explode(F.filter(probe_ms, lambda p: (at <= p * 1000) & (at >= (p - ttl) * 1000))).alias("_probe"))
    best = F.max_by(F.struct(*ALL_FEATURES), F.col("_rank"))
    newest = served.groupBy("customer_id", "_probe", "view").agg(best.alias("_b"))
    wide = newest.groupBy("customer_id", "_probe").agg(
        *[F.max(F.when(F.col("view") == v.name, F.col(f"_b.{c}"))).alias(c)
          for v in service.views for c in v.features])
    grid = customers.select("customer_id", F.explode(probe_ms).alias("_probe"))
    out = grid.join(wide, ["customer_id", "_probe"], "left")
    return out.select("customer_id", from_millis("_probe").alias("event_timestamp"), *ALL_FEATURES)


FRESHNESS_STATUSES = ("fresh", "stale", "none")


def feature_freshness(history: DataFrame, customers: DataFrame, as_of: dt.datetime,
                      service: FeatureService = SERVICE) -> DataFrame:
    """Customers per (view, status): fresh within the TTL at as_of, stale if older, none without rows."""
    rows = view_rows(history.filter(F.col("feature_timestamp") <= ts_literal(as_of)), service)
    newest = rows.groupBy("view", "customer_id").agg(F.max("feature_timestamp").alias("_newest"))
    views = F.array(*[F.lit(v.name) for v in service.views])
    grid = customers.select("customer_id", F.explode(views).alias("view"))
    joined = grid.join(newest, ["view", "customer_id"], "left")
    lower = from_millis(F.lit(to_millis(as_of)) - _ttl_ms(service))
    status = (F.when(F.col("_newest").isNull(), F.lit("none"))
              .when(F.col("_newest") >= lower, F.lit("fresh")).otherwise(F.lit("stale")))
    counts = joined.groupBy("view", status.alias("status")).agg(F.count(F.lit(1)).alias("customers"))
    # Every (view, status) pair appears, zero counts included: a six-row frame of constants.
    pairs = (customers.sparkSession.range(1)
             .select(F.explode(views).alias("view"))
             .select("view", F.explode(F.array(*[F.lit(s) for s in FRESHNESS_STATUSES])).alias("status")))
    return (pairs.join(counts, ["view", "status"], "left")
            .select("view", "status", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers")))


def history_rows_from_vectors(vectors: DataFrame) -> DataFrame:
    """Rolling vectors in the history table's form: streaming view only, savings change 0.00."""
    return vectors.select(
        "customer_id",
        from_millis("timestamp_ms").alias("feature_timestamp"),
        F.col("discretionary_spend_7d").cast("decimal(15,2)"),
        F.col("atm_withdrawals_count_7d").cast("int"),
        F.col("lending_app_txn_count_7d").cast("int"),
        F.col("weighted_lending_risk_7d").cast("decimal(15,2)"),
        F.lit(0).cast("decimal(15,2)").alias("savings_balance_pct_change_7d"),
        F.col("failed_autodebits_count_7d").cast("int"),
        F.col("total_txn_count_7d").cast("int"),
        F.col("avg_txn_amount_7d").cast("decimal(15,2)"),
        F.lit(None).cast("int").alias("salary_delay_days"),
        F.lit(None).cast("decimal(5,1)").alias("utility_payment_avg_delay_days"),
        F.lit(None).cast("decimal(15,2)").alias("discretionary_spend_trend"),
    )


def history_rows_from_batch(batch: DataFrame) -> DataFrame:
    """Nightly features in the history table's form; streaming columns NULL."""
    fill = {c: F.lit(None).cast(t) for c, t in (
        ("discretionary_spend_7d", "decimal(15,2)"), ("atm_withdrawals_count_7d", "int"),
        ("lending_app_txn_count_7d", "int"), ("weighted_lending_risk_7d", "decimal(15,2)"),
        ("savings_balance_pct_change_7d", "decimal(15,2)"), ("failed_autodebits_count_7d", "int"),
        ("total_txn_count_7d", "int"), ("avg_txn_amount_7d", "decimal(15,2)"))}
    return batch.select("customer_id", "feature_timestamp", *[fill[c].alias(c) for c in STREAMING_FEATURES],
                        F.col("salary_delay_days").cast("int"),
                        F.col("utility_payment_avg_delay_days").cast("decimal(5,1)"),
                        F.col("discretionary_spend_trend").cast("decimal(15,2)"))


def select_features(store: DataFrame, refs: list[str], service: FeatureService = SERVICE) -> DataFrame:
    """One row per customer with the referenced features, each ``view:feature`` from its view's row.

    Output columns are named by the feature; a customer without a row in a
    view gets NULLs for that view's features.
    """
    picks = []
    for ref in refs:
        view, feature = ref.split(":", 1)
        if feature not in service.view(view).features:
            raise KeyError(f"{feature} is not a feature of view {view}")
        picks.append(F.max(F.when(F.col("view") == view, F.col(feature))).alias(feature))
    return store.groupBy("customer_id").agg(*picks)


def service_refs(service: FeatureService = SERVICE) -> list[str]:
    """Every ``view:feature`` reference of a feature service."""
    return [f"{v.name}:{f}" for v in service.views for f in v.features]
