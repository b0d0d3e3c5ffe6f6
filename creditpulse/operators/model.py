"""A score learned from real credit outcomes, held against the rule-based one, with explanation factors.

Examples are point-in-time feature rows (customer x weekly probe, never reading
later history rows).  An example went bad if the customer had a credit outcome
in the days after it.  A model that is to be used from a date on learns only
from examples whose days had ended by then, and reads no outcome after it.

A logistic regression is fitted with Spark ML on standardized features, and
each score is explained by the per-feature contributions to its log-odds,
w_i * (x_i - mean_i) / std_i, the exact additive attribution of a linear model.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.config import DAY_MS
from creditpulse.functions import scoring as S
from creditpulse.functions.timecols import ts_literal
from creditpulse.operators.common import reusable

MODEL_FEATURES = (
    "discretionary_spend_7d", "atm_withdrawals_count_7d", "lending_app_txn_count_7d", "weighted_lending_risk_7d",
    "failed_autodebits_count_7d", "total_txn_count_7d", "avg_txn_amount_7d", "savings_balance_pct_change_7d",
    "salary_delay_days", "utility_payment_avg_delay_days", "discretionary_spend_trend",
)
DAY_US = DAY_MS * 1000


@dataclass(frozen=True)
class ModelSpec:
    """``outcome_days`` is how far ahead the score looks."""

    version: str = "logit-v2"
    outcome_days: int = 30
    reg_param: float = 0.01
    max_iter: int = 100


def with_outcomes(examples: DataFrame, outcomes: DataFrame, days: int) -> DataFrame:
    """Add ``went_bad``: any outcome of the customer in (event_timestamp, event_timestamp + days].

    Outcomes are reduced to the first and last time per customer and day before
    they meet the examples, and an example looks at its own days alone, so a
    customer with many of both is never matched row by row.
    """
    start, at = F.unix_micros("event_timestamp"), F.unix_micros("occurred_at")
    trouble = outcomes.groupBy("customer_id", F.floor(at / F.lit(DAY_US)).alias("_day")).agg(
        F.min(at).alias("_first"), F.max(at).alias("_last"))
    first_day = F.floor(start / F.lit(DAY_US))
    watched = examples.select("customer_id", "event_timestamp", F.explode(F.sequence(first_day, first_day + F.lit(days))).alias("_day"))
    bad = watched.join(trouble, ["customer_id", "_day"]).where(
        (F.col("_last") > start) & (F.col("_first") <= start + F.lit(days * DAY_US))) \
        .select("customer_id", "event_timestamp", F.lit(True).alias("_bad")).distinct()
    return examples.join(bad, ["customer_id", "event_timestamp"], "left").withColumn("went_bad", F.coalesce("_bad", F.lit(False))).drop("_bad")


def training_examples(examples: DataFrame, outcomes: DataFrame, known_until: dt.datetime, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """The examples whose outcomes were all known at ``known_until``, with ``went_bad``."""
    ended = examples.where(F.col("event_timestamp") <= ts_literal(known_until - dt.timedelta(days=spec.outcome_days)))
    return with_outcomes(ended, outcomes.where(F.col("occurred_at") <= ts_literal(known_until)), spec.outcome_days)


def _numeric(examples: DataFrame) -> DataFrame:
    """Model features as doubles, NULL as 0."""
    return examples.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in MODEL_FEATURES})


def fit(training: DataFrame, spec: ModelSpec = ModelSpec()) -> PipelineModel:
    """Fit the model on examples with ``went_bad``; at least one is needed."""
    assembler = VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    regression = LogisticRegression(featuresCol="features", labelCol="label", regParam=spec.reg_param, maxIter=spec.max_iter)
    rows = reusable(_numeric(training).select(*MODEL_FEATURES, F.col("went_bad").cast("double").alias("label")))
    return Pipeline(stages=[assembler, scaler, regression]).fit(rows)


def explain(model: PipelineModel, examples: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Model probability and every feature's contribution to the log-odds per row, largest first, as JSON text."""
    weights = model.stages[-1].coefficients.toArray().tolist()
    scored = model.transform(_numeric(examples)).withColumn("_z", vector_to_array("features"))
    contrib = [F.struct(F.lit(name).alias("feature"), (F.col("_z")[i] * F.lit(float(w))).alias("contribution"))
               for i, (name, w) in enumerate(zip(MODEL_FEATURES, weights))]
    ordered = F.sort_array(F.array(*[F.struct(F.abs(c["contribution"]).alias("_k"), c.alias("c")) for c in contrib]),
                           asc=False)
    factors = F.transform(ordered, lambda x: x["c"])
    return scored.select(
        "customer_id", F.col("event_timestamp").alias("score_timestamp"),
        vector_to_array("probability")[1].alias("risk_probability"),
        F.to_json(factors).alias("top_shap_factors"), F.lit(spec.version).alias("model_version"))


def learned_scores(examples: DataFrame, outcomes: DataFrame, as_of: dt.datetime, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """The explained scores of the examples at ``as_of``, learned from what was known then."""
    model = fit(training_examples(examples, outcomes, as_of, spec), spec)
    return explain(model, examples.where(F.col("event_timestamp") == ts_literal(as_of)), spec)


def compare_scores(examples: DataFrame, outcomes: DataFrame, test_from: dt.datetime, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Both scores and what really happened, for every example from ``test_from`` on.

    The learned score knows nothing after ``test_from``.
    """
    test = with_outcomes(examples.where(F.col("event_timestamp") >= ts_literal(test_from)), outcomes, spec.outcome_days)
    rule = S.risk_probability("weighted_lending_risk_7d", "atm_withdrawals_count_7d", "failed_autodebits_count_7d", "salary_delay_days")
    model = fit(training_examples(examples, outcomes, test_from, spec), spec)
    return model.transform(_numeric(test.withColumn("rule_probability", rule))).select(
        "customer_id", "event_timestamp", "went_bad", "rule_probability",
        vector_to_array("probability")[1].alias("learned_probability"))


def roc_areas(compared: DataFrame) -> dict[str, float]:
    """Area under the ROC curve of each score: the chance that it ranks a bad example above a good one."""
    rows = compared.withColumn("label", F.col("went_bad").cast("double"))
    return {score: BinaryClassificationEvaluator(labelCol="label", rawPredictionCol=score, numBins=0).evaluate(rows)
            for score in ("rule_probability", "learned_probability")}
