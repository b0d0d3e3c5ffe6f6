"""Rule-based risk probability, credit score and tier, evaluated in doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditpulse.config import SCORE, ScoreRules


def _num(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("double"), F.lit(0.0))


def risk_probability(weighted_lending_risk: Column | str, atm_count: Column | str,
                     failed_autodebits: Column | str, salary_delay: Column | str,
                     rules: ScoreRules = SCORE) -> Column:
    """base + risk*w1 + atm*w2 + failed*w3 + delay*w4, left to right, NULL as 0, clamped to [0, 1]."""
    p = (F.lit(rules.base)
         + _num(weighted_lending_risk) * F.lit(rules.weighted_lending_risk_weight)
         + _num(atm_count) * F.lit(rules.atm_weight)
         + _num(failed_autodebits) * F.lit(rules.failed_autodebit_weight)
         + _num(salary_delay) * F.lit(rules.salary_delay_weight))
    return F.when(p < 0.0, F.lit(0.0)).when(p > 1.0, F.lit(1.0)).otherwise(p)


def credit_score(probability: Column | str, rules: ScoreRules = SCORE) -> Column:
    """top - p * span, truncated to an integer."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return (F.lit(rules.credit_top) - p * F.lit(rules.credit_span)).cast("int")


def risk_tier(probability: Column | str, rules: ScoreRules = SCORE) -> Column:
    p = F.col(probability) if isinstance(probability, str) else probability
    return (F.when(p >= rules.critical_from, F.lit("critical"))
            .when(p >= rules.watch_from, F.lit("watch"))
            .otherwise(F.lit("stable")))


def salary_delay_days(as_of_day: Column, expected_day: Column | str) -> Column:
    """Day of month minus the expected salary day, 0 if negative, NULL stays NULL."""
    e = F.col(expected_day) if isinstance(expected_day, str) else expected_day
    d = as_of_day - e
    return F.when(d < 0, F.lit(0)).otherwise(d).cast("int")
