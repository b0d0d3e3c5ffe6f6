"""The five transaction predicates behind the rolling risk features.

Comparisons are exact and case-sensitive, and a NULL operand makes a
predicate false, so every predicate is wrapped in ``coalesce(..., false)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditpulse.config import FLAGS, FlagRules


def _false_on_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def settled_debit(rules: FlagRules = FLAGS) -> Column:
    return _false_on_null((F.col("direction") == rules.debit) & (F.col("status") == rules.success))


def discretionary(rules: FlagRules = FLAGS) -> Column:
    return settled_debit(rules) & _false_on_null(
        F.col("merchant_category_code").isin(*rules.discretionary_mccs))


def atm(rules: FlagRules = FLAGS) -> Column:
    return settled_debit(rules) & (
        _false_on_null(F.col("txn_type") == rules.atm_txn_type)
        | _false_on_null(F.col("merchant_category_code") == rules.atm_mcc))


def lending(rules: FlagRules = FLAGS) -> Column:
    return settled_debit(rules) & (
        _false_on_null(F.col("merchant_category_code").isin(*rules.lending_mccs))
        | _false_on_null(F.col("merchant_risk_category") == rules.lending_category))


def failed_autodebit(rules: FlagRules = FLAGS) -> Column:
    return _false_on_null(
        (F.col("txn_type") == rules.autodebit_txn_type) & (F.col("status") == rules.failed))
