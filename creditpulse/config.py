"""Rule parameters.  Defaults are the values the risk rules are defined with."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

UTC = dt.timezone.utc

# Default evaluation instant of the reports and jobs.
DEFAULT_AS_OF = dt.datetime(2024, 3, 15, tzinfo=UTC)

DAY_MS = 86_400_000
# Length of the trailing feature window: seven days in milliseconds.
WINDOW_MS = 7 * DAY_MS


@dataclass(frozen=True)
class FlagRules:
    """Merchant category codes and values behind the five transaction predicates."""

    # Discretionary-spend merchant category codes.
    discretionary_mccs: tuple[str, ...] = ("5691", "5732", "7011", "5812", "5944", "5945", "7832")
    # Cash withdrawal code, counted as ATM use alongside txn_type ATM.
    atm_mcc: str = "6011"
    atm_txn_type: str = "ATM"
    # Lending and quasi-cash codes; every 'critical' category also counts as lending.
    lending_mccs: tuple[str, ...] = ("6051", "6012")
    lending_category: str = "critical"
    autodebit_txn_type: str = "auto_debit"
    debit: str = "debit"
    credit: str = "credit"
    success: str = "success"
    failed: str = "failed"


@dataclass(frozen=True)
class EnrichDefaults:
    """Risk given to a transaction whose merchant code is NULL or unknown."""

    risk_score: str = "0.50"
    risk_category: str = "medium"


@dataclass(frozen=True)
class RollingSpec:
    """Trailing window and the time bucket used to split busy customers."""

    window_ms: int = WINDOW_MS
    # Prefix sums are computed per (customer, bucket) so that no customer's
    # whole history has to sit in one task.
    bucket_ms: int = 3_600_000
    # Customers with more transactions than this are split into buckets.
    busy_rows: int = 100_000


@dataclass(frozen=True)
class ScoreRules:
    """Linear rule score, clamped to [0, 1], with its credit-score and tier mapping."""

    base: float = 0.10
    weighted_lending_risk_weight: float = 0.15
    atm_weight: float = 0.02
    failed_autodebit_weight: float = 0.20
    salary_delay_weight: float = 0.05
    credit_top: float = 850.0
    credit_span: float = 550.0
    critical_from: float = 0.70
    watch_from: float = 0.50


@dataclass(frozen=True)
class NightlyRules:
    """Parameters of the nightly batch features."""

    utility_mcc: str = "4900"
    due_day: int = 5
    trend_period_ms: int = WINDOW_MS


STREAMING_FEATURES = (
    "discretionary_spend_7d",
    "atm_withdrawals_count_7d",
    "lending_app_txn_count_7d",
    "weighted_lending_risk_7d",
    "savings_balance_pct_change_7d",
    "failed_autodebits_count_7d",
    "total_txn_count_7d",
    "avg_txn_amount_7d",
)
BATCH_FEATURES = (
    "salary_delay_days",
    "utility_payment_avg_delay_days",
    "discretionary_spend_trend",
)


@dataclass(frozen=True)
class FeatureView:
    """A named group of feature columns with a time to live."""

    name: str
    features: tuple[str, ...]
    ttl_ms: int


@dataclass(frozen=True)
class FeatureService:
    """The views the scorer reads: streaming (7-day TTL) and batch (30-day TTL)."""

    views: tuple[FeatureView, ...] = field(default_factory=lambda: (
        FeatureView("streaming", STREAMING_FEATURES, 7 * DAY_MS),
        FeatureView("batch", BATCH_FEATURES, 30 * DAY_MS),
    ))

    def view(self, name: str) -> FeatureView:
        for v in self.views:
            if v.name == name:
                return v
        raise KeyError(name)


FLAGS = FlagRules()
ENRICH = EnrichDefaults()
ROLLING = RollingSpec()
SCORE = ScoreRules()
NIGHTLY = NightlyRules()
SERVICE = FeatureService()
