"""Small hand-made inputs for the golden and property tests."""

from __future__ import annotations

import datetime as dt
import json

from creditpulse.schemas import TABLES

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)
MS = dt.timedelta(milliseconds=1)


def epoch_text(t: dt.datetime) -> str:
    """Decimal epoch seconds with nine places, as the producer writes them."""
    us = int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return f"{us // 1_000_000}.{us % 1_000_000:06d}000"


def txn_json(txn_id, customer_id, at, amount, direction="debit", status="success", mcc="5411", txn_type="UPI",
             account_id=None, **extra) -> str:
    fields = {"txn_id": txn_id, "customer_id": customer_id, "account_id": account_id or f"{customer_id}-SAV",
              "txn_type": txn_type, "amount": "__AMOUNT__", "currency": "INR", "merchant_id": "M-1",
              "merchant_category_code": mcc, "merchant_name": "Shop", "direction": direction, "status": status,
              "channel": "mobile", "description": "made up for the test", "txn_timestamp": "__TS__"}
    fields.update(extra)
    text = json.dumps(fields)
    text = text.replace('"__AMOUNT__"', amount if isinstance(amount, str) else json.dumps(amount))
    return text.replace('"__TS__"', epoch_text(at) if isinstance(at, dt.datetime) else at)


def messages(spark, values: list[str | None], start: dt.datetime = T0):
    """txn_messages rows, one per value, in offset order."""
    rows = [(0, i, None, v, start + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TABLES["txn_messages"])


def merchant_risk(spark):
    """A few lookup rows with the codes the golden cases use."""
    rows = [("5812", "Restaurants", "0.10", "low"), ("6011", "ATM", "0.55", "high"),
            ("6051", "Quasi cash", "0.90", "critical"), ("4900", "Utilities", "0.05", "low"),
            ("7801", "Online gambling", "0.92", "critical"), ("6012", "Financial", "0.65", "high"),
            ("5411", "Grocery", "0.05", "low")]
    from decimal import Decimal
    return spark.createDataFrame([(a, b, Decimal(c), d) for a, b, c, d in rows], TABLES["merchant_risk"])


def customers(spark, ids_days: list[tuple[str, int | None]], region: str | None = "north"):
    rows = [(cid, f"name {cid}", 30, "f", region, 12, "{}", 700, day, "app", T0, T0) for cid, day in ids_days]
    return spark.createDataFrame(rows, TABLES["customers"])
