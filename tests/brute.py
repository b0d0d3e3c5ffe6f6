"""Brute-force definitions in plain Python, for checking the Spark operators on small inputs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

W = 604_800_000
DISCRETIONARY = {"5691", "5732", "7011", "5812", "5944", "5945", "7832"}


def flags(t: dict, risk: dict) -> dict:
    score, cat = risk.get(t["mcc"], (Decimal("0.50"), "medium")) if t["mcc"] is not None else (Decimal("0.50"), "medium")
    settled = t["direction"] == "debit" and t["status"] == "success"
    return {
        **t, "score": score,
        "disc": settled and t["mcc"] in DISCRETIONARY,
        "atm": settled and (t["txn_type"] == "ATM" or t["mcc"] == "6011"),
        "lend": settled and (t["mcc"] in ("6051", "6012") or cat == "critical"),
        "fail": t["txn_type"] == "auto_debit" and t["status"] == "failed",
    }


def vector(rows: list[dict]) -> tuple:
    n = len(rows)
    total = sum((r["amount"] for r in rows), Decimal("0.00"))
    avg = (total / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if n else Decimal("0.00")
    return (sum((r["amount"] for r in rows if r["disc"]), Decimal("0.00")),
            sum(r["atm"] for r in rows), sum(r["lend"] for r in rows),
            sum((r["score"] for r in rows if r["lend"]), Decimal("0.00")),
            sum(r["fail"] for r in rows), n, avg)


def rolling(txns: list[dict]) -> dict:
    return {t["txn_id"]: vector([r for r in txns if r["customer_id"] == t["customer_id"]
                                 and t["ms"] - W <= r["ms"] <= t["ms"]]) for t in txns}


def expiry(txns: list[dict]) -> dict:
    out = {}
    for c, ms in {(t["customer_id"], t["ms"]) for t in txns}:
        T = ms + W
        out[(c, T)] = vector([r for r in txns if r["customer_id"] == c and T - W < r["ms"] <= T])
    return out


def latest(txns: list[dict], as_of_ms: int) -> dict:
    best = {}
    for c in {t["customer_id"] for t in txns}:
        cand = [(t["ms"], 0) for t in txns if t["customer_id"] == c and t["ms"] <= as_of_ms]
        cand += [(t["ms"] + W, 1) for t in txns if t["customer_id"] == c and t["ms"] + W <= as_of_ms]
        if not cand:
            continue
        at, kind = max(cand)
        rows = [r for r in txns if r["customer_id"] == c and (at - W < r["ms"] if kind else at - W <= r["ms"])
                and r["ms"] <= at]
        best[c] = (at, vector(rows))
    return best
