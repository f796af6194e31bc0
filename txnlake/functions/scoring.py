"""Scoring rules and feature lookups as column expressions.

All thresholds and lookup tables are parameters whose defaults are the
production values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VELOCITY_THRESHOLD = 5
WINDOW_MINUTES = 10
VELOCITY_SCORE = 0.9
AMOUNT_SCORE_RATE = 0.001
AMOUNT_SCORE_CAP = 0.5
ALERT_THRESHOLD = 0.8
HIGH_VALUE_CUTOFF = 300.0

# Device risk used when building training features (unknown devices, web and null: 0.2).
TRAINING_DEVICE_RISK = {"mobile": 0.3, "desktop": 0.1, "tablet": 0.2}
TRAINING_DEVICE_DEFAULT = 0.2
# Countries flagged 1 in training features; every other value, null included, is 0.
TRAINING_RISKY_COUNTRIES = ("Nigeria", "Russia")

# Device risk used by the scoring service (anything else: 0.5).
SERVING_DEVICE_RISK = {"mobile": 0.8, "web": 0.3, "tablet": 0.5}
SERVING_DEVICE_DEFAULT = 0.5
# Countries flagged 0 by the scoring service; every other value is 1.
SERVING_SAFE_COUNTRIES = ("USA", "India", "Germany")


def rule_fraud_score(
    amount: Column,
    velocity: Column,
    threshold: int = VELOCITY_THRESHOLD,
    window_minutes: float = WINDOW_MINUTES,
) -> tuple[Column, Column]:
    """(fraud_score, fraud_reason): 0.9 above the velocity threshold, else the
    amount times 0.001 capped at 0.5."""
    high = velocity > F.lit(threshold)
    by_amount = F.when(amount.isNotNull(), F.least(amount * F.lit(AMOUNT_SCORE_RATE), F.lit(AMOUNT_SCORE_CAP)))
    score = F.when(high, F.lit(VELOCITY_SCORE)).otherwise(by_amount)
    reason = F.when(
        high,
        F.format_string(f"High velocity: %d transactions in {window_minutes:g}m", velocity),
    ).otherwise(F.lit("Amount-based scoring"))
    return score, reason


def blended_fraud_score(amount: Column, velocity: Column) -> Column:
    """Uncapped blend of amount and velocity, kept for comparison with the rule."""
    return (amount / F.lit(1000.0)) * F.lit(0.5) + (velocity / F.lit(5.0)) * F.lit(0.5)


def risk_label(score: Column, threshold: float = ALERT_THRESHOLD) -> Column:
    return F.when(score >= F.lit(threshold), F.lit("HIGH")).otherwise(F.lit("LOW"))


def risk_decision(score: Column, threshold: float = ALERT_THRESHOLD) -> Column:
    return F.when(score >= F.lit(threshold), F.lit("BLOCK")).otherwise(F.lit("ALLOW"))


def round_half_up(x: Column, places: int = 4) -> Column:
    """Round half up at ``places`` decimals; portable where ``round`` is not."""
    scale = 10.0**places
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def high_value(amount: Column, cutoff: float = HIGH_VALUE_CUTOFF) -> Column:
    return amount >= F.lit(cutoff)


def _lookup(col: Column, table: dict[str, float], default: float) -> Column:
    expr = None
    for key, value in table.items():
        expr = (F.when(col == F.lit(key), F.lit(value)) if expr is None else expr.when(col == F.lit(key), F.lit(value)))
    return expr.otherwise(F.lit(default))


def training_device_risk(device: Column) -> Column:
    return _lookup(device, TRAINING_DEVICE_RISK, TRAINING_DEVICE_DEFAULT)


def training_country_flag(country: Column) -> Column:
    return F.when(country.isin(*TRAINING_RISKY_COUNTRIES), F.lit(1)).otherwise(F.lit(0))


def serving_device_risk(device: Column) -> Column:
    return _lookup(device, SERVING_DEVICE_RISK, SERVING_DEVICE_DEFAULT)


def serving_country_flag(country: Column) -> Column:
    return F.when(country.isin(*SERVING_SAFE_COUNTRIES), F.lit(0)).otherwise(F.lit(1))


FEATURE_PROFILES = {
    "training": (training_device_risk, training_country_flag),
    "serving": (serving_device_risk, serving_country_flag),
}
