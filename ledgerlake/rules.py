"""Business rules: the published segment and flag codes, and their thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Segment:
    name: str
    description: str


@dataclass(frozen=True)
class Flag:
    flag_id: str
    flag_type: str
    confidence: float


# Segment names and descriptions, as published in the gold layer.
HIGH_VALUE = Segment("High_Value", "Customers with high transaction volume")
NEW_USER = Segment("New_User", "Customers who joined in last 30 days")
INACTIVE = Segment("Inactive", "No transactions in last 90 days")
CREDIT_RISK = Segment("Credit_Risk", "Customers with low credit scores")
LOYAL = Segment("Loyal", "Consistent activity for over 5 years")
SEGMENTS = (HIGH_VALUE, NEW_USER, INACTIVE, CREDIT_RISK, LOYAL)

# Fraud flag codes, types and confidence scores, as published in the gold layer.
UNUSUAL_AMOUNT = Flag("F1001", "unusual_amount", 0.75)
VELOCITY = Flag("F1002", "velocity_check", 0.6)
NEW_LOCATION = Flag("F1003", "new_geolocation", 0.8)
WATCHLIST = Flag("F1004", "watchlist_match", 0.95)
PATTERN = Flag("F1005", "pattern_anomaly", 0.7)
FLAGS = (UNUSUAL_AMOUNT, VELOCITY, NEW_LOCATION, WATCHLIST, PATTERN)


@dataclass(frozen=True)
class SegmentRules:
    """Customer segmentation thresholds. Months are calendar months."""

    high_value_total: float = 10_000
    new_user_months: int = 1
    inactive_months: int = 3
    credit_risk_score: int = 600
    loyal_days: int = 1825


@dataclass(frozen=True)
class FraudRules:
    """Fraud rule thresholds and constants. For a large watchlist, `watched_names` can be a single-column DataFrame."""

    amount_limit: float = 10_000
    velocity_limit: int = 5
    usual_location: str = "usual_location"
    watched_names: Sequence[str] | DataFrame = (
        "Watchlisted Name 1",
        "Watchlisted Name 2",
    )
    suspicious_type: str = "suspicious"

    velocity_hours: int = 24
    outlier_history: int = 5
    outlier_deviations: float = 3
    double_charge_minutes: int = 5
    travel_minutes: int = 60
    takeover_days: int = 7


DEFAULT_SEGMENT_RULES = SegmentRules()
DEFAULT_FRAUD_RULES = FraudRules()

# Time zone for load timestamps in the silver layer.
REPORTING_TIMEZONE = "Asia/Kolkata"


@dataclass(frozen=True)
class Settings:
    """User-configurable settings for a scheduled run."""

    segments: SegmentRules = DEFAULT_SEGMENT_RULES
    fraud: FraudRules = DEFAULT_FRAUD_RULES
    zone: str = REPORTING_TIMEZONE


DEFAULT_SETTINGS = Settings()
