"""The data work: parsing, rollup, alerts, contract, report and side outputs."""

from reelflow.operators.anomalies import detect, encode_alerts, window_stats
from reelflow.operators.contract import accepted, check_rollup, rejected
from reelflow.operators.feed import alert_text, decode_alert_records, decode_alert_values
from reelflow.operators.parse import parse_rating_lines, parse_rating_records
from reelflow.operators.quality import dropped_ratings
from reelflow.operators.rollup import rating_rollup, rollup_groups

__all__ = [
    "accepted",
    "alert_text",
    "check_rollup",
    "decode_alert_records",
    "decode_alert_values",
    "detect",
    "dropped_ratings",
    "encode_alerts",
    "parse_rating_lines",
    "parse_rating_records",
    "rating_rollup",
    "rejected",
    "rollup_groups",
    "window_stats",
]
