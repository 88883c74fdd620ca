"""Column expressions shared by the operators."""

from reelflow.functions.formats import alert_json, decode_alert, report_line
from reelflow.functions.text import (
    before_first_comma,
    comma_fields,
    decode_utf8,
    field,
    lenient_int,
    only_commas,
    strict_date_timestamp,
    strip_line_break,
    trimmed_int,
)
from reelflow.functions.time import (
    ROLLUP_WINDOW_SECONDS,
    day_start,
    epoch_day,
    utc_date_of_seconds,
    window_start_seconds,
)

__all__ = [
    "ROLLUP_WINDOW_SECONDS",
    "alert_json",
    "before_first_comma",
    "comma_fields",
    "day_start",
    "decode_alert",
    "decode_utf8",
    "epoch_day",
    "field",
    "lenient_int",
    "only_commas",
    "report_line",
    "strict_date_timestamp",
    "strip_line_break",
    "trimmed_int",
    "utc_date_of_seconds",
    "window_start_seconds",
]
