"""Output formats: the alert JSON message and the report line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelflow.functions.time import ROLLUP_WINDOW_DAYS, utc_date_of_seconds
from reelflow.schemas import ALERT

# Alert timestamps are UTC instants with milliseconds, e.g. 2024-01-05T00:00:00.000Z.
ALERT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
ALERT_JSON_OPTIONS = {
    "timestampFormat": ALERT_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}
ALERT_FIELDS = [f.name for f in ALERT.fields]
# Reading accepts any ISO-8601 instant (with or without fraction, Z or an offset).
ALERT_READ_OPTIONS = {"timeZone": "UTC"}

# Separator between report columns: a tab with a space on each side.
REPORT_SEPARATOR = " \t "


def alert_json(*cols: Column) -> Column:
    """One compact JSON object per alert, keys in alert field order.

    NULL fields are left out, strings are JSON-escaped with non-ASCII kept as
    is, and doubles are written so they read back as the same value.
    """
    if not cols:
        cols = tuple(F.col(c) for c in ALERT_FIELDS)
    return F.to_json(F.struct(*cols), ALERT_JSON_OPTIONS)


# A full ISO-8601 instant, with or without a fraction.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
# Types that a JSON number has as a variant.
NUMBER_PATTERN = "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"


def _json_type(variant: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def decode_alert(text: Column) -> Column:
    """Parse alert JSON text into an ``ALERT`` struct.

    A field that is absent, null, of another JSON type or not a valid
    instant is NULL while the other fields are still read; text that is not
    one complete JSON object gives NULL in every field. Unknown fields are
    ignored.
    """
    parsed = F.from_json(text, ALERT, ALERT_READ_OPTIONS)
    # The parser ignores what follows the object. As the first of two items
    # the text must be complete, with nothing behind it.
    variant = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    is_object = (
        _json_type(variant, "$[0]").startswith("OBJECT")
        & (F.try_variant_get(variant, "$[1]", "int") == 0)
        & F.try_variant_get(variant, "$[2]", "variant").isNull()
    )

    def of_string(field: str) -> Column:
        """The field where it is a JSON string; from_json also converts numbers."""
        return F.when(_json_type(variant, f"$[0].{field}") == F.lit("STRING"), parsed[field])

    def of_instant(field: str) -> Column:
        written = F.try_variant_get(variant, f"$[0].{field}", "string")
        return F.when(written.rlike(INSTANT_PATTERN), of_string(field))

    fields = {
        "period_start": of_instant("period_start"),
        "period_end": of_instant("period_end"),
        "title": of_string("title"),
        "movie_id": parsed["movie_id"],
        "rating_count": parsed["rating_count"],
        "avg_rating": F.when(_json_type(variant, "$[0].avg_rating").rlike(NUMBER_PATTERN), parsed["avg_rating"]),
    }
    return F.struct(
        *[
            F.when(is_object, expr).cast(f.dataType).alias(f.name)
            for f, expr in ((f, fields[f.name]) for f in ALERT.fields)
        ]
    )


def report_dates(window_start: Column) -> tuple[Column, Column]:
    """First day and last-plus-one day of a rollup window, as yyyy-MM-dd."""
    first = utc_date_of_seconds(window_start)
    return (
        F.date_format(first, "yyyy-MM-dd"),
        F.date_format(F.date_add(first, ROLLUP_WINDOW_DAYS), "yyyy-MM-dd"),
    )


def report_line(
    window_start: Column,
    movie_id: Column,
    title: Column,
    rating_count: Column,
    rating_sum: Column,
    unique_rating_count: Column,
) -> Column:
    """``from - to <TAB> title(movie_id) <TAB> count <TAB> sum <TAB> distinct``."""
    first, end = report_dates(window_start)
    return F.concat(
        first,
        F.lit(" - "),
        end,
        F.lit(REPORT_SEPARATOR),
        title,
        F.lit("("),
        movie_id,
        F.lit(")"),
        F.lit(REPORT_SEPARATOR),
        rating_count.cast("string"),
        F.lit(REPORT_SEPARATOR),
        rating_sum.cast("string"),
        F.lit(REPORT_SEPARATOR),
        unique_rating_count.cast("string"),
    )
