"""Column expressions built only from Spark built-ins, so they stay in codegen."""

from pulsepost.functions.payload import payload_problem, payload_text
from pulsepost.functions.text import clean_text, code_points, sentiment_name
from pulsepost.functions.time import format_utc_created_at, parse_event_time, utc_date

__all__ = [
    "clean_text",
    "code_points",
    "format_utc_created_at",
    "parse_event_time",
    "payload_problem",
    "payload_text",
    "sentiment_name",
    "utc_date",
]
