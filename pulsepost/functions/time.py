"""Event-time parsing and calendar helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as posts carry it: date, a space or 'T', time, an optional
# fraction of up to six digits and an optional 'Z' or +HH:MM / -HH:MM zone.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """created_at text to a TIMESTAMP instant; NULL for NULL or unparseable text.

    Text without a zone is in UTC, so the result never depends on the session
    time zone, and ``try_cast`` turns impossible dates such as month 13 into NULL
    instead of raising under ANSI mode.
    """
    t = _col(text)
    zoned = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    return F.when(t.rlike(ISO_DATETIME), F.when(zoned, t).otherwise(F.concat(t, F.lit("Z"))).try_cast("timestamp"))


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP, computed from epoch micros (session-zone free)."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def format_utc_created_at(ts) -> Column:
    """Render an instant as 'yyyy-MM-dd HH:mm:ss[.ffffff]+00:00' in UTC.

    The six-digit fraction appears only when it is not zero, the way a
    Python ``datetime`` prints itself.
    """
    t = _col(ts)
    micros = F.unix_micros(t)
    seconds = F.floor(micros / F.lit(1_000_000))
    frac = micros - seconds * F.lit(1_000_000)
    # Without a zone there are no clock changes to step over.
    utc_wall = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    wall = F.date_format(utc_wall, "yyyy-MM-dd HH:mm:ss")
    return F.when(
        t.isNotNull(),
        F.concat(
            wall,
            F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit("")),
            F.lit("+00:00"),
        ),
    )
