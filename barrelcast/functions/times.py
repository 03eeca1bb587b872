"""Time parsing and rendering. All times are UTC; the session zone is pinned to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times on the wire: yyyy-MM-dd HH:mm:ss, optional fraction, optional T, optional Z.
EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$"
REPORT_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Indonesian month names, January to December, as printed on rate pages.
INDONESIAN_MONTHS = [
    "januari", "februari", "maret", "april", "mei", "juni",
    "juli", "agustus", "september", "oktober", "november", "desember",
]

_ID_DATE = r"^([0-9]{1,2}) +(\p{L}+) +([0-9]{4})$"

MESSAGE_FORMAT = "yyyy-MM-dd HH:mm:ss"
REPORT_FORMAT = "dd MMMM, yyyy"


def event_time(c: Column) -> Column:
    """Wire time to a timestamp, cut to the microsecond; anything else is null, never an error."""
    normal = F.regexp_replace(F.regexp_replace(c, "T", " "), r"(\.[0-9]{6})[0-9]*Z?$|Z$", "$1")
    return F.when(c.rlike(EVENT_TIME), F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))


def message_time(c: Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` as used in FX quote messages."""
    return F.try_to_timestamp(c, F.lit(MESSAGE_FORMAT))


def report_timestamp(c: Column) -> Column:
    """Volume CSV time text: a date (midnight) or a date with time; other forms are null."""
    ok = F.coalesce(c.rlike(REPORT_DAY), F.lit(False))
    parsed = F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd")),
    )
    return F.when(ok, parsed)


def report_day(c: Column) -> Column:
    return F.to_date(report_timestamp(c))


def date_parts(ts: Column) -> dict[str, Column]:
    """``year``, ``month`` and ``day`` columns used as the store's partition keys."""
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}


def render_message_time(ts: Column) -> Column:
    return F.date_format(ts, MESSAGE_FORMAT)


def render_report_time(ts: Column) -> Column:
    return F.date_format(ts, REPORT_FORMAT)


def indonesian_date(c: Column) -> Column:
    """``17 Desember 2024`` -> date; unknown month names or impossible dates give null."""
    text = F.lower(F.trim(c))
    day = F.regexp_extract(text, _ID_DATE, 1)
    name = F.regexp_extract(text, _ID_DATE, 2)
    year = F.regexp_extract(text, _ID_DATE, 3)
    months = F.create_map(*[x for i, m in enumerate(INDONESIAN_MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    month = F.element_at(months, name)
    iso = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(_ID_DATE) & month.isNotNull(), F.to_date(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd"))))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")
