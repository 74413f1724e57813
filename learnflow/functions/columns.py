"""Column expressions shared by the jobs.

Everything here builds a ``Column`` from built-in Spark functions, so it stays
inside whole-stage code generation and never leaves the JVM. Day arithmetic is
done on epoch numbers, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MILLIS_PER_DAY = 86_400_000

# Text that reads as a decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. Surrounding blanks allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Text that reads as a whole number.
WHOLE_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_seconds(ts: Column | str) -> Column:
    """UTC calendar date of an epoch in seconds."""
    return F.date_from_unix_date(F.floor(col_of(ts) / SECONDS_PER_DAY).cast("int"))


def day_of_millis(ts: Column | str) -> Column:
    """UTC calendar date of an epoch in milliseconds."""
    return F.date_from_unix_date(F.floor(col_of(ts) / MILLIS_PER_DAY).cast("int"))


def day_of_timestamp(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    return day_of_millis(F.unix_millis(col_of(ts)))


def day_start_text(day: Column | str) -> Column:
    """``yyyy-MM-dd 00:00:00`` for a date: the start of a one-day window."""
    return F.concat(col_of(day).cast("string"), F.lit(" 00:00:00"))


def day_end_text(day: Column | str) -> Column:
    """Start of the following day, the exclusive end of a one-day window."""
    return F.concat(F.date_add(col_of(day), 1).cast("string"), F.lit(" 00:00:00"))


def emit_millis() -> Column:
    """Emit time of a summary row, in epoch milliseconds."""
    return F.unix_millis(F.current_timestamp())


def read_decimal(text: Column | str) -> Column:
    """Double value of text that reads as a decimal number, else null.

    Words such as ``N/A``, empty text and null give null; ``NaN`` and
    ``Infinity`` are not decimal text and give null too.
    """
    t = col_of(text)
    return F.when(t.rlike(DECIMAL_TEXT), F.trim(t).try_cast("double"))


def read_whole(text: Column | str) -> Column:
    """Long value of text that reads as a whole number, else null."""
    t = col_of(text)
    return F.when(t.rlike(WHOLE_TEXT), F.trim(t).try_cast("long"))


def overlay(*maps: Column) -> Column:
    """Merge maps left to right; a key in a later map replaces an earlier one.

    ``map_concat`` alone raises on duplicate keys, so each map first drops the
    keys that a later map sets. Null maps count as empty.
    """
    parts = [F.coalesce(m, F.create_map().cast("map<string,string>")) for m in maps]
    out = []
    for i, m in enumerate(parts):
        later = parts[i + 1:]
        if later:
            m = F.map_filter(m, _not_in(later))
        out.append(m)
    return F.map_concat(*out) if len(out) > 1 else out[0]


def _not_in(later: list[Column]):
    def keep(k: Column, _v: Column) -> Column:
        hit = F.map_contains_key(later[0], k)
        for x in later[1:]:
            hit = hit | F.map_contains_key(x, k)
        return ~hit

    return keep


def single(key: str, value: Column) -> Column:
    """A one-entry ``map<string,string>``."""
    return F.create_map(F.lit(key), value.cast("string"))


def _utc_wall_clock(millis: Column) -> Column:
    """The UTC wall-clock time of an epoch in ms, as a zone-free timestamp."""
    base = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return base + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), millis / F.lit(1000.0))


def format_day(millis: Column | str) -> Column:
    """``yyyy-MM-dd`` of an epoch in ms, in UTC."""
    return F.date_format(_utc_wall_clock(col_of(millis)), "yyyy-MM-dd")


def format_datetime(millis: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch in ms, in UTC."""
    return F.date_format(_utc_wall_clock(col_of(millis)), "yyyy-MM-dd HH:mm:ss")


def day_to_epoch_millis(day_text: Column | str) -> Column:
    """Epoch ms of UTC midnight of a ``yyyy-MM-dd`` text; null for text that is not such a date."""
    t = col_of(day_text)
    day = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")).cast("date"))
    return F.unix_date(day).cast("long") * MILLIS_PER_DAY
