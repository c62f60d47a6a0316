"""Parsing of the feed's 12-hour US date text and calendar naming.

The feed writes event times as ``MM/dd/yyyy hh:mm:ss a`` wall-clock text with
no zone.  Parsing validates the text's layout and calendar fields with plain
built-in expressions, so that

* only two-digit fields, a four-digit year and an upper-case ``AM``/``PM``
  with nothing around them are accepted (ISO text, padded text and
  single-digit fields give null);
* impossible dates (``02/30``), hour ``00`` and minute ``60`` give null
  instead of raising under ANSI mode (every constructor only ever sees
  validated fields);
* the result is a ``timestamp_ntz`` that never shifts across a daylight
  saving gap, whatever the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted date text: MM/dd/yyyy hh:mm:ss followed by AM or PM.
DATE_TEXT_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M\z"

# English month names, January first.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]


@dataclass(frozen=True)
class ParsedTime:
    """Columns of a parsed date text: ``valid`` and the 24-hour wall-clock fields."""

    valid: Column
    year: Column
    month: Column
    day: Column
    hour: Column
    minute: Column
    second: Column

    def timestamp(self) -> Column:
        """The wall-clock time as ``timestamp_ntz`` (null when not valid)."""
        return F.when(self.valid, F.make_timestamp_ntz(self.year, self.month, self.day, self.hour,
                                                       self.minute, self.second))


def days_in_month(year: Column, month: Column) -> Column:
    """Length of a Gregorian month (month 1-12), by integer arithmetic."""
    leap = ((year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))).cast("int")
    return F.when(month == 2, 28 + leap).otherwise(30 + ((month + F.floor(month / 8)) % 2))


_FIELDS = {"year": (7, 4), "month": (1, 2), "day": (4, 2), "clock": (12, 2), "minute": (15, 2), "second": (18, 2)}


def _fields_valid(f: dict[str, Column], shape_ok: Column) -> Column:
    valid = (shape_ok & (f["year"] >= 1) & f["month"].between(1, 12)
             & f["day"].between(1, 31) & (f["day"] <= days_in_month(f["year"], f["month"]))
             & f["clock"].between(1, 12) & (f["minute"] <= 59) & (f["second"] <= 59))
    return F.coalesce(valid, F.lit(False))


def parse_time_fields(text: Column | str) -> ParsedTime:
    """Validate ``MM/dd/yyyy hh:mm:ss AM`` text and cut out its fields.

    One regular-expression test checks the layout; the fields are then read by
    fixed position and checked as a calendar time with integer arithmetic
    (month 1-12, day within the month, clock hour 1-12, minute and second
    0-59).
    """
    text = F.col(text) if isinstance(text, str) else text
    f = {k: F.substring(text, a, n).try_cast("int") for k, (a, n) in _FIELDS.items()}
    valid = _fields_valid(f, text.rlike(DATE_TEXT_PATTERN))
    hour = (f["clock"] % 12) + F.when(F.substring(text, 21, 2) == "PM", 12).otherwise(0)
    return ParsedTime(valid, f["year"], f["month"], f["day"], hour, f["minute"], f["second"])


def with_time_fields(df: DataFrame, text: str, prefix: str = "") -> DataFrame:
    """Add ``event_time`` and its ``year``, ``month`` and ``hour`` (names prefixed by ``prefix``).

    The text's fields are first added as columns of their own, so Catalyst
    evaluates each once per row instead of inlining it into every use; a
    query that needs only year, month or hour never builds the timestamp,
    which is the expensive step.
    """
    tmp = {f"_tf_{k}": F.substring(F.col(text), a, n).try_cast("int") for k, (a, n) in _FIELDS.items()}
    tmp["_tf_pm"] = F.substring(F.col(text), 21, 2) == "PM"
    tmp["_tf_shape"] = F.col(text).rlike(DATE_TEXT_PATTERN)
    staged = df.withColumns(tmp)
    f = {k: F.col(f"_tf_{k}") for k in _FIELDS}
    staged = staged.withColumn("_tf_valid", _fields_valid(f, F.col("_tf_shape")))
    valid = F.col("_tf_valid")
    hour = (f["clock"] % 12) + F.when(F.col("_tf_pm"), 12).otherwise(0)
    out = staged.withColumns({
        f"{prefix}event_time": F.when(valid, F.make_timestamp_ntz(f["year"], f["month"], f["day"], hour,
                                                                  f["minute"], f["second"])),
        f"{prefix}year": F.when(valid, f["year"]),
        f"{prefix}month": F.when(valid, f["month"]),
        f"{prefix}hour": F.when(valid, hour),
    })
    return out.drop(*tmp, "_tf_valid")


def parse_event_time(text: Column | str) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM`` text to ``timestamp_ntz``; null when it does not match.

    Accepted: two-digit fields, a four-digit year and an upper-case ``AM`` or
    ``PM`` with nothing around them, naming a real calendar time.
    """
    return parse_time_fields(text).timestamp()


def month_name(month: Column | str) -> Column:
    """English name of a month number 1-12; null for anything else."""
    month = F.col(month) if isinstance(month, str) else month
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(month.between(1, 12), F.element_at(names, month.cast("int")))


def epoch_micros(ntz: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` wall-clock time, in any session zone.

    The wall-clock fields are rebuilt as a UTC instant, so differences between
    two such values never gain or lose a daylight-saving hour.
    """
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    utc = F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                           F.date_part(F.lit("SECOND"), c), F.lit("UTC"))
    return F.unix_micros(utc)
