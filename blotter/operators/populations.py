"""The row populations the analyses are defined over.

* **current rows** -- one row per incident, its latest published version;
* **dated rows**   -- current rows with date text, area, offence type and
  arrest flag present and a date text that parses;
* **model rows**   -- dated rows that also name a police district;
* **located rows** -- rows whose latitude and longitude are both present and
  not NaN.

Different analyses use different populations on purpose, so their totals do
not reconcile; ``row_population_counts`` reports all of them side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.time import with_time_fields
from blotter.operators.versions import latest_versions

KEY = "incident_id"
VERSION = "updated_on"


def current_rows(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version per incident, keeping ``columns`` (all when None)."""
    if columns is not None:
        keep = [KEY] + [c for c in columns if c not in (KEY, VERSION)] + [VERSION]
        feed = feed.select(*keep)
    return latest_versions(feed, KEY, VERSION)


def with_event_fields(df: DataFrame, text: str = "date_text") -> DataFrame:
    """Add ``event_time`` (parsed, ``timestamp_ntz``) and its ``year``, ``month`` and ``hour``.

    The calendar fields come straight from the validated text, so a plan that
    uses only them never constructs the timestamp (Catalyst prunes it).
    """
    return with_time_fields(df, text)


def is_dated() -> Column:
    """Predicate of a dated row (needs ``event_time`` from :func:`with_event_fields`)."""
    return (F.col("date_text").isNotNull() & F.col("area").isNotNull()
            & F.col("primary_type").isNotNull() & F.col("arrest").isNotNull()
            & F.col("year").isNotNull())


def is_model_row() -> Column:
    return is_dated() & F.col("district").isNotNull()


def is_located() -> Column:
    return (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
            & ~F.isnan("latitude") & ~F.isnan("longitude"))


DATED_INPUTS = ["date_text", "area", "primary_type", "arrest"]
TIME_FIELDS = ["event_time", "year", "month", "hour"]


def _current_where(feed: DataFrame, columns: list[str], flag_inputs: list[str], flag: Column) -> DataFrame:
    """Current rows whose latest version satisfies ``flag``, keeping exactly ``columns``.

    Whether a version qualifies and its calendar fields are properties of the
    version itself, so both are computed on the raw rows, before the merge:
    the merge shuffle then carries a flag and the requested columns only
    (small integers instead of the date text), and the test is applied to the
    version that wins.
    """
    raw_columns = [c for c in columns if c not in TIME_FIELDS and c not in (KEY, VERSION)]
    raw = feed.select(KEY, VERSION, *dict.fromkeys(flag_inputs + raw_columns))
    staged = with_event_fields(raw).withColumn("_keep", flag)
    keep = [c for c in dict.fromkeys(columns) if c not in (KEY, VERSION)]
    merged = latest_versions(staged.select(KEY, *keep, "_keep", VERSION), KEY, VERSION)
    return merged.filter(F.col("_keep")).drop("_keep")


def dated_rows(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Dated rows of a raw feed with the ``columns`` a job needs (time fields included).

    ``columns=None`` keeps every column plus ``event_time``, ``year``, ``month`` and ``hour``.
    """
    if columns is None:
        return with_event_fields(current_rows(feed)).filter(is_dated())
    return _current_where(feed, columns, DATED_INPUTS, is_dated())


def dated_from_current(current: DataFrame) -> DataFrame:
    """Dated rows of a table that is already one current row per incident (such as the curated store)."""
    return with_event_fields(current).filter(is_dated())


def model_rows(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Model rows (dated rows with a non-null district) with the ``columns`` a job needs."""
    if columns is None:
        return dated_rows(feed).filter(F.col("district").isNotNull())
    return _current_where(feed, columns, DATED_INPUTS + ["district"], is_model_row())


def located_rows(df: DataFrame) -> DataFrame:
    return df.filter(is_located())
