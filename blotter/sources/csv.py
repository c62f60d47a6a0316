"""Headered CSV exports of the incident feed and the area profile.

CSV is read with every column as text and the header binding columns *by
name* (a schema that lists a subset of columns would bind by position and
silently read the wrong ones), then cast with ``try_cast`` so malformed
values are null rather than errors.  Leading and trailing spaces are kept on
read and write: lookups match exact text, trailing spaces included.

Public exports write a null as an empty field, which makes null and the empty
string indistinguishable.  Pass the same ``null_value`` marker (such as
``\\N``) to writer and reader to keep the two apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.time import parse_event_time
from blotter.sources.tables import INCIDENT_SCHEMA, PROFILE_TEXT_COLUMNS

# Header names of the public incident export, in the order of the fixed schema.
INCIDENT_CSV_HEADERS = {
    "incident_id": "ID",
    "case_number": "Case Number",
    "date_text": "Date",
    "block": "Block",
    "primary_type": "Primary Type",
    "description": "Description",
    "location_description": "Location Description",
    "arrest": "Arrest",
    "domestic": "Domestic",
    "district": "District",
    "area": "Community Area",
    "source_year": "Year",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "updated_on": "Updated On",
}

_TEXT_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "mode": "PERMISSIVE",
    "escape": '"',
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Header names of the area profile export, in the order of the delivered table.
PROFILE_CSV_HEADERS = dict(zip(PROFILE_TEXT_COLUMNS, [
    "Layer", "Name", "GEOID",
    "POP_2018-2022", "POP_2014-2018", "POP_2010-2014", "POP_2006-2010",
    "PCI_2018-2022", "PCI_2014-2018", "PCI_2010-2014", "PCI_2006-2010",
]))


def _read_text_csv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    return spark.read.options(**_TEXT_OPTIONS).option("nullValue", null_value).csv(path)


def _write_text_csv(df: DataFrame, path: str, null_value: str = "") -> None:
    (df.write.mode("overwrite").options(**_TEXT_OPTIONS).option("quoteAll", "true")
       .option("nullValue", null_value).csv(path))


def read_incident_csv(spark: SparkSession, path: str,
                      headers: dict[str, str] = INCIDENT_CSV_HEADERS, null_value: str = "") -> DataFrame:
    """Read a headered incident CSV export into the fixed fifteen-column schema."""
    raw = _read_text_csv(spark, path, null_value)
    cols = []
    for field in INCIDENT_SCHEMA.fields:
        text = F.col(f"`{headers[field.name]}`")
        if field.name == "updated_on":
            iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"),
                         text.try_cast("timestamp_ntz"))
            value = F.coalesce(parse_event_time(text), iso)  # exports write it like the event's date
        elif field.dataType.simpleString() == "string":
            value = text
        elif field.dataType.simpleString() == "boolean":
            value = F.lower(text).try_cast("boolean")
        else:
            value = text.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def write_incident_csv(df: DataFrame, path: str, headers: dict[str, str] = INCIDENT_CSV_HEADERS,
                       null_value: str = "") -> None:
    """Write incident rows as a headered CSV folder, keeping padding and commas in text."""
    out = df.select(*[F.col(c).cast("string").alias(h) for c, h in headers.items()])
    _write_text_csv(out, path, null_value)


def read_area_profile_csv(spark: SparkSession, path: str,
                          headers: dict[str, str] = PROFILE_CSV_HEADERS, null_value: str = "") -> DataFrame:
    """Read the area profile CSV as text columns named as the profile table (description row kept)."""
    raw = _read_text_csv(spark, path, null_value)
    return raw.select(*[F.col(f"`{h}`").alias(c) for c, h in headers.items()])


def write_area_profile_csv(df: DataFrame, path: str, headers: dict[str, str] = PROFILE_CSV_HEADERS,
                           null_value: str = "") -> None:
    """Write the text profile table as a headered CSV folder."""
    out = df.select(*[F.col(c).cast("string").alias(h) for c, h in headers.items()])
    _write_text_csv(out, path, null_value)
