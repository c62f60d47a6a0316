"""Readers and writers for the incident feed, the area profile and the lookups."""

from blotter.sources.csv import (
    read_area_profile_csv,
    read_incident_csv,
    write_area_profile_csv,
    write_incident_csv,
)
from blotter.sources.curated import IncidentStore
from blotter.sources.sinks import json_records, write_json_lines
from blotter.sources.tables import (
    INCIDENT_COLUMNS,
    INCIDENT_SCHEMA,
    Tables,
    read_area_profiles,
    read_incident_reports,
)

__all__ = [
    "INCIDENT_COLUMNS",
    "INCIDENT_SCHEMA",
    "IncidentStore",
    "Tables",
    "json_records",
    "read_area_profile_csv",
    "read_area_profiles",
    "read_incident_csv",
    "read_incident_reports",
    "write_area_profile_csv",
    "write_incident_csv",
    "write_json_lines",
]
