"""Shared DuckDB SQL fragments that restate the populations declaratively.

The analyses' SQL statements (the ``*_SQL`` constants beside each job) are
written for DuckDB over views named after the input tables.  Tests run them on
small tables and compare with the Spark jobs; it is never executed by the
library itself.
"""

# Current rows, parsed event time, dated rows and model rows as CTEs.
POPULATIONS_SQL = r"""
current_rows AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) = 1
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
                THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END AS event_time
    FROM current_rows
),
timed AS (
    SELECT *,
           CAST(year(event_time) AS INTEGER) AS year,
           CAST(month(event_time) AS INTEGER) AS month,
           CAST(hour(event_time) AS INTEGER) AS hour
    FROM parsed
),
dated AS (
    SELECT * FROM timed
    WHERE date_text IS NOT NULL AND area IS NOT NULL AND primary_type IS NOT NULL
      AND arrest IS NOT NULL AND event_time IS NOT NULL
),
model AS (SELECT * FROM dated WHERE district IS NOT NULL),
offence AS (
    SELECT primary_type, min(short_label) AS short_label, min(long_label) AS long_label
    FROM offence_categories GROUP BY primary_type
),
tiers AS (SELECT description, min(tier) AS tier FROM theft_tiers GROUP BY description),
places AS (
    SELECT location_description, arg_min(category, position) AS category
    FROM location_categories GROUP BY location_description
),
profile AS (
    SELECT TRY_CAST(geoid AS INTEGER) AS area, area_name,
           TRY_CAST(pop_2018_2022 AS DOUBLE) AS pop_2018_2022,
           TRY_CAST(pop_2014_2018 AS DOUBLE) AS pop_2014_2018,
           TRY_CAST(pop_2010_2014 AS DOUBLE) AS pop_2010_2014,
           TRY_CAST(pop_2006_2010 AS DOUBLE) AS pop_2006_2010,
           TRY_CAST(pci_2018_2022 AS DOUBLE) AS pci_2018_2022,
           TRY_CAST(pci_2014_2018 AS DOUBLE) AS pci_2014_2018,
           TRY_CAST(pci_2010_2014 AS DOUBLE) AS pci_2010_2014,
           TRY_CAST(pci_2006_2010 AS DOUBLE) AS pci_2006_2010
    FROM area_profiles WHERE layer IS NOT NULL
)
"""


def with_populations(body: str) -> str:
    """Prefix a query body with the population CTEs."""
    return "WITH " + POPULATIONS_SQL.strip() + "\n" + body.strip()
