"""The area profile: typing the delivered text table and unpivoting it by census period.

The profile is a fixed 77-area dimension.  It is read as text (the delivered
file carries a description row), the description row (null ``layer``) is
dropped, and every measure becomes a double with ``try_cast`` so that
malformed text is null, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.periods import CENSUS_PERIODS
from blotter.plans.sql import with_populations
from blotter.sources.tables import CENSUS_WINDOWS, Tables

PROFILE_COLUMNS = (["area", "area_name"]
                   + [f"population_{w}" for w in CENSUS_WINDOWS]
                   + [f"income_{w}" for w in CENSUS_WINDOWS])


def typed_profile(raw: DataFrame) -> DataFrame:
    """Typed profile: one row per area with eight double measures; description row dropped."""
    cols = [F.col("geoid").try_cast("int").alias("area"), F.col("area_name")]
    cols += [F.col(f"pop_{w}").try_cast("double").alias(f"population_{w}") for w in CENSUS_WINDOWS]
    cols += [F.col(f"pci_{w}").try_cast("double").alias(f"income_{w}") for w in CENSUS_WINDOWS]
    return raw.filter(F.col("layer").isNotNull()).select(*cols)


def profile_periods(profile: DataFrame, population_as_income: bool = False) -> DataFrame:
    """Unpivot a typed profile to one row per (area, period) with a census window.

    With ``population_as_income`` the three older periods take population as
    their income, reproducing a defect of an earlier version of this study so
    results can be compared with it.
    """
    entries = []
    for p in CENSUS_PERIODS:
        if p.census_window is None:
            continue
        income = f"income_{p.census_window}"
        if population_as_income and p.census_window != CENSUS_WINDOWS[0]:
            income = f"population_{p.census_window}"
        entries.append(F.struct(F.lit(p.label).alias("period"), F.lit(p.years).alias("years"),
                                F.col(f"population_{p.census_window}").alias("population"),
                                F.col(income).alias("income")))
    return profile.select("area", "area_name", F.inline(F.array(*entries)))


def read_area_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed area profile (77 rows)."""
    return typed_profile(Tables(spark, tables_dir).area_profiles())


def area_profile_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile unpivoted to (area, period) with that period's population and income."""
    return profile_periods(read_area_profiles(spark, tables_dir))


READ_AREA_PROFILES_SQL = with_populations("""
SELECT area, area_name,
       pop_2018_2022 AS population_2018_2022, pop_2014_2018 AS population_2014_2018,
       pop_2010_2014 AS population_2010_2014, pop_2006_2010 AS population_2006_2010,
       pci_2018_2022 AS income_2018_2022, pci_2014_2018 AS income_2014_2018,
       pci_2010_2014 AS income_2010_2014, pci_2006_2010 AS income_2006_2010
FROM profile
""")

AREA_PROFILE_BY_PERIOD_SQL = with_populations("""
SELECT area, area_name, '2018-2021' AS period, 4 AS years, pop_2018_2022 AS population, pci_2018_2022 AS income FROM profile
UNION ALL SELECT area, area_name, '2014-2017', 4, pop_2014_2018, pci_2014_2018 FROM profile
UNION ALL SELECT area, area_name, '2010-2013', 4, pop_2010_2014, pci_2010_2014 FROM profile
UNION ALL SELECT area, area_name, '2006-2009', 4, pop_2006_2010, pci_2006_2010 FROM profile
""")
