"""Declared schemas of every table the jobs read or write.

Feeds are read with these schemas and never inferred.  ``*_RAW`` schemas describe text
exports as published (every field a string); the typed schemas are what the load jobs
produce from them.
"""

from pyspark.sql import types as T

_D, _S, _L, _F, _TS = T.DateType(), T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COUNTIES = _schema(
    ("date", _D), ("county", _S), ("state", _S), ("fips", _L),
    ("cases", _L), ("deaths", _L), ("loaded_at", _TS),
)
STATES = _schema(
    ("date", _D), ("state", _S), ("fips", _L), ("cases", _L), ("deaths", _L), ("loaded_at", _TS),
)
WORLD = _schema(
    ("date", _D), ("country", _S), ("province", _S), ("latitude", _F), ("longitude", _F),
    ("cases", _L), ("recovered", _L), ("deaths", _L),
)
CITIES = _schema(("city", _S), ("latitude", _F), ("longitude", _F), ("country", _S), ("population", _L))
EMPLOYMENT = _schema(
    ("fips", _L), ("date", _D), ("population", _L), ("employed", _L),
    ("unemployed", _L), ("unemploymentrate", _F),
)
POPULATION = _schema(
    ("statecode", _L), ("countycode", _L), ("fips", _L), ("state", _S), ("county", _S),
    ("population2010", _L), ("population2019", _L),
)
GDP_RAW = _schema(("fips", _S), ("county", _S), ("dollars", _S))
GDP = _schema(("fips", _L), ("county", _S), ("dollars", _L))
ELECTIONS_RAW = _schema(
    ("year", _S), ("state", _S), ("state_po", _S), ("county", _S), ("fips", _S), ("office", _S),
    ("candidate", _S), ("party", _S), ("candidatevotes", _S), ("totalvotes", _S), ("version", _S),
)
ELECTIONS = _schema(
    ("year", _L), ("state", _S), ("state_abbreviation", _S), ("county", _S), ("fips", _L),
    ("office", _S), ("candidate", _S), ("party", _S), ("votes", _L), ("total_votes", _L),
    ("version", _S),
)

# The feeds as they arrive, by table name.
FEEDS: dict[str, T.StructType] = {
    "counties": COUNTIES,
    "states": STATES,
    "world": WORLD,
    "world_static_data": CITIES,
    "employment": EMPLOYMENT,
    "population": POPULATION,
    "gdp": GDP_RAW,
    "elections": ELECTIONS_RAW,
}

# The stored daily rollup of county reports per state.
STATE_ROLLUP = _schema(("state", _S), ("day", _D), ("cases", _L), ("deaths", _L))

# Daily new cases and deaths per county, and the dates on which each county reported.
COUNTY_INCREMENTS = _schema(("date", _D), ("state", _S), ("county", _S), ("fips", _L), ("new_cases", _L), ("new_deaths", _L))
REPORT_DATES = _schema(("state", _S), ("county", _S), ("bucket", _L), ("dates", T.ArrayType(_D)))

# Current-report columns: the stored county and state tables keep these, in this order.
COUNTY_REPORT_COLUMNS = ["date", "county", "state", "fips", "cases", "deaths", "loaded_at"]
STATE_REPORT_COLUMNS = ["date", "state", "fips", "cases", "deaths", "loaded_at"]
