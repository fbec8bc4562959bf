"""Cleaning of published text exports into typed tables.

* Election returns: the token ``NA`` means 0 in the numeric fields (code, candidate votes,
  total votes) and stays text elsewhere; codes lose leading zeros.
* County GDP report export: title, unit, footnote and blank rows are dropped; ``(NA)``
  means 0; thousands separators are removed.

Validation is part of the projection: a value that is not a whole number raises inside
the job that writes the table, so a bad file fails its load without a separate pass and
before anything replaces the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^-?[0-9]+$"
DIGITS = r"^[0-9]+$"
# Digits optionally grouped by thousands commas: 1234567 or 1,234,567.
DIGITS_WITH_COMMAS = r"^[0-9]+(,[0-9]{3})*$"
# Leading and trailing white space, including tabs and line breaks.
SURROUNDING_SPACE = r"^\s+|\s+$"


def strip(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, SURROUNDING_SPACE, "")


def replace_token(col: str, token: str, value: str) -> Column:
    """``value`` where the field is exactly ``token``; the field unchanged otherwise."""
    return F.when(F.col(col) == F.lit(token), F.lit(value)).otherwise(F.col(col))


def whole_number(text: Column, what: str) -> Column:
    """Parse a whole number; any other non-NULL text fails the job."""
    return (
        F.when(text.isNull(), F.lit(None).cast("long"))
        .when(text.rlike(WHOLE_NUMBER), text.cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), text)).cast("long"))
    )


def typed_elections(raw: DataFrame) -> DataFrame:
    """Published county returns (all text) as the typed ``elections`` table, row for row."""
    sentinel = {c: replace_token(c, "NA", "0") for c in ("fips", "candidatevotes", "totalvotes")}
    return raw.select(
        whole_number(F.col("year"), "year").alias("year"),
        "state",
        F.col("state_po").alias("state_abbreviation"),
        "county",
        whole_number(sentinel["fips"], "fips").alias("fips"),
        "office",
        "candidate",
        "party",
        whole_number(sentinel["candidatevotes"], "candidatevotes").alias("votes"),
        whole_number(sentinel["totalvotes"], "totalvotes").alias("total_votes"),
        "version",
    )


def election_rows(raw: DataFrame, year: int) -> DataFrame:
    """Typed returns of one election year (``year`` compared as a number)."""
    return typed_elections(raw).filter(F.col("year") == F.lit(year))


def gdp_dollars(text: Column) -> Column:
    """GDP in thousands: ``(NA)`` is 0, commas are dropped, anything else fails the job."""
    return (
        F.when(text.isNull(), F.lit(None).cast("long"))
        .when(text == F.lit("(NA)"), F.lit(0).cast("long"))
        .when(text.rlike(DIGITS_WITH_COMMAS), F.regexp_replace(text, ",", "").cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit("GDP value is not a number: "), text)).cast("long"))
    )


def typed_gdp(raw: DataFrame) -> DataFrame:
    """The county GDP export as ``(fips bigint, county string, dollars bigint)``, data rows only.

    A data row is one whose code, without surrounding white space, is all ASCII digits.
    """
    code = strip("fips")
    return raw.filter(code.rlike(DIGITS)).select(
        code.cast("long").alias("fips"),
        strip("county").alias("county"),
        gdp_dollars(F.col("dollars")).alias("dollars"),
    )
