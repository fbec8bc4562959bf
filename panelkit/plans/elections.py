"""County election results, winners and candidate cohorts.

Values are read as the election load cleans them: ``NA`` in the code or vote fields
means 0 and codes lose leading zeros.  A county's winner is the candidate of its single
row with the most votes (votes are compared per row, not summed across parties); ties go
to the greatest candidate name in binary order, so the result never depends on input
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.cleaning import election_rows, typed_elections

COUNTY_GROUP = ["year", "state", "county", "fips"]


def election_results(elections: DataFrame, year: int = 2016) -> DataFrame:
    """One year's distinct (state, county, votes, candidate) rows, by state and county."""
    return (
        election_rows(elections, year)
        .select("state", "county", "votes", "candidate")
        .distinct()
        .orderBy("state", "county", F.col("votes").desc(), "candidate")
    )


def winners_by(rows: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group``: ``winner`` (most votes, ties to the greatest name) and ``winning_votes``.

    ``max`` over ``struct(votes, candidate)`` is the arg-max with the tie-break built in; it
    is order-independent and combines on the map side.
    """
    pick = F.max(F.struct(F.col("votes"), F.col("candidate"))).alias("_w")
    return rows.groupBy(*group).agg(pick).select(
        *group, F.col("_w.candidate").alias("winner"), F.col("_w.votes").alias("winning_votes")
    )


def county_winners(elections: DataFrame, year: int = 2016) -> DataFrame:
    """The winner and winning vote count of every (year, state, county, fips) group."""
    return winners_by(election_rows(elections, year), COUNTY_GROUP).orderBy("year", "state", "county", "fips")


def counties_won_by(elections: DataFrame, candidate: str, year: int = 2016) -> DataFrame:
    """The county groups whose winner is ``candidate``: the cohort of the cohort analyses."""
    won = winners_by(election_rows(elections, year), COUNTY_GROUP).filter(F.col("winner") == F.lit(candidate))
    return won.orderBy("year", "state", "county", "fips")


def cohort_fips(elections: DataFrame, candidate: str, year: int = 2016) -> DataFrame:
    """Codes of the counties ``candidate`` won (code 0, from ``NA``, matches no county report)."""
    won = winners_by(election_rows(elections, year), COUNTY_GROUP).filter(F.col("winner") == F.lit(candidate))
    return won.select("fips")


def winner_assignment(elections: DataFrame, year: int = 2016) -> DataFrame:
    """Distinct (fips, winner): a code in several groups belongs to each winner once."""
    return winners_by(election_rows(elections, year), COUNTY_GROUP).select("fips", "winner").distinct()


def cohort_voters(elections: DataFrame, candidate: str, year: int = 2016) -> DataFrame:
    """All votes cast in the counties ``candidate`` won, each county's total counted once.

    Groups are (state, county, fips, total_votes): the county total repeats on every
    candidate row, so it is summed once per group after the winner filter.
    """
    groups = winners_by(election_rows(elections, year), ["state", "county", "fips", "total_votes"])
    return groups.filter(F.col("winner") == F.lit(candidate)).agg(F.sum("total_votes").alias("total_votes"))


def county_flips(elections: DataFrame) -> DataFrame:
    """Counties whose winning party differs from that of the election before.

    A county is followed by its code, so a new spelling of its name is no change; code 0 is no county.  The winning row
    is the one with the most votes; ties go to the greatest candidate, then party, state and county.
    """
    won = F.max(F.struct("votes", "candidate", "party", "state", "county")).alias("won")
    winners = typed_elections(elections).filter(F.col("fips") != 0).groupBy("year", "fips").agg(won)
    earlier = Window.partitionBy("fips").orderBy("year")
    return winners.select(
        "year", "fips", "won.state", "won.county", "won.party",
        F.lag("year").over(earlier).alias("previous_year"), F.lag("won.party").over(earlier).alias("previous_party"),
    ).filter(F.col("previous_year").isNotNull() & ~F.col("party").eqNullSafe(F.col("previous_party")))
