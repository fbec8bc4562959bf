"""Named regions, watchlists and parameter sets.

Two kinds of presets live here:

* Regions, watchlist, candidates and hot-spot states for the public US COVID-19 data (county names as the
  case feed spells them).  The watchlist has ``Saulk`` for Sauk, which matches nothing in that feed.
* ``SAMPLE`` holds parameters for the invented example feed described in the README.
  Jobs use them as defaults so that every job runs meaningfully out of the box; pass
  your own values for other data.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Region:
    """A named region: a list of county names within one state."""

    label: str
    state: str
    counties: tuple[str, ...]


# Regions of the public US case data, for the region jobs.
NORTHERN_CALIFORNIA = Region(
    "Northern California", "California", ("San Francisco", "Santa Clara", "Alameda", "Marin", "San Mateo", "Contra Costa"),
)
SOUTHERN_CALIFORNIA = Region(
    "Southern California", "California", ("Los Angeles", "Ventura", "Orange", "San Bernardino", "Riverside"),
)
NEW_YORK_CITY = Region(
    "New York City", "New York", ("New York City", "Manhattan", "Bronx", "Brooklyn", "Queens", "Staten Island"),
)
# Battleground watchlist: (county, state) pairs.
BATTLEGROUND_COUNTIES = (
    ("Erie", "Pennsylvania"),
    ("Saulk", "Wisconsin"),
    ("Muskegon", "Michigan"),
    ("Maricopa", "Arizona"),
    ("Tarrant", "Texas"),
    ("New Hanover", "North Carolina"),
    ("Peach", "Georgia"),
    ("Washington", "Minnesota"),
    ("Hillsborough", "New Hampshire"),
    ("Lincoln", "Maine"),
)
# Election year and cohort candidates, as spelled in the published returns.
US_ELECTION_YEAR = 2016
US_CANDIDATES = ("Donald Trump", "Hillary Clinton")
# Hot-spot states of the death queries.
US_HOTSPOT_STATES = ("Louisiana", "Georgia", "Michigan", "Florida")


@dataclass(frozen=True)
class Parameters:
    """One consistent set of parameters for the analyses."""

    as_of: dt.date
    year: int
    candidate: str
    other_candidate: str
    state: str
    excluded_state: str
    country: str
    regions: tuple[Region, Region]
    city_region: Region
    watchlist: tuple[tuple[str, str], ...]
    hotspot_states: tuple[str, ...]
    threshold: int
    range_start: dt.date
    range_end: dt.date
    growth_day: dt.date
    top_k: int
    latest_k: int
    known_at: dt.datetime
    cutoff: dt.datetime
    layout_buckets: int = 2
    cohort_labels: tuple[str, str] = field(default=("winner_a", "winner_b"))


_SAMPLE_STATE = "Upper Maria Springs"

# Parameters for the invented example feed: its busiest state and counties present at
# every size, the two major candidates of 2016, and an as-of date the morning after the
# feed's last report date (2022-12-31).  Region and watchlist entries that do not occur
# in the feed are deliberate: an unmatched member is not an error.
SAMPLE = Parameters(
    as_of=dt.date(2023, 1, 1),
    year=2016,
    candidate="Avery Old Ségurée Springs",
    other_candidate="Morgan Old Glenia",
    state=_SAMPLE_STATE,
    excluded_state=_SAMPLE_STATE,
    country="New Oakland Valley",
    regions=(
        Region("North", _SAMPLE_STATE, ("Upper Østerland", "Upper Everland", "Upper Grayland", "Upper Ironland")),
        Region("South", _SAMPLE_STATE, ("Upper Dunmoreland", "Upper Frostland", "Upper Hartland", "Upper Juniland")),
    ),
    city_region=Region("City", _SAMPLE_STATE, ("Springs City", "Springs City North", "Springs City South")),
    watchlist=(
        ("Upper Østerland", _SAMPLE_STATE),
        ("Upper Hartridge Falls", "Port Thorncrest Springs"),
        ("Old Pelcrest Springs", "West Zenée Springs"),
        ("New Torero Falls", "Lower Valville-sur-Lac Springs"),
        ("Unknown", "Port Hartia Falls"),
        ("Upper Hartridge Falls", _SAMPLE_STATE),
    ),
    hotspot_states=(_SAMPLE_STATE, "Port Thorncrest Springs", "West Zenée Springs", "Calton Valley", "Atlantis"),
    threshold=100,
    range_start=dt.date(2022, 11, 1),
    range_end=dt.date(2022, 12, 15),
    growth_day=dt.date(2022, 12, 31),
    top_k=25,
    latest_k=25,
    known_at=dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc),
    cutoff=dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc),
)
