"""Reference SQL of each job with the job's default parameters filled in.

Jobs whose result is a stored table use the SQL of the table they store (a layout,
merge or export changes no value), and the streaming jobs the SQL of the batch result
they must converge to.
"""

from __future__ import annotations

from panelkit.plans import reference_sql
from panelkit.presets import SAMPLE

_NORTH, _SOUTH = SAMPLE.regions
_FIRST_REGION = {"state": _NORTH.state, "names": _NORTH.counties}
_COHORT = {"year": SAMPLE.year, "candidate": SAMPLE.candidate}

# Job name -> (reference SQL file, parameters).
JOB_SQL: dict[str, tuple[str, dict]] = {
    "world_trend": ("world_trend", {}),
    "country_trend": ("country_trend", {}),
    "world_today_yesterday": ("world_today_yesterday", {}),
    "country_today_yesterday": ("country_today_yesterday", {"country": SAMPLE.country}),
    "country_share": ("country_share", {"country": SAMPLE.country}),
    "world_daily_change": ("world_daily_change", {}),
    "country_growth": ("country_growth", {}),
    "world_per_capita": ("world_per_capita", {}),
    "national_trend": ("national_trend", {}),
    "national_trend_excluding": ("national_trend_excluding", {"state": SAMPLE.excluded_state}),
    "state_history": ("state_history", {}),
    "hotspot_deaths": ("hotspot_deaths", {"names": SAMPLE.hotspot_states}),
    "state_new_cases": ("state_new_cases", {}),
    "state_new_deaths": ("state_new_deaths", {}),
    "state_case_growth": ("state_case_growth", {"as_of": SAMPLE.as_of}),
    "state_case_growth_smoothed": ("state_case_growth_smoothed", {}),
    "state_death_growth": ("state_death_growth", {"as_of": SAMPLE.as_of}),
    "state_change_7day_avg": ("state_change_7day_avg",
                              {"state": SAMPLE.state, "start": SAMPLE.range_start, "end": SAMPLE.range_end}),
    "all_states_7day_avg": ("all_states_7day_avg", {"start": SAMPLE.range_start, "end": SAMPLE.range_end}),
    "state_3day_totals": ("state_3day_totals", {}),
    "state_cases_crosstab": ("state_cases_crosstab", {"as_of": SAMPLE.as_of}),
    "state_deaths_crosstab": ("state_deaths_crosstab", {"as_of": SAMPLE.as_of}),
    "hotspot_deaths_crosstab": ("hotspot_deaths_crosstab", {"as_of": SAMPLE.as_of, "names": SAMPLE.hotspot_states}),
    "case_growth_crosstab": ("case_growth_crosstab", {"as_of": SAMPLE.as_of}),
    "case_growth_smoothed_crosstab": ("case_growth_smoothed_crosstab", {"as_of": SAMPLE.as_of}),
    "death_growth_crosstab": ("death_growth_crosstab", {"as_of": SAMPLE.as_of}),
    "county_new_cases": ("county_new_cases", {}),
    "county_7day_avg": ("county_7day_avg", {}),
    "top_growth_counties": ("top_growth_counties", {"day": SAMPLE.growth_day, "k": SAMPLE.top_k}),
    "report_revisions": ("report_revisions", {}),
    "national_weekly_new_cases": ("national_weekly_new_cases", {}),
    "states_from_counties": ("states_from_counties", {}),
    "county_3day_totals": ("county_3day_totals", {}),
    "county_history": ("county_history", {"state": SAMPLE.state}),
    "latest_county_rows": ("latest_county_rows", {"k": SAMPLE.latest_k}),
    "state_county_reconciliation": ("state_county_reconciliation", {}),
    "county_incidence": ("county_incidence", {"start": SAMPLE.range_start, "end": SAMPLE.range_end}),
    "county_source_coverage": ("county_source_coverage", {}),
    "county_outbreaks": ("county_outbreaks", {"threshold": 100, "gap": 14}),
    "reporting_delays": ("reporting_delays", {}),
    "place_codeless_cases": ("place_codeless_cases", {}),
    "allocate_tests": ("allocate_tests", {"tests": 1_000_000}),
    "cohort_lag": ("cohort_lag", {"year": SAMPLE.year}),
    "region_trend": ("region_trend", _FIRST_REGION),
    "region_trend_by_fips": ("region_trend_by_fips", _FIRST_REGION),
    "region_trend_by_county": ("region_trend_by_county",
                               {"state": SAMPLE.city_region.state, "names": SAMPLE.city_region.counties}),
    "watchlist_trend": ("watchlist_trend", {"pairs": SAMPLE.watchlist}),
    "region_series": ("region_series", {"label": _SOUTH.label, "state": _SOUTH.state, "names": _SOUTH.counties}),
    "region_cases_crosstab": ("region_cases_crosstab", {
        "as_of": SAMPLE.as_of,
        "label1": _NORTH.label, "state1": _NORTH.state, "names1": _NORTH.counties,
        "label2": _SOUTH.label, "state2": _SOUTH.state, "names2": _SOUTH.counties,
    }),
    "cohort_trend": ("cohort_trend", {**_COHORT, "as_of": SAMPLE.as_of}),
    "cohort_series": ("cohort_series", _COHORT),
    "winner_cohort_trends": ("winner_cohort_trends", {"year": SAMPLE.year}),
    "cohort_share_of_cases": ("cohort_share_of_cases", {"year": SAMPLE.year}),
    "cohort_per_capita": ("cohort_per_capita", {**_COHORT, "as_of": SAMPLE.as_of}),
    "cohort_deaths_crosstab": ("cohort_deaths_crosstab", {
        "as_of": SAMPLE.as_of, "year": SAMPLE.year,
        "label1": SAMPLE.cohort_labels[0], "candidate1": SAMPLE.candidate,
        "label2": SAMPLE.cohort_labels[1], "candidate2": SAMPLE.other_candidate,
    }),
    "election_results": ("election_results", {"year": SAMPLE.year}),
    "county_winners": ("county_winners", {"year": SAMPLE.year}),
    "counties_won_by": ("counties_won_by", _COHORT),
    "cohort_voters": ("cohort_voters", _COHORT),
    "total_gdp": ("total_gdp", {}),
    "cohort_gdp": ("cohort_gdp", _COHORT),
    "exposed_gdp": ("exposed_gdp", {"as_of": SAMPLE.as_of, "threshold": SAMPLE.threshold}),
    "gdp_share": ("gdp_share", _COHORT),
    "cohort_unemployment": ("cohort_unemployment", _COHORT),
    "watchlist_unemployment": ("watchlist_unemployment", {"pairs": SAMPLE.watchlist}),
    "total_population": ("total_population", {}),
    "region_population": ("region_population",
                          {"state": _NORTH.state, "suffixed_names": tuple(n + " County" for n in _NORTH.counties)}),
    "cohort_population": ("cohort_population", _COHORT),
    "county_profile": ("county_profile", {"as_of": SAMPLE.as_of, "year": SAMPLE.year}),
    "county_flips": ("county_flips", {}),
    "reload_all": ("reload_all", {}),
    "refresh_counties": ("refresh_counties", {}),
    "refresh_states": ("refresh_states", {}),
    "refresh_world": ("refresh_world", {}),
    "load_elections": ("load_elections", {}),
    "load_gdp": ("load_gdp", {}),
    "load_employment": ("load_employment", {}),
    "load_population": ("load_population", {}),
    "export_elections_csv": ("load_elections", {}),
    "layout_counties": ("refresh_counties", {}),
    "upsert_county_reports": ("refresh_counties", {}),
    "counties_as_known_at": ("counties_as_known_at", {"known_at": SAMPLE.known_at}),
    "state_rollup_materialize": ("states_from_counties", {}),
    "state_rollup_refresh": ("states_from_counties", {}),
    "state_rollup_stream": ("states_from_counties", {}),
    "county_increments_stream": ("county_new_cases", {}),
}


def job_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns with its default parameters."""
    sql_name, params = JOB_SQL[name]
    return reference_sql(sql_name, **params)
