"""Edge cases of the operators and analyses on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.functions import growth_pct, growth_pct_smoothed, round_whole, time_bucket
from panelkit.operators.cohorts import in_cohort
from panelkit.operators.current import current_county_reports, latest_reports
from panelkit.operators.reshape import recent_crosstab
from panelkit.operators.series import moving_average, with_increments
from panelkit.plans import elections as el
from panelkit.plans import economy, states as st
from panelkit.plans.counties import county_new_cases, latest_county_rows
from panelkit.sources.cleaning import typed_elections, typed_gdp

D = dt.date
TS = dt.datetime


def counties_df(spark, rows):
    return spark.createDataFrame(rows, schemas.COUNTIES)


def test_current_report_prefers_latest_load_then_cases_then_deaths(spark):
    t1, t2 = TS(2020, 4, 2, 1), TS(2020, 4, 3, 1)
    rows = [
        (D(2020, 4, 1), "Yuma", "Arizona", 4027, 10, 1, t1),
        (D(2020, 4, 1), "Yuma", "Arizona", 4027, 12, None, t2),
        (D(2020, 4, 1), "Yuma", "Arizona", 4027, 12, 0, t2),
        (D(2020, 4, 1), "Yuma", "Arizona", 4027, 11, 5, t2),
        (D(2020, 4, 1), "Yuma", "Colorado", 8125, 3, 0, t1),
        (D(2020, 4, 1), "Yuma", "Colorado", 8125, 3, 0, t1),
    ]
    got = {(r.state, r.cases, r.deaths) for r in current_county_reports(counties_df(spark, rows)).collect()}
    assert got == {("Arizona", 12, 0), ("Colorado", 3, 0)}


def test_current_report_is_idempotent_and_order_free(spark):
    rows = [(D(2020, 4, d % 5 + 1), f"C{d % 3}", "S", d % 3, d, d % 2, TS(2020, 5, 1, d % 4)) for d in range(40)]
    df = counties_df(spark, rows)
    once = current_county_reports(df)
    twice = current_county_reports(once)
    shuffled = current_county_reports(counties_df(spark, list(reversed(rows))))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())


def test_latest_reports_null_deaths_lowest(spark):
    df = spark.createDataFrame([(1, 5, None, TS(2020, 1, 1)), (1, 5, 0, TS(2020, 1, 1))],
                               "k int, cases long, deaths long, loaded_at timestamp")
    assert latest_reports(df, ["k"]).collect()[0].deaths == 0


@pytest.mark.parametrize("day,width,expected", [
    (D(2020, 4, 1), 30, D(2020, 3, 18)),
    (D(2000, 1, 2), 3, D(1999, 12, 31)),
    (D(2000, 1, 3), 7, D(2000, 1, 3)),
    (D(2023, 2, 1), 30, D(2023, 2, 1)),
    (D(2023, 3, 1), 30, D(2023, 2, 1)),
])
def test_time_bucket(spark, day, width, expected):
    df = spark.createDataFrame([(day,)], "d date")
    assert df.select(time_bucket("d", width)).first()[0] == expected


# Growth on 2020-04-01 from previous-day cases (published results, plus the smoothed form).
GOLDEN_GROWTH = [
    ("Northern Mariana Islands", 2, 6, 200, 133),
    ("Tennessee", 1834, 2440, 33, 33),
    ("Nebraska", 193, 249, 29, 29),
    ("Oklahoma", 566, 719, 27, 27),
    ("Idaho", 526, 669, 27, 27),
    ("Louisiana", 5237, 6424, 23, 23),
    ("Michigan", 7630, 9293, 22, 22),
    ("Virginia", 1250, 1511, 21, 21),
    ("Puerto Rico", 239, 286, 20, 20),
    ("South Carolina", 1083, 1293, 19, 19),
]


def test_growth_golden(spark):
    rows = []
    for i, (state, prev, cur, _, _) in enumerate(GOLDEN_GROWTH):
        rows.append((D(2020, 3, 31), state, i, prev, 0, TS(2020, 4, 1)))
        rows.append((D(2020, 4, 1), state, i, cur, 0, TS(2020, 4, 2)))
    states = spark.createDataFrame(rows, schemas.STATES)
    plain = {r.state: r.rate_of_change for r in st.state_case_growth(states, D(2020, 4, 2)).collect()
             if r.day == D(2020, 4, 1)}
    smooth = {r.state: r.rate_of_change for r in st.state_case_growth_smoothed(states).collect()
              if r.time == D(2020, 4, 1)}
    for state, _, _, w4, w5 in GOLDEN_GROWTH:
        assert plain[state] == w4
        assert smooth[state] == w5


@pytest.mark.parametrize("prev,cur,plain,smoothed", [
    (0, 3, None, 300), (200, 205, 3, 2), (200, 195, -3, -2), (2, 6, 200, 133), (None, 5, None, None),
])
def test_growth_formulas(spark, prev, cur, plain, smoothed):
    df = spark.createDataFrame([(prev, cur)], "p long, c long")
    got = df.select(growth_pct("c", "p"), growth_pct_smoothed("c", "p")).first()
    assert tuple(got) == (plain, smoothed)


def test_round_halves_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.4999,)], "x double")
    assert [r[0] for r in df.select(round_whole("x")).collect()] == [3, -3, 0]


def test_increments_keep_negatives_and_ignore_gaps(spark):
    df = spark.createDataFrame([("a", D(2020, 1, 1), 10), ("a", D(2020, 1, 2), 15), ("a", D(2020, 1, 9), 12)],
                               "e string, date date, m long")
    got = [r.inc for r in with_increments(df, {"inc": "m"}, ["e"]).orderBy("date").collect()]
    assert got == [None, 5, -3]


def test_moving_average_skips_nulls(spark):
    df = spark.createDataFrame([("a", D(2020, 1, i + 1), v) for i, v in enumerate([None, 2, 4])],
                               "e string, date date, x long")
    got = [r.a for r in df.select("date", moving_average("x", ["e"]).alias("a")).orderBy("date").collect()]
    assert got == [None, 2.0, 3.0]


def test_moving_average_counts_seven_rows(spark):
    df = spark.createDataFrame([("a", D(2020, 1, i + 1), i) for i in range(10)], "e string, date date, x long")
    got = [r.a for r in df.select("date", moving_average("x", ["e"]).alias("a")).orderBy("date").collect()]
    assert got[-1] == sum(range(3, 10)) / 7


def test_sort_nulls_first_when_descending(spark):
    rows = [(D(2020, 1, 2), "s", 1, v, 0, TS(2020, 1, 3)) for v in (1,)] + [
        (D(2020, 1, 1), s, 1, c, 0, TS(2020, 1, 2)) for s, c in (("a", 1), ("b", 5), ("c", 2))
    ] + [(D(2020, 1, 2), s, 1, c, 0, TS(2020, 1, 3)) for s, c in (("a", 3), ("b", 5), ("c", 2))]
    states = spark.createDataFrame(rows, schemas.STATES)
    got = [(r.state, r.daily_change) for r in st.state_new_cases(states).filter(F.col("time") == D(2020, 1, 2)).collect()]
    assert got == [("s", None), ("a", 2), ("b", 0), ("c", 0)]


def test_crosstab_missing_cell_is_null_and_two_values_fail(spark):
    df = spark.createDataFrame([("x", D(2020, 4, 1), 5), ("x", D(2020, 3, 30), 7), ("y", D(2020, 3, 20), 1)],
                               "k string, date date, v long")
    tab = recent_crosstab(df, ["k"], "v", D(2020, 4, 2), 10).collect()
    assert len(tab) == 1 and tab[0].c1 == 5 and tab[0].c2 is None and tab[0].c3 == 7
    dup = df.unionByName(spark.createDataFrame([("x", D(2020, 4, 1), 6)], "k string, date date, v long"))
    with pytest.raises(Exception, match="more than one value"):
        recent_crosstab(dup, ["k"], "v", D(2020, 4, 2), 10).collect()


def test_cohort_semi_join_repeated_and_null_keys(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "fips long, x string")
    cohort = spark.createDataFrame([(1,), (1,), (None,)], "fips long")
    assert [r.x for r in in_cohort(facts, cohort).collect()] == ["a"]


def election_raw(spark, rows):
    full = [(str(y), s, "SP", c, f, "President", cand, party, v, t, "20191203") for y, s, c, f, cand, party, v, t in rows]
    return spark.createDataFrame(full, schemas.ELECTIONS_RAW)


def test_winner_tie_goes_to_greatest_name_and_null_votes_lose(spark):
    raw = election_raw(spark, [
        (2016, "S", "C", "01001", "a", "p", "5", "10"),
        (2016, "S", "C", "01001", "z", "p", "5", "10"),
        (2016, "S", "C", "01001", "n", "p", "NA", "10"),
    ])
    got = el.county_winners(raw, 2016).collect()
    assert [(r.fips, r.winner, r.winning_votes) for r in got] == [(1001, "z", 5)]


def test_cohort_voters_counts_each_county_total_once(spark):
    raw = election_raw(spark, [(2016, "S", "C", "1", c, "p", v, "100") for c, v in (("a", "60"), ("b", "30"), ("c", "10"))])
    assert el.cohort_voters(raw, "a", 2016).first().total_votes == 100


def test_empty_cohort_sums_to_null(spark):
    raw = election_raw(spark, [(2016, "S", "C", "1", "a", "p", "1", "1")])
    pop = spark.createDataFrame([(1, 1, 1, "S", "C County", 5, 6)], schemas.POPULATION)
    assert economy.cohort_population(pop, raw, "nobody", 2016).first().population is None


def test_na_tokens_only_in_numeric_fields(spark):
    raw = election_raw(spark, [(2016, "S", "Statewide writein", "NA", "Other", "NA", "NA", "NA")])
    row = typed_elections(raw).first()
    assert (row.fips, row.votes, row.total_votes, row.party) == (0, 0, 0, "NA")


def test_bad_vote_count_fails_the_load(spark):
    raw = election_raw(spark, [(2016, "S", "C", "1", "a", "p", "12x", "1")])
    with pytest.raises(Exception, match="not a whole number"):
        typed_elections(raw).collect()


def test_gdp_export_cleaning(spark):
    raw = spark.createDataFrame([
        ("Table 3. Real GDP by county", None, None),
        (None, None, None),
        (" 04027 ", "  Yuma ", "1,234,567"),
        ("04028", "MOHAVE", "(NA)"),
        ("Note: preliminary.", None, None),
    ], schemas.GDP_RAW)
    assert [tuple(r) for r in typed_gdp(raw).collect()] == [(4027, "Yuma", 1234567), (4028, "MOHAVE", 0)]
    bad = spark.createDataFrame([("04029", "X", "12.5")], schemas.GDP_RAW)
    with pytest.raises(Exception, match="not a number"):
        typed_gdp(bad).collect()


def test_weighted_unemployment_rate(spark):
    emp = spark.createDataFrame([(1, D(2020, 1, 1), 10, 9, 1, 10.0), (2, D(2020, 1, 1), 90, 45, 45, 50.0)],
                                schemas.EMPLOYMENT)
    cohort = spark.createDataFrame([(1,), (2,)], "fips long")
    assert economy.unemployment_rate(emp, cohort).first().unemployment_rate == pytest.approx(46.0)


def test_unemployment_label_can_repeat(spark):
    emp = spark.createDataFrame([(1, D(2023, 2, 1), 10, 9, 1, 10.0), (1, D(2023, 3, 1), 10, 9, 1, 10.0)],
                                schemas.EMPLOYMENT)
    cohort = spark.createDataFrame([(1,)], "fips long")
    got = [r.day for r in economy.unemployment_rate(emp, cohort).collect()]
    assert got == [D(2023, 2, 1), D(2023, 2, 1)]


def test_trailing_window_bounds(spark):
    as_of = D(2020, 4, 2)
    rows = [(as_of - dt.timedelta(days=k), "s", 1, 10 - k, 0, TS(2020, 4, 3)) for k in (11, 10, -1)]
    states = spark.createDataFrame(rows, schemas.STATES)
    assert sorted(r.day for r in st.state_case_growth(states, as_of).collect()) == [D(2020, 3, 23), D(2020, 4, 3)]


def test_latest_rows_order_and_increments_first_null(spark):
    rows = [(D(2020, 4, 1), c, s, 1, 1, 0, TS(2020, 4, 2)) for c, s in (("Yuma", "Arizona"), ("Yuma", "Colorado"), ("Zuni", "New Mexico"))]
    rows.append((D(2020, 3, 31), "Yuma", "Arizona", 1, 0, 0, TS(2020, 4, 1)))
    df = counties_df(spark, rows)
    got = [(r.county, r.state) for r in latest_county_rows(df, 3).collect()]
    assert got == [("Zuni", "New Mexico"), ("Yuma", "Arizona"), ("Yuma", "Colorado")]
    first = county_new_cases(df).filter(F.col("date") == D(2020, 3, 31)).first()
    assert first.new_cases is None


def test_cohort_share_counts_codeless_rows_in_the_denominator(spark):
    from panelkit.plans.cohorts import cohort_share_of_cases

    raw = election_raw(spark, [
        (2016, "S", "A", "1", "a", "p", "9", "10"),
        (2016, "S", "B", "2", "b", "p", "9", "10"),
    ])
    t = TS(2020, 4, 2)
    counties = counties_df(spark, [
        (D(2020, 4, 1), "A", "S", 1, 30, 0, t),
        (D(2020, 4, 1), "A", "S", 1, 99, 0, TS(2020, 4, 1)),  # older arrival of the same report
        (D(2020, 4, 1), "B", "S", 2, 10, 0, t),
        (D(2020, 4, 1), "Unknown", "S", None, 60, 0, t),
        (D(2020, 4, 2), "A", "S", 1, 0, 0, t),
        (D(2020, 4, 2), "B", "S", 2, 0, 0, t),
    ])
    got = {(r.winner, r.date): (r.cohort_cases, r.national_cases, r.share)
           for r in cohort_share_of_cases(counties, raw, 2016).collect()}
    assert got[("a", D(2020, 4, 1))] == (30, 100, 30.0)
    assert got[("b", D(2020, 4, 1))] == (10, 100, 10.0)
    assert got[("a", D(2020, 4, 2))] == (0, 0, None)
    assert len(got) == 4
