"""Edge cases of the column functions, with hand-derived expectations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakecurate.functions import (
    clean_amount,
    clean_count,
    json_problem,
    json_text,
    normalise_tokens,
    parse_portal_timestamp,
    parse_scrape_timestamp,
    quarter_label,
    search_text,
    strip_offset,
    year_label,
)
from lakecurate.functions.clean import stable_sum


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


AMOUNTS = [
    ("₹ 20441", 20441.0, 20441),
    ("10,00,000", 1000000.0, 1000000),
    ("12.5", 12.5, 125),
    ("Rs. 500", 0.5, 500),
    ("Rs. 1,000.00", None, 100000),
    ("500/-", None, None),
    ("-5", -5.0, -5),
    ("31/03/2024", 31032024.0, 31032024),
    ("31-Mar-2024", None, None),
    ("2147483648", 2147483648.0, None),
    ("90 Days", 90.0, 90),
    ("NA", None, None),
    ("", None, None),
    (None, None, None),
]


def test_amounts_are_cleaned_by_character(spark):
    got = one_col(spark, [a for a, _, _ in AMOUNTS], clean_amount)
    assert got == [x for _, x, _ in AMOUNTS]


def test_counts_are_cleaned_by_character(spark):
    got = one_col(spark, [a for a, _, _ in AMOUNTS], clean_count)
    assert got == [x for _, _, x in AMOUNTS]


PORTAL = [
    ("21-Apr-2026 11:00 AM", dt.datetime(2026, 4, 21, 11, 0)),
    ("9-MAR-2021 4:05 pm", dt.datetime(2021, 3, 9, 16, 5)),
    ("  9-Mar-2021   4:05  PM ", dt.datetime(2021, 3, 9, 16, 5)),
    ("01-Jan-2000 12:00 AM", dt.datetime(2000, 1, 1, 0, 0)),
    ("01-Jan-2000 12:30 PM", dt.datetime(2000, 1, 1, 12, 30)),
    ("09-Mar-21 04:05 PM", dt.datetime(21, 3, 9, 16, 5)),
    ("13-Mar-2022 02:30 AM", dt.datetime(2022, 3, 13, 2, 30)),  # a daylight-saving gap in some zones
    ("31-Feb-2021 04:05 PM", None),
    ("09-Mar-2021", None),
    ("9-Mar-99999999 4:05 PM", None),
    ("09-Mar-2021 04:05 PM+05:30", None),
    ("09-Mar-2021 13:05 PM", None),
    ("09-Mar-2021 00:05 AM", None),
    ("09-Mar-2021 04:60 PM", None),
    ("09-Sept-2021 04:05 PM", None),
    ("2021-03-09T16:05:00", None),
    ("NA", None),
    ("", None),
    (None, None),
]


def test_portal_timestamps(spark):
    got = one_col(spark, [a for a, _ in PORTAL], parse_portal_timestamp)
    assert got == [x for _, x in PORTAL]


def test_portal_timestamps_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, ["13-Mar-2022 02:30 AM"], parse_portal_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2022, 3, 13, 2, 30)]


SCRAPE = [
    ("2026-06-26 02:50:02.580665", dt.datetime(2026, 6, 26, 2, 50, 2, 580665)),
    ("2026-06-26 02:50:02.580665+05:30", None),
    ("2026-06-26 02:50:02", None),
    ("2026-06-26 02:50:02.58066", None),
    ("2026-02-30 02:50:02.580665", None),
    ("2026-06-26 02:50:60.000000", None),
    (None, None),
]


def test_scrape_timestamps(spark):
    got = one_col(spark, [a for a, _ in SCRAPE], parse_scrape_timestamp)
    assert got == [x for _, x in SCRAPE]


def test_offset_stripping(spark):
    values = ["09-Mar-2021 04:05 PM+05:30", "09-Mar-2021 04:05 PM+0530", "09-Mar-2021 04:05 PM-05",
              "09-Mar-2021 04:05 PM", None]
    got = one_col(spark, values, strip_offset)
    assert got == ["09-Mar-2021 04:05 PM"] * 4 + [None]


def test_year_and_quarter_labels(spark):
    rows = [(2026, dt.datetime(2026, 4, 21)), (2021, dt.datetime(2021, 3, 9)), (1999, dt.datetime(1999, 12, 31)),
            (2000, dt.datetime(2000, 1, 1)), (2030, dt.datetime(2030, 12, 31)), (5023, dt.datetime(5023, 3, 9)),
            (21, dt.datetime(21, 3, 9)), (None, None)]
    df = spark.createDataFrame(rows, "y long, ts timestamp_ntz")
    got = df.select(year_label("y"), quarter_label("y", F.col("ts"))).collect()
    assert [tuple(r) for r in got] == [
        ("2026", "2026-q2"), ("2021", "2021-q1"), ("pre_2000", "pre_2000"), ("2000", "2000-q1"),
        ("2030", "2030-q4"), ("future_typo", "future_typo"), ("pre_2000", "pre_2000"), ("unparsed", "unparsed"),
    ]


# Made-up detail documents, with the kinds of damage scraped pages show.
DOCS = [
    ('{"Tender Type": "Open", "Contract Value": "12"}', "12", None),
    ('{"Contract Value": 12, "X": true}', "12", None),
    ('{"Contract Value": null}', None, None),
    ('{"Other": "x"}', None, None),
    ('{"Contract Value": "a", "Contract Value": "b"}', "a", None),
    ('{"Contract Value": null, "Contract Value": "0"}', None, None),
    ('{"Contract Value": {"n": 1}}', None, None),
    ('{"Contract Value": "\\u20b9 5"}', "₹ 5", None),
    ("{'Contract Value': 'x'}", None, "invalid"),
    ('{"Contract Value": "x", ', None, "invalid"),
    ('{"Contract Value": "x"} trailing', None, "invalid"),
    ('[1, 2]', None, "invalid"),
    ("", None, "empty"),
    ("   ", None, "empty"),
    (None, None, "null"),
]


def test_json_text_first_occurrence_and_damage(spark):
    got = one_col(spark, [d for d, _, _ in DOCS], lambda c: json_text(c, "Contract Value"))
    assert got == [x for _, x, _ in DOCS]


def test_json_problem_reasons(spark):
    got = one_col(spark, [d for d, _, _ in DOCS], json_problem)
    assert got == [x for _, _, x in DOCS]


def test_json_text_keys_with_odd_characters(spark):
    doc = '{"Tender Ref. No.": "R/1", "Date of Completion/Completion Period in Days": "90 Days"}'
    df = spark.createDataFrame([(doc,)], "v string")
    r = df.select(json_text("v", "Tender Ref. No."), json_text("v", "Date of Completion/Completion Period in Days"),
                  json_text("v", "tender ref. no.")).first()
    assert tuple(r) == ("R/1", "90 Days", None)


def test_normalisation(spark):
    got = one_col(spark, ["PWD, tarpur-city", "", "a\tb", None, "J&K"], normalise_tokens)
    assert got == [" PWD TARPUR CITY ", "  ", " A B ", None, " J K "]


def test_search_text_joins_with_null_as_empty(spark):
    df = spark.createDataFrame([("Org", None), (None, "Loc"), (None, None)], "a string, b string")
    got = [r[0] for r in df.select(search_text("a", "b")).collect()]
    assert got == ["Org ", " Loc", " "]


def test_stable_sum_is_exact_and_null_when_empty(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "v double")
    assert df.agg(stable_sum("v")).first()[0] == pytest.approx(0.3, abs=0)
    empty = spark.createDataFrame([(None,)], "v double")
    assert empty.agg(stable_sum("v")).first()[0] is None
