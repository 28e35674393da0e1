"""JSON text as written, strict validity, and values that end where they should."""

from lakecurate.functions.dates import parse_scrape_timestamp
from lakecurate.functions.json_text import flatten_json, json_problem, json_text
from lakecurate.operators.profiles import duplicate_keys

# Made-up documents: text of key "a", and what is wrong with the document.
CASES = [
    ('{"a": 100000000.0}', "100000000.0", None),
    ('{"a": 12.50}\n', "12.50", None),
    ('\t{"a": 7}', "7", None),
    ('{"a": "12.50", "b": 1.0}', "12.50", None),
    ('{"a": "{}"}', "{}", None),
    ('{"a": "{\\"x\\": 1}"}', '{"x": 1}', None),
    ('{"a": {"x": 1}}', None, None),
    ('{"a": true}', "true", None),
    ('{"a": 1}{"a": 2}', None, "invalid"),
    ('{"a": 1} junk }', None, "invalid"),
    ('{"a": null, "a": "x"}', None, None),
    ('{"b": {"a": 5.0}, "a": "1.50"}', "1.50", None),
    ('{"b": {"a": {"x": 1}}, "a": "{y}"}', "{y}", None),
    ('{"b": {"a": null}, "a": "1", "a": "2"}', "1", None),
    ('{"a": 1}] x', None, "invalid"),
    ('{"b": "\\"a\\": 3", "a": -1.50E+2}', "-1.50E+2", None),
    ('{"a": [1.50, {"x": "é", "y": null}, true]}', '[1.50,{"x":"é","y":null},true]', None),
    ('{"a": "\\ud83d half", "b": 1}', "\ufffd half", None),
    ('{"a": NaN}', None, "invalid"),
    ('{"a": ' * 100_000, None, "invalid"),
    ("\n", None, "empty"),
    ("\t", None, "empty"),
    (None, None, "null"),
]


def test_json_text_is_kept_and_trailing_text_rejected(spark):
    df = spark.createDataFrame([(i, d) for i, (d, _, _) in enumerate(CASES)], "i int, d string")
    flat = {r.i: r.t for r in flatten_json(df, "d", ["a", "b"], ["t", "u"]).select("i", "t").collect()}
    for r in df.select("i", json_text("d", "a").alias("t"), json_problem("d").alias("p")).collect():
        document, text, problem = CASES[r.i]
        assert (r.t, r.p, flat[r.i]) == (text, problem, text), document


def test_scrape_time_ends_with_its_fraction(spark):
    df = spark.createDataFrame([("2026-05-01 10:00:00.000001",), ("2026-05-01 10:00:00.000001\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_scrape_timestamp("t")).collect()] == [False, True]


def test_rows_that_differ_in_where_nulls_are_are_variants(spark):
    df = spark.createDataFrame([("k", "t", "x", None), ("k", "t", None, "x")], "internal_id string, scraped_at string, a string, b string")
    assert duplicate_keys(df, "t").first().variants == 2
