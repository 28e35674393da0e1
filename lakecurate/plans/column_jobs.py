"""Row-level jobs over the scraped tables: JSON text, cleaning, dates, labels, tags.

Each job takes ``(spark, source_root)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.functions.clean import clean_amount, clean_count
from lakecurate.functions.dates import (
    parse_portal_timestamp,
    parse_scrape_timestamp,
    quarter_label,
    strip_offset,
)
from lakecurate.functions.json_text import flatten_json, json_problem, json_text
from lakecurate.functions.text import normalise_tokens, search_text
from lakecurate.operators import gazetteer as gz
from lakecurate.operators.curate import exclude_sentinels, sentinel_counts, year_expr
from lakecurate.operators.specs import DETAIL_TABLES, SPECS, TABLE_NAMES
from lakecurate.plans import context as ctx
from lakecurate.functions.dates import OFFSET_SUFFIX
from lakecurate.session import stored

DEFAULT_JSON_KEY = "Number of bids received"


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def json_field_text(spark: SparkSession, root: str, key: str = DEFAULT_JSON_KEY) -> DataFrame:
    """``internal_id, value``: the text of one JSON key of every award detail row."""
    df = ctx.source(spark, root, "aoc_details")
    return df.select("internal_id", json_text(F.col("details_json"), key).alias("value"))


def malformed_details_json(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows whose JSON is NULL, empty or not one valid object, with the reason."""
    frames = []
    for t in DETAIL_TABLES:
        df = ctx.source(spark, root, t)
        frames.append(
            df.select(F.lit(t).alias("table_name"), "internal_id", json_problem(F.col("details_json")).alias("reason"))
            .where(F.col("reason").isNotNull())
        )
    return _union(frames)


def clean_contract_amounts(spark: SparkSession, root: str) -> DataFrame:
    """``internal_id, raw, amount``: Contract Value text and its character-cleaned double."""
    df = ctx.source(spark, root, "aoc_details")
    raw = json_text(F.col("details_json"), "Contract Value")
    return df.select("internal_id", raw.alias("raw")).select("internal_id", "raw", clean_amount("raw").alias("amount"))


def clean_bid_counts(spark: SparkSession, root: str) -> DataFrame:
    """``internal_id, raw_bids, raw_days, bids, days``: count texts and their cleaned 32-bit integers."""
    df = ctx.source(spark, root, "aoc_details")
    staged = flatten_json(df.select("internal_id", "details_json"), "details_json",
                          ["Number of bids received", "Date of Completion/Completion Period in Days"], ["raw_bids", "raw_days"])
    return staged.select("internal_id", "raw_bids", "raw_days", clean_count("raw_bids").alias("bids"),
                         clean_count("raw_days").alias("days"))


def parse_tender_dates(spark: SparkSession, root: str) -> DataFrame:
    """The three portal dates of every tender notice and their timestamp parses."""
    df = ctx.source(spark, root, "tenders")
    return df.select(
        "internal_id",
        "e_published_date",
        parse_portal_timestamp("e_published_date").alias("e_published_ts"),
        F.col("bid_submission_closing_date").alias("closing_date"),
        parse_portal_timestamp("bid_submission_closing_date").alias("closing_ts"),
        F.col("tender_opening_date").alias("opening_date"),
        parse_portal_timestamp("tender_opening_date").alias("opening_ts"),
    )


def parse_scrape_times(spark: SparkSession, root: str) -> DataFrame:
    """Scrape times of both detail tables, parsed only in the exact six-digit-fraction form."""
    frames = [
        ctx.source(spark, root, t).select(
            F.lit(t).alias("table_name"), "internal_id", "scraped_at",
            parse_scrape_timestamp("scraped_at").alias("scraped_at_parsed"),
        )
        for t in DETAIL_TABLES
    ]
    return _union(frames)


def year_bucket_labels(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, internal_id, year, label`` for every kept row of the four tables."""
    frames = [
        ctx.labelled(spark, root, t).select(F.lit(t).alias("table_name"), "internal_id", "year", "label")
        for t in TABLE_NAMES
    ]
    return _union(frames)


def quarter_bucket_labels(spark: SparkSession, root: str) -> DataFrame:
    """``internal_id, year, label`` with '<year>-q<n>' labels for tender notices."""
    spec = SPECS["tenders"]
    df = exclude_sentinels(ctx.source(spark, root, "tenders"), spec)
    ts = parse_portal_timestamp(strip_offset("e_published_date"))
    staged = df.select("internal_id", ts.alias("_ts")).withColumn("year", F.year("_ts").cast("long"))
    return staged.select("internal_id", "year", quarter_label(F.col("year"), F.col("_ts")).alias("label"))


def normalise_search_text(spark: SparkSession, root: str) -> DataFrame:
    """``internal_id, norm``: padded upper-case tokens of Organisation Name and Location."""
    df = ctx.source(spark, root, "tender_details")
    parts = flatten_json(df.select("internal_id", "details_json"), "details_json", ["Organisation Name", "Location"], ["organisation", "location"])
    return parts.select("internal_id", normalise_tokens(search_text("organisation", "location")).alias("norm"))


def gazetteer_needles(spark: SparkSession, root: str) -> DataFrame:
    """``needle, target, rank``: the ranked tagging dictionary."""
    return gz.gazetteer_needles(ctx.source(spark, root, "state_names"), ctx.source(spark, root, "state_synonyms"))


def tag_text_states(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, state``: the region of each document's whole text."""
    docs = ctx.source(spark, root, "documents")
    g = ctx.gazetteer(spark, root)
    return docs.select("doc_id", g.tag(F.col("text")).alias("state"))


def tag_text_states_large_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, state, needle``: each document's region by a gazetteer that also holds every known place name."""
    needles = gz.gazetteer_needles(*[ctx.source(spark, root, t) for t in ("state_names", "state_synonyms", "place_aliases")])
    docs = ctx.source(spark, root, "documents").select("doc_id", "text")
    return gz.tag_by_join(docs, "text", stored(needles, "needles"), needle_col="needle").select("doc_id", "state", "needle")


def sentinel_exclusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per scraped table: total rows, NULL ids, test ids and kept rows."""
    frames = [
        sentinel_counts(ctx.source(spark, root, t), SPECS[t]).select(
            F.lit(t).alias("table_name"), "total_rows", "null_ids", "test_ids", "kept_rows"
        )
        for t in TABLE_NAMES
    ]
    return _union(frames)


def offset_suffixed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Tender notices whose published date ends in an offset, with the year kept and the parse lost."""
    spec = SPECS["tenders"]
    df = exclude_sentinels(ctx.source(spark, root, "tenders"), spec)
    return df.where(F.col("e_published_date").rlike(OFFSET_SUFFIX)).select(
        "internal_id",
        "e_published_date",
        year_expr(spec).alias("year"),
        parse_portal_timestamp("e_published_date").isNull().alias("parsed_is_null"),
    )


def future_typo_rows(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows whose year is above the plausible range, with the text the year came from."""
    frames = []
    for t in TABLE_NAMES:
        spec = SPECS[t]
        kind, name = spec.year_from
        source = spec.json_col if kind == "json" else name
        keep = () if source == "year" else (source,)
        rows = ctx.labelled(spark, root, t, keep=keep).withColumn("_row", F.monotonically_increasing_id())
        late = rows.where((F.col("year") > 2030) & (F.col("_row") >= 0))  # the row number keeps the filter from repeating the parsing
        raw = json_text(F.col(source), name) if kind == "json" else F.col(source).cast("string")
        frames.append(late.select(F.lit(t).alias("table_name"), "internal_id", "year", raw.alias("raw_date")))
    return _union(frames)
