"""Curation of one scraped table: exclusion, JSON flattening, typing, year,
region tag and year label, all as one projection over the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecurate.functions.clean import typed_field
from lakecurate.functions.dates import (
    DEFAULT_MAX_YEAR,
    DEFAULT_MIN_YEAR,
    parse_portal_timestamp,
    parse_scrape_timestamp,
    quarter_label,
    strip_offset,
    year_label,
    year_of,
)
from lakecurate.functions.json_text import flatten_json, json_text
from lakecurate.functions.text import search_text
from lakecurate.operators.gazetteer import Gazetteer
from lakecurate.operators.specs import TableSpec


def excluded(spec: TableSpec) -> Column:
    """True for rows dropped before curation: a NULL key or a sentinel test id."""
    pk = F.col(spec.primary_key)
    return pk.isNull() | pk.isin(*spec.sentinels)


def exclude_sentinels(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose key is neither NULL nor a sentinel test id."""
    return df.where(~excluded(spec))


def sentinel_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: total_rows, null_ids, test_ids, kept_rows (which add up to total_rows)."""
    pk = F.col(spec.primary_key)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(pk.isNull()).alias("null_ids"),
        F.count_if(pk.isin(*spec.sentinels)).alias("test_ids"),
        F.count_if(~excluded(spec)).alias("kept_rows"),
    )


def year_source_text(spec: TableSpec) -> Column:
    """The raw text a table's year comes from (the year column as text for year-column tables)."""
    kind, name = spec.year_from
    if kind == "column":
        return F.col(name).cast("string")
    if kind == "json":
        return json_text(spec.json_col, name)
    return F.col(name)


def year_timestamp(spec: TableSpec) -> Column:
    """The timestamp the year is taken from (NULL for year-column tables)."""
    kind, name = spec.year_from
    if kind == "column":
        return F.lit(None).cast("timestamp_ntz")
    text = year_source_text(spec)
    if kind == "date" and spec.strip_year_offset:
        text = strip_offset(text)
    return parse_portal_timestamp(text)


def year_expr(spec: TableSpec) -> Column:
    """The curated ``year``: the year column, or the year of the parsed JSON or date text."""
    kind, name = spec.year_from
    if kind == "column":
        return F.col(name).cast("long")
    return year_of(year_timestamp(spec))


def label_expr(
    spec: TableSpec,
    year: Column,
    ts: Column | None = None,
    min_year: int = DEFAULT_MIN_YEAR,
    max_year: int = DEFAULT_MAX_YEAR,
) -> Column:
    if spec.quarterly:
        return quarter_label(year, ts, min_year, max_year)
    return year_label(year, min_year, max_year)


MALFORMED_FLAG = "_json_bad"


def curate(
    df: DataFrame,
    spec: TableSpec,
    gazetteer: Gazetteer,
    *,
    keep: tuple[str, ...] = (),
    min_year: int = DEFAULT_MIN_YEAR,
    max_year: int = DEFAULT_MAX_YEAR,
    exclude: bool = True,
) -> DataFrame:
    """Curated rows of ``df`` in ``spec.output_columns`` order, plus any ``keep`` columns.

    Every kept source row gives exactly one curated row (repeats included) and
    exactly one ``year_partition`` label.  JSON that is not a valid object
    yields NULL fields and keeps its row, with the verbatim text in ``raw_json``.
    ``keep`` may name ``_json_bad``, a flag of rows whose JSON was not valid.
    """
    src = exclude_sentinels(df, spec) if exclude else df
    keep_cols = [F.col(k) for k in keep if k not in spec.columns and k != MALFORMED_FLAG]
    curated = (_curate_details if spec.json_fields else _curate_flat)(src, spec, gazetteer, keep_cols, min_year, max_year, keep)
    return curated if gazetteer.table is None else gazetteer.tagged(curated)


def _curate_flat(src, spec, gazetteer, keep_cols, min_year, max_year, keep=()) -> DataFrame:
    kind, name = spec.state_from
    state_text = search_text(*[F.col(c) for c in ([name] if kind == "column" else list(name))])
    # Stage 1: the text the year comes from, once; stage 2: everything else.
    # Each stage is its own projection so that an expensive value used several
    # times later (a parsed timestamp, a year) is computed once per row.
    stage1 = src.select("*", year_timestamp(spec).alias("_label_ts"))
    exprs = []
    for c in spec.columns:
        if c == "state":
            exprs.append(state_text.alias("state") if gazetteer.table is not None else gazetteer.tag(state_text).alias("state"))
        elif c == "year":
            year = F.col("year").cast("long") if kind_of(spec) == "column" else year_of(F.col("_label_ts"))
            exprs.append(year.alias("year"))
        elif c.endswith("_parsed") and c[: -len("_parsed")] in spec.parsed_dates:
            exprs.append(parse_portal_timestamp(F.col(c[: -len("_parsed")])).alias(c))
        else:
            exprs.append(F.col(c))
    year_for_label = F.col("year").cast("long") if kind_of(spec) == "column" else year_of(F.col("_label_ts"))
    label = label_expr(spec, year_for_label, F.col("_label_ts"), min_year, max_year)
    flag = [F.lit(False).alias(MALFORMED_FLAG)] if MALFORMED_FLAG in keep else []
    return stage1.select(*exprs, label.alias("year_partition"), *keep_cols, *flag)


def kind_of(spec: TableSpec) -> str:
    return spec.year_from[0]


def _curate_details(src, spec, gazetteer, keep_cols, min_year, max_year, keep=()) -> DataFrame:
    passthrough = [c for c in spec.columns if c in src.columns and c not in ("state", "year")]
    texts = {f.key: f"_t{i}" for i, f in enumerate(spec.json_fields)}
    kind, name = spec.year_from
    state_keys = list(spec.state_from[1]) if spec.state_from[0] == "json" else []
    for k in ([name] if kind == "json" else []) + state_keys:
        if k not in texts:
            texts[k] = f"_x{len(texts)}"
    base = src.select(*[F.col(c) for c in passthrough], F.col(spec.json_col).alias("raw_json"), *keep_cols)
    keep_names = [k for k in base.columns if k not in passthrough and k != "raw_json"]
    # Stages 1-3: each document parsed once, one text column per key.
    stage3 = flatten_json(base, "raw_json", list(texts), list(texts.values()))
    # Stage 4: the timestamp the year comes from.
    ts = parse_portal_timestamp(F.col(texts[name])) if kind == "json" else year_timestamp(spec)
    stage4 = stage3.select("*", ts.alias("_label_ts"))
    year = F.col("year").cast("long") if kind == "column" else year_of(F.col("_label_ts"))
    if spec.state_from[0] == "json":
        state_text = search_text(*[F.col(texts[k]) for k in state_keys])
    else:
        state_text = F.col(spec.state_from[1])
    field_cols = {f.column: typed_field(F.col(texts[f.key]), f.type).alias(f.column) for f in spec.json_fields}
    exprs = []
    for c in spec.columns:
        if c == "state":
            exprs.append(state_text.alias("state") if gazetteer.table is not None else gazetteer.tag(state_text).alias("state"))
        elif c == "year":
            exprs.append(year.alias("year"))
        elif c == "scraped_at_parsed":
            exprs.append(parse_scrape_timestamp(F.col(spec.scraped_at)).alias(c))
        elif c in field_cols:
            exprs.append(field_cols[c])
        else:
            exprs.append(F.col(c))
    label = label_expr(spec, year if kind != "column" else F.col("year").cast("long"), F.col("_label_ts"),
                       min_year, max_year)
    flag = [(~F.col("_ok")).alias(MALFORMED_FLAG)] if MALFORMED_FLAG in keep else []
    return stage4.select(*exprs, label.alias("year_partition"), *keep_names, *flag)


def labelled_rows(
    df: DataFrame,
    spec: TableSpec,
    *,
    min_year: int = DEFAULT_MIN_YEAR,
    max_year: int = DEFAULT_MAX_YEAR,
    keep: tuple[str, ...] = (),
    exclude: bool = True,
) -> DataFrame:
    """Kept rows with only ``internal_id``, ``year`` and ``label``: the cheap projection for profiles.

    Column pruning keeps the scan to the key, the year's source and ``keep``.
    The year's text, timestamp and year are separate projections, so each is
    computed once per row.
    """
    src = exclude_sentinels(df, spec) if exclude else df
    pk = spec.primary_key
    extra = [F.col(k) for k in keep if k != pk]
    kind, _ = spec.year_from
    if kind == "column":
        staged = src.select(F.col(pk), year_expr(spec).alias("year"), *extra)
    elif kind == "json":
        doc = spec.json_col
        base = src.select(F.col(pk), *[F.col(k) for k in dict.fromkeys([doc, *keep]) if k != pk])
        text = flatten_json(base, doc, [spec.year_from[1]], ["_text"])
        ts = text.select("*", parse_portal_timestamp(F.col("_text")).alias("_ts"))
        staged = ts.select(F.col(pk), year_of(F.col("_ts")).alias("year"), *[F.col(k) for k in keep if k != pk],
                           F.col("_ok").alias("_json_ok"), "_ts")
    else:
        text = src.select(F.col(pk), year_source_text(spec).alias("_text"), *extra)
        if kind == "date" and spec.strip_year_offset:
            text = text.select("*", strip_offset(F.col("_text")).alias("_text2")).drop("_text") \
                .withColumnRenamed("_text2", "_text")
        ts = text.select("*", parse_portal_timestamp(F.col("_text")).alias("_ts")).drop("_text")
        staged = ts.select(F.col(pk), year_of(F.col("_ts")).alias("year"), *[F.col(k) for k in keep if k != pk],
                           "_ts")
    if spec.quarterly:
        labelled = staged.withColumn("label", quarter_label(F.col("year"), F.col("_ts"), min_year, max_year))
    else:
        labelled = staged.withColumn("label", year_label(F.col("year"), min_year, max_year))
    return labelled.drop("_ts") if "_ts" in labelled.columns else labelled
