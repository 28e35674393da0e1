"""Jobs that follow tenders through repeated scrapes and from notice to award."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecurate.functions.clean import clean_amount
from lakecurate.functions.dates import parse_portal_timestamp
from lakecurate.functions.json_text import flatten_json
from lakecurate.operators.curate import exclude_sentinels
from lakecurate.operators.specs import SPECS
from lakecurate.plans import context as ctx
from lakecurate.session import stored

#: Columns that tell about a scrape, not about the tender.
SCRAPE_COLUMNS = ("scraped_at", "partition_id")


def change_history(rows: DataFrame, key: str = "internal_id", time: str = "scraped_at",
                   ignored: tuple[str, ...] = SCRAPE_COLUMNS) -> DataFrame:
    """Versions of each ``key``: unbroken runs of rows, in the order of ``time``, that agree in all other columns.

    Of rows with one time the greatest counts, compared column by column with
    NULL lowest.  ``changed`` names the columns that differ from the version
    before.  Exact copies fall away in the first, partial aggregation.
    """
    values = [c for c in rows.columns if c not in (key, time, *ignored)]
    single = rows.groupBy(key, time).agg(F.max(F.struct(*rows.columns)).alias("r")).select(key, time, *[F.col("r")[c].alias(c) for c in values])
    in_time = Window.partitionBy(key).orderBy(time)
    before = single.withColumn("_before", F.lag(F.struct(*values)).over(in_time))
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in values]))
    first = F.col("_before").isNull()
    changes = before.withColumn("changed", F.when(first, F.array().cast("array<string>")).otherwise(differs)).filter(
        first | (F.size("changed") > 0))
    following = F.lead(time).over(in_time)
    return changes.select(key, F.row_number().over(in_time).alias("version"), F.col(time).alias("valid_from"), following.alias("valid_to"),
                          following.isNull().alias("is_current"), "changed", *values)


def tender_change_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every tender notice, written as a table: what was altered when, and which one is current."""
    notices = exclude_sentinels(ctx.source(spark, root, "tenders"), SPECS["tenders"])
    return stored(change_history(notices), "tender-history")


CASE_COUNTS = {"notices": "tenders", "notice_details": "tender_details", "award_listings": "aoc_tenders", "award_details": "aoc_details"}


def tender_case_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per tender id, written as a table: how often each scraped table has it, its dates, contract values and winners."""
    scraped = {t: exclude_sentinels(ctx.source(spark, root, t), SPECS[t]).filter("tender_id is not null") for t in CASE_COUNTS.values()}
    ids = reduce(DataFrame.unionByName, [scraped[t].select("tender_id", "internal_id", F.lit(n).alias("kind")) for n, t in CASE_COUNTS.items()])
    counts = ids.distinct().groupBy("tender_id").agg(*[F.count_if(F.col("kind") == n).alias(n) for n in CASE_COUNTS])
    dates = scraped["tenders"].groupBy("tender_id").agg(
        F.min(parse_portal_timestamp("e_published_date")).alias("first_published"),
        F.max(parse_portal_timestamp("bid_submission_closing_date")).alias("last_closing"))
    awards = flatten_json(scraped["aoc_details"].select("tender_id", "details_json"), "details_json",
                          ["Contract Value", "Name of the selected bidder(s)"], ["value", "winner"])
    outcomes = awards.select("tender_id", clean_amount("value").alias("value"), "winner").groupBy("tender_id").agg(
        F.sort_array(F.collect_set("value")).alias("contract_values"), F.sort_array(F.collect_set("winner")).alias("winners"))
    cases = counts.join(dates, "tender_id", "left").join(outcomes, "tender_id", "left")
    return stored(cases.select(
        "tender_id", *CASE_COUNTS, "first_published", "last_closing",
        F.coalesce("contract_values", F.array().cast("array<double>")).alias("contract_values"),
        F.coalesce("winners", F.array().cast("array<string>")).alias("winners")), "tender-cases")
