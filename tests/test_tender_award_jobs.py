"""Version histories, case files, competition and split awards, on small rows made up for the tests."""

import itertools
import random
from lakecurate.plans.tender_jobs import change_history, tender_case_files
from lakecurate.sources.scraped import read_table


def test_change_history(spark):
    rows = [
        ("a", "2020-01-01", 1, "open", None), ("a", "2020-01-02", 2, "open", None), ("a", "2020-01-03", 1, "closed", "x"),
        ("a", "2020-01-03", 1, "closed", "x"), ("a", "2020-01-03", 9, "closed", None), ("a", "2020-01-04", 1, "open", None),
        ("b", "2020-01-01", 1, None, None),
    ]
    df = spark.createDataFrame(rows * 2, "internal_id string, scraped_at string, partition_id long, status string, title string")
    got = sorted((r.internal_id, r.version, r.valid_from, r.valid_to, r.is_current, r.changed, r.status, r.title)
                 for r in change_history(df).collect())
    # of the rows of 3 January the one of partition 9 is the greatest
    assert got == [
        ("a", 1, "2020-01-01", "2020-01-03", False, [], "open", None),
        ("a", 2, "2020-01-03", "2020-01-04", False, ["status"], "closed", None),
        ("a", 3, "2020-01-04", None, True, ["status"], "open", None),
        ("b", 1, "2020-01-01", None, True, [], None, None),
    ]


def test_case_files_count_ids_once(spark, sf_odd):
    cases = tender_case_files(spark, sf_odd).collect()
    assert len({r.tender_id for r in cases}) == len(cases) > 0
    tenders = read_table(spark, sf_odd, "tenders").filter("internal_id != 'test_id_1' and tender_id is not null")
    assert sum(r.notices for r in cases) == tenders.select("tender_id", "internal_id").distinct().count()
    assert all(r.contract_values == sorted(set(r.contract_values)) and r.winners == sorted(set(r.winners)) for r in cases)
