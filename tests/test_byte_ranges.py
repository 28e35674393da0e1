"""Row groups of one state each, found by an index and read by their byte ranges alone."""

from collections import Counter

import pytest

from lakecurate.operators.gazetteer import Gazetteer
from lakecurate.operators.specs import SPECS
from lakecurate.plans.convert import convert_table
from lakecurate.plans.tree_jobs import layout_for_range_requests
from lakecurate.sources.byte_ranges import FetchedRanges, fetch_rows, row_group_index
from lakecurate.sources.curated_tree import read_curated
from lakecurate.sources.curated_writer import WriteOptions
from lakecurate.sources.scraped import read_table


def test_every_row_is_found_by_state(spark, sf_small, tmp_path):
    gazetteer = Gazetteer.from_tables(read_table(spark, sf_small, "state_names"), read_table(spark, sf_small, "state_synonyms"))
    options = WriteOptions(row_groups_by="state", row_group_rows=7, rows_per_file=60)
    assert convert_table(read_table(spark, sf_small, "tenders", with_position=True), SPECS["tenders"], gazetteer, str(tmp_path), options=options).passed
    wanted = Counter((r.year_partition, r.state) for r in read_curated(spark, str(tmp_path), "tenders").collect())
    index = row_group_index(spark, str(tmp_path), "state")
    groups = index.collect()
    assert len(groups) == len({(g.path, g.first_byte) for g in groups}) > len(wanted) and max(g.rows for g in groups) <= 7
    fetched = Counter()
    for r in fetch_rows(index, str(tmp_path), "state").collect():
        fetched[r.year_partition, r.value] += r.rows_read_back
    assert fetched == wanted and (None in {state for _, state in wanted})


def test_only_fetched_bytes_can_be_read():
    file = FetchedRanges({2: b"cde", 8: b"ij"}, 10)
    file.seek(3)
    assert file.read(2) == b"de" and file.tell() == 5
    file.seek(-2, 2)
    assert file.read() == b"ij"
    file.seek(1)
    with pytest.raises(OSError, match="not fetched"):
        file.read(2)


def test_layout_of_all_tables(spark, sf_small):
    rows = layout_for_range_requests(spark, sf_small).collect()
    assert len({(r.table_name, r.year_partition, r.state) for r in rows}) == len(rows)
    assert {r.table_name for r in rows} == set(SPECS)
    assert all(r.rows == r.rows_read_back > 0 and r.bytes > 0 for r in rows)
