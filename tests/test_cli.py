"""The command-line commands and their exit codes."""

import json

from lakecurate.plans import cli


def test_convert_validate_manifest(spark, sf_small, tmp_path):
    tree = str(tmp_path / "tree")
    assert cli.main(["convert", "--source", sf_small, "--tree", tree, "--tables", "aoc_tenders,tender_details",
                     "--run-timestamp", "2026-07-01T00:00:00Z"]) == 0
    summary = json.loads((tmp_path / "tree" / "_reports" / "run_summary.json").read_text())
    assert [t["table"] for t in summary["tables"]] == ["aoc_tenders", "tender_details"]
    # the sample tables repeat ids, so key uniqueness fails and so does the report
    code = cli.main(["validate", "--source", sf_small, "--tree", tree, "--tables", "aoc_tenders,tender_details"])
    report = json.loads((tmp_path / "tree" / "_reports" / "data_quality.json").read_text())
    assert code == (0 if report["overall_passed"] else 1)
    assert report["tables"][0]["checks"]["row_count"]["passed"] is True
    out = tmp_path / "manifest.json"
    assert cli.main(["manifest", "--tree", tree, "--out", str(out)]) == 0
    doc = json.loads(out.read_text())
    assert doc["total_rows"] == sum(p["rows"] for p in doc["partitions"])
    assert doc["tables"] == ["aoc_tenders", "tender_details"]
