"""JSON report sink for run summaries, quality reports and manifests.

Reports are small documents (one entry per table, partition or file), so they
are assembled from collected summary rows and written as one JSON file.
"""

from __future__ import annotations

import json

from lakecurate.sources.paths import filesystem


def write_json_report(path: str, document: dict) -> str:
    """Write ``document`` to ``path`` (any store that Spark and PyArrow know) and return the path."""
    fs, p = filesystem(path)
    fs.create_dir(p.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(p) as fh:
        fh.write(json.dumps(document, indent=2, sort_keys=False, default=str).encode("utf-8"))
    return path


def read_json_report(path: str) -> dict:
    fs, p = filesystem(path)
    with fs.open_input_stream(p) as fh:
        return json.loads(fh.read().decode("utf-8"))
