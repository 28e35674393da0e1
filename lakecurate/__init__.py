"""lakecurate: curate and audit scraped procurement tables on Spark.

The package turns raw scraped tables (award listings, award details, tender
notices, tender details) into typed, region-tagged, year-partitioned Parquet
with provenance in every file footer, and checks the result with row-count,
key, coverage and JSON round-trip checks, checksummed manifests and
reproducibility diffs.  Every operator is a ``Column`` or ``DataFrame``
function, so the work runs on Spark executors and scales with the cluster.

Layout:

* ``functions``  - column expressions (JSON text, cleaning, dates, tokens)
* ``operators``  - DataFrame operators (gazetteer tagging, curation, checks,
  manifests and digests, reports)
* ``sources``    - readers and writers (scraped tables, curated trees,
  footers, the footer-stamping Parquet writer, SQLite snapshots)
* ``plans``      - whole jobs composed from the operators (convert, validate,
  manifest, recompress, reproduce) and ready-made analytical queries
* ``streaming``  - Structured Streaming variants of the conversion
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's functions to Python workers by value.

    Executor-side tasks (the footer-stamping writer, footer and digest scans)
    then run on workers where the package is not installed, as in a plain
    ``spark-submit`` of a script.
    """
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_pickle_by_value()
