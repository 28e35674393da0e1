"""Column expressions used by the curation jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from lakecurate.functions.clean import clean_amount, clean_count, typed_field
from lakecurate.functions.dates import (
    parse_portal_timestamp,
    parse_scrape_timestamp,
    quarter_label,
    strip_offset,
    year_label,
)
from lakecurate.functions.json_text import json_problem, json_text, json_valid_object
from lakecurate.functions.text import normalise_tokens, search_text

__all__ = [
    "clean_amount",
    "clean_count",
    "typed_field",
    "parse_portal_timestamp",
    "parse_scrape_timestamp",
    "quarter_label",
    "strip_offset",
    "year_label",
    "json_problem",
    "json_text",
    "json_valid_object",
    "normalise_tokens",
    "search_text",
]
