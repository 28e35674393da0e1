"""Text of the top-level keys of JSON documents, and whether a document is valid.

Scraped detail pages arrive as one JSON object per row, often damaged:
truncated, single-quoted, empty or NULL, with keys repeated, values given as
numbers, or ``\\u`` escapes.  Every document is read once, whatever the number of
keys.  A string value is given unchanged and a number as it was written, which
Spark's own JSON functions don't keep (``1.50`` becomes ``1.5``).  Of a key given
twice the first value counts, also if it is null.  A missing key, a JSON null, an
object value or a document that is not one valid JSON object gives NULL.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Written(str):
    """A number as the document writes it."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _first_wins(pairs: list[tuple[str, object]]) -> dict[str, object]:
    return dict(reversed(pairs))


def _json(value: object) -> str:
    """JSON text of a parsed value."""
    if isinstance(value, Written):
        return str(value)
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json(k)}:{_json(v)}" for k, v in reversed(value.items())) + "}"
    return json.dumps(value, ensure_ascii=False)


def _text(value: object) -> str | None:
    if value is None or isinstance(value, dict):
        return None
    return value if isinstance(value, str) else _json(value)


def _strings(values: list[str | None]) -> pa.Array:
    """A text column; half of a surrogate pair, which has no UTF-8 form, becomes a replacement character."""
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        return pa.array([v and v.encode("utf-16", "surrogatepass").decode("utf-16", "replace") for v in values], pa.string())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_fields(doc: Column | str, keys: list[str]) -> Column:
    """A struct of ``ok`` (one valid JSON object; false for NULL) and the keys' texts ``f0``, ``f1``, ..."""
    decoder = {"object_pairs_hook": _first_wins, "parse_float": Written, "parse_int": Written, "parse_constant": _refuse}

    @F.arrow_udf(", ".join(["ok boolean", *(f"f{i} string" for i in range(len(keys)))]))
    def fields(docs: pa.Array) -> pa.Array:
        valid, found = [], []
        for text in docs.to_pylist():
            try:
                parsed = json.loads(text, **decoder) if text else None
            except (ValueError, RecursionError):
                parsed = None
            valid.append(isinstance(parsed, dict))
            found.append([_text(parsed.get(k)) for k in keys] if valid[-1] else [None] * len(keys))
        columns = [_strings(list(column)) for column in zip(*found)] if found else [pa.array([], pa.string())] * len(keys)
        return pa.StructArray.from_arrays([pa.array(valid, pa.bool_()), *columns], ["ok", *(f"f{i}" for i in range(len(keys)))])

    return fields(_col(doc))


def json_valid_object(doc: Column | str) -> Column:
    """True when ``doc`` is one valid JSON object; false otherwise (also for NULL)."""
    return json_fields(doc, [])["ok"]


def json_problem(doc: Column | str) -> Column:
    """Why ``doc`` is not a usable JSON object: 'null', 'empty', 'invalid', or NULL if it is fine."""
    d = _col(doc)
    return (
        F.when(d.isNull(), F.lit("null"))
        .when(F.btrim(d, F.lit(" \t\r\n")) == "", F.lit("empty"))
        .when(~json_valid_object(d), F.lit("invalid"))
    )


def json_text(doc: Column | str, key: str) -> Column:
    """Text of one top-level ``key`` of ``doc``; for several keys, :func:`flatten_json` reads the document only once."""
    return json_fields(doc, [key])["f0"]


def flatten_json(df: DataFrame, doc_col: str, keys: list[str], aliases: list[str]) -> DataFrame:
    """Add one text column per key (``aliases``), as :func:`json_text` gives it, and ``_ok``, whether the document is valid."""
    read = df.select("*", json_fields(doc_col, keys).alias("_fields"))
    return read.select(*df.columns, F.col("_fields.ok").alias("_ok"), *[F.col(f"_fields.f{i}").alias(a) for i, a in enumerate(aliases)])
