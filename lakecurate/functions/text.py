"""Search text for whole-token matching of region names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_tokens(text: Column | str) -> Column:
    """Upper-case, turn each run outside A-Z/0-9 into one blank, pad both ends.

    ``'PWD, tarpur-city'`` gives ``' PWD TARPUR CITY '``; NULL stays NULL.
    """
    body = F.regexp_replace(F.upper(_col(text)), "[^A-Z0-9]+", " ")
    return F.concat(F.lit(" "), body, F.lit(" "))


def search_text(*parts: Column | str) -> Column:
    """One column as it is, or several joined by one blank with NULL taken as empty."""
    cols = [_col(p) for p in parts]
    if len(cols) == 1:
        return cols[0]
    return F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in cols])
