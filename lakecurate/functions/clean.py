"""Character-level cleaning of scraped amounts and counts.

The rule is purely by character, matching how the portal data has always been
cleaned: keep the allowed characters and read what is left.  So ``Rs. 500``
becomes 0.5 and the count ``12.5`` becomes 125; tests pin these on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_amount(raw: Column | str) -> Column:
    """Keep 0-9, '.' and '-' and read a double; NULL when empty or not a number."""
    kept = F.regexp_replace(_col(raw), r"[^0-9.\-]", "")
    return F.when(kept != "", kept).try_cast("double")


def clean_count(raw: Column | str) -> Column:
    """Keep 0-9 and '-' and read a 32-bit integer; NULL when empty, invalid or out of range."""
    kept = F.regexp_replace(_col(raw), r"[^0-9\-]", "")
    return F.when(kept != "", kept).try_cast("int")


def typed_field(raw: Column | str, type_name: str | None) -> Column:
    """Type one flattened JSON field: verbatim text, cleaned double or int, or a lenient cast."""
    c = _col(raw)
    if type_name is None or type_name == "string":
        return c
    if type_name == "double":
        return clean_amount(c)
    if type_name == "int":
        return clean_count(c)
    return c.try_cast(type_name)


def stable_sum(value: Column | str) -> Column:
    """Sum of a double column that does not depend on summation order.

    Values are summed as ``decimal(38,10)``, so every run and every partitioning
    gives the same total; if any value cannot be held that way (huge, NaN or
    infinite) or the decimal sum overflows, the plain double sum is used.
    NULL when no value is set.
    """
    c = _col(value)
    dec = c.try_cast("decimal(38,10)")
    lost = F.count_if(c.isNotNull() & dec.isNull())
    exact = F.try_sum(dec)
    return F.when((lost == 0) & (exact.isNotNull() | (F.count(c) == 0)), exact.cast("double")).otherwise(F.sum(c))
