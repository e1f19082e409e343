"""String helpers built from Spark's native functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def blank(c: Column) -> Column:
    """True for an empty or all-white-space string (Unicode white space); NULL stays NULL."""
    return c.rlike(r"(?U)^\s*$")
