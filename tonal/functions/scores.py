"""Reading a model reply as one tone number, and keeping it in range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonal.functions.text import strip_unicode

# A plain decimal with an optional exponent: "0.5", "-3", "+.5", "1.", "1e-1".
# Words, commas, suffixes (0.5f), hexadecimal, underscores, a Unicode minus sign,
# nan and inf are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_score(reply: Column) -> Column:
    """The reply as a double, or NULL when it is not exactly one decimal number."""
    text = strip_unicode(reply)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def clamp_score(x: Column, lo: float = -1.0, hi: float = 1.0) -> Column:
    """Limit a score to [lo, hi]; NULL stays NULL so a failure never becomes a score."""
    return F.when(x.isNotNull(), F.greatest(F.lit(lo), F.least(F.lit(hi), x)))


def build_prompt(headline: Column, body: Column, body_chars: int = 500) -> Column:
    """The model input: headline, a blank line, then the first ``body_chars`` code points
    of the body.  A missing headline or body is written as ``None``."""
    return F.concat(F.lit("Headline: "), F.coalesce(headline, F.lit("None")),
                    F.lit("\n\nBody: "),
                    F.substring(F.coalesce(body, F.lit("None")), 1, body_chars))
