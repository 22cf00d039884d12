"""Missing-value tokens of the extract files.

The order system writes a missing text value either as a real null or as one of a
few tokens.  Matching is exact: no trimming and no case folding, so ' NA' and 'na'
are real values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in the extracts, compared byte for byte.
MISSING_TOKENS = ("", "NULL", "null", "NA", "N/A", "n/a", "nan", "NaN", "None")


def is_missing(col: Column | str) -> Column:
    """True when a text value is null or exactly one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(col: Column | str) -> Column:
    """The text value, or null when it is null or a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~is_missing(c), c)
