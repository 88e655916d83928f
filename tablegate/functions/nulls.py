"""Missing-value normalization.

A CSV loader that reads files with default settings treats a fixed set of
texts as missing.  The rule applies to the whole field with exact case and no
trimming, so ``' NA'`` and ``'na'`` stay text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 field texts read as a missing value, in code-point order.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def normalize_null(c: Column) -> Column:
    """NULL when ``c`` is NULL or one of :data:`MISSING_TOKENS`, else ``c`` unchanged."""
    return F.when(~c.isin(*MISSING_TOKENS), c)
