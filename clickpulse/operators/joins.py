"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dictionaries come from line files of a few tens of thousands of lines; the
# bound leaves room for growth while keeping a broadcast copy in the low MBs.
DICTIONARY_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DICTIONARY_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join only after counting the rows.

    Beyond ``max_rows`` the side is returned unhinted and Spark plans a
    shuffled join (or broadcasts on its own if adaptive execution measures it
    small enough at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
