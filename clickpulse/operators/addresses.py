"""Address columns of whole tables: dotted quads to packed ints and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickpulse.functions.columns import decode_ipv4, encode_ipv4


def encode_ips(df: DataFrame, columns: Sequence[str], suffix: str = "_ip") -> DataFrame:
    """Add a packed signed int column per dotted-quad text column (NULL when invalid)."""
    return df.withColumns({f"{c}{suffix}": encode_ipv4(c) for c in columns})


def decode_ips(df: DataFrame, columns: Sequence[str], suffix: str = "_text") -> DataFrame:
    """Add a dotted-quad text column per packed address column."""
    return df.withColumns({f"{c}{suffix}": decode_ipv4(c) for c in columns})
