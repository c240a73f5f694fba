"""Comparing DataFrames with expected rows."""

from __future__ import annotations


def rows(df, *cols):
    """Rows of ``df`` as sorted tuples (nulls first), for order-free comparison."""
    cols = cols or tuple(df.columns)
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is not None, str(v)) for v in t))
