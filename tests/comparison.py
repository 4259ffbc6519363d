"""Comparing DataFrames as sets of rows."""


def rows(df):
    """Collected rows as sorted tuples (order-free comparison)."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))
