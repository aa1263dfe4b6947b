"""Comparison helpers for tests."""


def rows(df, order=None):
    """Rows of ``df`` as sorted tuples (order-free comparison)."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
