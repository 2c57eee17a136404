"""Scalar column expressions.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daypart labels of the flight feed and their order within a day.
DAYPART_ORDER = {"Night": 0, "Morning": 1, "Afternoon": 2, "Evening": 3}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes SQL NULL; other values pass unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clip(c, lower: float | None = None, upper: float | None = None) -> Column:
    """Clip to ``[lower, upper]``; NULL stays NULL.

    ``greatest``/``least`` would turn NULL into the bound, so this uses ``when``.
    """
    c = _col(c)
    out = c
    # Comparing with <= / >= also turns -0.0 into the bound 0.0.
    if lower is not None:
        out = F.when(c <= F.lit(lower), F.lit(float(lower))).otherwise(out)
    if upper is not None:
        out = F.when(c >= F.lit(upper), F.lit(float(upper))).otherwise(out)
    return out


def floor_at_zero(c) -> Column:
    """``max(x, 0)`` keeping NULL."""
    return clip(c, lower=0.0)


def round_half_even(c, decimals: int = 1) -> Column:
    """Round to ``decimals`` places with exact halves to even (0.25 -> 0.2).

    Scaling then ``rint`` rounds like NumPy's ``round``; ``F.round`` rounds
    halves away from zero.
    """
    scale = float(10 ** decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def daypart_order(c) -> Column:
    """Night 0, Morning 1, Afternoon 2, Evening 3; any other text or NULL is NULL."""
    pairs = []
    for label, order in DAYPART_ORDER.items():
        pairs += [F.lit(label), F.lit(order)]
    return F.try_element_at(F.create_map(*pairs), _col(c)).cast("int")


def weekday_from_monday(c) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6 (``F.dayofweek`` starts Sunday = 1)."""
    return F.weekday(_col(c))


def seeded_uniform(seed: int, purpose: str, key) -> Column:
    """A reproducible number in [0, 1) per key, for sampling and splitting.

    The first 15 hex digits of ``md5('<seed>:<purpose>:<key>')`` over 2**60.
    It depends only on the key, never on partitioning or row order, and any
    SQL engine with ``md5`` computes the same value. Different purposes give
    independent streams, so sample, split and folds do not correlate.
    """
    text = F.concat(F.lit(f"{seed}:{purpose}:"), _col(key).cast("string"))
    top = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
    return top.cast("double") / F.lit(float(2 ** 60))
