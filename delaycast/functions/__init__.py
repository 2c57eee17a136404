"""Column expressions shared by the operators (all JVM-side built-ins)."""

from delaycast.functions.columns import (
    DAYPART_ORDER,
    clip,
    daypart_order,
    floor_at_zero,
    nan_to_null,
    round_half_even,
    seeded_uniform,
    weekday_from_monday,
)
