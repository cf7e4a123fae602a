"""Column builders shared by every operator."""

from shelfwise.functions.columns import (
    INF, NEG_INF, finite, half_even, parse_day, strip_ws, is_valid_day,
)
