"""Column expressions used across operators (all JVM-side built-ins)."""

from flowlens.functions.columns import (
    global_position, nan_to_zero, parse_double_text, parse_integer_text, safe_ratio,
)
