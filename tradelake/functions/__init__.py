"""Column-expression building blocks shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from tradelake.functions.numbers import (
    exact_sum, json_measure, locale_decimal, r2, r4, safe_divide,
)
from tradelake.functions.periods import (
    month_abbrev, month_number, period_from_name, period_parts, target_period,
)
from tradelake.functions.text import collapse, is_all_caps, strip_ws

__all__ = [
    "collapse", "exact_sum", "is_all_caps", "json_measure", "locale_decimal",
    "month_abbrev", "month_number", "period_from_name", "period_parts", "r2", "r4",
    "safe_divide", "strip_ws", "target_period",
]
