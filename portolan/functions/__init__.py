"""Column expressions: casts, day-number dates, row keys and labels.

Every function here returns a native Spark ``Column``, so it stays inside
whole-stage code generation; none needs a Python worker.
"""

from portolan.functions.casting import (
    date_text,
    day_number_to_date,
    parse_date_lenient,
    to_int_truncating,
    to_type,
)
from portolan.functions.keys import row_key

__all__ = [
    "date_text",
    "day_number_to_date",
    "parse_date_lenient",
    "row_key",
    "to_int_truncating",
    "to_type",
]
