"""Column expressions shared by the jobs."""

from shopmart.functions.scalars import (
    brand_name,
    elapsed_days,
    is_weekend,
    month_start,
    register_functions,
    utc_date,
)

__all__ = [
    "brand_name",
    "elapsed_days",
    "is_weekend",
    "month_start",
    "register_functions",
    "utc_date",
]
