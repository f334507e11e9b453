"""Column expressions used across the jobs."""

from .columns import (
    PLATFORM_FEE_RATE,
    completion_days,
    key_text,
    mean_price,
    normalize_email,
    normalize_text,
    null_safe_differs,
    other_status_count,
    platform_fee,
    report_period,
    rounded_days,
    status_counts,
    status_is,
)

__all__ = [
    "PLATFORM_FEE_RATE",
    "completion_days",
    "key_text",
    "mean_price",
    "normalize_email",
    "normalize_text",
    "null_safe_differs",
    "other_status_count",
    "platform_fee",
    "report_period",
    "rounded_days",
    "status_counts",
    "status_is",
]
