"""Column expressions shared by the jobs (all built-in, JVM side)."""

from vocalytics.functions.text import (
    normalize_text,
    status_label,
    trim_lower,
    trim_ws,
)

__all__ = ["normalize_text", "status_label", "trim_lower", "trim_ws"]
