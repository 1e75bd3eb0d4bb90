"""Column expressions for calendar and name rules."""
from dimcal.functions.text import half_case, job_label, trimmed_length

__all__ = [
    "half_case",
    "job_label",
    "trimmed_length",
]
