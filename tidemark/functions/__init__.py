"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside the JVM and
whole-stage code generation; none is a Python UDF.
"""

from tidemark.functions.dates import parse_iso_date, utc_date, days_to_utc_date
from tidemark.functions.hashing import row_fingerprint
from tidemark.functions.money import (
    cents,
    cents_to_amount,
    half_up_quotient,
    mean_amount,
    sum_amount,
)
from tidemark.functions.text import is_blank, title_words, upper_trim

__all__ = [
    "cents",
    "cents_to_amount",
    "days_to_utc_date",
    "half_up_quotient",
    "is_blank",
    "mean_amount",
    "parse_iso_date",
    "row_fingerprint",
    "sum_amount",
    "title_words",
    "upper_trim",
    "utc_date",
]
