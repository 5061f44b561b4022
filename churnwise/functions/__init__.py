"""Column expressions and ordering primitives shared by the operators."""

from churnwise.functions.columns import (
    PSI_EPSILON,
    clean,
    double_text,
    dtype_name,
    is_missing,
    numeric_value,
    psi_term,
    ratio,
    row_hash,
    row_uniform,
    value_text,
)
from churnwise.functions.longform import categorical_long, numeric_long
from churnwise.functions.ordering import exact_quantiles, null_safe_join, running_totals

__all__ = [
    "PSI_EPSILON",
    "categorical_long",
    "clean",
    "double_text",
    "dtype_name",
    "exact_quantiles",
    "is_missing",
    "null_safe_join",
    "numeric_long",
    "numeric_value",
    "psi_term",
    "ratio",
    "row_hash",
    "row_uniform",
    "running_totals",
    "value_text",
]
