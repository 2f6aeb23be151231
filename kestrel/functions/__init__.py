"""Column expressions shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions, so
it stays inside whole-stage code generation and works on batch and streaming
DataFrames alike.
"""

from kestrel.functions.text import (
    BIGINT_DIGITS,
    INT_TEXT,
    ascii_term,
    digits_at_most,
    double_text,
    fail_if,
    piece,
    pieces,
    strict_bigint,
    strict_decimal,
    strict_signed_int,
    unicode_term,
)

__all__ = [
    "BIGINT_DIGITS",
    "INT_TEXT",
    "ascii_term",
    "digits_at_most",
    "double_text",
    "fail_if",
    "piece",
    "pieces",
    "strict_bigint",
    "strict_decimal",
    "strict_signed_int",
    "unicode_term",
]
