"""Text parsing and rendering expressions.

Numbers arrive as text. Spark's own casts trim blanks and control characters
and accept signs, so a cast alone would accept ``" 5"`` or ``"5\\r"``. Each
parser here first checks the exact shape with a regular expression anchored at
the very end of the input (``\\z``; ``$`` would also match before a final line
break) and only then converts with ``try_cast``, which turns overflow into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shapes of the numeric fields.
UNSIGNED_DIGITS = r"^[0-9]{1,19}\z"          # page hits and sizes
ANY_UNSIGNED_DIGITS = r"^[0-9]+\z"           # match ids
SIGNED_DIGITS = r"^-?[0-9]+\z"               # integer statistics and values
DECIMAL_DIGITS = r"^[0-9]+(\.[0-9]+)?\z"     # champion levels such as 7.0



def digits_at_most(bound: int) -> str:
    """Regular expression (no anchors) for 1 up to ``len(str(bound))`` ASCII
    digits whose value is at most ``bound``.

    Shorter strings always fit; a string of the full length fits when it is
    lexicographically at most the bound, so the pattern is built from the
    bound's digits: for each position, the bound's prefix, then a smaller
    digit, then any digits."""
    text = str(bound)
    n = len(text)
    shorter = [f"[0-9]{{1,{n - 1}}}"] if n > 1 else []
    smaller = [f"{text[:i]}[0-{int(text[i]) - 1}][0-9]{{{n - i - 1}}}"
               for i in range(n) if text[i] != "0"]
    return "(?:%s)" % "|".join(shorter + smaller + [text])


# 1 to 19 digits that fit in a signed 64-bit integer.
BIGINT_DIGITS = digits_at_most(2**63 - 1)

# An optional minus sign and digits (leading zeros allowed) within the range of
# a signed 32-bit integer.
INT_TEXT = rf"(?:0*{digits_at_most(2**31 - 1)}|-0*{digits_at_most(2**31)})"

# Characters removed from title terms: anything but a Unicode letter or number,
# or, in the ASCII form, anything but an ASCII letter, digit or underscore.
NON_UNICODE_WORD = r"[^\p{L}\p{N}]"
NON_ASCII_WORD = r"[^A-Za-z0-9_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pieces(text: Column | str, delimiter: str) -> Column:
    """Split at every occurrence of a one-character delimiter, keeping empty
    pieces at the edges and between repeated delimiters."""
    return F.split(_col(text), "\\" + delimiter if delimiter in ".|$^*+?()[]{}\\" else delimiter, -1)


def piece(array: Column | str, index: int) -> Column:
    """Zero-based element of an array, null when the array is shorter."""
    return F.get(_col(array), index)


def strict_bigint(text: Column | str, max_digits: int | None = 19) -> Column:
    """Unsigned ASCII digits as bigint; null for any other text or overflow."""
    pattern = UNSIGNED_DIGITS if max_digits == 19 else ANY_UNSIGNED_DIGITS
    c = _col(text)
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


def strict_signed_int(text: Column | str) -> Column:
    """Optional minus sign and ASCII digits as int; null otherwise or on overflow."""
    c = _col(text)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("int"))


def strict_decimal(text: Column | str) -> Column:
    """ASCII digits with an optional fraction (``7``, ``6.8``) as double."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_DIGITS), c.try_cast("double"))


def unicode_term(raw_piece: Column | str) -> Column:
    """Keep only Unicode letters and numbers of an already lower-cased piece."""
    return F.regexp_replace(_col(raw_piece), NON_UNICODE_WORD, "")


def ascii_term(raw_piece: Column | str) -> Column:
    """Keep ASCII letters, digits and underscore, then lower-case."""
    return F.lower(F.regexp_replace(_col(raw_piece), NON_ASCII_WORD, ""))


def fail_if(condition: Column, message: Column) -> Column:
    """A boolean that is true where ``condition`` is false and stops the job
    with ``message`` where it is true; for ``on_error="fail"`` parsing."""
    return F.when(condition, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))


def double_text(value: Column | str) -> Column:
    """Render a double as text that parses back to the identical value.

    Spark prints the shortest digits that identify the double (``0.875``,
    ``1.0E-4``), so the text round-trips exactly."""
    return _col(value).cast("string")
