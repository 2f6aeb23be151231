"""The generated digit patterns accept exactly the numbers within their bound."""

from __future__ import annotations

import re

from hypothesis import given
from hypothesis import strategies as st

from kestrel.functions import INT_TEXT, digits_at_most

BOUNDS = (2**63 - 1, 2**31 - 1, 2**31, 100, 1, 9)


def accepts(bound: int, text: str) -> bool:
    return re.fullmatch(digits_at_most(bound), text) is not None


def expected(bound: int, text: str) -> bool:
    return 1 <= len(text) <= len(str(bound)) and int(text) <= bound


def test_values_around_each_bound():
    for bound in BOUNDS:
        width = len(str(bound))
        for value in range(max(0, bound - 50), bound + 50):
            for text in (str(value), str(value).zfill(width)):
                assert accepts(bound, text) == expected(bound, text), (bound, text)


@given(st.sampled_from(BOUNDS), st.text(alphabet="0123456789", min_size=1, max_size=21))
def test_random_digit_strings(bound, text):
    assert accepts(bound, text) == expected(bound, text)


@given(st.integers(-2**40, 2**40), st.integers(0, 3))
def test_signed_int_text(value, zeros):
    text = ("-" if value < 0 else "") + "0" * zeros + str(abs(value))
    assert (re.fullmatch(INT_TEXT, text) is not None) == (-2**31 <= value <= 2**31 - 1)
