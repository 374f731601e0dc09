"""Column-level building blocks (``Column -> Column``)."""

from shipshape.functions.columns import (
    is_missing,
    nan_to_null,
    outside,
    outside_cols,
    round_half_even,
    with_nan_as_null,
)
from shipshape.functions.text import deck, normalize_title, presence_flag, title, title_token

__all__ = [
    "deck",
    "is_missing",
    "nan_to_null",
    "normalize_title",
    "outside",
    "outside_cols",
    "presence_flag",
    "round_half_even",
    "title",
    "title_token",
    "with_nan_as_null",
]
