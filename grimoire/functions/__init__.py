"""Column helpers shared by the operators."""

from grimoire.functions.numeric import (
    parse_plain_number,
    round_half_away,
    round_half_even_int,
    safe_ratio,
    whole_number,
)
from grimoire.functions.periods import release_period, release_period_order
from grimoire.functions.text import first_token, fold_latin, slug, token_count

__all__ = [
    "first_token",
    "fold_latin",
    "parse_plain_number",
    "release_period",
    "release_period_order",
    "round_half_away",
    "round_half_even_int",
    "safe_ratio",
    "slug",
    "token_count",
    "whole_number",
]
