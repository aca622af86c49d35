"""Text column helpers: ASCII slugs and whitespace token counts.

All helpers return Spark Column expressions, so they run inside the JVM's generated code.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters whose ASCII form follows neither from Unicode decomposition nor from their name.
_LATIN_SPECIAL = {
    "Æ": "AE",
    "æ": "ae",
    "Œ": "OE",
    "œ": "oe",
    "ß": "ss",
    "ẞ": "SS",
    "Ð": "D",
    "ð": "d",
    "Þ": "TH",
    "þ": "th",
    "ı": "i",
    "ȷ": "j",
    "ĸ": "k",
    "Ŋ": "N",
    "ŋ": "n",
    "ſ": "s",
}

# Latin-1 Supplement to IPA Extensions, Latin Extended Additional, Latin Extended-C, Latin ligatures.
_LATIN_RANGES = ((0x00C0, 0x02B0), (0x1E00, 0x1F00), (0x2C60, 0x2C80), (0xFB00, 0xFB07))
_MODIFIED_LETTER = re.compile(r"LATIN (SMALL|CAPITAL) LETTER ([A-Z]{1,2}) WITH ")


def _ascii_form(ch: str) -> str:
    """ASCII letters of one character, '' if it has none."""
    if ch in _LATIN_SPECIAL:
        return _LATIN_SPECIAL[ch]
    if ch.isascii():
        return ch if ch.isalpha() else ""
    parts = unicodedata.normalize("NFKD", ch)
    if parts != ch:
        return "".join(map(_ascii_form, parts))
    if named := _MODIFIED_LETTER.match(unicodedata.name(ch, "")):
        return named[2] if named[1] == "CAPITAL" else named[2].lower()
    return ""


@lru_cache(maxsize=1)
def latin_fold_table() -> dict[str, str]:
    """Map each accented, modified or ligature Latin letter to plain ASCII letters.

    Letters without an ASCII form are left out and later become separators.
    """
    letters = (chr(cp) for low, high in _LATIN_RANGES for cp in range(low, high))
    return {ch: form for ch in letters if ch.isalpha() and (form := _ascii_form(ch))}


def fold_latin(col: Column) -> Column:
    """Replace accented and ligature Latin letters with ASCII letters."""
    table = latin_fold_table()
    single = {k: v for k, v in table.items() if len(v) == 1}
    multi = {k: v for k, v in table.items() if len(v) > 1}
    out = F.regexp_replace(col, r"\p{M}+", "")  # accents written as characters of their own
    for src, rep in sorted(multi.items()):
        out = F.replace(out, F.lit(src), F.lit(rep))
    keys = "".join(sorted(single))
    return F.translate(out, keys, "".join(single[k] for k in keys))


def slug(col: Column) -> Column:
    """Lower-case ASCII slug: runs of anything but a-z and 0-9 become one '-', ends trimmed."""
    folded = F.lower(fold_latin(col))
    dashed = F.regexp_replace(folded, "[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, "^-+|-+$", "")


# Maximal runs of characters that are not Unicode white space. Java's \s under (?U) covers the
# Unicode White_Space set; the information separators U+001C..U+001F are added because they also
# separate words in text split on white space.
TOKEN_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]+"


def token_count(col: Column) -> Column:
    """Number of whitespace-separated tokens; 0 for empty or all-space text."""
    return F.regexp_count(col, F.lit(TOKEN_PATTERN))


def first_token(col: Column) -> Column:
    """First whitespace-separated token of a text, null when there is none."""
    return F.nullif(F.regexp_extract(col, r"^\s*(\S+)", 1), F.lit(""))
