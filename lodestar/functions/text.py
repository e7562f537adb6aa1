"""Tokenizing and normalising text with built-in, JVM-side expressions.

White space means every Unicode white-space character, including the ideographic
space U+3000 that indents Chinese paragraphs, tabs and the information separators
U+001C..U+001F; Java's ``\\s`` alone covers only ASCII, so the class is spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as a Java regex character class body.
WS_CLASS = (r"\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")
WS_RUN = f"[{WS_CLASS}]+"
# A word holds at least one Unicode letter or digit.
WORD_CHAR = r"[\p{L}\p{N}]"
LETTER_RUN = r"\p{L}+"


def ws_tokens(text: Column) -> Column:
    """Non-empty white-space separated tokens; null text gives an empty array."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WS_RUN), lambda t: t != F.lit(""))


def is_word(token: Column) -> Column:
    return token.rlike(WORD_CHAR)


def words(text: Column) -> Column:
    """White-space tokens holding a letter or digit, in order, repeats kept."""
    return F.filter(ws_tokens(text), is_word)


def trim_ws(value: Column) -> Column:
    """Strip Unicode white space (including U+3000) from both ends."""
    return F.regexp_replace(value, f"^{WS_RUN}|{WS_RUN}$", "")


def normalise_ws(value: Column) -> Column:
    """Trim Unicode white space and collapse inner runs to one ASCII space."""
    return F.regexp_replace(trim_ws(value), WS_RUN, " ")


def is_blank(value: Column) -> Column:
    """True for null text or text made only of white space."""
    return value.isNull() | (trim_ws(value) == F.lit(""))


def letter_runs(text: Column) -> Column:
    """Maximal runs of Unicode letters in lower-cased text (null text gives null)."""
    return F.regexp_extract_all(F.lower(text), F.lit(LETTER_RUN), 0)
