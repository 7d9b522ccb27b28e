"""Column expressions of the text jobs: line splitting, tokens and bigrams.

A token is made by lower-casing a line, deleting every character outside the
kept class and splitting at runs of white space.  Characters are deleted, not
treated as separators, so ``well-known`` becomes ``wellknown`` and the digit
0 disappears (``2019`` becomes ``219``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
"""Unicode white space as Python's ``str.split`` knows it, as a regex class body:
tab to carriage return, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
U+2028, U+2029, U+202F, U+205F and U+3000."""

KEPT = "a-z1-9'"
"""Characters a token may hold besides white space: a-z, 1-9 and the apostrophe."""

LINE_BREAK = r"\r\n|\r|\n"


def split_lines(content: Column) -> Column:
    """A file's lines as an array: breaks at CRLF, CR or LF; a final break adds no line."""
    parts = F.split(content, LINE_BREAK, -1)
    drop_last = (content == "") | content.rlike(r"[\r\n]\z")
    n = F.size(parts) - F.when(drop_last, 1).otherwise(0)
    return F.slice(parts, 1, n)


def tokenize(line: Column, kept: str = KEPT) -> Column:
    """Tokens of a line in order; an empty or blank line gives an empty array."""
    cleaned = F.regexp_replace(F.lower(line), f"[^{kept}{WHITESPACE}]+", "")
    return F.array_remove(F.split(cleaned, f"[{WHITESPACE}]+"), "")


def adjacent_pairs(tokens: Column) -> Column:
    """Each token with the next as ``struct<first, second>``; fewer than two tokens give none."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.arrays_zip(F.slice(tokens, 1, n).alias("first"), F.slice(tokens, 2, n).alias("second"))


def pair_text(pair: Column) -> Column:
    """A pair of tokens joined by one space."""
    return F.concat_ws(" ", pair["first"], pair["second"])


def bigrams(tokens: Column) -> Column:
    """Each token joined by one space to the next, as an array; fewer than two tokens give none."""
    return F.transform(adjacent_pairs(tokens), pair_text)
