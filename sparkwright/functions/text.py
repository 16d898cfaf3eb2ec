"""Tokenisers for prose, as native regular-expression Column expressions.

Word characters are Unicode letters, Unicode digits and the underscore.  Java's
``\\w`` is ASCII-only, so the classes are spelled out with Unicode properties.
White space is the Unicode ``White_Space`` property, so a no-break space
separates tokens just like an ordinary space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CLASS = r"\p{L}\p{N}_"
SPACE_CLASS = r"\p{IsWhite_Space}"

# A token is a maximal run of word characters, or a maximal run of characters
# that are neither word characters nor white space ("don't" -> don, ', t).
TOKEN_PATTERN = rf"[{WORD_CLASS}]+|[^{WORD_CLASS}{SPACE_CLASS}]+"

# A word is a maximal run of word characters; everything else separates words.
WORD_PATTERN = rf"[{WORD_CLASS}]+"


def tokens(text: Column) -> Column:
    """Array of word and punctuation-run tokens of ``text``; empty for null or ''."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def words(text: Column, lower: bool = False) -> Column:
    """Array of word tokens of ``text``, optionally lower-cased; empty for null."""
    source = F.lower(text) if lower else text
    return F.coalesce(F.regexp_extract_all(source, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def _ngrams_of(arr: Column, n: int) -> Column:
    size = F.size(arr)
    shifted = [F.slice(arr, k + 1, F.greatest(size, F.lit(1))) for k in range(n)]
    phrases = F.transform(F.arrays_zip(*shifted), lambda z: F.concat_ws(" ", *[z[f"{k}"] for k in range(n)]))
    return F.when(size >= n, F.slice(phrases, 1, F.greatest(size - n + 1, F.lit(1)))).otherwise(
        F.array().cast("array<string>"))


def ngrams(word_array: Column, n: int) -> Column:
    """Array of the ``n``-word phrases (joined by single spaces) of a word array.

    Built from ``n`` shifted slices zipped together.  The word array is bound
    once as a lambda argument, so it is computed once per row however many
    times the phrase expression refers to it.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return F.get(F.transform(F.array(word_array), lambda arr: _ngrams_of(arr, n)), 0)
