"""Words and word shingles as column expressions, evaluated inside the JVM.

A word is a run of characters other than the space and U+0009 to U+000D.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SPACES = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    Column expressions are copied into every place that names them; inside a lambda that would
    mean once per array element. A one-element array turns the value into a lambda variable.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text as an array; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def window_hashes(tokens: Column, size: int = SHINGLE_WORDS) -> Column:
    """64-bit hashes of all windows of ``size`` words in order; none if there are fewer words."""

    def windows(hashes: Column) -> Column:
        firsts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(0)))
        return F.transform(
            firsts, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, size)))
        )

    return bound(F.transform(tokens, lambda w: F.xxhash64(w)), windows)


def shingle_set(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Distinct hashed shingles of a text, A-Z folded.

    A text with fewer than ``size`` words has its whole word sequence as its one shingle; a text
    without words has none.
    """

    def shingles(tokens: Column) -> Column:
        whole = F.array(F.xxhash64(F.array_join(tokens, " ")))
        return (
            F.when(F.size(tokens) >= size, F.array_distinct(window_hashes(tokens, size)))
            .when(F.size(tokens) > 0, whole)
            .otherwise(F.array().cast("array<bigint>"))
        )

    return bound(words(fold_ascii(text)), shingles)
