"""Word n-grams as Spark expressions, for operators that run without Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column, between: str) -> Column:
    """Words of a text, A-Z lower-cased, separated by characters of a class."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), f"[{between}]+"), lambda w: w != "")


def gram_hashes(words: Column, k: int) -> Column:
    """Hash of every k consecutive words, in order; empty for shorter texts."""
    return let(words, lambda w: F.when(F.size(w) >= k, F.transform(
        F.sequence(F.lit(1), F.size(w) - (k - 1)), lambda i: F.xxhash64(F.slice(w, i, k)))).otherwise(F.array().cast("array<bigint>")))
