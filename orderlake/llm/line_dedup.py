"""Removal of passages of three or more lines that occurred before.

Every three consecutive lines with a word form a window (blank lines between
them do not matter, nor do spaces within them).  Windows are compared across
and within documents, and the lines that later occurrences cover go.  The first
occurrence, by doc_id and position, stays, except for lines that a later one
overlaps: of four equal lines one is left.  Covered lines are merged into
intervals, and a text is cut once at their ends.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.phrases import let
from orderlake.llm.tables import fresh, map_words, narrow, others, store, with_text
from orderlake.llm.words import WORD_BASE, Block, run_hashes

LINES = 3
SECOND_BASE = 0x27D4EB2F165667C5


def _line_windows(rows, block: Block) -> dict:
    """Hash of each window and the numbers of its three lines within the text."""
    breaks = np.flatnonzero(block.data == 10) + 1
    begins = np.sort(np.concatenate((block.offsets[:-1], breaks)), kind="stable")
    row = np.searchsorted(block.offsets[:-1], begins, "right") - 1
    number = np.arange(len(begins)) - np.searchsorted(begins, block.offsets[:-1])[row]
    words = np.append(np.searchsorted(block.starts, begins), len(block.starts))
    full = np.flatnonzero(words[1:] > words[:-1])
    lines = run_hashes(block.hashes, words[full], words[full + 1], WORD_BASE)
    row, number = row[full], number[full]
    at = np.flatnonzero(row[LINES - 1:] == row[: len(row) - LINES + 1]) if len(row) >= LINES else np.zeros(0, np.int64)
    return {"doc_id": rows.column("doc_id").take(row[at]),
            **{f"line{i}": number[at + i].astype(np.int32) for i in range(LINES)},
            "h1": run_hashes(lines, at, at + LINES, WORD_BASE).view(np.int64),
            "h2": run_hashes(lines, at, at + LINES, SECOND_BASE).view(np.int64)}


def _intervals(lines: Column) -> Column:
    """(first, last) of every run of consecutive numbers in a sorted array."""
    begins = F.filter(lines, lambda n, i: (i == 0) | (F.get(lines, i - 1) < n - 1))
    ends = F.filter(lines, lambda n, i: (i == F.size(lines) - 1) | (F.get(lines, i + 1) > n + 1))
    return F.zip_with(begins, ends, lambda first, last: F.struct(first.alias("first"), last.alias("last")))


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, intervals): first and last number, from 0, of the runs of lines that later occurrences cover."""
    numbers = [f"line{i}" for i in range(LINES)]
    found = map_words(with_text(documents, id_col, text_col), _line_windows,
                      f"doc_id long, {', '.join(f'{n} int' for n in numbers)}, h1 long, h2 long")
    place = F.struct("doc_id", "line0")
    first = found.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = found.join(first.select("h1", "h2", "first"), ["h1", "h2"]).where(place > F.col("first"))
    lines = later.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array(*numbers))))).alias("lines"))
    return lines.select("doc_id", _intervals(F.col("lines")).alias("intervals"))


def _without(lines: Column, gone: Column) -> Column:
    """The lines outside some intervals: a slice before each of them, and one after the last."""
    begin = lambda i: F.when(i == 0, 0).otherwise(F.get(gone, i - 1)["last"] + 1)
    end = lambda i: F.coalesce(F.get(gone, i)["first"], F.size(lines))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), lambda i: F.slice(lines, begin(i) + 1, end(i) - begin(i))))


def dedup_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed_col: str | None = None) -> DataFrame:
    """The documents, in the same columns, without lines that repeat earlier ones.

    Other lines stay as they are; a text none of whose lines with a word is
    left becomes empty.  Texts of fewer than three such lines, null and empty
    texts do not change.  Rows with the same doc_id lose the same lines, and a
    row with a null id keeps all of its own.  ``removed_col`` names an optional
    column for the number of lines removed (it replaces one of that name).
    """
    key, gone = fresh(documents, "_key"), fresh(documents, "_gone")
    lines = store(repeated_lines(documents, id_col, text_col).select(F.col("doc_id").alias(key), F.col("intervals").alias(gone)), "lines")
    touched = narrow(documents, id_col, lines.select(key))
    touched = touched.join(lines, touched[id_col].cast("long") == lines[key], "left")
    rest = others(documents, id_col, lines.select(key))
    joined = touched.unionByName(rest.withColumns({c: F.lit(None).cast(t) for c, t in lines.dtypes}))
    left = let(F.split(text_col, "\n", -1), lambda parts: F.array_join(_without(parts, F.col(gone)), "\n"))
    text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(let(left, lambda t: F.when(t.rlike(r"[^ \t-\r]"), t).otherwise("")))
    out = joined.withColumn(text_col, text)
    if removed_col:
        removed = F.aggregate(gone, F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
        out = out.withColumn(removed_col, F.coalesce(removed, F.lit(0)))
    return out.drop(key, gone)


def line_dedup_report(documents: DataFrame) -> DataFrame:
    """(doc_id, n_removed, text) for every document."""
    return dedup_lines(documents, removed_col="n_removed").select("doc_id", "n_removed", "text")
