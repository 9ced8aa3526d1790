"""Removal of long word sequences that an earlier document already has.

Every run of ``width`` words gets a Rabin-Karp hash, and the hashes are counted
across the corpus; the words of repeated windows merge into maximal intervals.

Most windows occur once, and moving the hashes of all of them would cost more
than moving the texts.  A window's *anchor* settles most cases first: the
smallest hash among its half-width word sequences.  Equal windows have equal
anchors, so a window whose anchor occurs in one text only cannot repeat.  About
one position in thirteen is an anchor, and just the windows with an anchor
known to several texts are counted.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import map_words, narrow, store, with_text
from orderlake.llm.words import WORD_BASE, Block, run_hashes

SECOND_BASE = 0x165667B19E3779F9


def _anchors(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, anchor hash) of every window of the block."""
    at, hashes = block.windows(width // 2)
    least = np.zeros(len(block.hashes), np.uint64)
    least[at] = hashes
    span, done = width - width // 2 + 1, 1
    while done < span:  # minimum over 1, 2, 4, ... and at last ``span`` positions
        step = min(done, span - done)
        least[:-step] = np.minimum(least[:-step], least[step:])
        done += step
    starts = np.flatnonzero(np.repeat(block.word_offsets[1:], block.counts) - np.arange(len(block.hashes)) >= width)
    return starts, least[starts]


def _text_hashes(block: Block) -> np.ndarray:
    return run_hashes(block.hashes, block.word_offsets[:-1], block.word_offsets[1:], WORD_BASE)


def word_digests(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, sha256, print): digest of the words joined by one space."""
    def make(rows, block):
        data = block.data.tobytes()
        digests = [hashlib.sha256(b" ".join(data[a:b].split())).hexdigest() for a, b in zip(block.offsets, block.offsets[1:])]
        return {"doc_id": rows.column("doc_id"), "n_words": block.counts.astype(np.int64),
                "sha256": pa.array(digests, pa.string()), "print": _text_hashes(block).view(np.int64)}

    return map_words(with_text(documents, id_col, text_col), make, "doc_id long, n_words long, sha256 string, print long")


def _shared_anchors(docs: DataFrame, width: int) -> DataFrame:
    """(print, anchors): per text the anchors that another text has too."""
    def start():
        seen: set[int] = set()

        def make(rows, block):
            prints = _text_hashes(block)
            new = np.array([p not in seen and not seen.add(p) for p in prints.tolist()], bool)
            at, anchors = _anchors(block, width)
            row = block.row_of_word()[at]
            turn = np.ones(len(at), bool)
            turn[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
            turn &= new[row]
            return {"anchor": anchors[turn].view(np.int64), "print": prints[row[turn]].view(np.int64)}

        return make

    anchors = map_words(docs, None, "anchor long, print long", start=start)
    shared = anchors.groupBy("anchor").agg(F.min("print").alias("least"), F.max("print").alias("most")).where("least < most")
    return anchors.join(shared.select("anchor"), "anchor").groupBy("print").agg(F.collect_set("anchor").alias("anchors"))


def repeated_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50,
                   digests: DataFrame | None = None) -> DataFrame:
    """(doc_id, spans): word intervals [start, stop) that earlier documents have.

    A word is in a span when a window of ``width`` words that covers it also
    occurs in a document with a smaller doc_id.  Windows are judged on the
    input, not on what is left after removal.  Only documents with something to
    remove are listed, one row each.  Texts shorter than ``width`` words, empty
    and null texts have no window.  Repeats within one document, or among rows
    with the same doc_id, do not count.  Rows with a null id are left out.
    """
    docs = with_text(documents, id_col, text_col)
    if digests is None:
        digests = store(word_digests(documents, id_col, text_col), "digests")
    long = digests.where(F.col("n_words") >= width)
    first = store(long.groupBy("sha256").agg(F.min("doc_id").alias("doc_id"), F.first("print").alias("print")), "first")
    copies = long.join(first.select("sha256", F.col("doc_id").alias("kept")), "sha256").where("doc_id > kept")
    whole = copies.groupBy("doc_id").agg(F.max("n_words").cast("int").alias("stop")).select(
        "doc_id", F.array(F.struct(F.lit(0).alias("start"), "stop")).alias("spans"))

    wanted = first.join(_shared_anchors(docs, width), "print").select("doc_id", "anchors")
    wanted = store(wanted, "anchors")
    work = store(narrow(docs, "doc_id", wanted.select("doc_id")).join(wanted, "doc_id"), "candidates")

    def windows(rows, block):
        at, anchors = _anchors(block, width)
        bounds = np.searchsorted(at, block.word_offsets)
        known = [np.isin(anchors[a:b], np.asarray(own, np.int64).view(np.uint64))
                 for a, b, own in zip(bounds, bounds[1:], rows.column("anchors").to_pylist())]
        at = at[np.concatenate([np.zeros(0, bool), *known])]
        row = block.row_of_word()[at]
        return {"doc_id": rows.column("doc_id").take(pa.array(row)), "at": (at - block.word_offsets[row]).astype(np.int32),
                "h1": run_hashes(block.hashes, at, at + width, WORD_BASE).view(np.int64),
                "h2": (run_hashes(block.hashes, at, at + width, SECOND_BASE) >> np.uint64(33)).astype(np.int32)}

    found = map_words(work, windows, "doc_id long, at int, h1 long, h2 int")
    earliest = found.groupBy("h1", "h2").agg(F.min("doc_id").alias("kept"), F.max("doc_id").alias("last")).where("kept < last")
    later = found.join(earliest, ["h1", "h2"]).where("doc_id > kept").groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("at"))

    def merge(batches):
        for batch in batches:
            spans = []
            for at in batch.column("at").to_pylist():
                at = np.asarray(at)
                gap = np.flatnonzero(np.diff(at) > width)
                spans.append([{"start": int(a), "stop": int(b) + width} for a, b in
                              zip(at[np.concatenate(([0], gap + 1))], at[np.concatenate((gap, [len(at) - 1]))])])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "spans": pa.array(spans, kind)})

    merged = later.mapInArrow(merge, "doc_id long, spans array<struct<start:int,stop:int>>")
    return merged.join(whole.select("doc_id"), "doc_id", "left_anti").union(whole)


def cut_spans(documents: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, n_removed) of the documents that ``spans`` lists.

    The words outside the spans are joined by one space.
    """
    def cut(batches):
        for batch in batches:
            texts, removed = [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words = (text or "").encode().split()
                left, end = [], 0
                for span in sorted(gone, key=lambda s: s["start"]):
                    left += words[end: span["start"]]
                    end = span["stop"]
                left += words[end:]
                texts.append(b" ".join(left).decode())
                removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string()),
                                              "n_removed": pa.array(removed, pa.int64())})

    docs = narrow(with_text(documents, id_col, text_col), "doc_id", spans.select("doc_id"))
    return docs.join(spans, "doc_id").mapInArrow(cut, "doc_id long, text string, n_removed long")


def window_dedup_digests(documents: DataFrame, width: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every document.

    ``kept_sha256`` is the digest of the words left, joined by one space.
    """
    digests = store(word_digests(documents), "digests")
    spans = store(repeated_spans(documents, width=width, digests=digests), "spans")
    changed = cut_spans(documents, spans).select("doc_id", "n_removed", F.sha2("text", 256).alias("changed")).dropDuplicates(["doc_id"])
    return digests.join(changed, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("changed", "sha256").alias("kept_sha256"))
