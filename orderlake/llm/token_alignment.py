"""Alignment of two tokenizers over a corpus.

Both cut a text into tokens that end at some of its bytes.  Where both end a
token at the same byte, the text falls into groups; within a group, tokens that
share a byte are linked.  The ends are merged along a merge path: binary searches
on diagonals find where equal pieces of the merged order begin, all pieces are
merged side by side, and the links of neighbouring pieces are strung together
into groups.

Links are then counted over the corpus.  The counts of common pairs of tokens go
to every task, as far as a fixed table holds them; those of rarer pairs are joined.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.packing import SPACE, ChunkEncoder
from orderlake.llm.tables import store, with_text

#: Token ends that a piece of the merge path holds.
PIECE = 64
#: Bytes of text aligned at once.
BLOCK_BYTES = 4 << 20
#: Neither vocabulary has a token that goes on from another character to a space
#: or line break, so texts are cut there; other white space stays inside a chunk.
INNER = SPACE.replace(r"\t-\r ", r"\t\x0b-\r")
CHUNKS = re.compile(f"[{SPACE}]*[^{SPACE}]+(?:[{INNER}][{SPACE}]*[^{SPACE}]+)*(?:[{INNER}][{SPACE}]*\\Z)?|[{SPACE}]+")
#: Chunks encoded together, and the word put before them.
RUN, WORD = 1000, "x"
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
#: Pairs whose counts are sent to every task, at 17 bytes each.
COMMON_PAIRS = 1 << 20
#: Distinct pairs that a task gathers before it passes them on.
HELD_PAIRS = 1 << 20


def linked_tokens(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens that overlap, in order, given where the tokens of two cuts end.

    Both cuts end at the same byte.  Of equal ends that of ``a`` comes first.
    """
    if not len(a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin = np.arange(0, len(a) + len(b), piece)
    low, high = np.maximum(0, begin - len(b)), np.minimum(begin, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        ahead = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(begin - middle - 1, 0)])
        low, high = np.where(ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)

    far = np.iinfo(np.int64).max
    a_ends, b_ends, a_starts, b_starts = np.append(a, far), np.append(b, far), np.append(0, a), np.append(0, b)
    i, j = low, begin - low
    at = np.empty((2, piece, len(begin)), np.int64)
    linked = np.empty((piece, len(begin)), bool)
    for step in range(piece):
        at[0, step], at[1, step] = i, j
        a_end, b_end = a_ends[i], b_ends[j]
        linked[step] = np.maximum(a_starts[i], b_starts[j]) < np.minimum(a_end, b_end)
        from_a = a_end <= b_end
        i, j = np.minimum(i + from_a, len(a)), np.minimum(j + ~from_a, len(b))
    linked[:, -1] &= np.arange(piece) < len(a) + len(b) - begin[-1]
    whole = linked.T
    return at[0].T[whole], at[1].T[whole]


def _piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each id of a sentence piece vocabulary stands for."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any(re.search("[^\u2581]\u2581|\n.|.\n", name) for name in names):
        raise ValueError("a piece of this model goes on after a space or a line break")
    return [bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("\u2581", " ").encode() for i, name in enumerate(names)]


@dataclass
class Chunks:
    """Aligned chunks."""

    counts: np.ndarray   # a column for each chunk: tokens of both cuts, groups, links
    unspelt: np.ndarray
    groups: list[str]
    pairs: np.ndarray    # linked pairs of ids, one number each, chunk after chunk
    links: np.ndarray    # where those of each chunk begin, and the end


class Aligner:
    """Aligns blocks of texts; ``ranks`` and ``model`` are the files of the two vocabularies.

    Texts are cut into chunks, mostly words with the space before them, where
    both vocabularies end a token, and each distinct chunk is aligned once.
    """

    def __init__(self, ranks: str, model: str):
        self.encoding, self.pieces = ChunkEncoder(ranks).encoding, sentencepiece.SentencePieceProcessor(model_file=model)
        self.b_tokens = _piece_bytes(self.pieces)
        a_tokens = [self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.max_token_value + 1)]
        self.first_b = 2 * len(a_tokens)
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in tokens], np.int64) for tokens in (a_tokens, self.b_tokens))
        # Every id as written within a group: followed by another of its side, or as the last.
        self.written = [f"{i}{end}" for tokens, last in ((a_tokens, "|"), (self.b_tokens, ";")) for i in range(len(tokens)) for end in (",", last)]
        self.before = tuple(map(len, self.ids("")))

    def ids(self, run: str) -> tuple[list[int], list[int]]:
        """Ids of both vocabularies for a run of chunks, behind a word of its own."""
        return self.encoding.encode_ordinary(f" {WORD}{run}"), self.pieces.encode(f"{WORD}{run}")

    def encode(self, chunks: list[str]) -> list[tuple[list[int], list[int], list[int]]]:
        """(ids, ids, bytes of each chunk) by runs; a chunk that its pieces do not spell is empty."""
        run = "".join(chunks)
        a, b = (ids[n:] for ids, n in zip(self.ids(run), self.before))
        if b"".join(map(self.b_tokens.__getitem__, b)) == run.encode():
            return [(a, b, [len(c.encode()) for c in chunks])]
        if len(chunks) == 1:
            return [([], [], [0])]
        half = len(chunks) // 2
        return self.encode(chunks[:half]) + self.encode(chunks[half:])

    def align_chunks(self, chunks: list[str]) -> Chunks:
        ended = [c for c in chunks if c[-1].isspace()]  # only at the end of a text
        chunks[:] = [c for c in chunks if not c[-1].isspace()]
        runs = [chunks[k: k + RUN] for k in range(0, len(chunks), RUN)] + [[c] for c in ended]
        chunks += ended
        a, b, size = (np.array(list(chain.from_iterable(x)), np.int64) for x in zip(*chain.from_iterable(map(self.encode, runs))))
        a_ends, b_ends, ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b]), np.cumsum(size)
        i, j = linked_tokens(a_ends, b_ends)
        closes = a_ends[i] == b_ends[j]
        a_through, b_through = i[closes] + 1, j[closes] + 1  # tokens up to the end of each group

        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[a_through - 1] = b_last[b_through - 1] = 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, b_through)[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        order[np.arange(len(b)) + a_through[np.cumsum(b_last) - b_last]] = self.first_b + 2 * b + b_last
        written = list(map(self.written.__getitem__, order.tolist()))
        a_of, b_of = (np.append(0, np.searchsorted(e, ends, "right")) for e in (a_ends, b_ends))
        links = np.searchsorted(i, a_of)
        return Chunks(np.diff([a_of, b_of, np.append(0, np.cumsum(closes))[links], links]), size == 0,
                      ["".join(written[x:y]) for x, y in pairwise((a_of + b_of).tolist())], a[i] * len(self.b_tokens) + b[j], links)

    def align(self, texts: list[str | None]) -> dict[str, list | np.ndarray]:
        """For each text its numbers of tokens, groups and links, the groups as text, and its linked pairs."""
        cut = [CHUNKS.findall(f" {t}") if t else [] for t in texts]
        distinct = list(dict.fromkeys(chain.from_iterable(cut)))
        if not distinct:
            return dict.fromkeys(COUNTS, np.zeros(len(texts), np.int64)) | {"groups": [""] * len(texts)} | dict.fromkeys(("pairs", "times"), [b""] * len(texts))
        found = self.align_chunks(distinct)
        number = dict(zip(distinct, range(len(distinct))))
        counts, groups, pairs, times = np.zeros((4, len(texts)), np.int64), [], [], []
        for k, chunks in enumerate(cut):
            own = np.fromiter(map(number.__getitem__, chunks), np.int64, len(chunks))
            if found.unspelt[own].any():
                own = own[:0]
            counts[:, k] = found.counts[:, own].sum(axis=1)
            groups.append("".join(map(found.groups.__getitem__, own.tolist()))[:-1])
            links = found.counts[3, own]
            at = np.arange(links.sum()) + np.repeat(found.links[own] - np.cumsum(links) + links, links)
            pair, n = np.unique(found.pairs[at], return_counts=True)
            pairs.append(pair.tobytes()), times.append(n.astype(np.uint32).tobytes())
        return dict(zip(COUNTS, counts)) | {"groups": groups, "pairs": pairs, "times": times}


@cache
def _aligner(ranks: str, model: str) -> Aligner:
    return Aligner(ranks, model)


def align_tokens(documents: DataFrame, ranks: str, model: str, digest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, pairs, times) of every document with an id.

    ``ranks`` is a byte-level BPE file and ``model`` a sentence piece model, at
    the same paths on every executor.  Both read a text with a space before it.
    ``groups`` lists the ids of each group, ``a1,a2|b1;a3|b2,b3``, or is the
    SHA-256 of that with ``digest``.  ``pairs`` and ``times`` hold the distinct
    linked pairs and how often each occurs.  A null or empty text, or one that
    the tokens of either vocabulary do not spell, has no tokens and no groups.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks, model)
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            cuts = np.searchsorted(size, np.arange(0, size[-1] + 1, BLOCK_BYTES)) if len(size) else []
            for x, y in zip(bounds := np.unique([0, *cuts, len(size)]), bounds[1:]):
                found = aligner.align(batch.column("text").slice(x, y - x).to_pylist())
                if digest:
                    found["groups"] = [g and hashlib.sha256(g.encode()).hexdigest() for g in found["groups"]]
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(x, y - x), **found})

    return with_text(documents, id_col, text_col).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary")


def _joined(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs, times = pairs[order], times[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, np.int64)
    return pairs[first], np.add.reduceat(times, first) if len(first) else times


def pair_counts(aligned: DataFrame, b_ids: int) -> DataFrame:
    """(pair, n, best): how often each pair is linked, and whether no other pair of its second token is more often."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new = _summed(_joined(batch.column("pairs"), np.int64), _joined(batch.column("times"), np.uint32).astype(np.int64))
            held = _summed(*(np.concatenate(x) for x in zip(held, new)))
            if len(held[0]) > HELD_PAIRS:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["pair", "n"])
                held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["pair", "n"])

    counts = aligned.select("pairs", "times").mapInArrow(gather, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = store(counts.withColumn("b", F.col("pair") % b_ids), "pairs")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))  # a row for each id of a vocabulary at most
    return store(counts.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "best-pairs")


def _common(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pair, n, best) of the most frequent pairs, sorted by pair: as many as fit in ``most``, equal ones together."""
    level = F.floor(4 * F.log2("n"))
    rows, least = 0, 1 << 62
    for at, n in sorted(counts.groupBy(level).count().collect(), reverse=True):
        rows += n
        if rows > most:
            break
        least = at
    found = counts.where(level >= least).toArrow().sort_by("pair")
    return tuple(found.column(c).to_numpy() for c in ("pair", "n", "best"))


def alignment_report(documents: DataFrame, ranks: str, model: str, common: int = COMMON_PAIRS) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every document.

    ``count_sum`` adds up, over the links of a document, how often the corpus
    links the same two ids; ``n_best`` counts the links that are the most frequent
    of their second id, ties included.
    """
    aligned = store(align_tokens(documents, ranks, model, digest=True).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = pair_counts(aligned, sentencepiece.SentencePieceProcessor(model_file=model).get_piece_size())
    known, known_n, known_best = _common(counts, common)
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = _joined(batch.column("pairs"), np.int64), _joined(batch.column("times"), np.uint32).astype(np.int64)
            bounds = np.cumsum([0, *(len(p) // 8 for p in batch.column("pairs").to_pylist())])
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            total = lambda x: np.diff(np.append(0, np.cumsum(x))[bounds])
            n = np.where(found, known_n[at], 0) if len(known) else np.zeros(len(pairs), np.int64)
            best = found & known_best[at] if len(known) else found
            rest = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(times[~found])], ["pair", "times"])
            offsets = pa.array(np.append(0, np.cumsum(~found))[bounds].astype(np.int32))
            columns = [*(batch.column(c) for c in kept), pa.array(total(times * n)), pa.array(total(times * best)), pa.ListArray.from_arrays(offsets, rest)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "count_sum", "n_best", "rest"])

    schema = ", ".join(f"{c} {t}" for c, t in aligned.select(*kept).dtypes)
    scored = store(aligned.mapInArrow(look_up, f"{schema}, count_sum long, n_best long, rest array<struct<pair: long, times: long>>"), "scored")
    rare = scored.select("row", F.inline("rest")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("n")).alias("more_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"))
    plus = lambda known, more: (F.col(known) + F.coalesce(more, F.lit(0))).alias(known)
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "more_best"), plus("count_sum", "more_sum"), F.col("groups").alias("groups_sha256"))
