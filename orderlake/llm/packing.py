"""Packing of tokenized documents into fixed-length training sequences.

Documents are tokenized once, where they are read; only the lengths and
checksums of their pieces travel.  A document longer than a sequence is first
cut into full sequences.  What is left of each document is packed by best-fit
decreasing: pieces come longest first, and each goes into the open sequence
that it fills most tightly, found in a segment tree over remaining capacities.
Spark deals the pieces to partitions and sorts them; each partition packs its
own, so sequences never depend on other partitions.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import with_text

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: White space as Unicode defines it, without the four ASCII separators that
#: Python's own classes add.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Chunks that byte-level BPE never merges across.
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: How the vocabulary's tokenizer splits a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes that the chunks remembered by a worker may take, at some 200 for each
#: chunk besides its characters and ids.
REMEMBERED, ENTRY = 128 << 20, 200
_encoders: dict[str, ChunkEncoder] = {}


class ChunkEncoder(dict):
    """Chunk -> bytes of its token ids, remembering recent chunks."""

    def __init__(self, ranks: str):
        import tiktoken

        super().__init__()
        self.used = 0
        with open(ranks, "rb") as lines:
            ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encoding.encode_ordinary(chunk)).tobytes()
        size = ENTRY + 4 * len(chunk) + len(ids)
        if size > REMEMBERED >> 8:  # a long unbroken string is not worth its place
            return ids
        if self.used + size > REMEMBERED:
            self.clear()
            self.used = 0
        self.used += size
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text as unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, CHUNKS.findall(text)))


def token_pieces(documents: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``size`` tokens: full ones, then what is left of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, ChunkEncoder(tokenizer))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                total = len(ids) // 4
                out += [(doc_id, at, min(size, total - at), zlib.crc32(ids[4 * at: 4 * (at + size)]), total) for at in range(0, total, size)]
            columns = np.array(out, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return with_text(documents, id_col, text_col).mapInArrow(cut, PIECES)


class OpenSequences:
    """Open sequences by remaining capacity, in a segment tree.

    A leaf holds the sequences with that capacity; an inner node tells whether
    any leaf below it holds one.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.at: list[deque] = [deque() for _ in range(size + 1)]

    def add(self, capacity: int, sequence: int) -> None:
        self.at[capacity].append(sequence)
        node = self.leaves + capacity
        while node and not self.any[node]:
            self.any[node] = True
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """(capacity, sequence) with the least capacity that is at least ``length``."""
        node = self.leaves + length
        while not self.any[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        capacity = node - self.leaves
        sequence = self.at[capacity].popleft()
        while node and not self.at[capacity]:
            self.any[node] = node < self.leaves and (self.any[2 * node] or self.any[2 * node + 1])
            if self.any[node]:
                break
            node >>= 1
        return capacity, sequence


def pack_pieces(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add (sequence_id, offset) to pieces with a ``length`` of at most ``size``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        opened, count = OpenSequences(size), 0
        for batch in batches:
            sequences, offsets = [], []
            for length in batch.column("length").to_pylist():
                capacity, sequence = opened.take(length) or (size, count)
                count += sequence == count
                sequences.append(first + sequence)
                offsets.append(size - capacity)
                if capacity > length:
                    opened.add(capacity - length, sequence)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                                             [*batch.schema.names, "sequence_id", "offset"])

    dealt = pieces.repartition(F.xxhash64("doc_id", "start")).sortWithinPartitions(F.desc("length"), "doc_id", "start")
    return dealt.mapInArrow(pack, f"{PIECES}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document, place there, checksum, sequence and offset.

    ``tokenizer`` is a file of byte-level BPE ranks (a token in base64 and its id
    on each line), at the same path on every executor.  Each document's ids end with ``end_id``, so a null or
    empty text is one token.  ``ids_crc32`` is the checksum of the piece's ids
    as little-endian 32-bit integers.  Every token lies in exactly one piece,
    and the pieces of a sequence follow each other from offset 0 without gaps.
    Repeated rows are packed as often as they occur; rows with a null id are
    left out.
    """
    return pack_pieces(token_pieces(documents, tokenizer, size, end_id, id_col, text_col), size)
