"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  The vector of an n-gram binds
(multiplies) the vectors of its letters, each rotated by its position, and a
text's vector bundles (adds) those of all its n-grams.  Random vectors of this
length are nearly orthogonal, so the cosine of two texts follows the n-grams
they share.  A language's prototype is the bundle of its texts, each of length
one; a text gets the language whose prototype is nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

DIMENSIONS = 1024
#: 0 stands for everything between words, 1-26 for a-z, the rest for other letters.
SYMBOLS = 64
NGRAM = 3
UNDETERMINED = "und"
#: Characters and texts of a group whose vectors are made together; a group
#: takes a number for each of its texts and distinct n-grams.
BLOCK_CHARS, BLOCK_TEXTS = 200_000, 256
#: Prototypes are collected to the driver: so many languages at most.
MOST_LANGUAGES = 1000

_letters = np.random.Generator(np.random.PCG64(9)).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
_symbol_of: list[np.ndarray] = []


def _symbols(codes: np.ndarray) -> np.ndarray:
    if not _symbol_of:
        table = np.array([chr(c).isalpha() for c in range(0x110000)], np.uint8)
        table *= (27 + np.arange(0x110000) % (SYMBOLS - 27)).astype(np.uint8)
        table[97:123] = np.arange(1, 27)
        _symbol_of.append(table)
    return _symbol_of[0][codes]


def text_vectors(texts: list[str]) -> np.ndarray:
    """Unit vectors of some texts; zeros for a text without a letter."""
    lowered = [f" {t.lower()} " for t in texts]
    sizes = [len(t) for t in lowered]
    symbols = _symbols(np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), sizes)
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0) | (row[1:] != row[:-1])
    symbols, row = symbols[keep], row[keep]
    n = max(0, len(symbols) - NGRAM + 1)
    grams = sum(symbols[i: i + n] * SYMBOLS ** (NGRAM - 1 - i) for i in range(NGRAM))
    whole = (row[:n] == row[NGRAM - 1:]) & (grams > 0)
    grams, row = grams[whole], row[:n][whole]
    used, index = np.unique(grams, return_inverse=True)
    counts = np.bincount(row * len(used) + index, minlength=len(texts) * len(used)).reshape(len(texts), len(used))
    bound = np.ones((len(used), DIMENSIONS), np.float32)
    for i in range(NGRAM):
        bound *= np.roll(_letters, i, axis=1)[used // SYMBOLS ** (NGRAM - 1 - i) % SYMBOLS]
    vectors = counts.astype(np.float32) @ bound
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Rows in groups of bounded length and number: (first row, texts)."""
    first, group, size = 0, [], 0
    for i, value in enumerate(column):
        text = value.as_py() or ""
        if group and (size + len(text) > BLOCK_CHARS or len(group) == BLOCK_TEXTS):
            yield first, group
            first, group, size = i, [], 0
        group.append(text)
        size += len(text)
    if group:
        yield first, group


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Prototype vector of every non-null language, from all labelled texts."""
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, texts in _groups(batch.column("text")):
                for lang, vector in zip(langs[first:], text_vectors(texts)):
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()),
                                          "vector": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})

    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        "lang is not null and text is not null")
    parts = rows.mapInArrow(bundle, "lang string, vector array<double>").select("lang", F.posexplode("vector").alias("i", "x"))
    sums = parts.groupBy("lang", "i").agg(F.sum("x").alias("x")).groupBy("lang").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("i", "x"))), lambda s: s["x"]).alias("vector"))
    found = sorted(sums.limit(MOST_LANGUAGES + 1).collect(), key=lambda r: r["lang"])
    if len(found) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    return {r["lang"]: np.array(r["vector"]) / max(np.linalg.norm(r["vector"]), 1e-9) for r in found}


def with_languages(documents: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, in place of columns so named.

    ``score`` is the cosine with the nearest prototype, or 0 if that is
    negative; the first language by name wins a tie.  A text that is null or
    has no letter, or any text when nothing was learned, is ``und`` with 0.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(-1, DIMENSIONS)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for _, texts in _groups(batch.column(text_col)):
                vectors = text_vectors(texts)
                near = vectors @ matrix.T if names else np.zeros((len(texts), 1), np.float32)
                known = vectors.any(axis=1) & bool(names)
                langs += [names[i] if k else UNDETERMINED for i, k in zip(near.argmax(axis=1), known)]
                scores += np.clip(np.where(known, near.max(axis=1), 0), 0, 1).astype(np.float64).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "lang_pred", "score"])

    kept = documents.drop("lang_pred", "score")
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return kept.mapInArrow(predict, schema)


def held_out_languages(documents: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): learn on two thirds, predict all.

    A third of the documents, chosen by a checksum of their id, is held out of
    learning, so that accuracy can be measured there.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    learned = learn_languages(documents.where(~held_out))
    return with_languages(documents.select("doc_id", F.col("text").cast("string").alias("text")), learned).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
