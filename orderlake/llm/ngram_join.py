"""Near-duplicate documents: an exact Jaccard self-join on word n-grams.

Documents are sets of hashed n-grams.  All sets use one order of n-grams in
which those common in the corpus come last, so two similar sets must share an
n-gram among the first few of each, and only those few are indexed.

The index list of an n-gram can be long.  Two relations between sets keep the
work in proportion to its length:

* by position: an entry at position p of a set of size n can only belong to an
  overlap of n - p, so entries too far back for the sizes at hand are skipped;
* by answers already computed: every entry is compared with one pivot, the
  entry nearest the front of its set.  Sets that the pivot is similar to share
  its group, so no pair among them needs computing.  The rest are compared
  with the list, except where their distances to the pivot differ by more than
  the threshold allows (Jaccard distance is a metric).

No link between different sets is lost; only links implied by others are left
out.  Documents with equal sets are one class from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected
from orderlake.llm.tables import map_words, narrow, store, stored, with_text
from orderlake.llm.words import distinct_shingles, mix

#: An n-gram in so many texts goes to the end of the order.
COMMON = 16
#: Common n-grams are marked in a table of fixed size; a rare one that shares
#: a slot is ordered late, which changes the work but never the result.
SLOTS = 1 << 22
MOST_MARKED = SLOTS // 8
#: Counted in every text: n-grams whose hash is below this quarter.  The others
#: are counted in texts that turn out to consist largely of common ones.
QUARTER = np.uint64(1 << 62)
#: Index lists of common n-grams are checked for company in so many parts.
SALTS = 64


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64)


def _new_sets(k: int):
    """Distinct sets of a block, leaving out those this task has seen before."""
    seen: set[tuple[int, int]] = set()

    def sets(block):
        for row, own in enumerate(distinct_shingles(block, k)):
            if len(own):
                print_ = (len(own), int(mix(own).sum(dtype=np.uint64)))
                if print_ not in seen:
                    seen.add(print_)
                    yield row, own

    return sets


def _profiles(docs: DataFrame, k: int) -> DataFrame:
    """(doc_id, n_shingles, class_id): documents with equal sets share a class."""
    def make(rows, block):
        sets = distinct_shingles(block, k)
        return {"doc_id": rows.column("doc_id"), "n_shingles": np.array([len(s) for s in sets], np.int64),
                "f1": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "f2": np.array([mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)}

    prints = store(map_words(docs, make, "doc_id long, n_shingles long, f1 long, f2 long", True), "sets")
    same = ["n_shingles", "f1", "f2"]
    first = prints.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    return store(prints.join(first, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "classes")


def _marks(counted: DataFrame) -> np.ndarray:
    """Slots of the n-grams that at least COMMON texts hold, most common first if too many."""
    common = store(counted.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON), "common")
    sizes = common.groupBy(F.floor(F.log2("n")).alias("log")).count().orderBy(F.desc("log")).collect()
    floor, total = COMMON, 0
    for row in sizes:
        total += row["count"]
        if total > MOST_MARKED:
            floor = 2 ** (row["log"] + 1)
            break
    slots = common.where(F.col("n") >= floor).select(F.col("gram").bitwiseAND(SLOTS - 1).cast("int").alias("slot")).distinct()
    marks = np.zeros(SLOTS, bool)
    marks[slots.toArrow().column("slot").to_numpy()] = True
    return marks


def common_shingles(docs: DataFrame, k: int) -> np.ndarray:
    """Packed bits over SLOTS: which n-grams are ordered last."""
    def count(pick):
        def start():
            sets = _new_sets(k)

            def make(rows, block):
                found = [pick(own) for _, own in sets(block)]
                grams, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
                return {"gram": grams.view(np.int64), "n": n.astype(np.int64)}

            return make
        return map_words(docs, None, "gram long, n long", True, start)

    marks = _marks(count(lambda own: own[: np.searchsorted(own, QUARTER)]))
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def rest(own):
        cut = np.searchsorted(own, QUARTER)
        slots = _slot(own[:cut])
        common = (shared.value[slots >> 3] >> (7 - (slots & 7)) & 1).mean() if cut else 1
        return own[cut:] if common >= 0.25 else own[:0]

    return np.packbits(marks | _marks(count(rest)))


def _index(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """(gram, doc_id, size, place): the front of every set, for n-grams with company."""
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, k))

    def start():
        sets = _new_sets(k)

        def make(rows, block):
            ids, out = rows.column("doc_id").to_numpy(), []
            for row, own in sets(block):
                slots = _slot(own)
                late = (shared.value[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool)
                front = len(own) - -(-percent * len(own) // 100) + 1
                first = np.concatenate((own[~late], own[late]))[:front]
                out.append((first, np.full(len(first), ids[row]), np.full(len(first), len(own)), np.arange(len(first)),
                            np.arange(len(first)) >= len(own) - late.sum()))
            gram, doc, size, place, late = map(np.concatenate, zip(*out)) if out else (np.zeros(0, np.uint64), *np.zeros((4, 0), np.int64))
            return {"gram": gram.view(np.int64), "doc_id": doc.astype(np.int64), "size": size.astype(np.int32),
                    "place": place.astype(np.int32), "part": np.where(late, doc % SALTS + 1, 0).astype(np.int32)}

        return make

    entries = map_words(docs, None, "gram long, doc_id long, size int, place int, part int", True, start)
    alone = F.count("*").over(_by("gram", "part")) == 1
    return store(entries.withColumn("alone", alone).where("part > 0 or not alone").drop("part", "alone"), "index")


def _by(*keys):
    from pyspark.sql import Window

    return Window.partitionBy(*keys)


def _can_overlap(percent: int):
    """Whether entries a and b can be the first common ones of two similar sets."""
    need = f"({percent} * (a.size + b.size) + {99 + percent}) div {100 + percent}"
    return F.expr(f"least(a.size - a.place, b.size - b.place) >= {need}")


def _compare(pairs: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """(a, b, overlap, joint) for a table of document pairs: sizes of intersection and union."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def make(rows, block):
        return {"doc_id": rows.column("doc_id"),
                "grams": pa.array([s.view(np.int64) for s in distinct_shingles(block, k)], pa.list_(pa.int64()))}

    sets = (map_words(narrow(docs, "doc_id", wanted), make, "doc_id long, grams array<long>", True)
            .dropDuplicates(["doc_id"]).join(wanted, "doc_id", "left_semi"))
    with stored(sets, "grams") as sets:
        both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("gb")), "b")
                .join(sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("ga")), "a"))
        shared = F.size(F.array_intersect("ga", "gb"))
        return store(both.select("a", "b", shared.alias("overlap"), (F.size("ga") + F.size("gb") - shared).alias("joint")), "compared")


def similar_links(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5, percent: int = 80) -> DataFrame:
    """(a, b, overlap, joint): links that connect every group of similar sets.

    Every pair listed has 100 * overlap >= percent * joint.  Pairs whose link
    follows from listed ones within the same group may be missing.
    """
    docs = with_text(documents, id_col, text_col)
    index = _index(docs, k, percent)
    pivot = index.groupBy("gram").agg(F.min(F.struct("place", "size", "doc_id")).alias("pivot")).select("gram", "pivot.*")
    listed = index.alias("b").join(pivot.alias("a"), "gram").where("a.doc_id <> b.doc_id")
    first = _compare(listed.where(_can_overlap(percent)).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct(), docs, k)
    linked = F.expr(f"100 * overlap >= {percent} * joint")

    known = first.select("a", "b", linked.alias("linked"), (1 - F.col("overlap") / F.col("joint")).alias("far"))
    told = listed.select("gram", F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), "b.size", "b.place").join(known, ["a", "b"], "left")
    told = store(told.select("gram", F.col("b").alias("doc_id"), "size", "place", "far", F.coalesce("linked", F.lit(False)).alias("linked")), "told")
    reach = 1 - percent / 100 + 1e-9
    rest = (told.where("not linked").alias("a").join(told.alias("b"), "gram")
            .where("a.doc_id <> b.doc_id and (b.linked or a.doc_id < b.doc_id)").where(_can_overlap(percent))
            .where(f"coalesce(abs(a.far - b.far) <= {reach}, true)")
            .select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct())
    return first.where(linked).union(_compare(rest, docs, k).where(linked))


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Words are lower-cased (A-Z) and split at white space.  Two documents link
    when the intersection of their k-word shingle sets is at least ``percent``
    of the union; ``component_id`` is the smallest doc_id reachable by links.
    A text shorter than k words is one shingle.  Null, empty and blank texts
    have none and link with nothing.  Repeated rows are reported as often as
    they occur; rows with a null id are left out.  Other columns are ignored.
    """
    profiles = _profiles(with_text(documents, id_col, text_col), k)
    member = profiles.select("doc_id", "class_id").distinct()
    links = similar_links(documents, id_col, text_col, k, percent)
    ends = (links.join(member.select(F.col("doc_id").alias("a"), F.col("class_id").alias("ca")), "a")
            .join(member.select(F.col("doc_id").alias("b"), F.col("class_id").alias("cb")), "b"))
    groups = connected(ends.select("ca", "cb"))
    return profiles.join(groups, profiles.class_id == groups.node, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
