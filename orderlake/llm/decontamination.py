"""Benchmark passages in documents, found by SimHash and checked exactly.

A window of a document is as long as the benchmark item it is compared with; a
document shorter than the item is one window.  Both get a SimHash of their
five-word shingles.  Fingerprints that differ in at most RADIUS bits agree in at
least one of RADIUS + 1 blocks, so a join on block values finds every such pair;
the pairs within the radius are then compared shingle by shingle.

Every window that holds enough shingles of items of its length is
fingerprinted, in whatever order they stand.  Fingerprints of neighbouring
windows come from running sums, and so do the shingles that a window shares with
an item, so the work grows with the length of an item and not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.phrases import gram_hashes, let, split_words
from orderlake.llm.tables import narrow, store, with_text

K = 5
BETWEEN = r"\x20\x09-\x0D"
#: A fingerprint has 60 bits.  Three are counted at once, in lanes of 20 bits of
#: a 64-bit sum, so a window may have up to 524,287 shingles.
BITS, LANE = 60, 20
LANES = 1 | 1 << LANE | 1 << 2 * LANE
#: Similarity 0.8 is an angle that flips 9 of 60 bits on average, with a
#: standard deviation of 3.
RADIUS = 20


def _lanes(gram: Column, shift: int) -> Column:
    return F.shiftrightunsigned(gram, shift).bitwiseAND(F.lit(LANES))


def _majority(sums: list[Column], size: Column) -> Column:
    """The fingerprint whose bits are set in more than half of ``size`` hashes."""
    lift = F.lit(LANES) * (F.lit((1 << LANE - 1) - 1) - F.floor(size / 2))
    out = F.lit(0).cast("long")
    for shift, total in enumerate(sums):
        out = out.bitwiseOR(F.shiftleft(F.shiftrightunsigned(total + lift, LANE - 1).bitwiseAND(F.lit(LANES)), shift))
    return out


def simhash(grams: Column) -> Column:
    """SimHash of an array of hashes."""
    total = lambda g, shift: F.aggregate(g, F.lit(0).cast("long"), lambda acc, h: acc + _lanes(h, shift))
    return let(grams, lambda g: _majority([total(g, shift) for shift in range(LANE)], F.size(g)))


def _blocks(fingerprint: Column) -> Column:
    """(block, value) of each of the RADIUS + 1 parts of a fingerprint."""
    edges = [BITS * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)).alias("value"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def _spans(first: Column, last: Column) -> Column:
    """Steps of a count that is one higher from ``first`` to ``last``."""
    return F.array(F.struct(first.alias("start"), F.lit(1).alias("step")), F.struct((last + 1).alias("start"), F.lit(-1).alias("step")))


def _windows(found: DataFrame, wanted: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """(doc_id, length, start, size) of the windows with enough shingles of items of their length."""
    hits = found.join(wanted.select("gram", "length").distinct(), "gram")
    steps = hits.select("doc_id", "length", F.inline(_spans(F.greatest(F.col("place") - F.col("length") + 1, F.lit(0)), F.col("place"))))
    order = Window.partitionBy("doc_id", "length").orderBy("start")
    runs = steps.groupBy("doc_id", "length", "start").agg(F.sum("step").alias("step")).select(
        "doc_id", "length", "start", F.sum("step").over(order).alias("shared"), F.lead("start").over(order).alias("next"))
    size = F.least("length", "n")
    last = F.least(F.col("next") - 1, F.greatest(F.col("n") - F.col("length"), F.lit(0)))
    enough = (100 + percent) * F.col("shared") >= percent * (size + F.col("length"))
    return runs.join(sizes, "doc_id").where(enough & (F.col("start") <= last)).select(
        "doc_id", "length", size.alias("size"), F.explode(F.sequence("start", last)).alias("start"))


def _fingerprints(windows: DataFrame, grams: DataFrame) -> DataFrame:
    """The windows with their SimHash: the difference of two running sums over the document."""
    order = Window.partitionBy("doc_id").orderBy("place")
    sums = [f"s{shift}" for shift in range(LANE)]
    running = grams.select("doc_id", "place", *[F.sum(_lanes(F.col("gram"), i)).over(order).alias(s) for i, s in enumerate(sums)])
    zero = grams.select("doc_id", F.lit(-1).alias("place"), *[F.lit(0).cast("long").alias(s) for s in sums]).distinct()
    running = store(running.unionByName(zero), "sums")
    before = running.select("doc_id", (F.col("place") + 1).alias("start"), *[F.col(s).alias(f"b{s}") for s in sums])
    through = running.withColumnRenamed("place", "last")
    both = windows.withColumn("last", F.col("start") + F.col("size") - 1).join(before, ["doc_id", "start"]).join(through, ["doc_id", "last"])
    return both.select("doc_id", "length", "start", "size", _majority([F.col(s) - F.col(f"b{s}") for s in sums], F.col("size")).alias("print"))


def _shared(near: DataFrame, found: DataFrame, wanted: DataFrame) -> DataFrame:
    """The candidates with ``common``, the shingles shared with the item, each as often as both have it.

    A shingle counts in the windows that hold it but not more of its earlier
    occurrences than the item has.
    """
    pairs = near.select("doc_id", "item_id").distinct()
    places = found.join(wanted, "gram").join(pairs, ["doc_id", "item_id"]).groupBy("doc_id", "item_id", "length", "times", "gram").agg(
        F.sort_array(F.collect_list("place")).alias("places"))
    earlier = lambda i: F.when(i >= F.col("times"), F.get("places", i - F.col("times").cast("int")) + 1).otherwise(0)
    spans = F.flatten(F.transform("places", lambda p, i: _spans(F.greatest(earlier(i), p - F.col("length") + 1), p)))
    steps = places.select("doc_id", "item_id", F.inline(spans)).withColumn("size", F.lit(None).cast("int"))
    asked = near.select("doc_id", "item_id", "start", F.lit(0).alias("step"), "size")
    order = Window.partitionBy("doc_id", "item_id").orderBy("start")
    return steps.unionByName(asked).groupBy("doc_id", "item_id", "start").agg(F.sum("step").alias("step"), F.max("size").alias("size")).select(
        "doc_id", "item_id", "start", "size", F.sum("step").over(order).alias("common")).where("size is not null")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity) of passages found.

    One row per document and benchmark item, for the most similar window (the
    first among equals).  The similarity is that of the five-word shingles,
    each counted as often as it occurs, A-Z lower-cased.  Documents without a
    match are not listed.  Items of fewer than five words, null and empty texts
    match nothing; rows with a null id are left out, and of rows with the same
    doc_id and different texts the longest text counts.
    """
    words = split_words(F.col("text"), BETWEEN)
    docs = with_text(documents, id_col, text_col)
    items = benchmark.select(F.col(item_col).alias("item_id"), gram_hashes(split_words(F.col(item_text_col), BETWEEN), K).alias("item"))
    items = store(items.where("item_id is not null and size(item) > 0").distinct().withColumn("item_print", simhash(F.col("item"))), "items")
    wanted = store(items.select("item_id", F.size("item").alias("length"), F.explode("item").alias("gram")).groupBy("item_id", "length", "gram")
                   .agg(F.count("*").alias("times")), "wanted")

    # Documents with a shingle of any item; few of a clean corpus.
    touched = store(narrow(docs.select("doc_id", F.explode(gram_hashes(words, K)).alias("gram")), "gram", wanted.select("gram"))
                    .join(wanted.select("gram"), "gram", "left_semi").select("doc_id").distinct(), "touched")
    texts = narrow(docs, "doc_id", touched).join(touched, "doc_id").groupBy("doc_id").agg(F.max_by("text", F.struct(F.length("text"), "text")).alias("text"))
    grams = store(texts.select("doc_id", F.posexplode(gram_hashes(words, K)).alias("place", "gram")), "grams")
    found = store(grams.join(wanted.select("gram").distinct(), "gram", "left_semi"), "found")
    sizes = grams.groupBy("doc_id").agg((F.max("place") + 1).alias("n"))

    windows = store(_windows(found, wanted, sizes, percent), "windows")
    few = grams.join(windows.select("doc_id").distinct(), "doc_id", "left_semi")
    prints = _fingerprints(windows, few)
    keyed = items.select("item_id", "item_print", F.size("item").alias("length"), F.inline(_blocks(F.col("item_print"))))
    near = prints.select("*", F.inline(_blocks(F.col("print")))).join(keyed, ["length", "block", "value"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("doc_id", "item_id", "length", "start", "size").distinct()
    near = store(near, "near")
    lengths = items.select("item_id", F.size("item").alias("length")).distinct()
    alike = _shared(near, found, wanted).join(lengths, "item_id").where(F.expr(f"100 * common >= {percent} * (size + length - common)"))
    best = F.max(F.struct("common", (-F.col("start")).alias("before"), "length", "size"))
    return alike.groupBy("doc_id", "item_id").agg(best.alias("b")).select(
        "doc_id", "item_id", (-F.col("b.before")).cast("long").alias("start_word"), (F.col("b.size") + K - 1).cast("long").alias("n_words"),
        (F.col("b.common") / (F.col("b.size") + F.col("b.length") - F.col("b.common"))).alias("similarity"))
