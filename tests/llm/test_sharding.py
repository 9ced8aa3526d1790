"""Shards against the least capacity that any cut of the same row of texts allows."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from orderlake.llm import sharding

SCHEMA = "doc_id long, text string, shard string, part int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def least_capacity(sizes, shards):
    @cache
    def least(first, left):
        if left == 1:
            return sum(sizes[first:])
        return min(max(sum(sizes[first:i]), least(i, left - 1)) for i in range(first, len(sizes) + 1))
    return least(0, shards)


def made_up_texts(kind):
    rng = random.Random(kind)
    if kind == "small":
        return [None, "", "é" * 9, "a", "a", "b" * 40, "c"]
    texts = ["w" * rng.randrange(1, 60) + str(rng.random()) for _ in range(400)]
    if kind == "copies":  # a third of all rows have one text
        texts += ["the same text"] * 200 + [None] * 30
    return texts


@pytest.mark.parametrize("kind", ["small", "copies", "even"])
def test_shards_are_as_even_as_equal_texts_allow(spark, kind):
    texts = made_up_texts(kind)
    rows = sharding.shard_report(frame(spark, texts), shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shard_of, sizes, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        shard_of[data].add(r.shard)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())

    groups = defaultdict(int)
    text = F.col("text")
    for r in frame(spark, texts).select(sharding.text_key(text).alias("key"), sharding.text_size(text).alias("size")).collect():
        groups[r.key] += r["size"]
    total = sum(groups.values())
    large = sorted((k for k in groups if groups[k] * sharding.LARGE * 5 > total), key=lambda k: (-groups[k], k))
    row = [groups[k] for k in [*large, *sorted(set(groups) - set(large))]]
    assert max(sizes.values()) <= least_capacity(tuple(row), 5)
    if kind != "small":
        others = [s for s in sizes.values() if s != max(sizes.values())]
        assert max(others) - min(others) < 0.1 * total / 5


def test_ranges_are_split_until_the_capacity_is_exact(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FIRST_BITS", 2)
    monkeypatch.setattr(sharding, "MORE_BITS", 2)
    rng = random.Random(4)
    sizes = {rng.randrange(-2**63, 2**63): rng.randrange(1, 9) for _ in range(300)}
    plan = sharding.plan_shards(spark.createDataFrame(list(sizes.items()), "key long, size long"), 4)
    assert not plan.large
    assert plan.capacity == least_capacity(tuple(sizes[k] for k in sorted(sizes)), 4)


def test_plan_assigns_shards_to_files_and_new_documents(spark, tmp_path):
    docs = frame(spark, made_up_texts("even")).drop("shard")
    plan = sharding.write_shards(docs, f"{tmp_path}/shards", 3)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(back.select("doc_id", "shard").collect()) == sorted(sharding.with_shards(docs, plan).select("doc_id", "shard").collect())


def test_no_documents(spark):
    assert sharding.shard_report(frame(spark, [])).collect() == []
