"""Benchmark passages against a comparison of every window with every item, on made-up words."""

from __future__ import annotations

import random
import time
from collections import Counter

from orderlake.llm import decontamination

DOCS, ITEMS = "doc_id long, text string, gram string, n int", "item_id long, text string"


def grams(words):
    return [tuple(words[i: i + 5]) for i in range(len(words) - 4)]


def every_window(texts, items, percent=80):
    found = {}
    for doc, text in texts.items():
        own = grams((text or "").lower().split())
        for item, item_text in items.items():
            wanted = grams((item_text or "").lower().split())
            if not own or not wanted:
                continue
            size = min(len(own), len(wanted))
            for start in range(len(own) - size + 1):
                common = sum((Counter(own[start: start + size]) & Counter(wanted)).values())
                if 100 * common >= percent * (size + len(wanted) - common):
                    similarity = common / (size + len(wanted) - common)
                    if similarity > found.get((doc, item), (0, 0, 0))[2]:
                        found[doc, item] = start, size + 4, similarity
    return found


def matches(spark, texts, items):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], DOCS)
    found = decontamination.benchmark_matches(rows, spark.createDataFrame(list(items.items()), ITEMS)).collect()
    return {(r.doc_id, r.item_id): (r.start_word, r.n_words, r.similarity) for r in found}


def test_every_similar_window_is_found(spark):
    rng = random.Random(6)
    draw = lambda n: [rng.choice("abcdefgh") + rng.choice("klmnopqr") + str(rng.randrange(9)) for _ in range(n)]
    items = {i: draw(rng.randrange(20, 70)) for i in range(6)}
    items[6] = draw(10) * 5  # repeats itself
    texts = [None, "", "a b c"]
    for item in items.values():
        half = len(item) // 2
        worn = [*item[:5], "other", *item[6:]]
        texts += [draw(30) + item + draw(9), draw(9) + item[half:] + item[:half] + draw(30), item[1:-1], item[:half], worn, draw(50) + worn + item, item + item]
    texts = dict(enumerate(t if t is None or isinstance(t, str) else " ".join(t) for t in texts))
    items = {i: " ".join(t) for i, t in items.items()} | {7: None, 8: "too short"}
    wanted = every_window(texts, items)
    assert matches(spark, texts, items) == wanted and len(wanted) > 20


def test_reordered_item(spark):
    item = [f"word{i}" for i in range(60)]
    assert matches(spark, {1: " ".join(["so"] * 9 + item[30:] + item[:30])}, {7: " ".join(item)}) == {(1, 7): (9, 60, 52 / 60)}


def test_work_does_not_grow_with_the_square_of_the_item(spark):
    took = []
    for length in (100, 800):
        item = [f"w{i}" for i in range(length)]
        texts = {i: " ".join([*(f"{i}x{j}" for j in range(50)), *item]) for i in range(20)}
        began = time.monotonic()
        assert len(matches(spark, texts, {1: " ".join(item)})) == 20
        took.append(time.monotonic() - began)
    assert took[1] < 3 * took[0] + 10
