"""License copies against a word-by-word search of every place."""

from __future__ import annotations

import random
import re

import pytest

from orderlake.llm import licenses

NOTICE = "redistribution and use in source and binary forms with or without modification are permitted"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(text, phrase):
    have, want = words(text), phrase.split()
    return [i for i in range(len(have)) if have[i: i + len(want)] == want]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of license words in random order, with whole phrases and odd characters between them."""
    rng = random.Random(5)
    parts = ["mit", "MIT", "license", "Apache", "general", "public", "GNU", "é", "mit license", "apache license,", "general public\nlicense", "-", "2"]
    return [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(150)] + [None, "", "mit", "mit license " * 3000]


def test_phrases_equal_brute_force(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.license_report(rows).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = {label: places(text, phrase) for phrase, label in licenses.PHRASES.items()}
        starts = [p for at in found.values() for p in at]
        wanted = (len(words(text)), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(k for k, at in found.items() if at)))
        assert tuple(got[i])[1:6] == wanted


def test_copies_among_common_words(spark):
    """Pairs of the notice all around a copy must not hide it, nor count as one."""
    rng, pairs = random.Random(3), ["and use", "with or", "in source", "forms with", "are permitted", "or without", "are"]
    rows, wanted = [], []
    for i in range(30):
        noise = " ".join(rng.choices(pairs, k=500))
        rows.append((i, f"{noise} {NOTICE} {noise}"))
        wanted.append((i, "bsd", len(words(noise))))
    found = {(r.doc_id, r.label, r.first_word + d) for r in licenses.license_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect() for d in range(-4, 5)}
    assert set(wanted) <= found


def test_copy_beside_repeats_of_its_own_words(spark):
    rows = spark.createDataFrame([(1, f"{NOTICE} " + "are permitted " * 8)], "doc_id long, text string")
    assert [(r.label, r.first_word, r.last_word) for r in licenses.license_spans(rows).collect()] == [("bsd", 0, 13)]


@pytest.mark.parametrize(("text", "found"), [
    (NOTICE.replace("binary", "compiled"), True),
    (NOTICE.replace("source and", "source code and any"), True),
    (" ".join(NOTICE.split()[:7]), False),
    (" ".join(reversed(NOTICE.split())), False),
])
def test_changed_notices(spark, text, found):
    rows = spark.createDataFrame([(1, "See: " + text)], "doc_id long, text string")
    assert [r.label for r in licenses.license_spans(rows).collect()] == ["bsd"] * found
