"""Corpus operators against brute force on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm import (decontamination, language, licenses, line_dedup, ngram_join, packing, quality_rules,
                           secret_scan, url_filter, window_dedup)

SCHEMA = "doc_id long, text string, lang string, size int, gram string, _slot string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts():
    """Random word salad with exact and near copies, shared passages and odd texts."""
    rng = random.Random(5)
    draw = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randrange(9)) for _ in range(n))
    passage = "\n".join(draw(20) for _ in range(3))
    texts = [None, "", " \n\t ", "one", "One", "two words", draw(30_000)]
    for _ in range(12):
        base = draw(rng.randrange(40, 140)).split()
        texts += [" ".join(base), " ".join(base), draw(9) + "\n" + passage + "\n" + draw(30)]
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(1, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", 1, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], rows[8], (None, "no id", None, 1, "x", "y")], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_groups(docs, none, texts):
    sets = {}
    for i, text in texts.items():
        w = words((text or "").lower())
        sets[i] = {tuple(w[j: j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    rows = ngram_join.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert ngram_join.near_duplicate_groups(none).count() == 0


def test_window_dedup(docs, none, texts):
    first, wanted = {}, {}
    for i, text in texts.items():
        w, gone = words(text), set()
        for j in range(len(w) - 49):
            if first.setdefault(tuple(w[j: j + 50]), i) < i:
                gone.update(range(j, j + 50))
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        wanted[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    rows = window_dedup.window_dedup_digests(docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == wanted and any(w[1] for w in wanted.values())
    assert window_dedup.window_dedup_digests(none).count() == 0


def test_line_dedup(docs, none, texts):
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(docs, removed_col="size").collect()}
    seen = set()
    for i, text in texts.items():
        lines, gone = (text or "").split("\n"), set()
        for j in range(len(lines) - 2):
            window = tuple(lines[j: j + 3])
            if all(map(words, window)):
                gone |= set(range(j, j + 3)) if window in seen else set()
                seen.add(window)
        assert rows[i].size == len(gone)
        assert rows[i].text == (text if not gone else "\n".join(x for j, x in enumerate(lines) if j not in gone))
    assert rows[None].text == "no id" and line_dedup.dedup_lines(none).columns == none.columns


def test_repeated_lines_between_blank_ones(spark):
    texts = ["a b\nc\n\nd\ne", "x\na  b \n\n\nc\nd\ny\n", "s\ns\ns\ns", "q\nq\nq", "q\nq\nq"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.text) for r in line_dedup.line_dedup_report(rows).collect()}
    assert found == {0: (0, texts[0]), 1: (3, "x\n\n\ny\n"), 2: (3, "s"), 3: (0, texts[3]), 4: (3, "")}


def test_long_repeated_text_is_cut_in_time(spark):
    text = "\n".join(f"line {i}" for i in range(100_000))
    rows = spark.createDataFrame([(1, text), (2, f"{text}\nown")], "doc_id long, text string")
    began = time.monotonic()
    assert {(r.doc_id, r.n_removed, len(r.text)) for r in line_dedup.line_dedup_report(rows).collect()} == {(1, 0, len(text)), (2, 100_000, 3)}
    assert time.monotonic() - began < 60


def test_groups_of_short_texts_are_bounded():
    texts = pa.array(["word"] * 1000 + ["long " * 50_000, "word"])
    groups = list(language._groups(texts))
    assert [first for first, _ in groups] == [0, 256, 512, 768, 1000, 1001] and sum(len(g) for _, g in groups) == 1002


def test_remembered_chunks_are_bounded(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 100_000)
    encoder = packing.ChunkEncoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    encoder.encode("x" * 9999 + "".join(f" word{i}" for i in range(3000)))
    assert 0 < encoder.used <= 100_000 and max(map(len, encoder)) < 20


def test_quality_rules(spark, docs, none, texts):
    assert quality_rules.fit_quality_rules(docs, spark.createDataFrame([], "doc_id long, quality int")) == []
    rng = np.random.default_rng(1)
    values = {name: rng.random(3000) for name in quality_rules.RATIOS}
    good = ~((values["upper_case"] > 0.7) & (values["digits"] > 0.5))
    rules = quality_rules.learn_rules(values, good)
    caught = np.any([quality_rules._covers(r, values) for r in rules], axis=0)
    assert (caught == ~good).mean() > 0.97
    for r in quality_rules.judge_quality(docs.where("doc_id < 60"), rules).collect():
        w = words(texts[r.doc_id])
        triples = [tuple(w[j: j + 3]) for j in range(len(w) - 2)]
        count = {t: triples.count(t) for t in set(triples)} if len(w) < 500 else {}
        repeated = {j + k for j, t in enumerate(triples) if count.get(t, 0) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars) == (len(w), sum(map(len, w)))
        assert len(w) >= 500 or r.n_repeat_words == len(repeated)
        assert not r.kept or len(w) >= 50
    assert quality_rules.judge_quality(none, rules).count() == 0


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "org/ad")]
    cases = {"http://a.example.com/en/1": "example.com/en/", "https://www.EXAMPLE.com/en/?q": "www.example.com/en/", "http://x.com": None,
             "http://x.com/": "com/", "http://example.com/en": "com/", "http://b.net/es/#": "net/es/", "http://b.net/ES/": None,
             "http://c.org/ads/1": "org/ad", "http://c.org/a/d": None, "no scheme": None, "": None, None: None, "http://com/x": "com/", "http://xcom/": None}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    assert [r.rule for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()] == list(cases.values())


def test_benchmark_passages(spark, docs, none):
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew a very strong potion by night"
    near = item.replace("potion", "coffee")
    texts = [(1000, "start here " + item + " and end"), (1001, near), (1002, " ".join(item.split()[::-1])), (1003, item[:40])]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(more, items, percent=60).collect()}
    assert set(found) == {(1000, 7), (1001, 7)}
    assert (found[1000, 7].start_word, found[1000, 7].similarity) == (2, 1.0)
    assert decontamination.benchmark_matches(none, items).count() == 0


def test_shortened_benchmark_items(spark):
    item = [f"word{i}" for i in range(54)]
    texts = [item[:-1], item[1:], item[3:-3], item[:44], item[:43], ["other", *item[1:-1]]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.start_word, r.n_words, r.similarity) for r in decontamination.benchmark_matches(rows, items).collect()}
    assert found == {0: (0, 53, 0.98), 1: (0, 53, 0.98), 2: (0, 48, 0.88), 3: (0, 44, 0.8), 5: (0, 53, 48 / 51)}


def test_packing(docs, none, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = packing.pack_documents(docs.dropDuplicates(["doc_id"]), f"{folder}/byte_bpe_50k.tiktoken").collect()
    sequences, covered = {}, {}
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts.items()}
    for r in rows:
        assert zlib.crc32(ids[r.doc_id][r.start: r.start + r.length].tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        covered[r.doc_id] = covered.get(r.doc_id, 0) + r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == {i: len(x) for i, x in ids.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack_documents(none, f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_best_fit_takes_the_tightest():
    rng, tree, open_ = random.Random(3), packing.OpenSequences(64), []
    for i in range(3000):
        if rng.random() < 0.5:
            open_.append(rng.randrange(1, 65))
            tree.add(open_[-1], i)
        else:
            need = rng.randrange(1, 65)
            best = min((c for c in open_ if c >= need), default=None)
            found = tree.take(need)
            assert (found and found[0]) == best
            if best:
                open_.remove(best)


def test_secret_spans(spark, none):
    # Credentials made up for this test.
    texts = ["é password = 'hunter22' token:ab", "AKIA" + "Q" * 16 + " " + "0af1" * 6, "user: alice then aB3" + "x9Zq" * 6, "aB3" + "x9Zq" * 6, None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.spans for r in secret_scan.secret_report(rows).orderBy("doc_id").collect()]
    assert found == ["assign:2:22", "access:0:20,hex:21:45", "user:0:11,key:17:44", "", "", ""]
    assert secret_scan.secret_report(none).count() == 0


def test_license_places(spark, none):
    notice = "Redistribution and use in source and binary forms, with or without any modification, are permitted"
    texts = ["The MIT License, (mit license)", "GNU General Public License", "general license public", notice, None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.license_report(rows).orderBy("doc_id").collect()]
    assert found == [(5, 2, 1, 3, "mit", "mit"), (4, 1, 1, 1, "gpl", "gpl"), (3, 0, None, None, "", ""), (15, 0, None, None, "", "bsd"),
                     (0, 0, None, None, "", ""), (0, 0, None, None, "", "")]
    assert licenses.license_report(none).count() == 0


def test_languages(spark, none, mid_dir):
    found = language.held_out_languages(spark.read.parquet(f"{mid_dir}/documents.parquet")).alias("f").join(
        spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.with_languages(odd, {"en": np.ones(language.DIMENSIONS)}).collect()} == {("und", 0.0)}
    assert language.held_out_languages(none).count() == 0
