"""Token alignment against a plain reading of both tokenizers, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderlake.llm import token_alignment

SCHEMA = "doc_id long, text string, pairs string, row int"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def texts():
    """Words, white space of all kinds, and strings that look like special tokens."""
    rng = random.Random(2)
    parts = [" ", " ", "  ", "\n", "\t", "\r", "\x0b", "\xa0", "　", "\x85", "\x1c", "the", "ing", "'s", "1", "23", "é", "é", "数",
             "▁", "}", ";", "<s>", "<|endoftext|>", "<0x41>", "-", "!?", "\U0001f389", "\0", "​"]
    made = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(500)]
    return [None, "", " ", "  ", "\n", " a", "a ", "}\r\n", "x" * 3000, "▁", "the same", "the same", *made]


def tokens(texts, model):
    """(ids, ends, ids, ends) of each text, read by the tokenizers themselves."""
    a = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=model)
    spell = lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    # Byte-level tokens write every byte as one printable character.
    length = {i: len(token) for token, i in a.get_vocab().items()}
    for text in texts:
        ids, pieces = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text or "")
        if not text or b"".join(map(spell, pieces)) != f" {text}".encode():
            yield [], [], [], []
        else:
            yield ids, list(accumulate(length[i] for i in ids)), pieces, list(accumulate(len(spell(i)) for i in pieces))


def test_links_of_random_cuts():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randrange(1, 200)
        a, b = (sorted({*rng.sample(range(1, n + 1), rng.randrange(n)), n}) for _ in range(2))
        wanted = [(i, j) for i, (s, e) in enumerate(zip([0, *a], a)) for j, (t, f) in enumerate(zip([0, *b], b)) if max(s, t) < min(e, f)]
        i, j = token_alignment.linked_tokens(np.array(a), np.array(b), rng.choice([1, 2, 7, 64]))
        assert list(zip(i.tolist(), j.tolist())) == wanted


@pytest.mark.parametrize("common", [0, 40, 1 << 20])
def test_report(spark, files, texts, common):
    links, groups, sizes, count = {}, {}, {}, Counter()
    for doc, (a, a_ends, b, b_ends) in enumerate(tokens(texts, files[1])):
        spans = lambda ids, ends: list(zip(ids, [0, *ends], ends))
        links[doc] = [(x, y) for x, s, e in spans(a, a_ends) for y, t, f in spans(b, b_ends) if max(s, t) < min(e, f)]
        count.update(links[doc])
        cuts = sorted({0, *a_ends} & {0, *b_ends})
        inside = lambda ids, ends, s, e: ",".join(str(x) for x, end in zip(ids, ends) if s < end <= e)
        groups[doc] = ";".join(f"{inside(a, a_ends, s, e)}|{inside(b, b_ends, s, e)}" for s, e in zip(cuts, cuts[1:]))
        sizes[doc] = (len(a), len(b), len(cuts[1:]), len(links[doc]))
    most = defaultdict(int)
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    wanted = {doc: (*sizes[doc], sum(count[p] == most[p[1]] for p in own), sum(count[p] for p in own),
                    hashlib.sha256(groups[doc].encode()).hexdigest() if own else "") for doc, own in links.items()}

    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: tuple(r)[1:] for r in token_alignment.alignment_report(rows, *files, common=common).collect()} == wanted
    if not common:
        assert {r.doc_id: r.groups for r in token_alignment.align_tokens(rows, *files).collect()} == groups


def test_no_documents(spark, files):
    assert token_alignment.alignment_report(spark.createDataFrame([], SCHEMA), *files).collect() == []
