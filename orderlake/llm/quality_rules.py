"""Quality filter: an ordered list of readable rules, learned from labels.

Sequential covering: a rule is a conjunction of thresholds on text statistics.
It grows on two thirds of the labelled documents, one condition at a time, by
information gain; it is pruned on the other third; the documents it covers are
set aside and the next rule is learned from the rest.  The list becomes one
Spark conditional expression, so judging a corpus needs no model at run time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import map_words, narrow, with_text
from orderlake.llm.words import BYTE_BASE, WORD_BASE, Block, _values, mix, run_hashes

#: Labelled documents used for learning, at most; chosen by a hash of their id.
MOST_LABELS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_digits", "n_lines")
#: What rules may test: ratios of the counts, by name.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "upper_case": ("n_upper", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "digits": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
}

_symbol, _upper, _mark, _digit, _character = np.zeros((5, 256), bool)
_symbol[list(b"#*$%&|<>")] = True
_upper[65:91] = True
_mark[list(b"!?")] = True
_digit[48:58] = True
_character[:128] = _character[192:] = True  # every first byte of a UTF-8 character


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return np.diff(total[offsets]).astype(np.int64)


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier."""
    _, first = np.unique(keys, return_index=True)
    repeat = np.ones(len(keys), bool)
    repeat[first] = False
    return repeat


def text_statistics(block: Block) -> dict[str, np.ndarray]:
    """COUNTS for every row of a block."""
    data, offsets, rows = block.data, block.offsets, np.arange(block.rows, dtype=np.uint64)
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, block.starts, 1)
    np.add.at(inside, block.ends, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    breaks = np.flatnonzero(data == 10)
    begins = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    ends = np.sort(np.concatenate((offsets[1:], breaks)), kind="stable")
    row = np.searchsorted(offsets[:-1], begins, "right") - 1
    full = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, begins)
    begins, ends, row = begins[full], ends[full], row[full]
    lines = run_hashes(_values[data], begins, ends, BYTE_BASE) ^ mix(rows + np.uint64(1))[row]

    at, triples = block.windows(3)
    word_row = block.row_of_word()
    triples ^= mix(rows + np.uint64(1))[word_row[at]]
    _, index, count = np.unique(triples, return_inverse=True, return_counts=True)
    twice = at[count[index] > 1]
    covered = np.zeros(len(block.hashes), bool)
    for i in range(3):
        covered[twice + i] = True

    return {
        "n_words": block.counts.astype(np.int64),
        "word_chars": _per_row(_character[data] & inside, offsets),
        "n_symbols": _per_row(_symbol[data], offsets),
        "n_dup_lines": np.bincount(row[_seen_before(lines)], minlength=block.rows).astype(np.int64),
        "n_repeat_words": _per_row(covered, block.word_offsets),
        "n_upper": _per_row(_upper[data], offsets),
        "n_marks": _per_row(_mark[data], offsets),
        "n_digits": _per_row(_digit[data], offsets),
        "n_lines": np.bincount(row, minlength=block.rows).astype(np.int64),
    }


def document_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and COUNTS of every document with an id; a null text counts as empty."""
    schema = ", ".join(f"{c} long" for c in ("doc_id", *COUNTS))
    return map_words(with_text(documents, id_col, text_col), lambda rows, block: {"doc_id": rows.column("doc_id"), **text_statistics(block)}, schema)


@dataclass(frozen=True)
class Condition:
    ratio: str
    above: bool
    limit: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.ratio] > self.limit if self.above else values[self.ratio] <= self.limit

    def column(self) -> Column:
        over, under = RATIOS[self.ratio]
        value = F.coalesce(F.try_divide(F.col(over), F.col(under)), F.lit(0.0))
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.limit:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    held = np.ones(len(next(iter(values.values()))), bool)
    for condition in rule:
        held &= condition.holds(values)
    return held


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int = 4) -> Rule:
    """Add the condition with the largest information gain until none helps."""
    rule: Rule = ()
    held = np.ones(len(bad), bool)
    while len(rule) < most and (held & ~bad).any() and (held & bad).any():
        p, n = (held & bad).sum(), held.sum()
        best = (1e-9, None)
        for ratio, x in values.items():
            for limit in np.unique(np.quantile(x[held], np.linspace(0, 1, 65)[1:-1])):
                over = held & (x > limit)
                for above, now in ((True, over), (False, held & ~over)):
                    if p1 := (now & bad).sum():
                        gain = p1 * (math.log2(p1 / now.sum()) - math.log2(p / n))
                        best = max(best, (gain, Condition(ratio, above, float(limit))), key=lambda b: b[0])
        if best[1] is None:
            break
        rule += (best[1],)
        held &= best[1].holds(values)
    return rule


def learn_rules(values: dict[str, np.ndarray], good: np.ndarray, precision: float = 0.95, most: int = 12) -> list[Rule]:
    """Ordered rules that each mark bad documents.

    A rule is kept while at least ``precision`` of what it covers is bad, among
    the growing and among the pruning documents.
    """
    bad, turn = ~good, np.arange(len(good)) % 3 == 2
    left, rules = np.ones(len(good), bool), []
    while len(rules) < most and (left & ~turn & bad).sum() >= 3:
        part = lambda rows: {r: x[rows] for r, x in values.items()}
        rule = _grow(part(left & ~turn), bad[left & ~turn])
        prune, prune_bad = part(left & turn), bad[left & turn]

        def worth(rule: Rule) -> float:
            held = _covers(rule, prune)
            return (2 * prune_bad[held].sum() - held.sum()) / max(1, held.sum())

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        held = _covers(rule, values) & left
        if not rule or any((held & side & bad).sum() < precision * (held & side).sum() for side in (turn, ~turn)):
            break
        rules.append(rule)
        left &= ~held
    return rules


def verdict(rules: list[Rule]) -> Column:
    """False for a document that a rule marks, by the first that does; else true."""
    out = F.lit(True)
    for rule in reversed(rules):
        held = F.lit(True)
        for condition in rule:
            held = held & condition.column()
        out = F.when(held, F.lit(False)).otherwise(out)
    return out


def fit_quality_rules(documents: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                      text_col: str = "text", most_labels: int = MOST_LABELS) -> list[Rule]:
    """Learn rules from documents labelled 1 (good) or 0 (bad).

    At most ``most_labels`` labelled documents are used, chosen by a hash of
    their id.  Rows with a null id or label are ignored; of several labels for
    one id the lowest counts.  Without labels of both kinds there are no rules.
    """
    chosen = (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("good"))
              .dropna().groupBy("doc_id").agg(F.min("good").alias("good")).orderBy(F.xxhash64("doc_id")).limit(most_labels))
    found = document_statistics(narrow(with_text(documents, id_col, text_col), "doc_id", chosen.select("doc_id"))).dropDuplicates(["doc_id"])
    ratios = [F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).alias(name) for name, (a, b) in RATIOS.items()]
    table = found.join(chosen, "doc_id").select(F.xxhash64("doc_id").alias("order"), "good", *ratios).toPandas().sort_values("order")
    return learn_rules({name: table[name].to_numpy(float) for name in RATIOS}, table["good"].to_numpy() > 0)


def judge_quality(documents: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` for every document with an id.

    Texts of fewer than 50 words, and those of which more than half the words
    lie in repeated three-word sequences, fail before any rule is asked.  Null
    and empty texts therefore fail.  Repeated rows are judged each.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return document_statistics(documents, id_col, text_col).withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & verdict(rules)).alias("kept"))
