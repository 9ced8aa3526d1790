"""Repair of conversations so that user and assistant take turns.

A repaired conversation is empty, or has an optional system turn and then pairs
of a user and an assistant turn.  Every turn may be kept, given the role of user
or assistant, or deleted, and empty turns may be inserted; the cheapest edits win.

The edits form a lattice: a node is the number of turns read and the role that
came last, an edge is one edit.  Two searches, forward from the start and
backward from the end, each settle the cheapest node next.  They stop when no
path through unsettled nodes can be as cheap as the best one found, so that all
equally cheap paths have crossed; of those, the one whose edits read first in
ASCII order wins.

Turns are sorted across the whole table and cut into segments of bounded length.
Segments are searched on their own, from every role to every role, and then
chained, so that a very long conversation is the work of many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import store

#: Turns of a segment: 2 to this power.
SEGMENT_BITS = 8
BLANK = r"^[\x20\x09-\x0D]*$"
ENDED = r"[.!?][\x20\x09-\x0D]*$"

#: What came last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn may follow: (what came last, initial of its role) -> what comes last then.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
BEFORE = {state: [(last, role) for (last, role), then in FOLLOWS.items() if then == state] for state in range(4)}
DELETE, INSERT, REROLE, CLOSE = 4, 3, 3, 3

#: A turn as one character: the initial of its role, upper case when its text
#: was cut off, or one that stands for a turn that has to go.
GONE = "-"
Node = tuple[int, int]


def _edits(turn: str, fits: str) -> Iterator[tuple[int, str]]:
    """(cost, initial) of the edits that make a turn one of role ``fits``."""
    if turn != GONE:
        close = CLOSE if turn.isupper() else 0
        if turn.lower() == fits:
            yield close, "K"
        if fits != "s":
            yield close + REROLE, "R"


def _onward(turns: str, node: Node) -> Iterator[tuple[Node, int, str]]:
    at, last = node
    if at < len(turns):
        yield (at + 1, last), DELETE, "D"
    for role in "sua":
        then = FOLLOWS.get((last, role))
        if then is not None:
            if role != "s":
                yield (at, then), INSERT, "I"
            if at < len(turns):
                for cost, edit in _edits(turns[at], role):
                    yield (at + 1, then), cost, edit


def _back(turns: str, node: Node) -> Iterator[tuple[Node, int, str]]:
    at, last = node
    if at:
        yield (at - 1, last), DELETE, "D"
    for before, role in BEFORE[last]:
        if role != "s":
            yield (at, before), INSERT, "I"
        if at:
            for cost, edit in _edits(turns[at - 1], role):
                yield (at - 1, before), cost, edit


class _Search:
    """One of the two searches: the cheapest edits known to, or from, each node.

    Nodes of equal cost are settled in the direction of the search.  Edits
    without a cost always pass a turn, so the edits of a settled node are final.
    """

    def __init__(self, turns: str, start: Node, forward: bool):
        self.turns, self.forward = turns, forward
        self.best, self.settled, self.heap = {start: (0, "")}, set(), [(0, 0, start)]

    def top(self) -> float:
        while self.heap and self.heap[0][2] in self.settled:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self, other: _Search) -> float:
        """Settle the next node; the least cost of a path found through its neighbours."""
        node = heappop(self.heap)[2]
        self.settled.add(node)
        cost, edits = self.best[node]
        found = cost + other.best[node][0] if node in other.best else float("inf")
        for to, more, edit in (_onward if self.forward else _back)(self.turns, node):
            new = (cost + more, edits + edit if self.forward else edit + edits)
            if to not in self.best or new < self.best[to]:
                self.best[to] = new
                heappush(self.heap, (new[0], to[0] if self.forward else -to[0], to))
            if to in other.best:
                found = min(found, new[0] + other.best[to][0])
        return found


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str, first: int, last: int) -> tuple[int, str] | None:
    """(cost, edits) of the cheapest way through some turns between two states."""
    ahead, behind = _Search(turns, (0, first), True), _Search(turns, (len(turns), last), False)
    least = min(ahead.settle(behind), behind.settle(ahead))
    while ahead.top() + behind.top() <= least and ahead.top() + behind.top() < float("inf"):
        side, other = (ahead, behind) if ahead.top() <= behind.top() else (behind, ahead)
        least = min(least, side.settle(other))
    crossings = []
    for node in ahead.settled:
        cost, edits = ahead.best[node]
        for to, more, edit in ((node, 0, ""), *_onward(turns, node)):
            if to in behind.settled and cost + more + behind.best[to][0] == least:
                crossings.append(edits + edit + behind.best[to][1])
    return (least, min(crossings)) if crossings else None


Chain = dict[tuple[int, int], tuple[int, str]]


def segment_edits(turns: str) -> Chain:
    """The cheapest edits of a segment for every pair of states at its ends."""
    found = {(a, b): cheapest_edits(turns, a, b) for a in range(4) for b in range(4)}
    return {ends: edits for ends, edits in found.items() if edits}


def join_edits(left: Chain, right: Chain) -> Chain:
    """The cheapest edits of two neighbouring segments taken together.

    Of equally cheap edits up to one state, none begins another: the rest could
    only be insertions, which cost.  So the least parts make the least whole.
    """
    joined: Chain = {}
    for (a, middle), (cost, edits) in left.items():
        for (m, b), (more, rest) in right.items():
            if m == middle:
                new = (cost + more, edits + rest)
                joined[a, b] = min(joined.get((a, b), new), new)
    return joined


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with a ``place`` that grows in the order of conversations and turns."""
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("conv_id is not null").withColumn("digest", F.md5("text"))
    order = ["conv_id", "turn", "role", "digest"]
    return store(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns")


def _segments(turns: DataFrame) -> DataFrame:
    """One row per conversation and segment: its turns as text, with what is wrong with them."""
    same = ["conv_id", "role", "digest"]
    again = turns.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    initial = F.substring("role", 1, 1)
    fault = (F.when(F.col("text").rlike(BLANK), "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(ENDED), "truncated"))
    marked = turns.join(again, same, "left").select(
        "conv_id", "place", "turn", fault.alias("fault"), F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"))
    code = F.when(F.col("fault") == "truncated", F.upper("initial")).when(F.col("fault").isNotNull(), GONE).otherwise(F.col("initial"))
    rows = F.sort_array(F.collect_list(F.struct("place", "initial", code.alias("code"), "turn")))
    text = lambda field: F.array_join(F.transform("rows", lambda r: r[field]), "")
    return marked.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(
        rows.alias("rows"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.min("turn").alias("least"), F.max("turn").alias("most")).select(
        "*", F.size(F.array_compact(F.array_distinct(F.transform("rows", lambda r: r["turn"])))).alias("distinct"), text("code").alias("codes"), text("initial").alias("initials"), F.col("rows")[0]["place"].alias("place")).drop("rows")


WAYS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
EDIT = {"place": pa.int64(), "at": pa.int64(), "role": pa.string(), "edit": pa.string()}
PLAN = pa.schema({"conv_id": pa.int64(), "edits": pa.list_(pa.struct(EDIT.items())), **dict.fromkeys(COUNTS, pa.int64()), "audit": pa.string()})


def _search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ways = [[{"first": a, "last": b, "cost": cost, "edits": edits} for (a, b), (cost, edits) in segment_edits(codes.as_py()).items()]
                for codes in batch.column("codes")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, WAYS)], [*batch.schema.names, "ways"])


def _chained(segments: list[dict]) -> tuple[int, str]:
    """(cost, edits) of a whole conversation.

    Chains of equal length are joined first, so that no edits are copied often.
    """
    chains: list[tuple[int, Chain]] = []
    for segment in segments:
        size, chain = 1, {(w["first"], w["last"]): (w["cost"], w["edits"]) for w in segment.pop("ways")}
        while chains and chains[-1][0] == size:
            chain, size = join_edits(chains.pop()[1], chain), 2 * size
        chains.append((size, chain))
    chain = chains.pop()[1]
    while chains:
        chain = join_edits(chains.pop()[1], chain)
    return min(chain[START, end] for end in (START, ASSISTANT) if (START, end) in chain)


def _counted(segments: list[dict]) -> dict[str, int]:
    initials = "".join(s["initials"][0] + s["initials"][-1] for s in segments)
    pairs = [s["initials"][i: i + 2] for s in segments for i in range(len(s["initials"]) - 1)] + [initials[i: i + 2] for i in range(1, len(initials) - 1, 2)]
    numbered = [s for s in segments if s["least"] is not None]
    shared = sum(a["most"] == b["least"] for a, b in pairwise(numbered))
    gaps = numbered[-1]["most"] - numbered[0]["least"] + 1 - sum(s["distinct"] for s in numbered) + shared if numbered else 0
    return {"gaps": gaps, "illegal": sum(p not in ("su", "ua", "au") for p in pairs), **{f: sum(s[f] for s in segments) for f in FAULTS}}


def _plan(conv_id: int, segments: list[dict]) -> Iterator[dict]:
    """A row with the edits of each segment, then one with what was found in the conversation."""
    cost, audit = _chained(segments)
    left = iter(audit)
    # An odd number of turns begins with a system turn.
    last, at = (START if (len(audit) - audit.count("D")) % 2 else ASSISTANT), 0
    for number, segment in enumerate(segments, 1):
        edits, place, end = [], segment["place"], segment["place"] + len(segment["codes"])
        while place < end or number == len(segments):
            edit = next(left, None)
            if edit is None:
                break
            role = None if edit in "KD" else "assistant" if last == USER else "user"
            edits.append({"place": None if edit == "I" else place, "at": at, "role": role, "edit": edit})
            place += edit != "I"
            if edit != "D":
                last, at = (SYSTEM if last == START else ASSISTANT if last == USER else USER), at + 1
        yield {"conv_id": conv_id, "edits": edits}
    yield {"conv_id": conv_id, **_counted(segments), "cost": cost, "audit": audit}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _some(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(some, schema)


def _plan_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grouped = groupby(_rows(batches), key=itemgetter("conv_id"))
    yield from _some((row for conv_id, segments in grouped for row in _plan(conv_id, list(segments))), PLAN)


def plan_repairs(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The turns in order, and the plan: edits by segment and one report for each conversation."""
    turns = _ordered_turns(conversations)
    segments = _segments(turns)
    searched = segments.mapInArrow(_search_segments, ", ".join(f"{n} {t}" for n, t in segments.dtypes) +
                                   ", ways array<struct<first: int, last: int, cost: bigint, edits: string>>")
    plans = searched.repartition("conv_id").sortWithinPartitions("conv_id", "segment").mapInArrow(
        _plan_conversations, "conv_id long, edits array<struct<place: bigint, at: bigint, role: string, edit: string>>, "
                             f"{', '.join(f'{c} long' for c in COUNTS)}, audit string")
    return turns, store(plans, "repairs")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, at, role, text, edit) of every turn after repair, ``at`` counting from 0."""
    edits = plans.select("conv_id", F.inline("edits")).where("edit <> 'D'")
    kept = edits.where("place is not null").join(turns.select("place", F.col("role").alias("own"), "text"), "place")
    added = edits.where("place is null").withColumns({"own": F.lit(None).cast("string"), "text": F.lit("")})
    return kept.unionByName(added).select("conv_id", "at", F.coalesce("role", "own").alias("role"), "text", "edit")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation with the cheapest edits that make user and assistant alternate.

    Takes (conv_id, turn, role, text) rows, returns (conv_id, at, role, text,
    edit).  Turns are taken by ``turn``, nulls first; equal numbers by role and
    text.  A turn without a character other than white space, or with the role
    and text of an earlier one, is deleted.  A null role or text is empty, a turn
    of any role but system, user and assistant needs a new one, and turns without
    a ``conv_id`` are left out.  Roles are told by their first letter.
    """
    return repaired_turns(*plan_repairs(conversations))


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hashes() -> Iterator[dict]:
        for conv_id, lines in groupby(_rows(batches), key=itemgetter("conv_id")):
            digest = hashlib.sha256(next(lines)["line"].encode())
            for line in lines:
                digest.update(b"\n" + line["line"].encode())
            yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

    yield from _some(hashes(), pa.schema({"conv_id": pa.int64(), "repaired_sha256": pa.string()}))


def repair_report(conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the edits made, and a checksum of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles do not follow each other; every turn counts under its first fault.
    ``audit`` has the initial of each edit (keep, rerole, delete, insert).  The
    checksum reads the turns as they pass, without gathering a conversation.
    """
    turns, plans = plan_repairs(conversations)
    lines = repaired_turns(turns, plans).select("conv_id", "at", F.concat("role", F.lit(":"), "text").alias("line"))
    hashes = lines.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(_hash_lines, "conv_id long, repaired_sha256 string")
    return plans.where("audit is not null").drop("edits").join(hashes, "conv_id", "left").select(
        "conv_id", *COUNTS, "audit", F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"))
