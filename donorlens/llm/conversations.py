"""Repair of conversations whose turns are lost, repeated, cut short or given to the wrong speaker.

A repaired conversation has an optional system turn and then pairs of a user's and an assistant's turn. The
cheapest edits to get there are a shortest path through four states, found by Viterbi's method in parallel: a
conversation of any length is cut into chunks that all start at once from assumed costs at their ends. Passes
that put them right go on until no chunk's costs differ by more than a constant, and the same is done for the
states in which the chunks' edits begin."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from donorlens.llm.places import placed
from donorlens.llm.rows import mapped
from donorlens.sources.tables import materialize

#: Turns that one step handles together.
CHUNK = 4096
#: States: nothing yet, after the system's, after a user's, after an assistant's turn. What each speaker leads to:
AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
#: The turn that comes next in each state, and the state after it.
NEXT = ("u", "u", "a", "u")
INSERTED = (2, 2, 3, 2)
DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1
#: Costs from the end of a conversation on: it may end before a user's turn.
END = [0, 4, 2, 0]
#: What a chunk assumes before the next one has told its costs.
ASSUMED = [0, 2, 2, 0]

SPACE = r"\x20\x09-\x0D"


def edits_of(speaker: str, fault: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that a turn allows in a state, in alphabetical order: letter, cost and next state."""
    yield "D", DELETE, state
    if fault != "x":
        more = CUT_SHORT if fault == "t" else 0
        kept = AFTER.get(speaker, (None,) * 4)[state]
        if kept is not None:
            yield "K", more, kept
        yield "R", REROLE + more, INSERTED[state]


def costs_before(speaker: str, fault: str, costs: list[int]) -> list[int]:
    """The least costs from each state to the end, given those behind the turn."""
    own = [min(cost + costs[after] for _, cost, after in edits_of(speaker, fault, state)) for state in range(4)]
    for state in (2, 3, 2, 1, 0):
        own[state] = min(own[state], INSERT + own[INSERTED[state]])
    return own


def _level(costs: list[int]) -> list[int]:
    return [c - min(costs) for c in costs]


def first_costs(speakers: str, faults: str, costs: list[int], old: tuple[list[int], list[int]] | None = None) -> list[int]:
    """The costs before a chunk, less their minimum. ``old`` has the costs behind and before it of an earlier pass:
    where the new ones differ from them by a constant only, the rest of the chunk is as it was."""
    before = old[0] if old else None
    for speaker, fault in zip(reversed(speakers), reversed(faults)):
        if before is not None:
            if _level(before) == _level(costs):
                return old[1]
            before = costs_before(speaker, fault, before)
        costs = costs_before(speaker, fault, costs)
    return _level(costs)


def trace(speakers: str, faults: str, costs: list[int], state: int, last: bool) -> tuple[str, int, int]:
    """The cheapest edits of a chunk from a state on, the alphabetically first of equals; their cost and the last state."""
    behind = [costs]
    for speaker, fault in zip(reversed(speakers), reversed(faults)):
        behind.append(costs_before(speaker, fault, behind[-1]))
    letters, total = [], 0
    for speaker, fault in zip(speakers, faults):
        own, after = behind.pop(), behind[-1]
        done = False
        while not done:
            options = [*edits_of(speaker, fault, state), ("I", INSERT, INSERTED[state])]
            letter, cost, to = min((o for o in options if o[1] + (own if o[0] == "I" else after)[o[2]] == own[state]))
            done = letter != "I"
            letters.append(letter)
            total, state = total + cost, to
    while last and state not in (0, 3):
        letters.append("I")
        total, state = total + INSERT, INSERTED[state]
    return "".join(letters), total, state


def _each(table: DataFrame, names: dict[str, str], run: Callable[..., tuple]) -> DataFrame:
    """``table`` with new columns that ``run`` makes of each row, given as a dict."""
    kept = [c for c in table.columns if c not in names]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = list(zip(*map(run, batch.to_pylist()))) or [[] for _ in names]
            kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "array<int>": pa.list_(pa.int32())}
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(v, kinds[k]) for v, k in zip(made, names.values()))], [*kept, *names])

    schema = [f"`{c}` {table.schema[c].dataType.simpleString()}" for c in kept] + [f"{n} {k}" for n, k in names.items()]
    return mapped(table, rows, ", ".join(schema))


def _settled(chunks: DataFrame, own: str, given: str, step: int, kinds: dict[str, str], run: Callable[[dict], tuple]) -> DataFrame:
    """Reruns chunks until what each was ``given`` is what its neighbour has as its ``own``."""
    while True:
        told = chunks.select(F.col("kin").alias("its_kin"), (F.col("chunk") - step).alias("its_chunk"), F.col(own).alias("told"))
        joined = chunks.join(told, F.col("kin").eqNullSafe(F.col("its_kin")) & (F.col("chunk") == F.col("its_chunk")), "left").drop("its_kin", "its_chunk")
        wrong = F.col("told").isNotNull() & (F.col("told") != F.col(given))
        if joined.where(wrong).isEmpty():
            return chunks
        again = _each(joined.where(wrong), kinds, run).drop("told")
        chunks = materialize(joined.where(~F.coalesce(wrong, F.lit(False))).drop("told").unionByName(again), "chunks")


def _faulty(turns: DataFrame) -> DataFrame:
    """The placed turns with their speaker's letter and fault: x blank or repeated, t cut short, k none."""
    said = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    turns = turns.withColumn("said", said)
    repeated = turns.groupBy("kin", "said").agg(F.min("place").alias("earliest"), F.count(F.lit(1)).alias("times")).where(F.col("times") > 1)
    repeated = materialize(repeated.select(F.col("kin").alias("its_kin"), F.col("said").alias("its_said"), "earliest"), "repeated")
    turns = turns.join(repeated, F.col("kin").eqNullSafe(F.col("its_kin")) & (F.col("said") == F.col("its_said")), "left")
    fault = F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("place") > F.col("earliest"), "duplicate")
    fault = fault.when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    return turns.select("kin", "turn", "place", F.substring("role", 1, 1).alias("speaker"), fault.alias("fault"))


def _chunked(turns: DataFrame, size: int) -> DataFrame:
    """One row for each chunk, with its turns' letters in order and its counts."""
    speaker = F.when(F.col("speaker").isin("s", "u", "a"), F.col("speaker")).otherwise("-")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise("k")
    counts = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    chunks = turns.groupBy("kin", F.floor(F.col("place") / size).alias("chunk")).agg(F.sort_array(F.collect_list(F.struct("place", speaker.alias("speaker"), letter.alias("fault")))).alias("turns"), *counts)
    return chunks.select("kin", "chunk", F.array_join("turns.speaker", "").alias("speakers"), F.array_join("turns.fault", "").alias("faults"), "blank", "duplicate", "truncated")


def planned(turns: DataFrame, size: int = CHUNK) -> DataFrame:
    """The cheapest edits of placed turns (``kin``, ``turn``, ``place``, ``role``, ``text``), a row for each chunk of ``size`` turns."""
    chunks = materialize(_chunked(_faulty(turns), size), "chunks")
    lasts = chunks.groupBy("kin").agg(F.max("chunk").alias("final")).withColumnRenamed("kin", "its_kin")
    chunks = chunks.join(lasts, F.col("kin").eqNullSafe(F.col("its_kin"))).drop("its_kin")
    chunks = chunks.withColumn("behind", F.when(F.col("chunk") == F.col("final"), F.array(*map(F.lit, END))).otherwise(F.array(*map(F.lit, ASSUMED))))
    costs = {"behind": "array<int>", "before": "array<int>"}
    chunks = materialize(_each(chunks, costs, lambda r: (r["behind"], first_costs(r["speakers"], r["faults"], r["behind"]))), "chunks")
    chunks = _settled(chunks, "before", "behind", 1, costs, lambda r: (r["told"], first_costs(r["speakers"], r["faults"], r["told"], (r["behind"], r["before"]))))

    def edits(r: dict, start: int) -> tuple:
        return start, *trace(r["speakers"], r["faults"], r["behind"], start, r["chunk"] == r["final"])

    made = {"start": "int", "edits": "string", "cost": "bigint", "stop": "int"}
    chunks = materialize(_each(chunks, made, lambda r: edits(r, 3 if r["chunk"] else 0)), "chunks")
    return _settled(chunks, "stop", "start", -1, made, lambda r: edits(r, r["told"]))


def _repaired(turns: DataFrame, plan: DataFrame, size: int) -> DataFrame:
    """The turns that the edits leave or add, with ``place`` and ``extra`` for their order."""

    def changes(r: dict) -> tuple:
        at, state, found = r["chunk"] * size, r["start"], []
        first = at
        for letter in r["edits"]:
            if letter == "I":
                found.append(f"I{NEXT[state]}{at}")
            elif letter != "K":
                found.append(f"{letter}{NEXT[state]}{at}")
            if letter == "K":
                state = AFTER[r["speakers"][at - first]][state]
            elif letter != "D":
                state = INSERTED[state]
            at += letter != "I"
        return (",".join(found),)

    edits = _each(plan, {"changes": "string"}, changes).where(F.col("changes") != "").select(F.col("kin").alias("its_kin"), F.posexplode(F.split("changes", ",")).alias("extra", "change"))
    speaker = F.when(F.substring("change", 2, 1) == "u", "user").otherwise("assistant")
    edits = materialize(edits.select("its_kin", "extra", F.substring("change", 1, 1).alias("edit"), speaker.alias("speaker"), F.expr("substring(change, 3)").cast("bigint").alias("its_place")), "edits")
    same = F.col("kin").eqNullSafe(F.col("its_kin")) & (F.col("place") == F.col("its_place"))
    kept = turns.join(edits.where(F.col("edit") != "I"), same, "left").where(F.coalesce(F.col("edit"), F.lit("K")) != "D")
    kept = kept.select("kin", "place", F.lit(None).cast("int").alias("extra"), F.coalesce("speaker", "role").alias("role"), "text")
    added = edits.where(F.col("edit") == "I").select(F.col("its_kin").alias("kin"), F.col("its_place").alias("place"), "extra", F.col("speaker").alias("role"), F.lit("").alias("text"))
    return kept.unionByName(added)


def _order() -> list[Column]:
    """Added turns stand before the one whose place they name."""
    return [F.col("place"), F.col("extra").asc_nulls_last()]


def _ready(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    words = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))]
    return placed(turns.select(F.col(f"`{conversation}`").alias("kin"), F.col(f"`{turn}`").alias("turn"), *words), ["kin", "turn", "role", "text"])[0]


def repaired(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", size: int = CHUNK) -> DataFrame:
    """The repaired turns: conversation, ``position`` from 0 on, role and text.

    Turns stand in order of ``turn``, null first, then of role and text. A null role or text counts as one space.
    Blank turns and those that repeat an earlier one go; other columns are dropped. An empty table stays empty."""
    rows = _ready(turns, conversation, turn, role, text)
    done = _repaired(rows, planned(rows, size), size)
    rank = F.col("place") * 2 + F.when(F.col("extra").isNull(), 1).otherwise(0)
    done = placed(done.select("kin", rank.alias("rank"), F.coalesce("extra", F.lit(0)).alias("extra"), "role", "text"), ["kin", "rank", "extra"])[0]
    return done.select(F.col("kin").alias(conversation), F.col("place").alias("position"), F.col("role").alias(role), F.col("text").alias(text))


def reports(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", size: int = CHUNK) -> DataFrame:
    """A row for each conversation: ``gaps`` in its turn numbers, turns by their first fault (``blank``, ``duplicate``,
    ``truncated``), neighbours whose speakers don't follow each other (``illegal``), the ``cost`` of the cheapest
    edits, their letters (``audit``) and the digest of the repaired turns. Input is read as by ``repaired``."""
    rows = _ready(turns, conversation, turn, role, text)
    plan = planned(rows, size)
    ends = plan.select(F.col("kin").alias("its_kin"), (F.col("chunk") + 1).alias("its_chunk"), F.substring("speakers", -1, 1).alias("last"))
    parts = plan.join(ends, F.col("kin").eqNullSafe(F.col("its_kin")) & (F.col("chunk") == F.col("its_chunk")), "left").drop("its_kin", "its_chunk")
    line = F.concat(F.coalesce("last", F.lit("")), "speakers")
    legal = F.size(F.expr("filter(sequence(1, length(line)), k -> substring(line, k, 2) in ('su', 'ua', 'au'))"))
    parts = parts.withColumn("line", line).withColumn("illegal", F.length("line") - 1 - legal)
    audit = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "edits"))), lambda c: c.edits), "")
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    found = parts.groupBy("kin").agg(*sums, audit.alias("audit"))
    numbers = rows.groupBy("kin", "turn").agg(F.lit(1)).groupBy("kin").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    for more, name in ((numbers, "gaps"), (_digests(_repaired(rows, plan, size)), "repaired_sha256")):
        found = found.join(more.withColumnRenamed("kin", "its_kin"), F.col("kin").eqNullSafe(F.col("its_kin")), "left").drop("its_kin")
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return found.select(F.col("kin").alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest)


def _digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, read one after another, so that its length doesn't matter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            done = []
            for kin, role, text in zip(*(batch.column(c).to_pylist() for c in ("kin", "role", "text"))):
                if state is None or kin != last:
                    if state is not None:
                        done.append((last, state.hexdigest()))
                    last, state = kin, sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["kin", "repaired_sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([state.hexdigest()])], ["kin", "repaired_sha256"])

    kind = to_arrow_type(turns.schema["kin"].dataType)
    ordered = turns.repartition("kin").sortWithinPartitions("kin", *_order())
    return mapped(ordered, run, f"kin {turns.schema['kin'].dataType.simpleString()}, repaired_sha256 string")
