"""Repairs the structure of conversations at the lowest cost.

A sound conversation is a system turn or none, then user and assistant turns in
alternation, the assistant last. Blank, repeated and cut-off turns are faults.
Turns can be kept, given another role, deleted or inserted, each at a cost.

A repair is a derivation. Its items say: the first turns up to here can be
repaired so that the last role is this one. An item and an edit of the next turn
give the next item, with the sum of their costs and the joined letters of their
edits (the audit). Neither can make a result smaller than what it came from, so
an agenda that always finishes the smallest (cost, audit) first finds the
lightest derivation of each item when it reaches it.

Long conversations are cut into blocks. Tasks derive the lightest repair of each
block for every pair of roles at its ends. A second agenda then joins the blocks
of a conversation, where blocks take the place of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.frames import stored
from retailstar.operators.ordered import global_running

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
BLOCK = 512

# The role that the repaired turns end with: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_SOUND = (START, ASSISTANT)

Edit = tuple[int, int, int, str]  # from which role to which, cost, audit
_INSERTS: list[Edit] = [(a, b, INSERT, "I") for (a, role), b in _NEXT.items() if role in "ua"]


@lru_cache
def turn_edits(turn: str) -> list[Edit]:
    """The edits of a turn, given by its role's initial and its fault: b(lank), d(uplicate), t(runcated) or a dash."""
    initial, fault = turn
    edits = [(role, role, DELETE, "D") for role in range(4)]
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        for (a, role), b in _NEXT.items():
            if role == initial:
                edits.append((a, b, KEEP + extra, "K"))
            if role in "ua":
                edits.append((a, b, REROLE + extra, "R"))
    return edits


def lightest(parts: Sequence[Sequence[Edit]], start: int, inserts: Sequence[Edit] = ()) -> dict[int, tuple[int, str, list[int]]]:
    """The lightest derivation from ``start`` over all parts, by the role at its end: cost, audit, and the role after each part."""
    agenda, done = [(0, "", 0, start, None)], {}
    while agenda:
        cost, audit, i, role, origin = heappop(agenda)
        if (i, role) in done:
            continue
        done[i, role] = cost, audit, origin
        for j, edits in ((i, inserts), (i + 1, parts[i] if i < len(parts) else ())):
            for a, b, more, letters in edits:
                if a == role and (j, b) not in done:
                    heappush(agenda, (cost + more, audit + letters, j, b, (i, role)))
    found = {}
    for end in range(4):
        if (len(parts), end) in done:
            cost, audit, _ = done[len(parts), end]
            item, path = (len(parts), end), {}
            while item:
                path.setdefault(item[0], item[1])
                item = done[item][2]
            found[end] = cost, audit, [path[i] for i in range(len(parts) + 1)]
    return found


SPANS = "array<struct<start: int, end: int, cost: bigint, audit: string>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))


def _block_spans(blocks: pa.Array) -> pa.Array:
    """The lightest repairs of blocks of turns, for each pair of roles before and after."""
    def spans(turns: str) -> list[dict]:
        edits = [turn_edits(turns[i:i + 2]) for i in range(0, len(turns), 2)]
        return [
            {"start": start, "end": end, "cost": cost, "audit": audit}
            for start in range(4) for end, (cost, audit, _) in lightest(edits, start, _INSERTS).items()
        ]
    return pa.array([spans(turns.as_py()) for turns in blocks], _SPANS)


REPAIR = "struct<cost: bigint, audit: string, roles: array<int>>"


def _join_blocks(conversations: pa.Array) -> pa.Array:
    """The lightest repair of conversations, given the spans of their blocks, and the roles between the blocks."""
    def repair(blocks: list[list[dict]]) -> dict:
        ends = lightest([[tuple(span.values()) for span in spans] for spans in blocks], START)
        cost, audit, roles = min(ends[end] for end in _SOUND if end in ends)
        return {"cost": cost, "audit": audit, "roles": roles}
    kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("roles", pa.list_(pa.int32()))])
    return pa.array([repair(blocks.as_py()) for blocks in conversations], kind)


LEFT = "array<struct<turn: int, role: string>>"


def _turns_left(blocks: pa.Array, audits: pa.Array, starts: pa.Array) -> pa.Array:
    """What audits leave of blocks: for each turn its number in the block, null if inserted, and its new role, null if kept."""
    def left(turns: str, audit: str, role: int) -> list[dict]:
        out, turn = [], 0
        for edit in audit:
            if edit == "K":
                role = _NEXT[role, turns[2 * turn]]
                out.append({"turn": turn, "role": None})
            elif edit != "D":
                role = ASSISTANT if role == USER else USER
                out.append({"turn": None if edit == "I" else turn, "role": "assistant" if role == ASSISTANT else "user"})
            turn += edit != "I"
        return out
    kind = pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())]))
    return pa.array([left(*(x.as_py() for x in row)) for row in zip(blocks, audits, starts)], kind)


def _coded(turns: DataFrame) -> DataFrame:
    """Each turn with its place among all turns, whether it follows the one before wrongly, and its initial and fault."""
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = stored(global_running(turns, order, position="at"), "turns")
    firsts = placed.groupBy("conv_id", "role", "text").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    before = placed.select((F.col("at") + 1).alias("at"), F.struct("conv_id").alias("conv_before"), F.left("role", F.lit(1)).alias("before"))
    initial, text = F.left("role", F.lit(1)), F.coalesce("text", F.lit(""))
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "b").when(F.col("first").isNull(), "d")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("-")
    )
    sound = F.concat("before", initial).isin("su", "ua", "au")
    # Places are unique, so these joins are even however long a conversation is.
    return placed.join(firsts, "at", "left").join(before, "at", "left").select(
        "at", "conv_id", "turn", fault.alias("fault"),
        (F.col("conv_before").eqNullSafe(F.struct("conv_id")) & ~F.coalesce(sound, F.lit(False))).alias("illegal"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        "role", "text",
    )


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Two tables: what was wrong with each conversation and its repair, and the repaired turns.

    The first has conv_id, the number of missing turn numbers (``gaps``), of
    blank, duplicate and truncated turns (a turn counts for its first fault),
    of neighbours whose roles may not follow each other (``illegal``), the
    ``cost`` of the repair and its ``audit``: K(eep), R(erole), D(elete) or
    I(nsert) for each edit in turn. At equal costs the first audit in the
    alphabet is taken. A conversation may end up without turns.

    The second has conv_id, ``place`` (ascending within a conversation), role,
    text and edit. An inserted turn has an empty text.

    Turns go by number, null first, equal numbers by role and text. Turns of a
    null conversation belong together. Roles count by their initial; null roles
    and texts are unknown roles and blank texts. No turns give no rows.
    """
    columns = {"conv_id": id_col, "turn": turn_col, "role": role_col, "text": text_col}
    coded = stored(_coded(turns.select(*[F.col(c).alias(name) for name, c in columns.items()])), "coded-turns")
    in_order = F.array_sort(F.collect_list(F.struct("at", F.concat("initial", "fault").alias("code"))))
    blocks = coded.groupBy("conv_id", F.expr(f"at div {BLOCK}").alias("block")).agg(
        F.min("at").alias("first"), F.array_join(in_order["code"], "").alias("turns")
    )
    blocks = stored(blocks.withColumn("spans", F.arrow_udf(_block_spans, SPANS)("turns")), "blocks")
    ordered = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "spans"))).alias("blocks"))
    repairs = stored(ordered.select(
        F.col("conv_id").alias("repaired_id"), F.col("blocks.block").alias("blocks"), F.arrow_udf(_join_blocks, REPAIR)("blocks.spans").alias("repair"),
    ), "repairs")

    faults = coded.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
    )
    same = lambda df: df["conv_id"].eqNullSafe(F.col("repaired_id"))
    conversations = faults.join(repairs, same(faults)).select(*faults.columns, "repair.cost", "repair.audit")

    ends = F.transform("blocks", lambda block, i: F.struct(
        block.alias("of_block"), F.col("repair.roles")[i].alias("start"), F.col("repair.roles")[i + 1].alias("end")
    ))
    chosen = repairs.select("repaired_id", F.explode(ends).alias("ends")).select("repaired_id", "ends.*")
    span = F.filter("spans", lambda s: (s["start"] == F.col("start")) & (s["end"] == F.col("end")))[0]
    left = F.arrow_udf(_turns_left, LEFT)("turns", span["audit"], "start")
    edited = (
        blocks.join(chosen, same(blocks) & (F.col("block") == F.col("of_block")))
        .select("conv_id", "block", "first", F.posexplode(left).alias("i", "left"))
        .select(
            "conv_id", (F.col("block") * 4 * BLOCK + F.col("i")).alias("place"),
            (F.col("first") + F.col("left.turn")).alias("at"), F.col("left.role").alias("new_role"),
        )
    )
    old = edited.where("at IS NOT NULL").join(coded.select("at", "role", "text"), "at").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text", F.when(F.col("new_role").isNull(), "K").otherwise("R").alias("edit"),
    )
    new = edited.where("at IS NULL").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"), F.lit("I").alias("edit"))
    return conversations, old.unionByName(new)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines in order of ``place``: conv_id, sha256.

    Each conversation streams through one task, which holds a batch of turns at
    a time. Null roles and texts count as empty.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, current, sha = None, None, None
        for batch in batches:
            schema, rows = pa.schema([batch.schema.field("conv_id"), ("sha256", pa.string())]), []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if current != (conv_id,):
                    if current:
                        rows.append({"conv_id": current[0], "sha256": sha.hexdigest()})
                    current, sha = (conv_id,), hashlib.sha256(line.encode())
                else:
                    sha.update(f"\n{line}".encode())
            yield pa.RecordBatch.from_pylist(rows, schema)
        if current:
            yield pa.RecordBatch.from_pylist([{"conv_id": current[0], "sha256": sha.hexdigest()}], schema)

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    lines = turns.select("conv_id", line.alias("line"), "place").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return lines.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
