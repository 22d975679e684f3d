"""Repair of conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation is an optional system turn, then user and assistant turns in
alternation, ending with the assistant.  Every turn is kept, given the other role or deleted,
and empty turns are inserted, at the least total cost.  The edits' initials form the audit,
and of equally cheap repairs the one with the least audit is taken.

Many conversations are solved together as arrays.  From the last turn to the first, the least
cost of every place and state gives the optimal arcs.  Places are then ranked by their next
1, 2, 4, ... edits, and the pointers over as many edits, doubled along, lead through the least
path.  Conversations of equal final rank share one audit, which is read off once.

Texts stay out of that step: it sees a few bytes a turn.  A second pass streams the turns in
order past their audit, so that no conversation's texts are ever in memory together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarterhour.llm.tokens import PIECE_BYTES, configure_batches

#: Turns of whole conversations that are solved together; one longer conversation is taken whole.
TURNS_TOGETHER = 100_000

#: Costs of the edits, and of a cut-off turn that stays.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

#: White space in the sense of this module.
_SPACE = " \t\n\x0b\f\r"
_INITIALS = "sua"
_EDITS = np.frombuffer(b"\0DIKR", np.uint8)
_DELETE, _INSERT, _KEEP, _REROLE = 1, 2, 3, 4
_NEVER = 1 << 40
#: States are: nothing yet, after the system turn, after a user turn, after an assistant turn.
_REPLY = np.array([2, 2, 3, 2], np.int32)
#: State after keeping a system, user, assistant or other turn in each state; -1 where it can't stay.
_STAY = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]], np.int32)

#: What a report says of a conversation besides its key.
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def least_audits(roles: np.ndarray, unfit: np.ndarray, cut: np.ndarray,
                 lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least cost and audit (bytes) of each conversation.

    Rows are conversations and columns their turns, aligned at the end; ``lengths`` says how many
    are real.  ``roles`` index ``_STAY``, ``unfit`` turns must go and ``cut`` ones cost more.
    """
    count, turns = roles.shape
    edit = np.zeros((count, turns + 1, 4), np.int8)
    following = np.zeros((count, turns + 1, 4), np.int32)
    # Cost and edit share one number, so the minimum is the cheapest edit with the least initial.
    best = np.tile(np.array([0, _NEVER, _NEVER, 0], np.int64), (count, 1))
    costs = np.zeros((count, turns + 1), np.int64)
    for t in range(turns, -1, -1):
        if t < turns:
            later = best // 8 * 8
            dear = np.where(unfit[:, t], _NEVER, 8 * CUT_OFF * cut[:, t])[:, None]
            stay = _STAY[roles[:, t]]
            kept = np.where(stay < 0, _NEVER, np.take_along_axis(later, np.maximum(stay, 0), 1)) + _KEEP
            best = np.minimum(later + 8 * DELETE + _DELETE,
                              dear + np.minimum(kept, later[:, _REPLY] + 8 * REROLE + _REROLE))
        for _ in range(2):
            best = np.minimum(best, best[:, _REPLY] // 8 * 8 + 8 * INSERT + _INSERT)
        edit[:, t] = best % 8
        costs[:, t] = best[:, 0] // 8
    state = np.arange(4, dtype=np.int32)
    following[:] = np.where((edit == _INSERT) | (edit == _REROLE), _REPLY, state)
    following[:, :-1] = np.where(edit[:, :-1] == _KEEP, _STAY[roles], following[:, :-1])
    following += 4 * np.arange(count * (turns + 1), dtype=np.int32).reshape(count, -1, 1)
    following += 4 * ((edit != 0) & (edit != _INSERT))
    first, start = following.ravel(), 4 * (np.arange(count) * (turns + 1) + turns - lengths)

    edit = edit.ravel()
    rank, pointer = edit.astype(np.int64), first
    while rank[pointer[start]].any():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    _, chosen, same = np.unique(rank[start], return_index=True, return_inverse=True)
    path, pointer = start[chosen][:, None], first
    while edit[path[:, -1]].any():
        path, pointer = np.hstack([path, pointer[path]]), pointer[pointer]
    audits = np.ascontiguousarray(_EDITS[edit[path]])
    return costs[np.arange(count), turns - lengths], audits.view(f"S{audits.shape[1]}").ravel()[same]


def _changes(keys: pa.Array) -> np.ndarray:
    """Places of ``keys`` that differ from the one before; null equals null."""
    here, before = keys.slice(1), keys.slice(0, max(len(keys) - 1, 0))
    other = pc.or_(pc.fill_null(pc.not_equal(here, before), False), pc.xor(here.is_null(), before.is_null()))
    return np.flatnonzero(other.to_numpy(zero_copy_only=False)) + 1


def _whole_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole conversations from rows in their order."""
    held, count = [], 0
    for batch in batches:
        keys = batch.column(0)
        last = held[-1].column(0).slice(held[-1].num_rows - 1) if held else keys.slice(0, 0)
        starts = _changes(pa.concat_arrays([last, keys])) - len(last)
        if len(starts) and count + starts[-1] >= TURNS_TOGETHER:
            yield pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            held, count, batch = [], 0, batch.slice(starts[-1])
        if batch.num_rows:
            held.append(batch)
            count += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _judge(turns: pa.Table) -> pa.RecordBatch:
    """The report of each conversation in ``turns`` (key, turn, role, text, blank, cut)."""
    turns = turns.combine_chunks()
    key = turns.column(0).chunk(0)
    first = np.concatenate([[0], _changes(key)])
    lengths = np.diff(first, append=len(key))
    of = np.repeat(np.arange(len(first)), lengths)
    role, text, blank, cut = (turns.column(i).to_numpy() for i in range(2, 6))

    order = np.lexsort((text, of))
    duplicate = np.zeros(len(key), bool)
    duplicate[order[1:]] = (text[order[1:]] == text[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
    duplicate &= ~blank
    cut = cut & ~blank & ~duplicate

    def count(which: np.ndarray, at: np.ndarray = of) -> np.ndarray:
        return np.bincount(at[which], minlength=len(first))

    number = turns.column(1).chunk(0)
    missing = number.is_null().to_numpy(zero_copy_only=False)
    number = number.fill_null(0).to_numpy()
    fresh = ~missing
    fresh[1:] &= (number[1:] != number[:-1]) | missing[:-1] | (of[1:] != of[:-1])
    numbered = count(~missing) > 0
    lowest = number[np.minimum(first + count(missing), len(key) - 1)]
    gaps = np.where(numbered, number[first + lengths - 1] - lowest + 1 - count(fresh), 0)
    follows = np.isin(4 * role[:-1] + role[1:], [4 * _INITIALS.index(a) + _INITIALS.index(b) for a, b in ("su", "ua", "au")])
    illegal = count(~follows & (of[1:] == of[:-1]), of[1:])

    cost, audit = np.zeros(len(first), np.int64), np.zeros(len(first), object)
    # Conversations of similar length share an array, so that one long one does not widen all.
    size = np.frexp(lengths)[1]
    for one in np.unique(size):
        chosen = np.flatnonzero(size == one)
        width = lengths[chosen].max()
        at = first[chosen][:, None] + lengths[chosen][:, None] - width + np.arange(width)
        at = np.maximum(at, 0)
        cost[chosen], audit[chosen] = least_audits(role[at], (blank | duplicate)[at], cut[at], lengths[chosen])
    counts = [gaps, count(blank), count(duplicate), count(cut), illegal, cost]
    return pa.RecordBatch.from_arrays(
        [key.take(pa.array(first)), *[pa.array(c, pa.int64()) for c in counts],
         pa.array([a.decode() for a in audit], pa.string())], names=["key", *COUNTS, "audit"])


def _repaired(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Each report, followed by the (role, text) turns of its repaired conversation.

    ``rows`` are (report, role, text): a conversation's report, then its turns in order.
    """
    edits, last = iter(()), ""

    def reply() -> str:
        return "assistant" if last == "u" else "user"

    for report, role, text in rows:
        if report is not None:
            for _ in edits:
                yield None, reply(), ""
                last = reply()[0]
            edits, last = iter(report["audit"]), ""
            yield report, None, None
            continue
        edit = next(edits)
        while edit == "I":
            yield None, reply(), ""
            last, edit = reply()[0], next(edits)
        if edit != "D":
            role = reply() if edit == "R" else role
            yield None, role, text
            last = role[0]
    for _ in edits:
        yield None, reply(), ""
        last = reply()[0]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("report", "role", "text")))


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key", *order)


def _with_reports(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns of each conversation in order, after a row with its ``report``."""
    configure_batches(turns.sparkSession)
    rows = turns.select(F.col(conv_id).alias("key"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("role", "text"))
    initial = F.substring("role", 1, 1)
    known = F.when(initial == "", 0).otherwise(F.instr(F.lit(_INITIALS), initial))
    end = F.substring(F.rtrim("text", F.lit(_SPACE)), -1, 1)
    narrow = rows.select(
        "key", "turn", F.when(known > 0, known - 1).otherwise(len(_INITIALS)).cast("int").alias("role"), "hash",
        (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("cut"))
    key = rows.schema["key"].dataType.simpleString()
    schema = f"key {key}, {', '.join(f'{c} long' for c in COUNTS)}, audit string"
    reports = _in_order(narrow, "turn", "hash").mapInArrow(
        lambda batches: map(_judge, _whole_conversations(batches)), schema)
    reports = reports.select("key", F.struct("*").alias("report"))
    both = reports.unionByName(rows, allowMissingColumns=True).withColumn("later", F.col("report").isNull())
    return _in_order(both, "later", "turn", "hash").select("report", "role", "text")


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The turns ``key, place, role, text`` of all repaired conversations, in order in each partition.

    Turns are taken by number, null first, and equal numbers in the order of a hash of their role and
    text.  A null role or text counts as one space; a null ``conv_id`` is a conversation too.
    Blank turns, and those whose role and text came before, are deleted.
    """
    marked = _with_reports(turns, conv_id, turn, role, text)
    key = turns.schema[conv_id].dataType

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = to_arrow_schema(schema)
        held, size, at, place = [], 0, None, 0
        for report, who, what in _repaired(_rows(batches)):
            if report is not None:
                at, place = report["key"], 0
                continue
            held.append((at, place, who, what))
            place, size = place + 1, size + len(what) + 1
            if size > PIECE_BYTES:
                yield _batch(held, kind)
                held, size = [], 0
        yield _batch(held, kind)

    schema = StructType([StructField("key", key), StructField("place", LongType()),
                         StructField("role", StringType()), StructField("text", StringType())])
    return marked.mapInArrow(write, schema)


def report_repairs(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cost and audit of its repair, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't follow each other;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault.  ``repaired_sha256``
    covers the lines ``role:text`` of :func:`repair_conversations`, whose rules hold here too.
    """
    marked = _with_reports(turns, conv_id, turn, role, text)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = to_arrow_schema(schema)
        held, report, state = [], None, hashlib.sha256()
        for begun, who, what in _repaired(_rows(batches)):
            if begun is None:
                state.update(f"{between}{who}:{what}".encode())
                between = "\n"
                continue
            if report is not None:
                held.append((*report.values(), state.hexdigest()))
            if len(held) == 1000:
                yield _batch(held, kind)
                held = []
            report, state, between = begun, hashlib.sha256(), ""
        if report is not None:
            held.append((*report.values(), state.hexdigest()))
        yield _batch(held, kind)

    schema = StructType([*marked.schema["report"].dataType.fields, StructField("repaired_sha256", StringType())])
    return marked.mapInArrow(digest, schema).withColumnRenamed("key", conv_id)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)
