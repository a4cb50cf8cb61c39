"""Repair of chat transcripts whose rows were lost, emptied, repeated, cut short or relabelled.

A repaired conversation is an optional system message and then user and assistant in turn,
ending with the assistant. Each row is kept (cost 0), given the role that is due (1) or
deleted (2); an empty message can be inserted anywhere (5), and a row that was cut short and
stays adds 5. Blank and repeated rows have to go.

Of all repairs of least cost, the one whose edits spell the least audit is taken: one letter
for each edit in order, D, I, K or R. After the costs are known, the edits that lie on
cheapest repairs are ranked by their next 1, 2, 4, 8... letters, each rank made of two ranks
of half the length and reached through a pointer that doubles along. The ranks choose the
first edit, the pointers give all edits after it, for many conversations at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, CUT_SHORT = 2, 1, 5, 5
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
#: What has been said so far: nothing, system, user, assistant. The same numbers stand for roles.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The role that is due after each of these, and where a kept row of each role leads (4: nowhere).
DUE = np.array([USER, USER, ASSISTANT, USER])
KEPT = np.array([[4, SYSTEM, USER, 4], [4, 4, USER, 4], [4, 4, 4, ASSISTANT], [4, 4, USER, 4]])
ROLES = np.array([None, "system", "user", "assistant"], object)
_NEVER = 1 << 29
#: Rows of one batch of conversations, padding included.
_BATCH_ROWS = 1 << 18
_SPACES = " \t\n\x0b\f\r"

PLAN = (
    "struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, "
    "steps: array<struct<at: int, role: string>>>"
)


def _costs(kind: np.ndarray, gone: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least costs [rows left, state, conversation], and those by first edit [.., edit, ..].

    The arguments are [rows left, conversation]; row 0 is unused.
    """
    n, m = kind.shape
    cost, by_edit = np.empty((n, 4, m), np.int32), np.full((n, 4, 4, m), _NEVER, np.int32)
    every = np.arange(m)
    for left in range(n):
        if left:
            after = np.concatenate((cost[left - 1], np.full((1, m), _NEVER, np.int32)))
            extra = np.where(gone[left], _NEVER, CUT_SHORT * cut[left])
            by_edit[left, :, 0] = DELETE + after[:4]
            by_edit[left, :, 2] = np.minimum(_NEVER, extra + after[KEPT[:, kind[left]], every])
            by_edit[left, :, 3] = np.minimum(_NEVER, REROLE + extra + after[DUE])
            least = by_edit[left].min(1)
        else:
            least = np.repeat(np.array([[0], [_NEVER], [_NEVER], [0]], np.int32), m, 1)
        for _ in range(2):  # two insertions in a row at most
            least = np.minimum(least, INSERT + least[DUE])
        cost[left] = least
        by_edit[left, :, 1] = INSERT + least[DUE]
    return cost, by_edit


def _least_paths(
    kind: np.ndarray, by_edit: np.ndarray, cost: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The edits of each conversation's least audit: letter (0 after the end), rows left before
    the edit and state after it, each as [conversation, step]."""
    left, state, edit, conv = np.nonzero((by_edit == cost[:, :, None]) & (cost[:, :, None] < _NEVER))
    m = cost.shape[2]
    # Edit 0 stands for the end. A state's edits differ in their letters, so the first is the least.
    node = (left * 4 + state) * m + conv
    order = np.argsort(node * 4 + edit)
    left, state, edit, conv, node = (x[order] for x in (left, state, edit, conv, node))
    first = np.zeros(cost.size, np.int64)
    first[node[::-1]] = np.arange(len(node), 0, -1)
    after = np.where(edit == 0, state, np.where(edit == 2, KEPT[state, kind[left, conv]], DUE[state]))
    head = ((left - (edit != 1)) * 4 + after) * m + conv
    rank, jump, jumps = np.append(0, edit + 1), np.append(0, first[head]), []
    while True:
        jumps.append(jump)
        if not jump.any():
            break
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    # The first edit is the one of least rank among those that may start a repair.
    start = np.zeros(m, np.int64)
    opening = np.flatnonzero((left == sizes[conv]) & (state == NOTHING)) + 1
    opening = opening[np.argsort(rank[opening])[::-1]]
    start[conv[opening - 1]] = opening
    path = start[:, None]
    for jump in jumps:
        path = np.concatenate((path, jump[path]), 1)
    return tuple(np.append(0, x)[path] for x in (edit + 1, left, after))


def _ragged(flags: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(flags.sum(1))).astype(np.int32)


def _repair(kind: np.ndarray, gone: np.ndarray, cut: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
    """cost, audit and steps of some conversations; arguments as in `_costs`."""
    cost, by_edit = _costs(kind, gone, cut)
    letter, left, after = _least_paths(kind, by_edit, cost, sizes)
    some, said = letter > 0, letter > 1
    audit = pa.StringArray.from_buffers(
        len(sizes), pa.py_buffer(_ragged(some)), pa.py_buffer(LETTERS[letter[some]].tobytes()))
    inserted = letter[said] == 2
    at = np.where(inserted, 0, (sizes[:, None] - left + 1)[said])
    role = np.where(letter[said] == 3, 0, after[said])
    steps = pa.StructArray.from_arrays([pa.array(at, pa.int32()), pa.array(ROLES[role], pa.string())], ["at", "role"])
    total = cost[sizes, NOTHING, np.arange(len(sizes))].astype(np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(total), audit, pa.ListArray.from_arrays(pa.array(_ragged(said)), steps)], ["cost", "audit", "steps"])


def plan_repairs(codes: pa.Array, keys: pa.Array) -> pa.Array:
    """PLAN for each conversation. A row's code is its role's number, plus 4 if it is blank, plus
    8 if it doesn't end like a sentence; rows with equal keys are copies."""
    sizes = codes.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    code, key = (x.flatten().to_numpy(zero_copy_only=False) for x in (codes, keys))
    conv = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    order = np.lexsort((key, conv))
    again = np.append(False, (conv[order][1:] == conv[order][:-1]) & (key[order][1:] == key[order][:-1]))[:len(code)]
    kind, blank = code & 3, (code & 4) > 0
    copy = np.zeros(len(code), bool)
    copy[order] = again
    copy &= ~blank
    cut = ((code & 8) > 0) & ~blank & ~copy
    pairs = kind[:-1] * 4 + kind[1:]
    legal = np.isin(pairs, (SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER))
    wrong = np.append(~legal & (conv[1:] == conv[:-1]), False)[:len(code)]
    count = lambda flags: pa.array(np.bincount(conv[flags], minlength=len(sizes)).astype(np.int64))

    by_size, done, parts = np.argsort(sizes, kind="stable"), 0, []
    while done < len(sizes):
        # Conversations of similar length go together, so that little is padded.
        longest = 2 * int(sizes[by_size[done]]) + 1
        to = min(int(np.searchsorted(sizes[by_size], longest, "right")), done + max(1, _BATCH_ROWS // (longest + 1)))
        some = by_size[done:to]
        left = np.arange(int(sizes[some].max()) + 1)[:, None]
        real = (left > 0) & (left <= sizes[some])
        at = np.where(real, first[some] + sizes[some] - left, 0)
        pick = lambda values, other: np.where(real, values[at], other) if len(values) else np.full(real.shape, other)
        parts.append(_repair(pick(kind, NOTHING), pick(blank | copy, True), pick(cut, False), sizes[some]))
        done = to
    if not parts:
        parts.append(_repair(*(np.zeros((1, 0), np.int64),) * 3, sizes))
    back = np.empty(len(sizes), np.int64)
    back[by_size] = np.arange(len(sizes))
    found = pa.concat_arrays(parts).take(pa.array(back))
    names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "steps"]
    return pa.StructArray.from_arrays([count(blank), count(copy), count(cut), count(wrong), *found.flatten()], names)


def _row_code(role: Column, text: Column) -> Column:
    inked = F.rtrim(text, F.lit(_SPACES))
    initial = F.left(role, F.lit(1))
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
    return kind + F.when(inked == "", 4).otherwise(0) + F.when(F.right(inked, F.lit(1)).isin(".", "!", "?"), 0).otherwise(8)


def repair_conversations(
    rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation: `conv_id`; gaps, blank, duplicate, truncated and illegal, the
    faults found; cost and audit of the repair; repaired, the messages after it (role, text).

    gaps counts the turns missing between the first and the last, illegal the neighbours whose
    roles can't follow each other. A row counts for its first fault only: blank, a copy of an
    earlier row, or cut short (its last character is none of . ! ?). Roles are told by their
    first letter.

    Defined results for odd input: rows of a turn are ordered by role and text, null turns come
    first; a null role or text counts as a space, so its row is blank if the text is null; rows
    with a null id form one conversation; other columns play no part; an empty table gives no
    rows. A conversation is one row of the result, and is handled by one task.
    """
    plan = F.arrow_udf(plan_repairs, PLAN)
    said = F.struct(F.col(turn).alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    whole = rows.groupBy(F.col(conv_id).alias("conv")).agg(F.sort_array(F.collect_list(said)).alias("rows"))
    planned = whole.withColumn("plan", plan(
        F.transform("rows", lambda r: _row_code(r["role"], r["text"])),
        F.transform("rows", lambda r: F.xxhash64(r["role"], r["text"]))))
    turns = F.array_distinct(F.array_compact(F.col("rows.turn")))
    gaps = F.when(F.size(turns) > 0, F.array_max(turns) - F.array_min(turns) + 1 - F.size(turns)).otherwise(0)
    message = lambda s: F.struct(
        F.coalesce(s["role"], F.get("rows", s["at"] - 1)["role"]).alias("role"),
        F.when(s["at"] > 0, F.get("rows", s["at"] - 1)["text"]).otherwise("").alias("text"))
    return planned.select(
        F.col("conv").alias(conv_id), gaps.cast("long").alias("gaps"),
        *(F.col(f"plan.{c}").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")),
        F.transform("plan.steps", message).alias("repaired"))
