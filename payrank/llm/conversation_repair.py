"""Repair of conversations whose turns were lost, repeated, cut short or mislabelled.

A chat is an optional system turn, then exchanges of a user and an assistant turn.  A
generalised LR parser reads the turns and may also keep, relabel or delete each one and insert
empty turns, at a price.  All repairs in progress share one graph-structured stack: finished
exchanges reduce to one symbol, so stacks with equal tops have the same future and merge into
the cheapest, ties into the one whose edits sort first.  Every merge compares edits that end
with the same turn, so the winner also wins in full.

Turns are numbered along one global order and parsed in blocks.  A conversation that spans blocks is
parsed from every possible top in each, and the pieces are then joined: no task holds the texts
of a long conversation.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.operators.numbering import numbered
from payrank.llm.stored import stored
from payrank.session import ship_package

#: Turns parsed together.
BLOCK = 4096
KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 3, 4, 3, 3
#: Stack top after a turn whose role starts with the letter; "" is the empty stack.
SHIFT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
#: The role that may follow each top, for relabelled and inserted turns.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Inserts that complete a conversation with this top.
CLOSE = {"": "", "s": "II", "u": "I", "a": ""}
WHITE = " \t\n\x0b\f\r"


def _offer(tops: dict, top: str, cost: int, edits: str) -> None:
    if top not in tops or (cost, edits) < tops[top]:
        tops[top] = (cost, edits)


def parse(signs: str, entry: str) -> dict[str, tuple[int, str]]:
    """Cheapest (cost, edits) for every stack top after the turns, from the top `entry`.

    A sign is a turn's role initial (s, u, a, or ? for others), in upper case (! for ?) if the turn is
    cut short, or b or d for a blank or duplicate, which must go.
    """
    tops = {entry: (0, "")}
    for sign in signs:
        for _ in range(2):  # further inserts would only lead back to a cheaper top
            for top, (cost, edits) in list(tops.items()):
                _offer(tops, SHIFT[top, NEXT[top]], cost + INSERT, edits + "I")
        after: dict[str, tuple[int, str]] = {}
        for top, (cost, edits) in tops.items():
            _offer(after, top, cost + DELETE, edits + "D")
            if sign in "bd":
                continue
            extra = CUT_SHORT if sign in "SUA!" else 0
            if (top, sign.lower()) in SHIFT:
                _offer(after, SHIFT[top, sign.lower()], cost + KEEP + extra, edits + "K")
            _offer(after, SHIFT[top, NEXT[top]], cost + REROLE + extra, edits + "R")
        tops = after
    return tops


_parse_short = lru_cache(1 << 14)(parse)  # most conversations are short and look alike


def _piece(block: int, signs: str, initials: list[str], turns: list[int | None], starts_here: bool) -> dict:
    """What joining the pieces of a conversation needs to know about one."""
    known = [t for t in turns if t is not None]
    reader = _parse_short if len(signs) <= 64 else parse
    return {"block": block, "ways": {top: reader(signs, top) for top in ([""] if starts_here else NEXT)},
            "blank": signs.count("b"), "duplicate": signs.count("d"), "truncated": sum(s in "SUA!" for s in signs),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "initials": [initials[0], initials[-1]], "turns": [known[0], known[-1], len(set(known))] if known else None}


def _settled(conv_id: int | None, pieces: list[dict]) -> list[dict]:
    """The cheapest way through a conversation's pieces, one row each; the first also has the totals."""
    tops = {"": (0, "", None)}
    for piece in pieces:
        after: dict[str, tuple] = {}
        for top, (cost, audit, path) in tops.items():
            for to, (more, edits) in piece["ways"][top].items():
                if to not in after or (cost + more, audit + edits) < after[to][:2]:
                    after[to] = (cost + more, audit + edits, (path, top, edits))
        tops = after
    cost, audit, close, path = min((cost + INSERT * len(CLOSE[top]), audit + CLOSE[top], CLOSE[top], path)
                                   for top, (cost, audit, path) in tops.items())
    steps = []
    while path:
        path, top, edits = path
        steps.append((top, edits))
    steps = steps[::-1]
    steps[-1] = (steps[-1][0], steps[-1][1] + close)
    rows = [{"conv_id": conv_id, "block": p["block"], "entry": top, "edits": edits}
            for p, (top, edits) in zip(pieces, steps, strict=True)]
    illegal = sum(p["illegal"] for p in pieces) + sum(
        a["initials"][1] + b["initials"][0] not in ("su", "ua", "au") for a, b in zip(pieces, pieces[1:]))
    turns = [p["turns"] for p in pieces if p["turns"]]
    distinct = sum(t[2] for t in turns) - sum(a[1] == b[0] for a, b in zip(turns, turns[1:]))
    rows[0] |= {"cost": cost, "audit": audit, "illegal": illegal, "gaps": turns[-1][1] - turns[0][0] + 1 - distinct if turns else 0,
                **{fault: sum(p[fault] for p in pieces) for fault in ("blank", "duplicate", "truncated")}}
    return rows


_PLAN = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("entry", pa.string()), ("edits", pa.string()),
                   ("cost", pa.int64()), ("audit", pa.string()), ("illegal", pa.int64()), ("gaps", pa.int64()),
                   ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("piece", pa.string())])
_PLAN_SQL = ("conv_id long, block long, entry string, edits string, cost long, audit string, illegal long, gaps long,"
             " blank long, duplicate long, truncated long, piece string")
_TURNS_SQL = "conv_id long, block long, place long, role string, text string, edit string"


def _runs(values: list) -> Iterator[tuple[int, int]]:
    """First and end of every run of equal values."""
    first = 0
    for k in range(1, len(values) + 1):
        if k == len(values) or values[k] != values[first]:
            yield first, k
            first = k


def _parse_block(table: pa.Table) -> pa.Table:
    """Repairs of the conversations inside a block, and pieces of those that may go on beyond it."""
    table = table.sort_by("number")
    block, ids = table["block"][0].as_py(), table["conv_id"].to_pylist()
    signs, initials, turns = (table[c].to_pylist() for c in ("sign", "initial", "turn"))
    rows = []
    for a, b in _runs(ids):
        piece = _piece(block, "".join(signs[a:b]), initials[a:b], turns[a:b], starts_here=a > 0)
        if a > 0 and b < len(ids):
            rows += _settled(ids[a], [piece])
        else:
            rows.append({"conv_id": ids[a], "block": block, "piece": json.dumps(piece)})
    return pa.Table.from_pylist(rows, _PLAN)


def _join_pieces(table: pa.Table) -> pa.Table:
    pieces = sorted((json.loads(p) for p in table["piece"].to_pylist()), key=lambda p: p["block"])
    return pa.Table.from_pylist(_settled(table["conv_id"][0].as_py(), pieces), _PLAN)


def _apply(table: pa.Table, plan: pa.Table) -> pa.Table:
    """The repaired turns of a block."""
    table = table.sort_by("number")
    ids, roles, texts = (table[c].to_pylist() for c in ("conv_id", "role", "text"))
    ways = {p["conv_id"]: (p["entry"], p["edits"]) for p in plan.select(["conv_id", "entry", "edits"]).to_pylist()}
    out = []
    for a, _ in _runs(ids):
        (top, edits), row = ways[ids[a]], a
        for edit in edits:
            if edit != "D":
                role = roles[row] if edit == "K" else ROLES[NEXT[top]]
                top = SHIFT[top, role[:1]]
                out.append((ids[a], role, "" if edit == "I" else texts[row], edit))
            row += edit != "I"
    columns = list(zip(*out)) or [()] * 4
    return pa.table({"conv_id": pa.array(columns[0], pa.int64()), "block": pa.array([table["block"][0].as_py()] * len(out), pa.int64()),
                     "place": pa.array(range(len(out)), pa.int64()),
                     **{name: pa.array(c, pa.string()) for name, c in zip(("role", "text", "edit"), columns[1:], strict=True)}})


def repair(conversations: DataFrame, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Repair conversations(conv_id, turn, role, text) at the lowest cost.

    Returns the repaired turns (conv_id, block, place, role, text, edit), in order of block and place, and one
    row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost and audit.
    Turns are read by turn (nulls first), then role and text.  A null role or text counts as one space; null ids form one
    conversation.  A turn is blank without any character but white space, a
    duplicate if role and text came before, truncated if it does not end in . ! or ?.
    gaps counts missing turn numbers, illegal neighbours that the grammar forbids.  Other columns are ignored.
    """
    ship_package(conversations.sparkSession)
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = numbered(rows, [F.asc(c) for c in ("conv_id", "turn", "role", "text")])
    rows = stored(rows.withColumn("block", F.floor(F.col("number") / block)), "turns")
    ending = F.right(F.rtrim(F.col("text"), F.lit(WHITE)), F.lit(1))
    said = F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role"), "role", "text"), 256)
    signs = rows.select("number", "block", "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), ending.alias("ending"),
                        said.alias("said"))
    # only what was said twice goes into the join
    again = signs.groupBy("said").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("?")
    sign = (F.when(F.col("ending") == "", "b").when(F.col("number") > F.col("first"), "d")
            .when(F.col("ending").isin(".", "!", "?"), letter).otherwise(F.translate(letter, "sua?", "SUA!")))
    signs = signs.join(again, "said", "left").select("number", "block", "conv_id", "turn", "initial", sign.alias("sign"))
    parsed = stored(signs.groupBy("block").applyInArrow(_parse_block, _PLAN_SQL), "parsed")
    joined = parsed.filter("piece is not null").groupBy("conv_id").applyInArrow(_join_pieces, _PLAN_SQL)
    plan = stored(parsed.filter("piece is null").unionByName(joined).drop("piece"), "repairs")
    repaired = rows.groupBy("block").cogroup(plan.groupBy("block")).applyInArrow(_apply, _TURNS_SQL)
    return repaired, plan.filter("cost is not null").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def text_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) over the role:text lines of repaired turns, joined by line breaks.

    Turns stream through the hash in order, so a long conversation is never held in memory.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(done[0], pa.int64()), pa.array(done[1])], ["conv_id", "repaired_sha256"])

        current, digest, done = None, None, ([], [])
        for batch in batches:
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done[0].append(current)
                        done[1].append(digest.hexdigest())
                    current, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield row()
            done = ([], [])
        if digest is not None:
            done = ([current], [digest.hexdigest()])
            yield row()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
    return ordered.select("conv_id", "role", "text").mapInArrow(work, "conv_id long, repaired_sha256 string")


def repair_summary(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row for each of conv_ids(conv_id): its faults, the cheapest repair, and a digest of the repaired text.

    A conversation without turns has zeros, an empty audit and the digest of an empty text, as
    has one whose turns were all deleted.
    """
    turns, facts = repair(conversations)
    same = lambda a, b: a["conv_id"].eqNullSafe(b["conv_id"])
    ids, digests = conv_ids.select("conv_id").distinct(), text_digests(turns)
    counts = [F.coalesce(facts[c], F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return ids.join(facts, same(ids, facts), "left").join(digests, same(ids, digests), "left").select(
        ids["conv_id"], *counts, F.coalesce(facts["audit"], F.lit("")).alias("audit"),
        F.coalesce(digests["repaired_sha256"], F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
