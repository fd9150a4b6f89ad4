"""Packing documents into training sequences as a cutting-stock problem.

Documents longer than a sequence fill whole sequences; what remains must share.  The
lengths of all pieces form a histogram of bounded size.  Column generation solves the
linear program "fewest sequences that hold the histogram": a knapsack over the current
prices finds the pattern of lengths worth adding, until none is.  Rounded patterns then
say which sequence each piece goes to, by its rank among pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrank.llm.stored import stored
from payrank.llm.tokens import encoder
from payrank.llm.words import in_slices
from payrank.session import ship_package

#: Pieces that one task ranks together.
RANKED_TOGETHER = 50_000


class Pattern(NamedTuple):
    """How many pieces of each length class a sequence holds, and how many such sequences."""

    classes: dict[int, int]
    uses: int


def token_pieces(docs: DataFrame, definition: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut the ids of docs(doc_id, text), each text followed by end_id, into pieces up to size.

    Returns doc_id, start, length, ids_crc32, doc_tokens.  Only a document's last piece
    may be shorter than size.  A null text is empty and gives the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            all_ids, texts = batch["doc_id"].to_pylist(), [t or "" for t in batch["text"].to_pylist()]
            for part in in_slices(texts):
                rows = []
                for doc_id, ids in zip(all_ids[part], encoder(definition).ids(texts[part]), strict=True):
                    ids += end
                    n = len(ids) // 4
                    rows += [(doc_id, a, min(size, n - a), zlib.crc32(ids[4 * a:4 * (a + size)]), n)
                             for a in range(0, n, size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, dict[int, int]]:
    """The most valuable multiset of classes 1..capacity whose sum fits (unbounded knapsack)."""
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        worth = prices[1:room + 1] + value[room - 1::-1][:room]
        k = int(np.argmax(worth))
        value[room], choice[room] = (worth[k], k + 1) if worth[k] > value[room - 1] + 1e-12 else (value[room - 1], 0)
    classes: dict[int, int] = {}
    room = capacity
    while room > 0:
        if choice[room]:
            classes[choice[room]] = classes.get(int(choice[room]), 0) + 1
        room -= choice[room] or 1
    return float(value[capacity]), {int(c): n for c, n in classes.items()}


def cutting_patterns(demand: dict[int, int], capacity: int, gap: float = 0.001) -> list[Pattern]:
    """Patterns that hold demand[c] pieces of each class c in nearly the fewest sequences.

    Stops once the linear program is within `gap` of its optimum.
    """
    classes = sorted(c for c, n in demand.items() if n > 0)
    if not classes:
        return []
    row = {c: k for k, c in enumerate(classes)}
    basis = [{c: capacity // c} for c in classes]
    inverse = np.diag([1 / (capacity // c) for c in classes])
    uses = inverse @ np.array([demand[c] for c in classes], float)
    while True:
        prices = np.full(capacity + 1, -1.0)
        prices[classes] = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices, capacity)
        if worth <= 1 + gap:
            break
        column = np.zeros(len(classes))
        for c, n in pattern.items():
            column[row[c]] = n
        change = inverse @ column
        able = change > 1e-9
        ratio = np.where(able, uses / np.where(able, change, 1), np.inf)
        leaves = int(np.argmin(ratio))
        amount = ratio[leaves]
        uses = np.maximum(uses - amount * change, 0)
        uses[leaves] = amount
        pivot = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, pivot)
        inverse[leaves] = pivot
        basis[leaves] = pattern
    whole = [Pattern(p, int(u + 1e-6)) for p, u in zip(basis, uses, strict=True) if u + 1e-6 >= 1]
    left = dict(demand)
    for p in whole:
        for c, n in p.classes.items():
            left[c] -= n * p.uses
    return whole + _first_fit(left, capacity)


def _first_fit(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Sequences for the few pieces that rounding left over, longest first."""
    left, found = {c: n for c, n in left.items() if n > 0}, []
    while left:
        room, classes = capacity, {}
        for c in sorted(left, reverse=True):
            if n := min(left[c], room // c):
                classes[c], room = n, room - n * c
        uses = min(left[c] // n for c, n in classes.items())
        found.append(Pattern(classes, uses))
        left = {c: n - uses * classes.get(c, 0) for c, n in left.items() if n > uses * classes.get(c, 0)}
    return found


def pack(pieces: DataFrame, size: int = 2048, grain: int = 16) -> DataFrame:
    """Add sequence_id and offset to pieces(doc_id, start, length, ...).

    Lengths are rounded up to multiples of grain while planning, so the histogram has at
    most size / grain classes.  Sequences are gapless from 0 and never exceed size; the
    same rows give the same packing.  No pieces give no rows.
    """
    pieces = pieces.withColumn("class", F.ceil(F.col("length") / grain).cast("int"))
    demand = {r["class"]: r["count"] for r in pieces.groupBy("class").count().collect()}  # at most size / grain rows
    shares, taken, sequences = [], dict.fromkeys(demand, 0), 0
    for pattern in cutting_patterns(demand, size // grain):
        for c, n in pattern.classes.items():
            shares.append((c, taken[c], taken[c] + n * pattern.uses, n, sequences))
            taken[c] += n * pattern.uses
        sequences += pattern.uses
    shares = pieces.sparkSession.createDataFrame(
        shares, "class int, first long, until long, per_sequence int, first_sequence long")

    parts = sum(demand.values()) // RANKED_TOGETHER + 1
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = F.sum("count").over(Window.partitionBy("class").orderBy("part")) - F.col("count")
    offsets = pieces.groupBy("class", "part").count().select("class", "part", before.alias("before"))
    in_part = F.row_number().over(Window.partitionBy("class", "part").orderBy("doc_id", "start", "ids_crc32"))
    ranked = pieces.withColumn("rank", in_part).join(offsets, ["class", "part"]).withColumn(
        "rank", F.col("rank") + F.col("before") - 1)
    placed = ranked.join(F.broadcast(shares), "class").filter("rank >= first and rank < until").withColumn(
        "sequence_id", F.expr("first_sequence + (rank - first) div per_sequence"))
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "class", "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(in_sequence), F.lit(0))).drop(
        "class", "part", "rank", "before", "first", "until", "per_sequence", "first_sequence")


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack whole documents; tokenizer is a file, by default byte_bpe_50k.json in TOKENIZER_DIR."""
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack(stored(token_pieces(docs, path.read_text()), "pieces"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 2048 tokens."""
    return packed_documents(spark.read.parquet(f"{tables}/documents.parquet"))
