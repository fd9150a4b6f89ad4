"""Mixing sources to target weights by entropy balancing.

Each source should give a target number of words.  Of all ways to weight documents that
meet the targets, entropy balancing takes the one closest to the corpus as it is.  Its
dual is convex with one unknown per constraint; every Newton step sums the gradient and
curvature over all documents in Spark.  The rate at which a document is taken is then an
exponential of its constraint values, capped, and is rounded to whole copies.

Besides the source targets, two softer constraints keep the make-up of the corpus: each
language's share of words, and the balance of long and short documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.llm.stored import stored
from payrank.session import ship_package

MAX_RATE = 3
#: Documents that one task rounds together.
ROUNDED_TOGETHER = 10_000


def target_sizes(sizes: Mapping[str | None, int], weights: Sequence[float] = (1, 2, 3),
                 max_rate: float = MAX_RATE) -> dict[str | None, float]:
    """Words each source should give: shares of all words by repeating weights.

    Sources take the weights in code-point order, null last.  None gets more than
    max_rate times its size; the excess goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, open_sources, targets = float(sum(sizes.values())), set(order), {}
    while open_sources:
        per_weight = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if per_weight * weight[s] > max_rate * sizes[s]}
        if not full:
            return targets | {s: per_weight * weight[s] for s in open_sources}
        targets |= {s: float(max_rate * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def balance(docs: DataFrame, targets: Mapping[str | None, float], max_rate: float = MAX_RATE,
            softness: float = 0.05, rounds: int = 40, tolerance: float = 1e-4) -> Column:
    """Rate expression over docs(source, lang, size, spread) that meets the source targets.

    Newton's method on the dual: rate = exp(source + language + length term), at most
    max_rate.  softness is how readily language and length constraints give way.  One row
    per pair of source and language reaches the driver in each round.
    """
    totals = docs.groupBy("source", "lang").agg(F.sum("size").alias("n"), F.sum(F.col("size") * F.col("spread")).alias("z"))
    totals = totals.collect()
    size = sum(r["n"] for r in totals)
    sources = sorted({r["source"] for r in totals}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(r["n"] for r in totals if r["source"] == s) for s in sources}
    # a source that must give all it can is no longer a question
    asked = [s for s in sources if 0 < targets[s] < max_rate * sizes[s] * (1 - 1e-9)]
    langs = sorted({r["lang"] for r in totals}, key=lambda s: (s is None, s or ""))
    if not asked:
        return F.lit(float(max_rate))
    place = {("source", s): k for k, s in enumerate(asked)} | {("lang", x): len(asked) + k for k, x in enumerate(langs)}
    length = len(place)
    goal = np.zeros(length + 1)
    scale = sum(targets[s] for s in asked) / sum(sizes[s] for s in asked)
    for s in asked:
        goal[place["source", s]] = targets[s]
    for r in totals:
        if r["source"] in asked:
            goal[place["lang", r["lang"]]] += r["n"] * scale
            goal[length] += r["z"] * scale
    ridge = np.concatenate((np.zeros(len(asked)), np.full(len(langs) + 1, softness * size)))
    found = np.zeros(length + 1)
    for s in asked:
        found[place["source", s]] = math.log(targets[s] / sizes[s])
    asked_docs = docs.filter(_in(F.col("source"), asked))
    best, step = None, np.zeros(length + 1)
    for _ in range(rounds):
        exponent = _exponent(found, place)
        free = exponent < math.log(max_rate)
        rate = F.when(free, F.exp(exponent)).otherwise(F.lit(float(max_rate)))
        taken, z = F.col("size") * rate, F.col("spread")
        value = F.when(free, taken).otherwise(F.col("size") * max_rate * (1 + exponent - math.log(max_rate)))
        bends = F.when(free, taken).otherwise(F.lit(0.0))
        rows = asked_docs.groupBy("source", "lang").agg(
            F.sum(value), F.sum(taken), F.sum(taken * z), F.sum(bends), F.sum(bends * z), F.sum(bends * z * z)).collect()
        dual, slope, curve = -found @ goal + 0.5 * ridge @ found**2, ridge * found - goal, np.diag(ridge + 1e-9 * size)
        for source, lang, v, t, tz, b, bz, bzz in rows:
            i, j = place["source", source], place["lang", lang]
            dual += v
            slope[[i, j, length]] += (t, t, tz)
            for a, c, x in ((i, i, b), (j, j, b), (i, j, b), (j, i, b), (i, length, bz), (length, i, bz),
                            (j, length, bz), (length, j, bz), (length, length, bzz)):
                curve[a, c] += x
        if best is not None and dual > best[0] + 1e-9 * size:
            step = step / 2  # too far: back towards the last good point
            found = best[1] + step
            continue
        best = dual, found
        if np.max(np.abs(slope)) < tolerance * min(targets[s] for s in asked):
            break
        step = np.clip(-np.linalg.solve(curve, slope), -2, 2)
        found = found + step
    # sums of fractions depend on their order in the last digits; without those, reruns agree
    rate = F.least(F.exp(_exponent(np.round(best[1], 9), place)), F.lit(float(max_rate)))
    unasked = {s: float(max_rate) if targets[s] else 0.0 for s in sources if s not in asked}
    for s, fixed in unasked.items():
        rate = F.when(F.col("source").eqNullSafe(F.lit(s)), fixed).otherwise(rate)
    return rate


def _in(column: Column, values: Sequence[str | None]) -> Column:
    known = F.coalesce(column.isin([v for v in values if v is not None]), F.lit(False))
    return known | column.isNull() if None in values else known


def _exponent(found: np.ndarray, place: Mapping[tuple[str, str | None], int]) -> Column:
    terms = {"source": F.lit(0.0), "lang": F.lit(0.0)}
    for kind in terms:
        values = {name: float(found[k]) for (which, name), k in place.items() if which == kind}
        table = F.create_map(*[F.lit(x) for pair in values.items() if pair[0] is not None for x in pair]) \
            if any(name is not None for name in values) else None
        if table is not None:
            terms[kind] = F.coalesce(F.try_element_at(table, F.col(kind)), F.lit(values.get(None, 0.0)))
        else:
            terms[kind] = F.lit(values.get(None, 0.0))
    return terms["source"] + terms["lang"] + F.col("spread") * float(found[-1])


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_rate: int = MAX_RATE) -> DataFrame:
    """How often each row of docs(doc_id, source, lang, size) enters the mix.

    Returns doc_id, source, size, source_size, target (the source's), rate and copies.
    copies is a whole number up to max_rate; within groups of documents of one source,
    rounding errors are carried from the largest document to the smallest, so a source
    ends near its target.  The same rows give the same mix.  Documents without words get
    no copies; null sources and languages count as values of their own.
    """
    ship_package(docs.sparkSession)
    # balance of long and short: log length, centred on the typical word's document
    middle = round(docs.agg(F.try_divide(F.sum(F.col("size") * F.log1p("size")), F.sum("size"))).first()[0] or 0.0, 9)
    docs = docs.select("doc_id", "source", "lang", "size", ((F.log1p("size") - middle) / 4).alias("spread"))
    sources = {r["source"]: (r["n"], r["docs"]) for r in docs.groupBy("source").agg(
        F.sum("size").alias("n"), F.count("*").alias("docs")).collect()}
    targets = target_sizes({s: n for s, (n, _) in sources.items()}, weights, max_rate)
    rates = docs.withColumn("rate", balance(docs, targets, max_rate) if sources else F.lit(0.0))
    facts = docs.sparkSession.createDataFrame(
        [(s, n, targets[s], count // ROUNDED_TOGETHER + 1) for s, (n, count) in sources.items()],
        "source string, source_size long, target double, parts long")
    rows = rates.join(F.broadcast(facts), rates["source"].eqNullSafe(facts["source"])).drop(facts["source"])
    part = F.pmod(F.xxhash64("doc_id", "size"), F.col("parts"))
    return rows.withColumn("part", part).drop("spread", "parts", "lang").groupBy("source", "part").applyInPandas(
        _copies(max_rate), "doc_id long, source string, size long, source_size long, target double, rate double, copies long")


def _copies(max_rate: int):
    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        copies, owed = [], 0.0
        for size, rate in zip(rows["size"], rows["rate"], strict=True):
            owed += size * rate
            n = min(max_rate, max(0, round(owed / size))) if size else 0
            owed -= n * size
            copies.append(n)
        return rows.assign(copies=copies)[["doc_id", "source", "size", "source_size", "target", "rate", "copies"]]
    return work


def word_count(text: str = "text") -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The mix of all documents with repeating source weights 1, 2, 3."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", "lang", word_count().alias("size")), "document-sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                             "source", "rate")
