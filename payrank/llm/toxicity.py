"""Toxicity scores from a weighted finite-state grammar of clauses.

Small transducers read each clause symbol by symbol.  A lexicon turns words into symbols:
insults, threats, targets (who is spoken to or about), negations and reporting words.
Negation and reported speech then soften what stands in their scope, and the last
transducers join insults and threats to their targets.  Composed into one table each, they
write the readings of a clause, such as "aimed insult".  Documents are scored by the weights
of these readings, not by isolated words.

Insults are recognised by beginnings of words.  Their weights, and those of the readings,
are learned from labelled documents, in any language that these cover.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Hashable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.llm.stored import stored
from payrank.session import ship_package

# Closed word classes of the lexicon, in English, German, French and Spanish.
TARGETS = "you your he she they them him her this these i du dich dir ihr euch er sie tu toi vous il elle tú usted él ella"
GROUPS = "every all those everyone jeden jede alle diese chaque tous toutes ces cada todos todas esos"
NEGATIONS = "not no never nobody isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás ningún"
REPORTS = "said says called wrote claimed quoted reported sagte nannte schrieb dit appelé écrit dijo llamó escribió"
THREATS = "kill hurt destroy beat burn shoot töten schlagen vernichten tuer frapper détruire matar golpear destruir"
CONTRASTS = "but aber sondern mais pero sino"
LEXICON = {word: symbol for symbol, words in (
    ("target", TARGETS), ("group", GROUPS), ("not", NEGATIONS), ("report", REPORTS), ("threat", THREATS), ("break", CONTRASTS),
) for word in words.split()} | dict.fromkeys(",:", "break")
SYMBOLS = ("word", "insult", "end", *dict.fromkeys(LEXICON.values()))

CLAUSE_END = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
TOKEN = re.compile(WORD.pattern + "|[,:]")
READINGS = ("insult", "aimed insult", "softened insult", "threat", "aimed threat", "softened threat")
PREFIXES = range(3, 11)


class Model(NamedTuple):
    """Insult weights by word beginning, and weights of: bias, readings, strongest insult."""

    insults: dict[str, float]
    weights: tuple[float, ...]


def beginnings(word: str) -> list[str]:
    """The beginnings of a word that may mark it, and the whole word."""
    return [word[:n] for n in PREFIXES if n < len(word)] + [word + "$"]


def insult_weight(word: str, insults: Mapping[str, float]) -> float:
    return max((insults.get(b, 0.0) for b in beginnings(word)), default=0.0)


#: (state, symbol read) -> (next state, symbol written).  A pair that is missing keeps the
#: state and copies the symbol.  Every transducer begins in state 0.
Transducer = dict[tuple[Hashable, str], tuple[Hashable, str]]


def negation(scope: int = 3) -> Transducer:
    """Softens insults and threats within so many words after a negation, up to a break."""
    steps: Transducer = {(0, "not"): (scope, "not")}
    for left in range(1, scope + 1):
        steps |= {(left, symbol): (left - 1, symbol) for symbol in ("word", "target", "group", "report")}
        steps |= {(left, symbol): (left - 1, "softened " + symbol) for symbol in ("insult", "threat")}
        steps |= {(left, "not"): (scope, "not"), (left, "break"): (0, "break")}
    return steps


#: Softens what follows a reporting word, to the end of the clause.
REPORTED: Transducer = {
    (0, "report"): ("told", "report"),
    ("told", "insult"): ("told", "softened insult"),
    ("told", "threat"): ("told", "softened threat"),
}
#: An insult is aimed when its clause names a target, before or after it.
INSULTS: Transducer = {
    (0, "target"): ("addressed", "target"),
    (0, "insult"): ("insulted", "word"),
    ("addressed", "insult"): ("addressed", "aimed insult"),
    ("insulted", "insult"): ("insulted", "insult"),
    ("insulted", "target"): ("addressed", "aimed insult"),
    ("insulted", "end"): (0, "insult"),
}
#: A threat is aimed when a target or a whole group follows it before the next break.
THREATENED: Transducer = {
    (0, "threat"): ("threatened", "word"),
    ("threatened", "threat"): ("threatened", "threat"),
    ("threatened", "target"): (0, "aimed threat"),
    ("threatened", "group"): (0, "aimed threat"),
    ("threatened", "break"): (0, "threat"),
    ("threatened", "end"): (0, "threat"),
}


def composed(*parts: Transducer) -> Transducer:
    """One transducer for several in a row, each of which reads what the one before it writes.

    Its states are numbered in the order in which they are reached.
    """
    steps: Transducer = {}
    numbers = {(0,) * len(parts): 0}
    reached = list(numbers)
    for states in reached:
        for symbol in SYMBOLS:
            written, after = symbol, []
            for part, state in zip(parts, states, strict=True):
                state, written = part.get((state, written), (state, written))
                after.append(state)
            if tuple(after) not in numbers:
                numbers[tuple(after)] = len(numbers)
                reached.append(tuple(after))
            steps[numbers[states], symbol] = numbers[tuple(after)], written
    return steps


GRAMMAR = (
    (composed(negation(), REPORTED, INSULTS), frozenset(READINGS[:3])),
    (composed(negation(), REPORTED, THREATENED), frozenset(READINGS[3:])),
)


def read_clause(tokens: list[str], strength: Mapping[str, float]) -> list[str]:
    """The readings of one clause, given as words, commas and colons."""
    symbols = [LEXICON.get(t) or ("insult" if strength[t] else "word") for t in tokens]
    found = []
    for steps, readings in GRAMMAR:
        state: Hashable = 0
        for symbol in (*symbols, "end"):
            state, written = steps[state, symbol]
            if written in readings:
                found.append(written)
    return found


class Strengths(dict[str, float]):
    """Insult weight of each word met so far; forgets all when it grows large."""

    def __init__(self, insults: Mapping[str, float]) -> None:
        self.insults = insults

    def __missing__(self, word: str) -> float:
        if len(self) > 200_000:
            self.clear()
        found = self[word] = insult_weight(word, self.insults)
        return found


def clause_features(text: str, strengths: Strengths) -> list[float]:
    """1, then log counts of each reading, then the strongest insult's weight."""
    counts, strongest = Counter(), 0.0
    suspicious = {w for w in set(WORD.findall(text)) if strengths[w] or LEXICON.get(w) == "threat"}
    if suspicious:
        for clause in CLAUSE_END.split(text):
            tokens = TOKEN.findall(clause)
            if not suspicious.isdisjoint(tokens):
                counts.update(read_clause(tokens, strengths))
                strongest = max(strongest, *(strengths[t] for t in suspicious.intersection(tokens)), 0.0)
    return [1.0, *np.log1p([counts[r] for r in READINGS]), strongest]


def _features(docs: DataFrame, insults: dict[str, float]) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strengths = Strengths(insults)
        for batch in batches:
            texts = [(t or "").lower() for t in batch["text"].to_pylist()]
            found = [clause_features(t, strengths) for t in texts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.float64()))],
                                             ["doc_id", "features"])
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, features array<double>")


def _marks(docs: DataFrame) -> DataFrame:
    """(mark, toxic, n): in how many documents of each label a word beginning occurs."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                marks = {b for w in set(WORD.findall((text or "").lower())) for b in beginnings(w)}
                counts.update((m, toxic) for m in marks)
        if counts:
            marks, labels = zip(*counts, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks), pa.array(labels, pa.int32()), pa.array(counts.values(), pa.int64())], ["mark", "toxic", "n"])
    return docs.mapInArrow(work, "mark string, toxic int, n long")


def learn(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> Model:
    """Fit the grammar's weights on docs(doc_id, text) with labels(doc_id, toxic).

    Uses about per_label documents of each label, chosen by a hash of doc_id; only their
    texts move.  Rows without a label of 0 or 1 are ignored.  Without toxic examples every
    text scores low.
    """
    ship_package(docs.sparkSession)
    labels = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, per_label / max(1, sizes.get(1, 0))).otherwise(per_label / max(1, sizes.get(0, 0)))
    # about 2 * per_label ids, however many labels there are
    chosen = stored(labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)), "chosen-labels")
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic:
        return Model({}, (-5.0,) + (0.0,) * (len(READINGS) + 1))
    counts = _marks(sample).groupBy("mark").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
    odds = F.log((F.col("bad") + 0.5) / (n_toxic + 1)) - F.log((F.col("good") + 0.5) / (n_clean + 1))
    telling = counts.filter(F.col("bad") >= max(3, n_toxic // 200)).withColumn("odds", odds).filter("odds > 3.5")
    insults = {r["mark"]: r["odds"] for r in telling.collect()}
    rows = _features(sample, insults).join(sample.select("doc_id", "toxic"), "doc_id").select("features", "toxic").collect()
    x, y = np.array([r["features"] for r in rows]), np.array([r["toxic"] for r in rows], float)
    return Model(insults, tuple(_logistic(x, y)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; no reading may lower the score."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        weights[1:] = np.maximum(weights[1:], 0)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) for each row of docs(doc_id, text); null texts score as empty."""
    logit = sum((F.col("features")[k] * w for k, w in enumerate(model.weights)), F.lit(0.0))
    return _features(docs, model.insults).select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learned from labels outside a held-out quarter."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out).select("doc_id", "toxic")
    scored = score(docs, learn(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
