"""Language-model scores from a hashed maximum-entropy model.

Every word belongs to one of 64 classes: frequent words have their own, others share one
by their last letter.  The model predicts the next word's class from hashed features of
the classes before it (single, adjacent pair, and pairs that skip a word), and a word of a
shared class from its share of it.  After a frequent word, the corpus-wide counts of
what follows that word weigh in as well.
Feature weights are trained by gradient steps that Spark sums over counts of all training
contexts; word pairs are counted over all training texts, so the model learns more from a
larger corpus.  Texts are scored in numpy batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.llm.chunks import answer, buckets_for, in_chunks, received, to_buckets
from payrank.llm.stored import stored
from payrank.llm.words import Words, in_slices, mixed, words_of
from payrank.session import ship_package

CLASSES, TAILS = 64, 16
END_CLASS = CLASSES - 1
END_HASH = np.uint64(1)
FEATURES = 1 << 13
#: Features whose gradients travel together.
BLOCK = 128
#: Features that are active in every context.
KINDS = 7
SMOOTHING = 0.1
#: Weight of what class and word frequency expect, in word pairs.
PAIR_PRIOR = 16.0


def _tokens(words: Words, n_texts: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class, text and place in the text of each token; every text gets an end token."""
    place = np.minimum(np.searchsorted(frequent, words.hash), max(0, len(frequent) - 1))
    own = frequent[place] == words.hash if len(frequent) else np.zeros(len(words.hash), bool)
    classes = np.where(own, place, END_CLASS - TAILS + (words.data[words.end - 1] % TAILS if len(words.end) else 0))
    ends = words.bounds(n_texts)[1:]
    text = np.insert(words.text, ends, np.arange(n_texts))
    first = np.searchsorted(text, np.arange(n_texts))
    return (np.insert(words.hash, ends, END_HASH), np.insert(classes, ends, END_CLASS).astype(np.int64), text,
            np.arange(len(text)) - first[text])


def _contexts(classes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The three classes before each token in its text, as one number."""
    context = np.zeros(len(classes), np.int64)
    for back in (3, 2, 1):
        before = np.full(len(classes), END_CLASS)
        before[back:] = classes[:-back]
        context = context * CLASSES + np.where(place >= back, before, END_CLASS)
    return context


def _feature_ids(context: np.ndarray) -> np.ndarray:
    """Hashed features of each context: one column per kind of feature."""
    one, two, three = context % CLASSES, context // CLASSES % CLASSES, context // CLASSES**2
    kinds = [np.zeros_like(one), 1 + one, 1 + CLASSES + two, 1 + 2 * CLASSES + three]
    room, start = FEATURES - 1 - 3 * CLASSES, 1 + 3 * CLASSES
    for salt, (a, b) in enumerate(((one, two), (one, three), (two, three))):
        kinds.append(start + ((a * CLASSES + b) * 2654435761 + salt * 40503) % room)
    return np.stack(kinds, 1)


def _log_shares(context: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Natural log probability of every class after each context."""
    logits = np.zeros((len(context), CLASSES), np.float32)
    for column in _feature_ids(context).T:
        logits += weights[column]
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _likely_words(texts: DataFrame, share: float) -> np.ndarray:
    """Sorted hashes of at most 2 / share words, among them all that make up a share of texts.

    Each partition keeps 4 / share counters and lowers all of them when they run out, so a
    count falls short by at most a quarter of the share.
    """
    room = int(4 / share)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in in_slices(texts):
                new, n = np.unique(words_of(texts[part], lower=True).hash, return_counts=True)
                found, back = np.unique(np.concatenate((found, new)), return_inverse=True)
                counts = np.bincount(back, weights=np.concatenate((counts, n)), minlength=len(found)).astype(np.int64)
                if len(found) > room:
                    counts -= np.partition(counts, -room - 1)[-room - 1]
                    found, counts = found[counts > 0], counts[counts > 0]
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "n"])

    rows = texts.select("text").mapInArrow(work, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = rows.orderBy(F.desc("n"), "word").limit(int(2 / share)).collect()
    return np.sort(np.array([r["word"] for r in top], np.int64).view(np.uint64))


def frequent_words(texts: DataFrame, share: float = 1 / 4096) -> np.ndarray:
    """Sorted hashes of the most frequent words that make up at least a share of texts.

    Likely words are counted over all texts, so the choice does not depend on how rows are
    split into batches and partitions.
    """
    likely = _likely_words(texts, share)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(likely) + 1, np.int64)  # the last one counts all other words
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in in_slices(texts):
                hashes = words_of(texts[part], lower=True).hash
                place = np.searchsorted(likely, hashes)
                known = np.append(likely, np.uint64(0))[place] == hashes
                counts += np.bincount(np.where(known, place, len(likely)), minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], ["place", "n"])

    rows = texts.select("text").mapInArrow(work, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(likely) + 1, np.int64)
    for row in rows:  # at most 2 / share + 1
        counts[row["place"]] = row["n"]
    often = np.flatnonzero(counts[:-1] >= max(1, counts.sum() * share))
    top = often[np.argsort(-counts[often], kind="stable")][:CLASSES - TAILS - 1]
    return np.sort(likely[top])


def train(texts: DataFrame, frequent: np.ndarray, rounds: int = 20, prior: float = 2.0) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights, from gradient steps over the counts of all contexts in texts(text), and the
    number of training tokens of each class.

    Each weight's step is scaled by the curvature of its own likelihood, at least that of
    the class's usual share, so that no step overshoots; the prior, in
    tokens, holds back weights of rare features.  Tasks send what they add to the gradients, Spark
    sums it by block of features and takes the step there; only the new weights come back.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in in_slices(texts, 1 << 22):
                _, classes, _, place = _tokens(words_of(texts[part], lower=True), len(texts[part]), frequent)
                seen, n = np.unique(_contexts(classes, place) * CLASSES + classes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], ["seen", "n"])

    seen = texts.select("text").mapInArrow(count, "seen long, n long").groupBy("seen").agg(F.sum("n").alias("n"))
    # at most 64^4 rows, whatever the corpus; sorted, so that a batch has few contexts
    seen = stored(seen.repartitionByRange("seen").sortWithinPartitions("seen"), "contexts")
    totals = np.zeros(CLASSES, np.int64)
    for row in seen.groupBy((F.col("seen") % CLASSES).alias("class")).agg(F.sum("n").alias("n")).collect():
        totals[row["class"]] = row["n"]
    usual = totals / max(1, totals.sum())
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    for _ in range(rounds):
        sent = seen.mapInArrow(_gradient_work(weights, usual), "block long, features binary, gradient binary, curvature binary")
        moved = sent.groupBy("block").applyInArrow(_step(weights, prior), "block long, weights binary")
        weights = weights.copy()
        for row in moved.collect():
            weights[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.frombuffer(row["weights"], np.float32).reshape(-1, CLASSES)
    return weights, totals


def _gradient_work(weights: np.ndarray, usual: np.ndarray):
    """What a task's contexts add to the gradient and curvature, by block of features."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gradient, curvature = np.zeros_like(weights), np.zeros_like(weights)
        for batch in batches:
            seen, n = batch["seen"].to_numpy(), batch["n"].to_numpy()
            context, back = np.unique(seen // CLASSES, return_inverse=True)
            wanted = np.bincount(back * CLASSES + seen % CLASSES, weights=n, minlength=len(context) * CLASSES)
            wanted = wanted.reshape(-1, CLASSES)
            shares, counts = np.exp(_log_shares(context, weights)), wanted.sum(axis=1, keepdims=True)
            missing = (wanted - counts * shares).astype(np.float32)
            bends = (counts * np.maximum(shares * (1 - shares), usual)).astype(np.float32)
            for column in _feature_ids(context).T:
                order = np.argsort(column, kind="stable")
                features, first = np.unique(column[order], return_index=True)
                gradient[features] += np.add.reduceat(missing[order], first)
                curvature[features] += np.add.reduceat(bends[order], first)
        # contexts come sorted by their oldest class, so a task touches only some of the features
        touched = np.flatnonzero(curvature.any(axis=1)).astype(np.int32)
        blocks, first = np.unique(touched // BLOCK, return_index=True)
        parts = np.split(touched, first[1:]) if len(touched) else []
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks.astype(np.int64)), *[pa.array([x.tobytes() for x in rows], pa.binary()) for rows in (
                parts, [gradient[k] for k in parts], [curvature[k] for k in parts])]],
            ["block", "features", "gradient", "curvature"])
    return work


def _step(weights: np.ndarray, prior: float):
    """New weights of a block of features, from what all tasks sent for it."""
    def step(sent: pa.Table) -> pa.Table:
        block = sent["block"][0].as_py()
        old = weights[block * BLOCK:(block + 1) * BLOCK]
        gradient, curvature = np.zeros(old.shape), np.zeros(old.shape)
        for row in sent.to_pylist():
            places = np.frombuffer(row["features"], np.int32) - block * BLOCK
            for total, part in ((gradient, row["gradient"]), (curvature, row["curvature"])):
                total[places] += np.frombuffer(part, np.float32).reshape(-1, CLASSES)
        new = old + np.clip((gradient - prior * old) / (KINDS * curvature + prior), -1, 1)
        return pa.table({"block": [block], "weights": pa.array([new.astype(np.float32).tobytes()], pa.binary())})
    return step


class _Counts(NamedTuple):
    """Distinct words and pairs of a chunk, their training counts there, and where each token's are.

    followers and pairs belong to the paired tokens: words of a shared class after a frequent word."""

    keys: np.ndarray
    counts: np.ndarray
    word: np.ndarray
    paired: np.ndarray
    followers: np.ndarray
    pairs: np.ndarray


def _is_shared(classes: np.ndarray) -> np.ndarray:
    return (classes >= END_CLASS - TAILS) & (classes < END_CLASS)


def _counted(hashes: np.ndarray, classes: np.ndarray, place: np.ndarray, training: np.ndarray) -> _Counts:
    before = np.concatenate(([END_CLASS], classes[:-1]))
    paired = np.flatnonzero(_is_shared(classes) & (place > 0) & (before < END_CLASS - TAILS))
    followers = mixed(hashes[paired - 1])  # any word of a shared class after the word before
    pairs = mixed(followers + hashes[paired])
    keys, at = np.unique(np.concatenate((hashes, followers, pairs)), return_inverse=True)
    counts = np.bincount(at, weights=np.concatenate((training, training[paired], training[paired])), minlength=len(keys))
    cuts = np.split(at, [len(hashes), len(hashes) + len(paired)])
    return _Counts(keys, counts.astype(np.int64), cuts[0], paired, cuts[1], cuts[2])


def _totals(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Corpus counts of what several chunks asked for; `owned` marks one asker.  A sole asker knows."""
    _, first, back, askers = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    owned = np.zeros(len(hashes), np.uint8)
    owned[first] = 1
    return askers[back] > 1, np.bincount(back, weights=counts).astype(np.int64)[back], owned


def score(docs: DataFrame) -> DataFrame:
    """Score docs(doc_id, text, training) by a model of the rows whose training flag is true.

    Returns doc_id, training, n_tokens, n_known, train_tokens, base_score (smoothed word
    frequencies) and score (the model), both log10 probabilities of the whole text with
    its end.  A-Z are folded.  A null text is empty: only its end is scored.
    """
    ship_package(docs.sparkSession)
    texts = docs.filter("training")
    frequent = frequent_words(texts)
    weights, class_tokens = train(texts, frequent)
    # a new word's chance falls like the growth of a vocabulary: with the root of the tokens read
    new_share = 1 / np.sqrt(class_tokens + 1.0)
    chunks, size = in_chunks(docs, 1 << 22)
    n_buckets = buckets_for(size // 8)

    def tokens_of(table: pa.Table) -> tuple:
        texts, training = table["text"].to_pylist(), np.array(table["training"].to_pylist(), bool)
        hashes, classes, text, place = _tokens(words_of(texts, lower=True), len(texts), frequent)
        return classes, text, place, _counted(hashes, classes, place, training[text])

    def ask(table: pa.Table) -> pa.Table:
        found = tokens_of(table)[-1]
        return to_buckets(table["chunk"][0].as_py(), found.keys, n_buckets, counts=found.counts.astype(np.int32))

    def rate(table: pa.Table, back: pa.Table) -> pa.Table:
        classes, text, place, found = tokens_of(table)
        asked, answers, first_asker = received(back, counts=np.dtype(np.int64), owned=np.dtype(np.uint8))
        totals, owned = found.counts, np.ones(len(found.keys), bool)
        at = np.searchsorted(found.keys, asked)
        totals[at], owned[at] = answers, first_asker == 1
        counts, n = totals[found.word], table.num_rows
        context, where = np.unique(_contexts(classes, place), return_inverse=True)
        log_class = np.concatenate([_log_shares(context[k:k + 8192], weights) for k in range(0, len(context), 8192)])
        log_token = log_class[where, classes].astype(float)
        shared, paired = np.flatnonzero(_is_shared(classes)), found.paired
        own, within = classes[shared], counts[shared]
        new = new_share[own]
        log_token[shared] += np.log(np.where(within > 0, within / np.maximum(class_tokens[own], 1) * (1 - new), new))
        # after a frequent word, pair counts tell the words of shared classes apart
        log_shared = np.log(np.exp(log_class[:, END_CLASS - TAILS:END_CLASS]).sum(axis=1))[where[paired]]
        expected = PAIR_PRIOR * np.exp(log_token[paired] - log_shared)
        log_token[paired] = log_shared + np.log((totals[found.pairs] + expected) / (totals[found.followers] + PAIR_PRIOR))
        # one more row tells how many distinct training words this chunk answers for
        words = np.unique(found.word)
        vocabulary = int((owned[words] & (totals[words] > 0)).sum())
        return pa.table({
            "doc_id": pa.array([*table["doc_id"].to_pylist(), None], pa.int64()),
            "training": pa.array([*table["training"].to_pylist(), None], pa.bool_()),
            "n_tokens": pa.array([*np.bincount(text, minlength=n), None], pa.int64()),
            "n_known": pa.array([*np.bincount(text, weights=counts > 0, minlength=n).astype(np.int64), None], pa.int64()),
            "log_words": pa.array([*np.bincount(text, weights=np.log10(counts + SMOOTHING), minlength=n), None], pa.float64()),
            "score": pa.array([*np.bincount(text, weights=log_token / np.log(10), minlength=n), None], pa.float64()),
            "vocabulary": pa.array([*[None] * n, vocabulary], pa.int64()),
        })

    sent = chunks.groupBy("chunk").applyInArrow(ask, "bucket long, chunk long, hashes binary, counts binary")
    totals = answer(sent, _totals, {"counts": np.dtype(np.int32)},
                    {"counts": np.dtype(np.int64), "owned": np.dtype(np.uint8)})
    rows = stored(chunks.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        rate, "doc_id long, training boolean, n_tokens long, n_known long, log_words double, score double, vocabulary long"),
        "text-scores")
    train_tokens, words = int(class_tokens.sum()), rows.agg(F.sum("vocabulary")).first()[0] or 0
    everything = float(np.log10(train_tokens + SMOOTHING * (words + 1)))
    return rows.filter("vocabulary is null").select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_words") - F.col("n_tokens") * everything).alias("base_score"), "score")


def in_training(doc_id: str = "doc_id") -> Column:
    """Nine documents in ten; the rest is held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 10 != 0, F.lit(True))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model scores of all documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", in_training().alias("training"))
    return score(docs).select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                              "base_score", "score")
