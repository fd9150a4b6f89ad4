"""Importance resampling: draw the documents that look most like a target corpus.

A text's features are its runs of one to three words, hashed into buckets by the CRC-32
of their bytes.  A bucket gains weight when the target holds it more often than the corpus does;
a document weighs the sum over its features.  Noise of a Gumbel distribution,
fixed by seed and doc_id, turns "take the highest scores" into drawing without replacement in proportion
to the exponential weight.

CRC-32 is linear: apart from a constant for the length, it is the XOR of what every byte adds
at its distance from the end.  With those contributions in a table, a batch of features
takes one lookup a byte and one reduction over all spans; spans beyond the table's reach fold block by block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.operators.numbering import numbered
from payrank.llm.stored import stored
from payrank.llm.words import in_slices
from payrank.session import ship_package

BUCKETS = 10_000
LONGEST_RUN = 3
#: Distances from a span's end that the table covers.
REACH = 256
#: Spans looked up at once: bounds a task's arrays whatever the length of a text.
SPANS_AT_ONCE = 1 << 14

_FULL = np.uint32(0xFFFFFFFF)
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


def _contributions() -> np.ndarray:
    """What byte b adds to a CRC when d bytes follow it, at [d * 256 + b]."""
    table = np.zeros((REACH, 256), np.uint32)
    table[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for d in range(1, REACH):
        table[d] = (table[d - 1] >> np.uint32(8)) ^ table[0][table[d - 1] & np.uint32(255)]
    return table.ravel()


_TABLE = _contributions()
_ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def _folded(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """XOR of the contributions of data[start:start + size], sizes from 1 to REACH."""
    first = np.cumsum(size) - size
    left = np.repeat((first + size - 1).astype(np.int32), size) - np.arange(size.sum(), dtype=np.int32)
    byte = data[np.repeat((start + size - 1).astype(np.int64), size) - left]
    return np.bitwise_xor.reduceat(_TABLE[(left << 8) | byte], first)


def span_crcs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of every non-empty span data[start:end]."""
    crcs = np.empty(len(start), np.uint32)
    for k in range(0, len(start), SPANS_AT_ONCE):
        at, stop = start[k:k + SPANS_AT_ONCE], end[k:k + SPANS_AT_ONCE]
        head = (stop - at - 1) % REACH + 1
        state = _folded(data, at, head) ^ _ZEROS[head] ^ _FULL
        at = at + head
        left = np.flatnonzero(at < stop)
        while len(left):
            old, moved = state[left], np.zeros(len(left), np.uint32)
            for byte in range(4):  # the old state acts like the block's first four bytes
                moved ^= _TABLE[((REACH - 1 - byte) << 8) | ((old >> np.uint32(8 * byte)) & np.uint32(255))]
            state[left] = moved ^ _folded(data, at[left], np.full(len(left), REACH))
            at[left] += REACH
            left = left[at[left] < stop[left]]
        crcs[k:k + SPANS_AT_ONCE] = state ^ _FULL
    return crcs


class Features(NamedTuple):
    """Bucket and text of every feature, and the number of words of each text."""

    bucket: np.ndarray
    text: np.ndarray
    n_words: np.ndarray


def features_of(texts: Sequence[str | None], buckets: int = BUCKETS) -> Features:
    """Features of whole texts, A-Z folded.  Letters, digits and all characters beyond
    ASCII make up words; null texts have none."""
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\0".join([*encoded, b""]) or b"\0", np.uint8)
    word = _IN_WORD[data]
    # each word and one separator after it, so that runs of words are joined by one space
    kept = np.flatnonzero(word | np.concatenate(([False], word[:-1])))
    line = np.where(word[kept], _LOWER[data[kept]], 32).astype(np.uint8)
    end = np.flatnonzero(~word[kept])
    start = np.concatenate(([0], end[:-1] + 1))[:len(end)]
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in encoded]), kept[start], side="right")
    found, owner = [], []
    for run in range(1, LONGEST_RUN + 1):
        first = np.flatnonzero(text[:len(text) - run + 1] == text[run - 1:]) if len(text) >= run else text[:0]
        found.append((span_crcs(line, start[first], end[first + run - 1]) % np.uint32(buckets)).astype(np.int32))
        owner.append(text[first].astype(np.int32))
    return Features(np.concatenate(found), np.concatenate(owner), np.bincount(text, minlength=len(texts)))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of texts(text) fall into each bucket."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in in_slices(texts):
                counts += np.bincount(features_of(texts[part], buckets).bucket, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], ["bucket", "n"])

    ship_package(texts.sparkSession)
    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]  # one row a bucket, however large the corpus
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in target and corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of docs(doc_id, text)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in in_slices(texts):
                n, found = len(texts[part]), features_of(texts[part], len(gains))
                # whole numbers below 2^53, so that sums in doubles are exact
                weight = np.bincount(found.text, weights=gains[found.bucket], minlength=n).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part.start:part.stop], pa.array(found.n_words.astype(np.int64)),
                     pa.array(np.bincount(found.text, minlength=n)), pa.array(weight)],
                    ["doc_id", "n_words", "n_features", "weight"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw the documents of docs(doc_id, text) that resemble target(text) most.

    Returns every row's doc_id, n_features, weight, score and rank.  Of the rows with at
    least min_words words, `percent` in a hundred (rounded down) are drawn: rank is their place by
    score, ties to the smaller doc_id, and null for all others.  Null and empty texts have
    no features and weight 0, and are never drawn unless min_words is 0.  Rows that
    share a doc_id are drawn each on its own; a null doc_id draws noise like an empty one.
    An empty target or corpus leaves only the smoothing and the noise.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8),
                    16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296)))
    weighed = stored(weigh(docs, gains).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
        (F.col("n_words") >= min_words).alias("eligible")), "weighed")
    drawn = weighed.filter("eligible").count() * percent // 100
    places = numbered(weighed, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")], "place")
    return places.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return resample(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
