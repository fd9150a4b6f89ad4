"""Removal of repeated passages by level-wise doubling.

A passage of `window` words can only repeat if the shorter windows inside it repeat.
So windows of a quarter of the length are looked up across the corpus first; only where
they repeat are they extended to twice the length and looked up again, until only full
windows are left or no candidates survive.

On the short levels one short window stands for each full window: the one with the
smallest hash of all inside it.  Equal passages choose the same one, so no repeat is
lost, and neighbouring windows mostly share theirs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.llm.chunks import answer, buckets_for, contains, in_chunks, received, to_buckets
from payrank.llm.words import Words, smallest_of, window_hashes, words_of
from payrank.session import ship_package

NO_ID = np.iinfo(np.int64).max


def drop_repeats(docs: DataFrame, window: int = 20, first_length: int = 5) -> DataFrame:
    """docs(doc_id, text) without the words covered by a window that also starts earlier.

    Earlier means a smaller doc_id, or an earlier start in the same document; windows are
    judged on the input.  Returns doc_id, n_words, n_removed, kept_text (kept words,
    joined by one space).  `window` must be first_length times a power of two.  A null
    text has no words; a document shorter than a window loses nothing.  Rows that share a
    doc_id count in the order of their texts; null ids come last.
    """
    lengths = [first_length]
    while lengths[-1] < window:
        lengths.append(2 * lengths[-1])
    if lengths[-1] != window:
        raise ValueError("window must be first_length times a power of two")
    ship_package(docs.sparkSession)
    chunks, size = in_chunks(docs.select("doc_id", "text"))
    n_buckets = buckets_for(size // 40)
    repeated = None
    for shorter, length in zip([None, *lengths], lengths, strict=False):
        sent = _with_answers(chunks, repeated, _candidates(window, shorter, length, n_buckets),
                             "bucket long, chunk long, hashes binary, " + ("ids binary" if length == window else "again binary"))
        if length < window:
            repeated = answer(sent, _seen_again, {"again": np.dtype(np.uint8)}, {})
        else:
            repeated = answer(sent, _starts_elsewhere, {"ids": np.dtype(np.int64)}, {})
    return _with_answers(chunks, repeated, _remover(window), "doc_id long, n_words long, n_removed long, kept_text string")


def _with_answers(chunks: DataFrame, answers: DataFrame | None, work, schema: str) -> DataFrame:
    if answers is None:
        return chunks.groupBy("chunk").applyInArrow(lambda table: work(table, None), schema)
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(work, schema)


def _seen_again(hashes: np.ndarray, again: np.ndarray) -> tuple[np.ndarray]:
    _, back, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    several = np.bincount(back, weights=again) + counts > 1
    return (several[back],)


def _starts_elsewhere(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray]:
    order = np.lexsort((ids, hashes))
    first = np.ones(len(hashes), bool)
    first[order[1:]] = hashes[order[1:]] != hashes[order[:-1]]
    return (~first,)


def _read(table: pa.Table) -> tuple[Words, np.ndarray, list]:
    """Words of a chunk, its texts in the order that decides which comes first."""
    ids, texts = table["doc_id"].to_pylist(), table["text"].to_pylist()
    order = sorted(range(len(ids)), key=lambda k: (ids[k] is None, ids[k] or 0, texts[k] or ""))
    ids = [ids[k] for k in order]
    return words_of([texts[k] for k in order]), np.array([NO_ID if i is None else i for i in ids], np.int64), ids


def _full_windows(words: Words, window: int) -> np.ndarray:
    """Starts of the windows that lie within one text."""
    return np.flatnonzero(words.text[:max(0, len(words.text) - window + 1)] == words.text[window - 1:])


def _candidates(window: int, shorter: int | None, length: int, n_buckets: int):
    def work(table: pa.Table, back: pa.Table | None) -> pa.Table:
        words, ids, _ = _read(table)
        starts = _full_windows(words, window)
        if back is not None:
            stand_ins = smallest_of(window_hashes(words.hash, shorter), window - shorter + 1)
            starts = starts[contains(next(received(back)), stand_ins[starts])]
        hashes = window_hashes(words.hash, length)
        distinct, first = np.unique(smallest_of(hashes, window - length + 1)[starts], return_index=True)
        if length == window:
            values = {"ids": ids[words.text[starts[first]]]}
        else:
            seen, counts = np.unique(hashes[contains(distinct, hashes)], return_counts=True)
            values = {"again": (counts > 1).astype(np.uint8)}
        return to_buckets(table["chunk"][0].as_py() if len(table) else 0, distinct, n_buckets, **values)
    return work


def _remover(window: int):
    def work(table: pa.Table, back: pa.Table) -> pa.Table:
        words, _, ids = _read(table)
        starts = _full_windows(words, window)
        hashes = window_hashes(words.hash, window)[starts]
        again = np.ones(len(starts), bool)
        again[np.unique(hashes, return_index=True)[1]] = False
        removed = starts[again | contains(next(received(back)), hashes)]
        edges = np.zeros(len(words.text) + 1, np.int64)
        np.add.at(edges, removed, 1)
        np.add.at(edges, removed + window, -1)
        kept = np.cumsum(edges[:-1]) == 0
        texts = words.bounds(len(ids))
        n_words, n_kept = np.diff(texts), np.diff(np.concatenate(([0], np.cumsum(kept)))[texts])
        return pa.table({
            "doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(n_words), "n_removed": pa.array(n_words - n_kept),
            "kept_text": pa.array(_joined(words, kept, len(ids)), pa.string())})
    return work


def _joined(words: Words, kept: np.ndarray, n_texts: int) -> list[str]:
    """Each text's kept words, joined by one space."""
    start, end, data = words.start[kept], words.end[kept], words.data.copy()
    data[end] = 32
    edges = np.zeros(len(data) + 2, np.int8)
    edges[start] += 1
    edges[end + 1] -= 1
    joined = data[np.cumsum(edges[:-2], dtype=np.int8) > 0].tobytes()
    ends = np.concatenate(([0], np.cumsum(end - start + 1)))[np.searchsorted(words.text[kept], np.arange(n_texts + 1))]
    return [joined[a:max(a, b - 1)].decode() for a, b in zip(ends, ends[1:], strict=False)]


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    kept = drop_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
