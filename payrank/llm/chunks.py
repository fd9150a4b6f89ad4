"""Corpus-wide questions about hashes, asked by chunks of documents.

Documents are dealt into chunks of about equal size by doc_id.  A chunk sends its
distinct hashes, each once, to the bucket that the hash belongs to; the bucket compares
what all chunks sent and answers each chunk.  A word or passage that fills the corpus
thus sends one value per chunk, never one per occurrence, and no task holds more than
a chunk or a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
BUCKET_VALUES = 1 << 18


def in_chunks(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """docs(doc_id, text, ...) with a chunk number, dealt out by it, and the corpus size in bytes."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(size // chunk_bytes + 1)).cast("long")
    return docs.withColumn("chunk", chunk).repartition("chunk"), size


def buckets_for(values: int) -> int:
    return values // BUCKET_VALUES + 1


def to_buckets(chunk: int, hashes: np.ndarray, n_buckets: int, **columns: np.ndarray) -> pa.Table:
    """Rows (bucket, chunk, hashes, ...) that carry the chunk's distinct hashes and their values."""
    bucket = hashes % np.uint64(n_buckets)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    cuts = [*first[1:], len(hashes)][:len(first)]
    packed = {"hashes": hashes, **columns}
    return pa.table({
        "bucket": pa.array(found.astype(np.int64)),
        "chunk": pa.array(np.full(len(found), chunk, np.int64)),
        **{name: pa.array([values[order[a:b]].tobytes() for a, b in zip(first, cuts, strict=True)], pa.binary())
           for name, values in packed.items()},
    })


def answer(sent: DataFrame, compare: Callable[..., tuple[np.ndarray, ...]], columns: dict[str, np.dtype],
           answers: dict[str, np.dtype]) -> DataFrame:
    """Compare each bucket's hashes across chunks and send the answers back.

    compare(hashes, *columns) gets everything that reached a bucket and returns a mask of
    the entries worth an answer, and one array per answer column.  The result has rows
    (chunk, hashes, ...answers).
    """
    def in_bucket(table: pa.Table) -> pa.Table:
        parts = [np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()])
                 for name, kind in {"hashes": np.dtype(np.uint64), **columns}.items()]
        owner = np.repeat(table["chunk"].to_numpy(), [len(x) // 8 for x in table["hashes"].to_pylist()])
        mask, *found = compare(*parts)
        kept = np.flatnonzero(mask)
        kept = kept[np.argsort(owner[kept], kind="stable")]
        chunks, first = np.unique(owner[kept], return_index=True)
        cuts = [*first[1:], len(kept)][:len(first)]
        return pa.table({"chunk": pa.array(chunks.astype(np.int64)), **{
            name: pa.array([values[kept[a:b]].tobytes() for a, b in zip(first, cuts, strict=True)], pa.binary())
            for name, values in zip(["hashes", *answers], [parts[0], *found], strict=True)}})

    fields = "".join(f", {name} binary" for name in answers)
    return sent.groupBy("bucket").applyInArrow(in_bucket, f"chunk long, hashes binary{fields}")


def received(table: pa.Table, **columns: np.dtype) -> Iterator[np.ndarray]:
    """The arrays that a chunk got back, sorted by hash; the hashes come first."""
    hashes = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint64)
    order = np.argsort(hashes, kind="stable")
    yield hashes[order]
    for name, kind in columns.items():
        yield np.frombuffer(b"".join(table[name].to_pylist()), kind)[order]


def contains(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the sorted array `found`."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values
