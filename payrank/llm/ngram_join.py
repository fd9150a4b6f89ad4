"""Groups of near-duplicate documents by an exact n-gram Jaccard join.

The order of all n-grams (by hash) is cut into fragments.  Two sets that are similar
enough differ in so few n-grams that at least one fragment holds the same n-grams in both;
so documents meet only where a whole fragment agrees.  There, short sketches that keep one
bit per fine fragment rule out most pairs for certain.  For the rest the overlap is counted
one fragment at a time and summed per pair, and only the links that connect documents leave
the task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrank.llm.stored import stored
from payrank.llm.words import in_slices, mixed, window_hashes, words_of
from payrank.operators.components import connected_components
from payrank.session import ship_package

#: Documents of one group that are compared as a block, and about how many n-grams these may have.
BLOCK, BLOCK_NGRAMS = 1024, 1 << 20
#: Members of a crowd that all others are compared with first.
HUBS = 16


def ngram_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text counts as one n-gram."""
    words = words_of(texts, lower=True)
    bounds = words.bounds(len(texts))
    grams = window_hashes(words.hash, n)
    return [np.unique(grams[a:b - n + 1]) if b - a >= n else window_hashes(words.hash[a:b], max(1, b - a))
            for a, b in zip(bounds, bounds[1:], strict=False)]


def fragment_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two sets with that Jaccard similarity, but not equal, share one.

    Sizes fall into bands; a set near the top of its band joins the next band too.  In a
    band, similar sets differ in at most `differ` n-grams, hence in as many fragments.  Of
    the first differ + 1 fragments that are not empty, one must agree: the set whose last
    one comes first meets it within the other's.  There are more fragments than that, as
    some stay empty.  Sets with too few also use their first n-grams as keys.
    """
    similar, n, keys = percent / 100, len(grams), []
    if not n:
        return np.zeros(0, np.uint64)
    step = np.log(1 / similar) * 3
    own = int(np.log(n) / step + 1e-9)
    for band in (own, own + 1):
        top = np.exp((band + 1) * step) + 1e-6
        if band > own and n < similar * np.exp(band * step) - 1e-6:
            continue
        differ = int(2 * top * (1 - similar) / (1 + similar) + 1e-6)
        fragments = differ + 2 + int(3 * (1 - similar) * differ)
        fragment = (grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], fragment[1:] != fragment[:-1])))
        salt = mixed(np.uint64(band) * np.uint64(1 << 32) + fragment[first] + np.uint64(1))
        keys.append(mixed(np.add.reduceat(mixed(grams), first) ^ salt)[:differ + 1])
        if len(first) <= differ:
            keys.append(mixed(grams[:differ + 1] ^ np.uint64(band + 1)))
    return np.concatenate(keys)


def odd_fragments(grams: np.ndarray) -> bytes:
    """One bit per fine fragment of the n-gram order: whether it holds an odd number of them.

    There is a power of two of fragments, one or two per n-gram.
    """
    width = max(6, len(grams).bit_length())
    fragment = (grams >> np.uint64(64 - width)).astype(np.int64)
    return np.packbits((np.bincount(fragment, minlength=1 << width) & 1).astype(np.uint8)).tobytes()


def possible_links(sketches: list[np.ndarray], sizes: np.ndarray, percent: int, columns: int = 1 << 12) -> np.ndarray:
    """Which pairs may be similar enough, as a matrix; a false entry is certain.

    Where one set has an odd and the other an even number of n-grams, they differ by one at
    least.  Finer sketches are merged to the width of the coarser one of a pair.
    """
    widths = np.array([8 * len(x) for x in sketches])
    allowed = (100 - percent) * (sizes[:, None] + sizes[None, :])
    possible = (100 + percent) * np.abs(sizes[:, None] - sizes[None, :]) <= allowed
    for width in np.unique(widths):
        wide = np.flatnonzero(widths >= width)
        differ = np.zeros((len(wide), len(wide)), np.float32)
        for start in range(0, width, columns):
            end = min(width, start + columns)
            odd = np.stack([np.bitwise_xor.reduce(np.unpackbits(
                sketches[k][start * merged // 8:end * merged // 8]).reshape(end - start, merged), axis=1)
                for k, merged in zip(wide, widths[wide] // width, strict=True)]).astype(np.float32)
            n_odd = odd.sum(axis=1)
            differ += n_odd[:, None] + n_odd[None, :] - 2 * (odd @ odd.T)
        possible[np.ix_(wide, wide)] &= (100 + percent) * differ <= allowed[np.ix_(wide, wide)]
    return possible


def first_connected(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    np.fill_diagonal(linked, True)
    label = np.arange(len(linked))
    while True:
        lower = np.where(linked, label[None, :], len(linked)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Size, prints, sketch and keys of each document's set.

    Of equal sets in one partition, only the first that has a doc_id carries keys.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()

        def new_keys(doc_id: int | None, grams: np.ndarray, name: int) -> np.ndarray:
            if doc_id is None or name in seen:
                return np.zeros(0, np.int64)
            seen.add(name)
            return fragment_keys(grams, percent).view(np.int64)

        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            for part in in_slices(texts):
                sets = ngram_sets(texts[part], n)
                prints = np.array([(mixed(s).sum(dtype=np.uint64), mixed(s ^ np.uint64(7)).sum(dtype=np.uint64))
                                   for s in sets], np.uint64).view(np.int64)
                keys = [new_keys(i, s, p) for i, s, p in zip(ids[part], sets, prints[:, 0].tolist(), strict=True)]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), np.concatenate(keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[part], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(prints[:, 0]), pa.array(prints[:, 1]), pa.array([odd_fragments(s) for s in sets], pa.binary()), lists],
                    ["doc_id", "n_ngrams", "print_1", "print_2", "sketch", "keys"])
    return docs.select("doc_id", "text").mapInArrow(
        work, "doc_id long, n_ngrams long, print_1 long, print_2 long, sketch binary, keys array<long>")


def links_within(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """For each set, the first one it is connected to by links among these sets."""
    sizes = np.array([len(s) for s in sets])
    grams, back, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[back] > 1
    column = (np.cumsum(counts > 1) - 1)[back[shared]]
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, (start, start + columns))
        fragment = np.zeros((len(sets), columns), np.float32)
        fragment[owner[a:b], column[a:b] - start] = 1
        overlap += fragment @ fragment.T
    return first_connected(100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap))


def links_to_hubs(sets: list[np.ndarray], hubs: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets are similar enough to which hubs, as a matrix.  No set may be empty."""
    sizes = np.array([len(s) for s in sets])
    grams, first = np.concatenate(sets), np.cumsum(sizes) - sizes
    linked = np.zeros((len(sets), len(hubs)), bool)
    for k, hub in enumerate(hubs):
        overlap = np.add.reduceat(np.isin(grams, hub).astype(np.int64), first)
        linked[:, k] = 100 * overlap >= percent * (sizes + len(hub) - overlap)
    return linked


def _blocks(count: Column, ngrams: Column) -> Column:
    return F.ceil(F.greatest(count / BLOCK, ngrams / BLOCK_NGRAMS)).cast("int")


def _settled(docs: DataFrame, groups: DataFrame, crowds: DataFrame, n: int, percent: int) -> DataFrame:
    """(class_id, settled): members of crowds that hubs connect, with a name they share."""
    members = groups.join(crowds, "leader")
    order = Window.partitionBy("leader").orderBy(F.xxhash64("class_id"), "class_id")
    hubs = members.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= HUBS)
    asked = members.select("leader", "class_id", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int").alias("part"),
                           F.lit(False).alias("hub")).unionByName(
        hubs.select("leader", "class_id", F.explode(F.expr("sequence(0, blocks - 1)")).alias("part"), F.lit(True).alias("hub")))
    # merged at every size: both sides grow with the corpus
    texts = asked.hint("merge").join(docs.select(F.col("doc_id").alias("class_id"), "text"), "class_id")

    def compare(table: pa.Table) -> pa.Table:
        ids, is_hub = table["class_id"].to_numpy(), np.array(table["hub"].to_pylist(), bool)
        sets = ngram_sets(table["text"].to_pylist(), n)
        hub = np.flatnonzero(is_hub)
        linked = links_to_hubs(sets, [sets[k] for k in hub], percent)
        member, other = np.nonzero(linked)
        # a member names its first hub, and that hub the member's others
        first = ids[hub[linked.argmax(axis=1)[member]]]
        links = np.concatenate((np.stack((first, ids[member])), np.stack((first, ids[hub[other]]))), axis=1)
        links = np.unique(links, axis=1)
        return pa.table({"low": pa.array(links[0]), "high": pa.array(links[1])})

    links = stored(texts.groupBy("leader", "part").applyInArrow(compare, "low long, high long").filter("low <> high"), "hub-links")
    return connected_components(links).select(F.col("node").alias("class_id"), F.col("component").alias("settled"))


def _comparisons(groups: DataFrame, crowds: DataFrame, settled: DataFrame) -> DataFrame:
    """(leader, pair, class_id, settled): the members that each pair of blocks compares.

    A crowd's largest settled part has blocks of its own, which meet the blocks of the
    rest but not each other.  Any other group is one block.
    """
    def named(members: DataFrame) -> DataFrame:
        return members.join(settled, "class_id", "left").withColumn("settled", F.coalesce("settled", "class_id"))

    # few groups are crowds, so only their members are looked up here
    parts = named(groups.join(crowds, "leader", "left_semi")).groupBy("leader", "settled").agg(
        F.count("*").alias("members"), F.sum("size").alias("ngrams"))
    largest = parts.groupBy("leader").agg(
        F.max(F.struct("members", "ngrams", "settled")).alias("main"),
        F.sum("members").alias("members"), F.sum("ngrams").alias("ngrams"))
    dealt = stored(largest.select(
        "leader", F.col("main.settled").alias("main"), _blocks(F.col("main.members"), F.col("main.ngrams")).alias("main_blocks"),
        _blocks(F.col("members") - F.col("main.members"), F.col("ngrams") - F.col("main.ngrams")).alias("rest_blocks")), "crowd-blocks")
    rest = F.col("main").isNull() | (F.col("main") != F.col("settled"))
    own = F.when(rest, F.pmod(F.xxhash64("class_id"), F.col("rest_blocks"))).otherwise(
        F.col("rest_blocks") + F.pmod(F.xxhash64("class_id"), F.col("main_blocks"))).cast("int")
    last = F.col("rest_blocks") + F.when(rest, F.col("main_blocks")).otherwise(0) - 1
    return named(groups).join(dealt, "leader", "left").fillna({"rest_blocks": 1, "main_blocks": 0}).filter("rest_blocks > 0").select(
        "leader", "class_id", "settled", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other")).select(
        "leader", "class_id", "settled", F.struct(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("pair"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Components of docs(doc_id, text) linked by a Jaccard similarity of percent or more.

    Returns doc_id, n_ngrams (the size of its set of word n-grams) and component_id, the
    smallest doc_id that links lead to.  A-Z are folded.  A text of fewer than n words
    counts as one n-gram; null and blank texts have none and link with nothing.  Rows that
    share a doc_id share their links; rows without one stay alone.
    """
    ship_package(docs.sparkSession)
    signatures = stored(_signatures(docs, n, percent), "ngram-signatures")
    # equal sets form one class, represented by its smallest id
    classes = stored(signatures.filter("n_ngrams > 0 and doc_id is not null").groupBy("print_1", "print_2").agg(
        F.min("doc_id").alias("class_id"), F.max("n_ngrams").alias("size")), "ngram-classes")
    # keys go by print, so they move once, straight from the signatures
    keys = signatures.select(F.explode("keys").alias("key"), "print_1").repartition("key")
    leaders = keys.groupBy("key").agg(F.min("print_1").alias("leader"), F.max("print_1").alias("last")).filter("leader < last")
    named = keys.join(leaders.select("key", "leader"), "key").select("leader", "print_1").distinct()
    groups = stored(named.join(classes, "print_1").select("leader", "class_id", "size"), "ngram-groups")

    # few: each holds more than a block of documents or n-grams
    crowds = stored(groups.groupBy("leader").agg(_blocks(F.count("*"), F.sum("size")).alias("blocks")).filter("blocks > 1"), "crowds")
    settled = _settled(docs, groups, crowds, n, percent)
    pairs = _comparisons(groups, crowds, settled)
    sketches = signatures.select("print_1", "print_2", F.col("doc_id").alias("class_id"), "n_ngrams", "sketch").join(
        classes, ["print_1", "print_2", "class_id"], "left_semi").select("class_id", "n_ngrams", "sketch")

    def narrow(table: pa.Table) -> pa.Table:
        ids = np.array(table["class_id"].to_pylist(), np.int64)
        found = [np.frombuffer(x, np.uint8) for x in table["sketch"].to_pylist()]
        settled = table["settled"].to_numpy()
        possible = possible_links(found, table["n_ngrams"].to_numpy(), percent) & (settled[:, None] != settled[None, :])
        first = first_connected(possible)
        several = np.bincount(first, minlength=len(ids))[first] > 1
        # groups of the same documents get the same name, so they are compared once
        names = np.zeros(len(ids), np.uint64)
        np.add.at(names, first, mixed(ids.view(np.uint64)))
        return pa.table({"together": pa.array(names[first][several].view(np.int64)), "class_id": pa.array(ids[several])})

    together = stored(pairs.hint("merge").join(sketches, "class_id").groupBy("leader", "pair").applyInArrow(
        narrow, "together long, class_id long").distinct(), "possible-links")
    # merged at every size: both sides grow with the corpus
    texts = together.hint("merge").join(docs.select(F.col("doc_id").alias("class_id"), "text"), "class_id")

    def compare(table: pa.Table) -> pa.Table:
        ids = np.array(table["class_id"].to_pylist(), np.int64)
        order = np.argsort(ids, kind="stable")
        texts = table["text"].to_pylist()
        first = ids[order][links_within(ngram_sets([texts[k] for k in order], n), percent)]
        linked = first != ids[order]
        return pa.table({"low": pa.array(first[linked]), "high": pa.array(ids[order][linked])})

    links = texts.groupBy("together").applyInArrow(compare, "low long, high long").unionByName(
        settled.select(F.col("settled").alias("low"), F.col("class_id").alias("high"))).distinct()
    components = connected_components(stored(links, "ngram-links"))
    return signatures.select("doc_id", "n_ngrams", "print_1", "print_2").join(
        classes.drop("size"), ["print_1", "print_2"], "left").join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", "n_ngrams", F.when((F.col("n_ngrams") > 0) & F.col("doc_id").isNotNull(),
                                     F.coalesce("component", "class_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    found = near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), n=3, percent=90)
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")
