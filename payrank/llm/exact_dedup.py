"""Exact duplicates by deterministic block naming.

Texts are compared without white space.  Each text is cut into fixed-size blocks; equal
blocks get the same integer name (their rank in sorted order), then adjacent pairs of
names are named in turn until one name is left per text.  Two texts have the same final
name, at the same level, exactly when they are equal.

Blocks travel by a 64-bit hash.  The distinct blocks behind each hash are compared in
full first; where one hash stands for several blocks, the blocks get a tie number by
their sorted bytes, so a hash collision never merges two texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrank.llm.stored import stored

BLOCK_BYTES = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def find_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of docs(doc_id, text), with the copy group it belongs to.

    Returns doc_id, keep_id, group_size, kept, text_sha256.  Of equal texts the row with
    the most code points stays, then the smallest doc_id; null ids lose to others, and of
    fully repeated rows exactly one stays.  A null text counts as empty, and all empty
    texts are one group.  Extra columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row_id"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, "").alias("plain"),
    )
    blocks = texts.select(
        "doc_id", "row_id", "n_chars", "plain",
        F.greatest(F.lit(1), F.ceil(F.octet_length("plain") / block_bytes)).cast("int").alias("n_names"),
    ).select(
        "doc_id", "row_id", "n_chars", "n_names",
        F.sha2("plain", 256).alias("text_sha256"),
        F.posexplode(F.expr(
            f"transform(sequence(0, n_names - 1), i -> substring(cast(plain as binary), i * {block_bytes} + 1, {block_bytes}))"
        )).alias("pos", "block"),
    ).withColumn("h", F.xxhash64("block"))

    shared = _blocks_behind_shared_hashes(blocks.select("h", "block"))
    named = blocks.join(shared, ["h", "block"], "left").select(
        "row_id", "doc_id", "n_chars", "text_sha256", "n_names", "pos", "h",
        F.coalesce("tie", F.lit(0)).alias("tie"))
    named = stored(named, "block-names")

    texts = named.filter("pos = 0").select("row_id", "doc_id", "n_chars", "text_sha256")
    level = stored(_with_names(named.select("row_id", "n_names", "pos", "h", "tie"), ["h", "tie"]),
                    "names")
    done, depth = [], 0
    while True:
        done.append(level.filter("n_names = 1").select("row_id", "name", F.lit(depth).alias("depth")))
        open_texts = level.filter("n_names > 1")
        if open_texts.isEmpty():
            break
        pairs = open_texts.groupBy("row_id", F.expr("pos div 2").alias("pos")).agg(
            F.first(F.expr("(n_names + 1) div 2")).cast("int").alias("n_names"),
            F.max(F.expr("if(pos % 2 = 0, name, -1)")).alias("left"),
            F.max(F.expr("if(pos % 2 = 1, name, -1)")).alias("right"))
        level, depth = stored(_with_names(pairs, ["left", "right"]), "names"), depth + 1

    identities = done[0]
    for more in done[1:]:
        identities = identities.unionByName(more)
    texts = texts.join(identities, "row_id")
    groups = texts.groupBy("depth", "name").agg(
        F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"),
                       "doc_id", "row_id")).alias("best"),
        F.count("*").alias("group_size"))
    return texts.join(groups, ["depth", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"), "text_sha256")


def _blocks_behind_shared_hashes(blocks: DataFrame) -> DataFrame:
    """(h, block, tie) for the distinct blocks whose hash another block has too."""
    distinct = blocks.distinct()
    shared = distinct.groupBy("h").count().filter("count > 1").select("h")
    shared = stored(shared, "shared-hashes")
    if shared.isEmpty():
        return blocks.sparkSession.createDataFrame([], "h long, block binary, tie int")
    by_block = Window.partitionBy("h").orderBy("block")
    return stored(distinct.join(shared, "h").withColumn("tie", F.row_number().over(by_block)), "ties")


def _with_names(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the key columns by one integer: the rank of the key among all sorted keys."""
    names = rows.select(*keys).distinct().sort(*keys).withColumn("name", F.monotonically_increasing_id())
    names = stored(names, "sorted-names")
    return rows.join(names, keys).drop(*keys)


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Copy groups over all documents."""
    return find_copies(spark.read.parquet(f"{tables}/documents.parquet"))
