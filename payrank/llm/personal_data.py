"""Personal data in texts: fixed formats first, then what stands where they stand.

Addresses, card and phone numbers in their usual formats are found by pattern.
They are the seeds: the words in front of them induce lexical patterns ("call me at").
Patterns and the identifiers that follow them form a graph, which is scored in rounds: a pattern is as
good as the share of its identifiers that are known, an unknown identifier as good as the patterns in
front of it.  Confident patterns then reveal identifiers in unusual formats.

A text is read once.  Everything after works on the short table of its number-like
passages, by DataFrame and SQL expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrank.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
#: Leftmost, non-overlapping formats.  Possessive repeats and the checks at the front keep
#: the search linear in texts without white space; they change no match.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Words with a digit or an @, with the groups of digits that follow them.
NUMBER_LIKE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?: [0-9().+-]++(?!\S))*+"
#: Marks around an identifier that are not part of it.
BEFORE_IT, AFTER_IT = "\"'[{<=:,;.*#", "\"']}>)=,;:.!?*#"
#: Characters in front of an identifier that its pattern may look at.
SIGHT = 60


def _passages(text: Column, pattern: str) -> Column:
    """Matches in text order: characters since the last match, the words before it, and itself."""
    def described(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        return F.when(F.size(found) > 0, F.zip_with(gaps, found, lambda gap, match: F.struct(
            F.length(gap).alias("gap"), F.right(gap, F.lit(SIGHT)).alias("before"), match.alias("match"))))

    # an array of one, so that the matches are searched once and named
    return F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), described)[0]


def _valid(kind: Column, match: Column) -> Column:
    """Whether a match of the format is an identifier."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    small = F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3)
                     & (F.coalesce(F.right(part, F.lit(3)).try_cast("int"), F.lit(0)) <= 255))
    return (F.when(kind == "email", True)
            .when(kind == "ip", small)
            .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15)))


def _likely_kind(identifier: Column) -> Column:
    """What a passage in an unusual format may be, null if it looks like none."""
    digits = F.length(F.regexp_replace(identifier, "[^0-9]", ""))
    numeric = identifier.rlike("^[0-9()+./ -]+$")
    return (F.when(identifier.rlike("^[^@]+@[^@]+$"), "email")
            .when(identifier.rlike("^(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f.]*$"), "ip")
            .when(numeric & digits.between(12, 19), "card")
            .when(numeric & digits.between(7, 11), "phone"))


def passages(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of docs(doc_id, text), numbered, and their number-like passages.

    (row, doc_id) and (row, kind, start, end, match, before, valid); kind is `other` for passages in
    no fixed format.  Positions count code points, the end is exclusive.
    """
    text = F.coalesce("text", F.lit(""))
    found = [F.struct(F.lit(kind).alias("kind"), _passages(text, pattern).alias("items"))
             for kind, pattern in {**FORMATS, "other": NUMBER_LIKE}.items()]
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.array(*found).alias("found")), "passages")
    items = rows.select("row", F.explode("found").alias("f")).select("row", "f.kind", F.posexplode("f.items").alias("place", "i"))
    so_far = F.sum(F.col("i.gap") + F.length("i.match")).over(Window.partitionBy("row", "kind").orderBy("place"))
    items = items.withColumn("end", so_far).select(
        "row", "kind", (F.col("end") - F.length("i.match")).alias("start"), "end", F.col("i.match").alias("match"),
        F.col("i.before").alias("before"), F.coalesce(_valid(F.col("kind"), F.col("i.match")), F.lit(False)).alias("valid"))
    return rows.select("row", "doc_id"), items


def in_context(items: DataFrame) -> DataFrame:
    """Number-like passages as identifiers after a lexical pattern: (row, start, end, identifier, pattern, kind, known).

    Where a passage overlaps an identifier in a fixed format it is known, and of its kind.
    """
    # both frames run up to the current row, which takes one pass each
    forward, backward = (Window.partitionBy("row").orderBy(start).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                         for start in (F.asc("start"), F.desc("start")))
    fixed = F.col("kind") != "other"
    until = F.max(F.when(fixed, F.struct("end", "kind"))).over(forward)
    after = F.min(F.when(fixed, F.struct("start", "kind"))).over(backward)
    near = items.filter((F.col("kind") == "other") | F.col("valid")).withColumns({"until": until, "after": after}).filter(
        F.col("kind") == "other")
    known = F.when(F.col("until.end") > F.col("start"), F.col("until.kind")).when(
        F.col("after.start") < F.col("end"), F.col("after.kind"))
    cut = F.ltrim(F.col("match"), F.lit(BEFORE_IT))
    bare = F.rtrim(cut, F.lit(AFTER_IT))
    begin = F.col("start") + F.length("match") - F.length(cut)
    words = F.substring_index(F.trim(F.regexp_replace(F.lower("before"), r"\s+", " ")), " ", -2)
    return near.select("row", begin.alias("start"), (begin + F.length(bare)).alias("end"), F.lower(bare).alias("identifier"),
                       words.alias("pattern"), F.coalesce(known, _likely_kind(bare)).alias("kind"), known.isNotNull().alias("known"))


def confident_patterns(found: DataFrame, rounds: int = 3, support: int = 3, confidence: float = 0.7) -> DataFrame:
    """(pattern, kind) for the patterns of found(pattern, identifier, kind, known) that announce a kind.

    A pattern's score is the summed worth of its identifiers of that kind, over the
    number of all its identifiers plus one; other numbers after it thus count against it.
    Known identifiers are worth 1, others the mean score of their patterns in the round before.
    Repeats count once, and patterns with fewer than `support` identifiers are left out.
    """
    edges = found.filter("pattern <> ''").groupBy("pattern", "identifier", "kind").agg(F.max("known").alias("known"))
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= support)
    edges = stored(edges.join(sizes, "pattern").filter("kind is not null"), "pattern-graph")
    worth = edges.withColumn("worth", F.col("known").cast("double"))
    for step in range(rounds):
        scores = stored(worth.groupBy("pattern", "kind", "n").agg(F.sum("worth").alias("sum")).select(
            "pattern", "kind", (F.col("sum") / (F.col("n") + 1)).alias("score")).filter("score > 0"), "pattern-scores")
        if step + 1 < rounds:
            unknown = edges.filter("not known").join(scores, ["pattern", "kind"], "left").groupBy("identifier", "kind").agg(
                F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
            worth = edges.join(unknown, ["identifier", "kind"], "left").withColumn(
                "worth", F.when(F.col("known"), 1.0).otherwise(F.coalesce("mean", F.lit(0.0))))
    return scores.filter(F.col("score") >= confidence).select("pattern", "kind")


def find_personal_data(docs: DataFrame, **scoring: float) -> DataFrame:
    """Personal data of every row of docs(doc_id, text): doc_id and spans.

    spans is an array of (start, kind, end, base) in text order, then in the order of
    KINDS; kind is its place there.  base marks fixed formats, the others were found by their context.
    `scoring` goes to `confident_patterns`.  Null and empty texts have no spans.  Rows that share
    a doc_id, or have none, are kept apart.  Other columns are ignored.
    """
    rows, items = passages(docs)
    kinds = F.array(*[F.lit(k) for k in KINDS])
    fixed = items.filter("valid and kind <> 'other'").withColumn("base", F.lit(True))
    found = stored(in_context(items), "in-context")
    revealed = found.filter("not known").join(confident_patterns(found, **scoring), ["pattern", "kind"]).withColumn("base", F.lit(False))
    spans = fixed.select("row", "start", "kind", "end", "base").unionByName(revealed.select("row", "start", "kind", "end", "base"))
    span = F.struct("start", (F.array_position(kinds, F.col("kind")) - 1).cast("int").alias("kind"), "end", "base")
    both = rows.withColumn("span", F.lit(None)).unionByName(spans.select("row", F.lit(None).alias("doc_id"), span.alias("span")))
    return both.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.array_sort(F.collect_list("span")).alias("spans")).drop("row")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in KINDS])
    base = F.filter("spans", lambda s: s["base"])

    def written(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"))
