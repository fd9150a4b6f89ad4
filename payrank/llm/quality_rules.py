"""Document quality by weak supervision.

Several simple rules each vote good or bad, or abstain.  Expectation-maximisation over
the counts of vote patterns estimates how often each rule is right for good and for bad
documents, and the posterior probability of "good" decides, instead of asking every
rule to pass.  Only DataFrame and SQL expressions run; the pattern table has at most
3^rules rows, however large the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrank.llm.stored import stored

SPACE = r"[\\x20\\x09-\\x0D]"


class Rule(NamedTuple):
    """A voting rule: bad above one bound of a ratio of two measures, good below another."""

    name: str
    measure: tuple[str, str]
    good_below: float
    bad_above: float


RULES = (
    Rule("symbols", ("n_symbols", "n_words"), 0.05, 0.3),
    Rule("repeated_words", ("n_repeat_words", "n_words"), 0.15, 0.4),
    Rule("repeated_lines", ("n_dup_lines", "n_lines"), 0.1, 0.3),
    Rule("capitals", ("n_capitals", "word_chars"), 0.1, 0.3),
    Rule("exclamations", ("n_exclamations", "n_words"), 0.05, 0.25),
    Rule("cell_marks", ("n_cell_marks", "n_words"), 0.02, 0.2),
    Rule("long_words", ("word_chars", "n_words"), 8.0, 14.0),
)


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of each row of docs(doc_id, text, ...).

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines,
    n_capitals, n_exclamations and n_cell_marks; a null or blank text has zeros.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    measures = docs.select("doc_id", text.alias("text"), bare.alias("bare")).selectExpr(
        "doc_id",
        f"split(bare, '{SPACE}+') as words",
        r"length(text) - length(regexp_replace(text, '[#*$%&|<>]', '')) as n_symbols",
        f"filter(split(text, '\\n'), x -> x rlike '[^\\\\x20\\\\x09-\\\\x0D]') as lines",
        r"length(text) - length(regexp_replace(text, '\\p{Lu}', '')) as n_capitals",
        "length(text) - length(replace(text, '!', '')) as n_exclamations",
        "length(text) - length(replace(text, '|', '')) as n_cell_marks",
    ).selectExpr(
        "*",
        "if(words[0] = '', 0, size(words)) as n_words",
        "length(array_join(words, '')) as word_chars",
        "size(lines) as n_lines",
        "size(lines) - size(array_distinct(lines)) as n_dup_lines",
    ).selectExpr(
        "*",
        "if(n_words < 3, array(), sort_array(transform(sequence(0, n_words - 3),"
        " i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) as h, i as i)))) as windows",
    ).selectExpr(
        "*",
        "sort_array(transform(filter(windows, (x, k) -> x.h = get(windows, k - 1).h or x.h = get(windows, k + 1).h),"
        " x -> x.i)) as repeated",
    )
    return measures.selectExpr(
        "doc_id", "cast(n_words as long) n_words", "cast(word_chars as long) word_chars",
        "cast(n_symbols as long) n_symbols", "cast(n_dup_lines as long) n_dup_lines",
        "aggregate(repeated, struct(0L as n, -3 as last),"
        " (a, i) -> struct(a.n + least(3, i - a.last) as n, i as last), a -> a.n) as n_repeat_words",
        "n_lines", "n_capitals", "n_exclamations", "n_cell_marks")


def with_votes(measures: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add votes: one letter per rule, g (good), b (bad) or a (abstains)."""
    letters = [
        F.when(F.try_divide(*map(F.col, r.measure)) > r.bad_above, "b").when(F.try_divide(*map(F.col, r.measure)) < r.good_below, "g").otherwise("a")
        for r in rules
    ]
    return measures.withColumn("votes", F.concat(*letters))


def posterior_by_pattern(counts: Mapping[str, int], prior_good: float = 0.9, false_alarm: float = 0.001,
                         rounds: int = 200, tolerance: float = 1e-7) -> dict[str, float]:
    """Probability of "good" for each vote pattern, by expectation-maximisation.

    Starts from rules that seldom call a good document bad, though each notices only
    some of the bad ones.  One pseudo-count per outcome keeps rates off zero, so rules
    that never vote or never differ stay harmless.
    """
    n_rules = max(map(len, counts), default=0)
    good_rates = [{"g": 0.9 - false_alarm, "b": false_alarm, "a": 0.1}] * n_rules
    bad_rates = [{"g": 0.8, "b": 0.1, "a": 0.1}] * n_rules
    posterior: dict[str, float] = {}
    for _ in range(rounds):
        for votes in counts:
            odds = math.log(prior_good / (1 - prior_good)) + sum(
                math.log(g[v] / b[v]) for v, g, b in zip(votes, good_rates, bad_rates, strict=True))
            posterior[votes] = 1 / (1 + math.exp(-odds))
        good = {votes: n * posterior[votes] for votes, n in counts.items()}
        bad = {votes: n - good[votes] for votes, n in counts.items()}
        good_rates, bad_rates = _vote_rates(good, n_rules), _vote_rates(bad, n_rules)
        previous, prior_good = prior_good, (sum(good.values()) + 1) / (sum(counts.values()) + 2)
        if abs(prior_good - previous) < tolerance:
            break
    return posterior


def _vote_rates(weights: Mapping[str, float], n_rules: int) -> list[dict[str, float]]:
    total = sum(weights.values()) + 3
    return [{letter: (1 + sum(w for votes, w in weights.items() if votes[k] == letter)) / total for letter in "gba"}
            for k in range(n_rules)]


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, min_good: float = 0.5) -> DataFrame:
    """Measures, p_good and the verdict `kept` for each row of docs(doc_id, text, ...).

    base_failed marks texts under 50 words, or with more than half of their words in
    repeated 3-word windows; those never stay.  Null and blank texts fail the base
    rules.  Repeated rows are judged alike; an empty table gives no rows.
    """
    measures = stored(text_measures(docs), "text-measures")
    voted = with_votes(measures, rules).withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    counts = voted.filter("not base_failed").groupBy("votes").count().collect()  # at most 3^rules rows
    posterior = posterior_by_pattern({r["votes"]: r["count"] for r in counts})
    patterns = docs.sparkSession.createDataFrame(list(posterior.items()), "votes string, p_good double")
    return voted.join(F.broadcast(patterns), "votes", "left").withColumn(
        "kept", F.expr(f"not base_failed and p_good >= {min_good}"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdict of all documents."""
    return judge_quality(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "votes", "p_good")
