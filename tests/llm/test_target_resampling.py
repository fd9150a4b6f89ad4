"""Importance resampling against a plain version, on small made-up texts."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from payrank.llm import target_resampling as tr
from payrank.operators.numbering import numbered

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[k:k + n]).encode() for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def plain_resample(docs, target, percent, min_words):
    """The same draw, one feature at a time."""
    def counts(texts):
        found = [0] * 10_000
        for text in texts:
            for feature in plain_features(text):
                found[zlib.crc32(feature) % 10_000] += 1
        return found

    s, t = counts(x for _, x in docs), counts(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10_000) / ((s[b] + 1) * (sum(t) + 10_000)))) for b in range(10_000)]
    rows = []
    for doc_id, text in docs:
        features = plain_features(text)
        weight = sum(gain[zlib.crc32(f) % 10_000] for f in features)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(features), weight, score, None, len(WORD.findall(text or "")) >= min_words])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for place, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = place
    return sorted((tuple(r[:5]) for r in rows), key=str)


def made_up_texts():
    draw = random.Random(3)
    words = ["The", "of", "Straße", "x1", "don't", "a-b", "été", "ZÜRICH", "42", "日本語"] + [f"w{k}" for k in range(60)]
    texts = [draw.choice([" ", "\n", ", "]).join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(120)]
    return [*texts, texts[0], None, "", " .,", "one", "z" * 70_000 + " end", "é" * 300 + " b " + "c" * 255 + " " + "d" * 256]


@pytest.mark.parametrize("percent", [5, 60])
def test_draw_equals_the_plain_version(spark, percent):
    texts = made_up_texts()
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[5])]
    target = [*texts[10:14], None, "Only the target says this"]
    docs = spark.createDataFrame([(d, t, 1, "clash") for d, t in rows], "doc_id long, text string, rank int, weight string")
    found = tr.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent)
    assert sorted(map(tuple, found.collect()), key=str) == plain_resample(rows, target, percent, 20)


def test_span_checksums_of_any_length():
    data = np.random.default_rng(1).integers(0, 256, 3000).astype(np.uint8)
    end = np.concatenate((np.arange(1, 3000), [256, 257, 512, 513, 3000]))
    start = np.concatenate((np.zeros(2999, int), [0, 0, 0, 0, 2999]))
    assert tr.span_crcs(data, start, end).tolist() == [
        zlib.crc32(data[a:b].tobytes()) for a, b in zip(start.tolist(), end.tolist(), strict=True)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert tr.resample(none, none).collect() == []
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r["n_features"] for r in tr.resample(some, none).collect()] == [3]


def test_numbers_are_gapless_along_the_order(spark):
    rows = spark.range(1000).selectExpr("id % 7 as low", "id").repartition(5)
    found = numbered(rows, [rows["low"].desc(), rows["id"].asc()]).collect()
    assert [(r["low"], r["id"]) for r in sorted(found, key=lambda r: r["number"])] == sorted(
        ((k % 7, k) for k in range(1000)), key=lambda r: (-r[0], r[1]))
    assert sorted(r["number"] for r in found) == list(range(1000))
