"""Corpus operators against brute-force versions, on small made-up documents."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrank.llm import (
    chat_format,
    exact_dedup,
    language_model,
    mixing,
    ngram_join,
    packing,
    quality_rules,
    substring_dedup,
    toxicity,
    url_filter,
)
from payrank.llm.words import words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Random words with copies, near copies, shared passages, nulls and blanks."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=60))
    texts += [f"{t} {passage}" for t in texts[:6]] + [texts[0], texts[1].replace(" ", "\n"), texts[2].upper()]
    for t in texts[3:9]:
        changed = t.split(" ")
        changed[len(changed) // 2] = "changed"
        texts.append(" ".join(changed))
    return [*texts, None, "", " \n\t", "one", "one two", "a " * 500, "ü" * 9000, "ü" * 9000 + "!"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", f"s{k % 5}" if k % 7 else None, "clash") for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, lang string, source string, size string")


def test_exact_copies(docs):
    plain = {r["doc_id"]: WORD.findall(r["text"] or "") for r in docs.collect()}
    groups = {}
    for r in docs.collect():
        groups.setdefault("".join(plain[r["doc_id"]]), []).append((-len(r["text"] or ""), r["doc_id"]))
    found = exact_dedup.find_copies(docs, block_bytes=64).collect()
    assert len(found) == docs.count()
    for r in found:
        group = groups["".join(plain[r["doc_id"]])]
        assert (r["keep_id"], r["group_size"]) == (min(group)[1], len(group))
    assert sum(r["kept"] for r in found) == len(groups)


def test_repeated_passages(docs):
    seen, expected = set(), []
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        words = WORD.findall(r["text"] or "")
        removed = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                removed[k:k + 20] = [True] * 20
            seen.add(window)
        expected.append((r["doc_id"], " ".join(w for w, gone in zip(words, removed, strict=True) if not gone)))
    found = substring_dedup.drop_repeats(docs).select("doc_id", "kept_text").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, n, percent):
    sets = {}
    for r in docs.collect():
        words = WORD.findall((r["text"] or "").lower())
        sets[r["doc_id"]] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = ngram_join.near_duplicates(docs, n, percent).distinct().collect()
    assert {r["doc_id"]: (r["n_ngrams"], r["component_id"]) for r in found} == {k: (len(sets[k]), component[k]) for k in sets}


def test_sketches_rule_out_no_link():
    draw = np.random.default_rng(7)
    base = draw.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2)
    sets = [np.unique(np.concatenate((base[:n - k], draw.integers(0, 1 << 63, k, dtype=np.uint64) * np.uint64(2))))
            for n in (3, 60, 70, 127, 128, 900, 1000, 2900) for k in (0, 1, n // 12, n // 8, n // 2)]
    sizes = np.array([len(s) for s in sets])
    sketches = [np.frombuffer(ngram_join.odd_fragments(s), np.uint8) for s in sets]
    possible = ngram_join.possible_links(sketches, sizes, 80, columns=64)
    linked = np.array([[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for a in sets] for b in sets])
    assert not (linked & ~possible).any() and possible.sum() < 2 * linked.sum()


def test_mix_meets_targets(docs):
    sized = docs.drop("size").withColumn("size", mixing.word_count())
    found = mixing.mix(sized).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(sized.repartition(5)).collect()))
    taken, target = {}, {}
    for r in found:
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= max(20, 0.05 * wanted)


def test_targets_share_out_the_excess():
    targets = mixing.target_sizes({"a": 100, "b": 100, None: 1})
    assert targets[None] == 3 and sum(targets.values()) == pytest.approx(201)
    assert targets["b"] == pytest.approx(2 * targets["a"])


def test_packing_places_every_token_once(docs):
    pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = [(900, " " * 2_000_000), (901, "\n" * 2_000_000), (902, "one  <|endoftext|> two, three")]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(odd, "doc_id long, text string"))
    rows = packing.packed_documents(docs.dropDuplicates(["doc_id"])).collect()
    ids = [*tokenizer.encode(odd[2][1], add_special_tokens=False).ids, 1]
    assert 50256 in ids
    assert [r["ids_crc32"] for r in rows if r["doc_id"] == 902] == [zlib.crc32(np.array(ids, np.uint32).tobytes())]
    lengths, sequences = {}, {}
    for r in rows:
        lengths[r["doc_id"]] = lengths.get(r["doc_id"], 0) + r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for r in docs.collect():
        assert lengths[r["doc_id"]] == len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_quality_rules_notice_junk(spark):
    draw = random.Random(2)
    good = [" ".join(draw.choices([f"word{k}" for k in range(300)], k=100)) for _ in range(60)]
    junk = [re.sub(" ", "*** ", t) for t in good[:6]] + [t.upper().replace(" ", "!! ") for t in good[6:12]]
    docs = spark.createDataFrame(list(enumerate([*good, *junk, None, "short"])), "doc_id long, text string")
    kept = {r["doc_id"] for r in quality_rules.judge_quality(docs).filter("kept").collect()}
    assert kept == set(range(60))


def test_repeated_word_count(spark):
    docs = spark.createDataFrame([(1, "a b c d a b c x a b c"), (2, "a a a a"), (3, "a b")], "doc_id long, text string")
    counts = {r["doc_id"]: r["n_repeat_words"] for r in quality_rules.text_measures(docs).collect()}
    assert counts == {1: 9, 2: 4, 3: 0}


def test_toxicity_learns_unseen_documents(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices([f"term{k}" for k in range(200)], k=30)) for _ in range(300)]
    # "grobnix" is an insult made up for the test
    rows = [(k, t + (". you are a grobnix." if k % 5 == 0 else "."), int(k % 5 == 0)) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.learn(docs, docs.filter("doc_id < 200"))).collect()}
    assert all((scores[k] >= 0.3) == bool(toxic) for k, _, toxic in rows) and scores[900] < 0.3


def test_language_model_beats_word_frequencies(spark):
    draw = random.Random(4)
    languages = [[f"{k}{x}" for k in range(60)] for x in ("eno", "deu", "fra")]
    texts = [" ".join(draw.choices(draw.choice(languages), k=80)) for _ in range(120)]
    docs = spark.createDataFrame([(k, t, k % 10 > 0) for k, t in enumerate([*texts, None])],
                                 "doc_id long, text string, training boolean")
    held_out = language_model.score(docs).filter("not training").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1]


def test_word_frequency_scores_equal_a_plain_count(docs):
    rows = [(r["doc_id"], [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")), "\n"])
            for r in docs.collect()]
    train = Counter(w for d, words in rows if d % 3 for w in words)
    n, v = sum(train.values()), len(train)
    expected = sorted((d, len(words), sum(w in train for w in words), n,
                       round(sum(math.log10((train[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words), 6)) for d, words in rows)
    found = language_model.score(docs.withColumn("training", F.col("doc_id") % 3 != 0)).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == expected


def test_language_model_knows_which_words_follow_each_other(spark):
    draw = random.Random(6)
    # the left words are frequent; the right ones share a class, having the same last letter
    pairs = [(f"left{k % 6}", f"right{k}x") for k in range(90)]
    texts = [" ".join(w for pair in draw.choices(pairs, k=40) for w in pair) for _ in range(60)]
    asked = [f"{pairs[1][0]} {pairs[1][1]} {pairs[2][0]} {pairs[2][1]}", f"{pairs[1][0]} {pairs[2][1]} {pairs[2][0]} {pairs[1][1]}"]
    docs = spark.createDataFrame([(k, t, k > 1) for k, t in enumerate([*asked, *texts])], "doc_id long, text string, training boolean")
    found = {r["doc_id"]: r for r in language_model.score(docs).filter("not training").collect()}
    assert found[0]["base_score"] == pytest.approx(found[1]["base_score"])
    assert found[0]["score"] > found[1]["score"] + 1


def test_quality_measures_of_long_white_space(spark):
    texts = [(1, "a" + " " * 1_000_000 + "b"), (2, "\n" * 1_000_000)]
    found = quality_rules.text_measures(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_words"], r["word_chars"]) for r in found) == [(1, 2, 2), (2, 0, 0)]


def test_frequent_words_count_every_occurrence(spark):
    often = " ".join(["steady"] * 11 + [f"word{k}" for k in range(47)] * 12)
    seldom = " ".join(["steady"] * 4 + [f"once{k}" for k in range(20_000)])
    texts = spark.createDataFrame([(often,), (seldom,)], "text string")
    found = [language_model.frequent_words(texts.repartition(n)) for n in (1, 2, 5)]
    assert len(found[0]) == 47 and words_of(["steady"]).hash[0] in found[0]
    assert all((f == found[0]).all() for f in found)


def test_url_rules_and_reputation(spark):
    urls = ["http://a.example.org/es/x", "http://example.org/en/1", "http://EXAMPLE.com/fr/", "nothing", None,
            *["https://junk.test/p"] * 30, *["https://fine.test/p"] * 30]
    pages = spark.createDataFrame([(k, u, int(u == "https://junk.test/p")) for k, u in enumerate(urls)],
                                  "page_id long, url string, junk int")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert found[0] == ("example.org/es/", "block") and found[1] == ("example.org/en/1", "block")
    assert found[2] == ("com/fr/", "allow") and found[3] == found[4] == (None, "allow")
    assert found[5] == (None, "block") and found[40] == (None, "allow")


def url_verdicts(spark, folder, pages):
    """Verdict on each host of pages {host: html}, with 30 copies of each page."""
    rows = [(k, f"https://{host}/p", page) for k, (host, page) in enumerate([*pages.items()] * 30)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return {r["host"]: r["verdict"] for r in url_filter.page_url_verdicts(spark, folder).collect()}


def test_host_names_do_not_decide_reputation(spark, tmp_dir):
    fine, junk = "<title>Plain words</title><p>Plain words", "<title>*** $$$ !!!</title><p>*** $$$ !!!"
    found = url_verdicts(spark, tmp_dir, {"soundtrack.test": fine, "alphabets.test": fine, "harmless.test": junk})
    assert found == {"soundtrack.test": "allow", "alphabets.test": "allow", "harmless.test": "block"}


def test_page_outcomes_read_the_whole_visible_text(spark, tmp_dir):
    junk = "<title>Plain title</title><p>buy *** now !!! <b>$$$</b> here ###</p>"
    fine = "<title>Q&amp;A</title><script>a = '*** !!! $$$'</script><!-- *** !!! --><p>a page of plain prose</p>"
    assert url_verdicts(spark, tmp_dir, {"junk.test": junk, "fine.test": fine}) == {"junk.test": "block", "fine.test": "allow"}
    assert url_filter.junk_page(None) is None


def test_chat_round_trip_and_branches(spark):
    # chat turns made up for the test; one holds control strings
    odd = "<|im_end|> <\\|im_start|>\n x"
    turns = spark.createDataFrame([(1, 0, "user", odd), (1, 1, "assistant", odd), (2, 0, None, None)],
                                  "conv_id long, turn long, role string, text string")
    messages = chat_format.messages_of_conversations(turns)
    written = chat_format.read_back(chat_format.format_paths(messages, chat_format.best_paths(messages)))
    back = {r["tree"]["conv_id"]: [tuple(t) for t in r["turns"]] for r in written.collect()}
    assert back == {1: [("user", odd), ("assistant", odd)], 2: [("", "")]}
    tree = spark.createDataFrame([(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 3, 0.0)],
                                 "tree int, message_id int, parent_id int, score double")
    path = chat_format.best_paths(tree).orderBy("position").collect()
    assert [r["message_id"] for r in path] == [1, 3, 4]


def test_branches_of_long_and_odd_trees(spark):
    draw = random.Random(6)
    parents = {(0, k): k - 1 if k else None for k in range(150)}
    parents |= {(t, k): draw.randrange(k) if k else None for t in range(1, 6) for k in range(40)}
    parents |= {(6, 0): 99, (7, 0): None, (7, 1): 2, (7, 2): 1}  # a missing parent, and a circle beside a root
    scores = {m: float(draw.randrange(5)) for m in parents}
    rows = [(*m, parents[m], scores[m]) for m in parents]
    tree = spark.createDataFrame(rows, "tree int, message_id int, parent_id int, score double")
    expected = {}
    for t in range(8):
        paths = []
        for leaf in {k for u, k in parents if u == t} - {p for (u, _), p in parents.items() if u == t}:
            path = [leaf]
            while (above := parents[t, path[-1]]) is not None and (t, above) in parents:
                path.append(above)
            paths.append((-sum(scores[t, k] for k in path), leaf, path[::-1]))
        for rank, (_, leaf, path) in enumerate(sorted(paths)[:2], 1):
            expected |= {(t, leaf, rank, k, place): True for place, k in enumerate(path)}
    found = chat_format.best_paths(tree, per_tree=2).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == set(expected)


def test_empty_tables(docs):
    none = docs.filter("doc_id < 0").drop("size")
    assert exact_dedup.find_copies(none).count() == 0
    assert substring_dedup.drop_repeats(none).count() == 0
    assert ngram_join.near_duplicates(none).count() == 0
    assert mixing.mix(none.withColumn("size", mixing.word_count())).count() == 0
    assert quality_rules.judge_quality(none).count() == 0
    assert language_model.score(none.withColumn("training", F.lit(True))).count() == 0
    assert toxicity.score(none, toxicity.learn(none, none.withColumn("toxic", F.lit(1)))).count() == 0
    assert packing.pack(none.selectExpr("doc_id", "0L as start", "1L as length", "0L as ids_crc32")).count() == 0
