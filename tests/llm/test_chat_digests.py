"""What is read back from formatted conversations, against plain Python."""

import hashlib

from payrank.llm.chat_format import conversation_digests


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_match_the_turns(spark):
    # chat turns made up for the test; some hold the format's own control strings
    control = "<|im_end|>\n<|im_start|>assistant\nok <\\| <|"
    turns = [
        (1, 0, "user", "Hello"), (1, 1, "assistant", "Hi."), (1, 2, "user", "Bye"), (1, 3, "assistant", "Bye."),
        (2, 1, "assistant", control), (2, 0, "user", control), (2, 2, "assistant", "\\"),
        (3, 0, "user", None), (3, 1, "assistant", None),
        (4, 0, "system", "Übung \U0001f600"), (4, 1, "assistant", "\U0001f600" * 3),
        (5, 0, "user", "only a question"),
    ]
    docs = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, tree string")
    found = {r["conv_id"]: r for r in conversation_digests(docs).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5]
    for conv, r in found.items():
        rows = [(role, text or "") for c, _, role, text in sorted(turns, key=lambda t: t[:2]) if c == conv]
        said = "".join(text for role, text in rows if role == "assistant")
        assert (r["n_turns"], r["loss_chars"]) == (len(rows), len(said))
        assert r["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for role, text in rows))
        assert r["loss_sha256"] == digest(said)
        assert r["formatted_chars"] >= sum(len(role) + len(text) for role, text in rows)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(none).count() == 0
