"""The clauses are made up for the tests; "grobnix" stands for any insult."""

from collections import defaultdict

import pytest

from payrank.llm.toxicity import CLAUSE_END, TOKEN, Strengths, clause_features, read_clause

INSULTS = defaultdict(float, {"grobnix": 4.0})


@pytest.mark.parametrize(("clause", "readings"), [
    ("you are a grobnix", ["aimed insult"]),
    ("grobnix, all of you", ["aimed insult"]),
    ("what a grobnix", ["insult"]),
    ("a grobnix and a grobnix", ["insult", "insult"]),
    # a negation reaches three words, and no further than the next break
    ("you are not a complete grobnix", ["softened insult"]),
    ("you are not welcome, grobnix", ["aimed insult"]),
    ("you are not welcome in here any more you grobnix", ["aimed insult"]),
    ("not clever but a grobnix", ["insult"]),
    # reported speech reaches to the end of the clause, and not backwards
    ("she said: you are always late, grobnix", ["softened insult"]),
    ("you grobnix said so", ["aimed insult"]),
    ("shoot every foreigner", ["aimed threat"]),
    ("we will burn it down", ["threat"]),
    ("don't hurt him", ["softened threat"]),
    ("they wrote that we should kill them", ["softened threat"]),
    ("kill it, you there", ["threat"]),
    ("you grobnix i will hurt you", ["aimed insult", "aimed threat"]),
    ("you are not here", []),
    ("", []),
])
def test_readings(clause, readings):
    assert read_clause(TOKEN.findall(clause), INSULTS) == readings


def test_clauses_are_read_one_by_one():
    assert CLAUSE_END.split("he said so. grobnix") == ["he said so", " grobnix"]
    features = clause_features("he said so. you grobnix! not\na grobnix", Strengths({"grobn": 4.0}))
    assert [round(f, 3) for f in features] == [1, 0.693, 0.693, 0, 0, 0, 0, 4]
    assert clause_features("", Strengths({})) == [1, 0, 0, 0, 0, 0, 0, 0]
