"""Secret scans against Python's regular expressions. All secrets here are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from biblioflow.llm.secret_scan import GENERAL_RULES, ISSUED_RULES, SecretRule, find_secrets, running_totals, trigram_query

RULES = GENERAL_RULES + ISSUED_RULES
PARTS = ["password", "Token", "api_key", "APIKEY", " ", "  ", ":", "=", '"', "'", "abc", "AKIA", "ABCDEFGH123456789",
         "deadbeef" * 4, "é𝒳", "\n", "secret", ".", " the ", "xoxb-1234567890ab", "eyJ", "ghp_" + "a1" * 18,
         "-----BEGIN RSA PRIVATE KEY-----"]


def by_hand(text: str | None) -> list[tuple[str, int, int]]:
    found = [(m.start(), place, rule.kind, m.end()) for place, rule in enumerate(RULES)
             for m in re.finditer(rule.pattern, text or "", re.A) if len(m.group(rule.value)) >= rule.shortest]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_secrets_equal_a_plain_search(spark):
    r = random.Random(3)
    texts = ["".join(r.choice(PARTS) for _ in range(r.randint(0, 60))) for _ in range(200)]
    texts += [None, "", " ", "token=abcdefg " * 3000, "token=abcdefg " * 3000, "secret=token : abcdefghi"]
    rows = [(i if i % 50 else None, t, "kept", "old") for i, t in enumerate(texts)] + [(1, texts[1], "kept", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.key` string, secrets string")
    found = find_secrets(docs)
    assert found.columns == ["doc_id", "text", "a.key", "secrets"]
    found = found.collect()
    assert len(found) == len(rows)
    for row in found:
        assert [tuple(s) for s in row["secrets"]] == by_hand(row["text"])
    assert find_secrets(docs.limit(0)).count() == 0


def test_trigram_queries_hold_for_every_match():
    assert trigram_query("[0-9a-f]{24,}") == []
    assert trigram_query("(abcd|x?bcd)") == [frozenset({"bcd"})]
    assert trigram_query("ab(?:cd)+ef") == [frozenset({"abc", "bcd"})]
    r = random.Random(7)
    for rule in RULES:
        query = trigram_query(rule.pattern)
        for _ in range(300):
            text = "".join(r.choice(PARTS) for _ in range(30))
            if query and re.search(rule.pattern, text, re.A):
                assert any(all(t in text.lower() for t in alternative) for alternative in query)


def test_rules_can_be_given(spark):
    docs = spark.createDataFrame([(1, "badge no-17, badge no-1234")], "doc_id long, text string")
    found = find_secrets(docs, [SecretRule("badge", "no-([0-9]+)", 1, 3)]).first()["secrets"]
    assert [tuple(s) for s in found] == [("badge", 19, 26)]


def test_running_totals_of_long_and_short_arrays(spark):
    for n in (0, 1, 199, 200, 201, 1000):
        values = [i % 7 for i in range(n)]
        row = spark.createDataFrame([(values,)], "v array<int>").select(running_totals(F.col("v")).alias("t")).first()
        assert row["t"] == [sum(values[:i + 1]) for i in range(n)]
