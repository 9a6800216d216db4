import random
import re

from larder.llm.secrets import RULES, Rule, find_secrets, trigram_query


def brute_force(text):
    spans = []
    for order, (kind, rule) in enumerate(RULES.items()):
        spans += [(m.start(), order, kind, m.end()) for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m[rule.group]) >= rule.min_chars]
    return [(start, kind, stop) for start, _, kind, stop in sorted(spans)]


def found_in(spark, texts):
    table = spark.createDataFrame([(k, t, "same") for k, t in enumerate(texts)], "doc_id int, text string, kinds string")
    return {r.doc_id: [(s.start, s.kind, s.stop) for s in r.spans] for r in find_secrets(table).collect()}


def test_queries_name_what_a_match_cannot_lack():
    assert trigram_query(r"AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    assert trigram_query(r"[0-9a-f]{32,}") == {frozenset()}
    assert trigram_query(r"(?i)(token|api_?key)\x20*=x") == {frozenset({"tok", "oke", "ken"}), frozenset({"api", "pik", "ike", "key"}), frozenset({"api", "pi_", "i_k", "_ke", "key"})}
    assert trigram_query(r"ab(c|d.)(xyz)+") == {frozenset({"xyz"})}
    assert trigram_query(r"a?b?c?") == {frozenset()}


# All credentials below are made up for these tests.
def test_equals_brute_force(spark):
    r = random.Random(5)
    parts = ["password", "PassWd", "secret", "api_key", "apikey", "ToKeN", "=", ":", " ", '"', "'", "AKIA", "AKIA0123456789AB", "0a1b2c3d" * 4, "beef", "short", "longenough1", "é", "😀", "\n", "ghp_" + "a1" * 18, "xoxb-" + "1234567890" * 2, "-----BEGIN RSA PRIVATE KEY-----"]
    texts = ["".join(r.choices(parts, k=r.randrange(30))) for _ in range(400)]
    found = found_in(spark, texts)
    assert {k: brute_force(t) for k, t in enumerate(texts)} == found
    assert {kind for spans in found.values() for _, kind, _ in spans} == set(RULES)


def test_odd_rows(spark):
    many = "token=abcdefgh " * 3000
    texts = [None, "", "token=secret:abcdefghij", "K" + many, "x" * 300_000, "token: abcdefgh", "token: abcdefgh"]
    assert found_in(spark, texts) == {k: brute_force(t) for k, t in enumerate(texts)}
    empty = spark.createDataFrame([], "doc_id int, text string")
    assert find_secrets(empty).count() == 0
    only_full = find_secrets(spark.createDataFrame([(None, "ab12")], "doc_id int, text string"), rules={"digits": Rule("[0-9]+")}).collect()
    assert [(r.doc_id, [tuple(s) for s in r.spans]) for r in only_full] == [(None, [(2, "digits", 4)])]
