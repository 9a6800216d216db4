"""Secrets such as passwords and keys in texts, found through an index of trigrams."""

from __future__ import annotations

import re
from collections.abc import Mapping
from re import _constants as kinds
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.state import read_table
from larder.session import scratch_root


class Rule(NamedTuple):
    """What a kind of secret looks like. A match counts only if its ``group`` has ``min_chars`` characters."""

    pattern: str
    group: int = 0
    min_chars: int = 0


RULES = {
    "assign": Rule(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": Rule(r"AKIA[A-Z0-9]+", 0, 16),
    "hex": Rule(r"[0-9a-f]{32,}"),
    "private_key": Rule(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    "github": Rule(r"gh[opsu]_[A-Za-z0-9]{36}"),
    "slack": Rule(r"xox[abprs]-[0-9A-Za-z-]{20,}"),
}
# Strings that one stretch of a pattern may stand for, before it is cut into two.
MAX_STRINGS = 64
# Matches placed in one go; it bounds what a text with very many matches copies.
BLOCK = 512

# Alternatives, each a set of trigrams that a match can't lack.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])


def simplest(query: Query) -> Query:
    """The query without alternatives that another one covers."""
    return frozenset(q for q in query if not any(other < q for other in query))


def both(a: Query, b: Query) -> Query:
    return simplest(frozenset(x | y for x in a for y in b))


def strings_of(items) -> set[str] | None:
    """All strings that a part of a pattern matches, if they are few."""
    found = {""}
    for kind, value in items:
        if kind is kinds.LITERAL:
            more = {chr(value)}
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            more = {chr(v) for _, v in value}
        elif kind is kinds.SUBPATTERN:
            more = strings_of(value[3])
        elif kind is kinds.BRANCH:
            parts = [strings_of(branch) for branch in value[1]]
            more = None if None in parts else set().union(*parts)
        elif kind is kinds.MAX_REPEAT and value[1] <= 3:
            once = strings_of(value[2])
            more = None if once is None else set().union(*(powers_of(once, n) for n in range(value[0], value[1] + 1)))
        else:
            return None
        if more is None or len(found) * len(more) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def powers_of(strings: set[str], n: int) -> set[str]:
    out = {""}
    for _ in range(n):
        out = {a + b for a in out for b in strings}
    return out


def trigrams_in(strings: set[str]) -> Query:
    return simplest(frozenset(frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in strings))


def query_of(items) -> Query:
    """Trigrams, in lower case, that every match of a parsed pattern holds."""
    query, run = ANYTHING, {""}
    for item in items:
        more = strings_of([item])
        if more is not None and len(run) * len(more) <= MAX_STRINGS:
            run = {a + b for a in run for b in more}
            continue
        query, run = both(query, trigrams_in(run)), more or {""}
        kind, value = item
        if more is None and kind is kinds.SUBPATTERN:
            query = both(query, query_of(value[3]))
        elif more is None and kind is kinds.BRANCH:
            query = both(query, simplest(frozenset().union(*(query_of(branch) for branch in value[1]))))
        elif more is None and kind is kinds.MAX_REPEAT and value[0] > 0:
            query = both(query, query_of(value[2]))
    return both(query, trigrams_in(run))


def trigram_query(pattern: str) -> Query:
    return query_of(parser.parse(pattern))


def text_name(text: Column) -> Column:
    return F.xxhash64(text)


def postings(text: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of ``text``: one row for each of the trigrams and each different text that holds it.

    Texts go by a 64-bit name. Should two share one, both are looked through, so nothing is lost.
    """
    low = text.select(text_name(F.col("text")).alias("name"), F.lower("text").alias("low"))
    held = low.select("name", F.posexplode(F.array(*[F.contains("low", F.lit(t)) for t in trigrams])).alias("trigram", "held"))
    return held.where("held").select("trigram", "name")


def candidates(index: DataFrame, queries: Mapping[str, Query], trigrams: list[str]) -> DataFrame:
    """Names of the texts that a rule's query finds in the index, with the kinds of these rules."""
    found = index.groupBy("name").agg(F.collect_set("trigram").alias("held"))

    def fits(query: Query) -> Column:
        every = [F.size(F.array_except(F.array(*[F.lit(trigrams.index(t)) for t in sorted(q)]), "held")) == 0 for q in query]
        return F.exists(F.array(*every), lambda fit: fit)

    kinds_found = F.array_compact(F.array(*[F.when(fits(query), F.lit(kind)) for kind, query in queries.items()]))
    return found.select("name", kinds_found.alias("kinds")).where(F.size("kinds") > 0)


def places(text: Column, rule: Rule) -> Column:
    """Start and stop of each match in characters, from the lengths of the matches and of what lies between them."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    row = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), found.alias("found"), counted.alias("counted"))
    spans = "array<struct<start:int,stop:int,ok:boolean>>"

    def place(state: Column, match: Column) -> Column:
        start = state["at"] + F.char_length(match["before"])
        stop = start + F.char_length(match["found"])
        span = F.struct(start.alias("start"), stop.alias("stop"), (F.char_length(match["counted"]) >= rule.min_chars).alias("ok"))
        return F.struct(stop.alias("at"), state["done"].alias("done"), F.concat(state["part"], F.array(span)).alias("part"))

    def state(at: Column, done: Column) -> Column:
        return F.struct(at.alias("at"), done.alias("done"), F.array().cast(spans).alias("part"))

    def place_block(before: Column, block: Column) -> Column:
        return F.aggregate(block, before, place, lambda s: state(s["at"], F.concat(s["done"], s["part"])))

    # The last piece has no match behind it.
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int")), lambda i: F.slice(F.slice(row, F.lit(1), F.size(found)), i * BLOCK + 1, F.lit(BLOCK)))
    placed = F.aggregate(blocks, state(F.lit(0), F.array().cast(spans)), place_block, lambda s: s["done"])
    return F.when(F.size(found) > 0, F.filter(placed, lambda s: s["ok"]))


NAMED = "array<struct<start:int,order:int,kind:string,stop:int>>"


def named(spans: Column, order: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["stop"].alias("stop")))


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Where each text holds something that looks like a secret.

    Each rule's pattern gives a Boolean query of trigrams that no match can lack. An inverted index lists the texts
    that hold each of these trigrams; only texts that fit a rule's query are searched with its pattern. Rules without
    such trigrams search all texts. Patterns have to mean the same in Java and Python.

    Matches of one kind don't overlap and are taken from left to right, before too short ones are dropped; kinds may
    overlap each other. A null text is empty. Each row is judged by itself, so null and repeated ids are fine; an empty
    table gives an empty result, and other columns are not read.

    Returns for each row the id and ``spans``: ``start``, ``kind`` and ``stop`` of each match, in characters, by start
    and then in the order of the rules.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    queries = {kind: trigram_query(rule.pattern) for kind, rule in rules.items()}
    indexed = {kind: query for kind, query in queries.items() if frozenset() not in query}
    trigrams = sorted({t for query in indexed.values() for q in query for t in q})
    if indexed:
        # As a stored table its size is known, so it is broadcast only where it is small.
        folder = scratch_root(spark, "secrets")
        candidates(postings(rows, trigrams), indexed, trigrams).write.parquet(folder)
        rows = rows.withColumn("name", text_name(F.col("text"))).join(spark.read.parquet(folder), "name", "left")
    spans = []
    for order, (kind, rule) in enumerate(rules.items()):
        searched = F.array_contains("kinds", kind) if kind in indexed else F.col("text").rlike(rule.pattern)
        spans.append(F.coalesce(F.when(searched, named(places(F.col("text"), rule), order, kind)), F.array().cast(NAMED)))
    found = F.transform(F.array_sort(F.concat(*spans)), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop")))
    return rows.select(F.col("id").alias(id), found.alias("spans"))


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def number_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """What looks like a secret in each document, with a digest of the three basic kinds."""
    basic = ("assign", "access", "hex")
    found = find_secrets(read_table(spark, root, "documents"))
    numbers = [number_of(kind).alias(f"n_{kind}") for kind in basic]
    digest = F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*basic))), 256)
    return found.select("doc_id", *numbers, digest.alias("base_sha256"), written(F.col("spans")).alias("spans"))
