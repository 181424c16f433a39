"""Collocations, ranked search and quality rules against plain brute-force
readings of their definitions.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from metaharvest.llm import collocations, quality_rules, ranked_search

TO_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD = [None, "", "  ", ".,;", "\n\n", "É é É", "a\tb  a b\n", "A B. a b", "x" * 5000, "und ß c"]


def texts(count: int, seed: int) -> list[str | None]:
    """Short sentences over few words, so that phrases, lines and copies repeat."""
    draw = random.Random(seed)
    words = ["the", "The", "of", "cat", "sat", "on", "mat", "straße", "Ärger", "x1", "-", "$5"]
    found = [" ".join(draw.choices(words, k=draw.randint(1, 40))) + draw.choice([".", "\n", "; the cat sat", "!\n\nA line of text."]) for _ in range(count)]
    return [*found, *found[:20], *ODD]


def phrases_of(docs, least, most):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        group = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(TO_LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            group.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, group in counts.items():
        frequent = {p: a for p, a in group.items() if a >= least and len(p) > 1}
        best = []
        for phrase, a in frequent.items():
            if any(n >= a and len(o) > len(phrase) and any(o[i : i + len(phrase)] == phrase for i in range(len(o))) for o, n in frequent.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (group[phrase[:k]] * group[phrase[k:]]), k) for k in range(1, len(phrase)))
            best.append((-score, -a, " ".join(phrase).encode(), group[phrase[:k]], group[phrase[k:]]))
        for i, (score, a, phrase, l, r) in enumerate(sorted(best)[:most]):
            rows.append((lang, i + 1, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("held", [600_000, 50])
def test_collocations_match_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(collocations, "HELD", held)
    monkeypatch.setattr(collocations, "CHUNK", held)
    draw = random.Random(1)
    docs = [(draw.choice(["en", "de", None, "und"]), text) for text in texts(300, 2)]
    table = spark.createDataFrame([(*row, 1) for row in docs], "lang string, text string, words int")
    for least, most in ((5, 2000), (12, 7)):
        found = collocations.collocations(table, least=least, most=most).collect()
        assert sorted(map(tuple, found)) == phrases_of(docs, least, most)


def test_infrequent_phrases_let_through_by_the_bitmap_do_not_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BITS", 64)
    docs = [("en", text) for text in texts(200, 3)]
    found = collocations.collocations(spark.createDataFrame(docs, "lang string, text string"), least=8).collect()
    assert sorted(map(tuple, found)) == phrases_of(docs, 8, 2000)


def test_rare_phrases_of_frequent_words_are_not_written_out(spark):
    draw = random.Random(4)
    docs = [("en", " ".join(draw.choices([f"w{k}" for k in range(20)], k=400)) + ". the cat sat on") for _ in range(60)]
    relation = spark.createDataFrame(docs, "lang string, text string").selectExpr("lang as group", "cast(text as binary) as text")
    words = b"\xff" * 8
    likely = collocations.likely_extended(relation, words, 3, 40, 24_000)
    found = collocations.count_extended(relation, words, 3, likely).groupBy("phrase").sum("n").collect()
    assert {("the cat sat", 60), ("cat sat on", 60)} <= set(map(tuple, found))
    assert len(found) < 500 < collocations.count_extended(relation, words, 3).select("phrase").distinct().count()


def test_collocations_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.collocations(empty).collect() == []


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER))


def ranking(docs, queries, most):
    read = [(key, Counter(words_of(text))) for key, text in docs if key is not None]
    read = [(key, held, sum(held.values())) for key, held in read if held]
    length = sum(n for *_, n in read)
    frequency = Counter(w for _, held, _ in read for w in held)
    rows = []
    for query, text in queries:
        scores = []
        for key, held, n in read:
            m = 25 + 75 * n * len(read) // length
            score = sum(
                math.floor(1000 * math.log((2 * len(read) + 2) / (2 * frequency[w] + 1))) * (10**9 * held[w] // (1000 * held[w] + 8 * m))
                for w in words_of(text)
            )
            if score > 0:
                scores.append((-score, key))
        rows += [(query, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scores)[:most])]
    return sorted(rows)


@pytest.mark.parametrize("postings", [1_000_000, 100])
def test_ranked_search_matches_brute_force(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)
    docs = [*enumerate(texts(300, 4)), (7, "the cat repeats an id"), (None, "the cat without an id")]
    queries = [(1, "the cat sat, the CAT"), (2, "straße x1"), (3, None), (4, "..."), (5, "unknown words"), (6, "é É ärger 5")]
    table = spark.createDataFrame([(*row, 3) for row in docs], "doc_id long, text string, score int").repartition(5)
    items = spark.createDataFrame(queries, "item_id long, text string")
    for most in (10, 3):
        found = ranked_search.search(table, items, "doc_id", "text", "item_id", "text", most).collect()
        assert sorted(map(tuple, found)) == ranking(docs, queries, most)


def test_queries_in_several_groups_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 600)
    docs = list(enumerate(texts(50, 5)))
    queries = [(i, text) for i, text in enumerate(texts(10, 6)[:10])]
    table, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string")
    found = ranked_search.search(table, items, "doc_id", "text", "item_id", "text").collect()
    assert sorted(map(tuple, found)) == ranking(docs, queries, 10)
    assert ranked_search.search(table.limit(0), items, "doc_id", "text", "item_id", "text").collect() == []
    assert ranked_search.search(table, items.limit(0), "doc_id", "text", "item_id", "text").collect() == []


def measured(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + j for i in range(len(words) - 7) for j in range(8) if windows[tuple(words[i : i + 8])] > 1}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_measures_match_brute_force(spark):
    given = [*texts(200, 7), "a b c d e f g h " * 3, "a b c d e f g h i a b c d e f g h", "one\nOne\none \none\n", "<p>50 % of #1 & $2</p>"]
    table = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    found = table.select("doc_id", quality_rules.measures(table.text).alias("m")).collect()
    assert {row.doc_id: tuple(row.m)[:5] for row in found} == {i: measured(text) for i, text in enumerate(given)}


def test_boilerplate_lines_and_depleted_documents(spark):
    draw = random.Random(8)

    def fresh(count):
        return " ".join(f"w{draw.randrange(10**9)}" for _ in range(count))

    notice = "Please accept all 12 cookies before you read on, thank you very much indeed for that"
    rows = [(i, "a", f"{notice.upper() if i % 2 else notice}\n{fresh(10)}", "boilerplate") for i in range(30)]
    rows += [(100 + i, "a", f"{notice.replace('12', '77')}\n{fresh(60)}", "long") for i in range(5)]
    rows += [(200 + i, "b", f"{notice}\n{fresh(10)}", "other host") for i in range(5)]
    copy = fresh(30)
    rows += [(300 + i, None, copy, "copies") for i in range(50)]
    rows += [(400, "a", None, "missing"), (401, "a", "", "empty"), (402, "a", "short", "short")]
    table = spark.createDataFrame(rows, "doc_id long, host string, text string, line string").repartition(4)
    found = {row.doc_id: row for row in quality_rules.judge(table, "doc_id", "text", "host", least_left=50).collect()}
    assert len(found) == len(rows)
    for key, _, _, kind in rows:
        row = found[key]
        if kind == "boilerplate":
            assert row.kept == (row.boilerplate_words == 0)
        else:
            assert row.kept == (kind in ("long", "other host", "copies")), kind
        assert row.base_failed == (kind in ("missing", "empty", "short"))
    assert sum(row.kept for key, row in found.items() if key < 30) == 1
    assert quality_rules.judge(table.limit(0), "doc_id", "text", "host").collect() == []
