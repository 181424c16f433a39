"""Column functions and operators on small handmade rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from metaharvest.functions.datestamps import canonical_datestamp, datestamp_granularity, parse_datestamp, parse_until
from metaharvest.operators import sets as set_ops
from metaharvest.plans.catalog import normalize_url
from metaharvest.plans.harvest import upsert


def test_datestamp_forms(spark):
    cases = [
        ("2024-01-01", dt.datetime(2024, 1, 1), "day"),
        ("2024-01-01T10:20:30Z", dt.datetime(2024, 1, 1, 10, 20, 30), "second"),
        ("2024-01-01 10:20:30", dt.datetime(2024, 1, 1, 10, 20, 30), "second"),
        ("2024-01-01T10:20:30.1234567Z", dt.datetime(2024, 1, 1, 10, 20, 30, 123456), "second"),
        ("2024-02-30", None, None),
        ("2024-01-01T25:00:00Z", None, None),
        ("2024-01-01Z", None, None),
        ("", None, None),
        ("01/02/2024", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "d string")
    got = df.select(parse_datestamp("d").alias("ts"), datestamp_granularity("d").alias("g")).collect()
    assert [(r.ts, r.g) for r in got] == [(c[1], c[2]) for c in cases]
    row = df.limit(2).select(canonical_datestamp(parse_datestamp("d")).alias("c"), parse_until("d").alias("u")).collect()
    assert [r.c for r in row] == ["2024-01-01T00:00:00Z", "2024-01-01T10:20:30Z"]
    assert row[0].u == dt.datetime(2024, 1, 1, 23, 59, 59) and row[1].u == dt.datetime(2024, 1, 1, 10, 20, 30)


def test_set_predicates_follow_sql_nulls(spark):
    rows = [(1, ["a", "b"]), (2, ["a"]), (3, []), (4, None), (5, ["a", "a"]), (6, ["c"])]
    df = spark.createDataFrame(rows, "id int, sets array<string>")
    contain = {r.id for r in df.where(set_ops.contains_all(F.col("sets"), ["a", "b"])).collect()}
    within = {r.id for r in df.where(set_ops.within(F.col("sets"), ["a", "b"])).collect()}
    overlap = {r.id for r in df.where(set_ops.overlaps(F.col("sets"), ["b", "c"])).collect()}
    assert contain == {1}
    assert within == {1, 2, 3, 5}
    assert overlap == {1, 6}


def test_upsert_batch_wins_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [("k1", 1, dt.datetime(2024, 5, 1)), ("k2", 1, dt.datetime(2024, 1, 1)), ("K1 ", 1, dt.datetime(2024, 1, 1))],
        "identifier string, v int, datestamp timestamp_ntz",
    )
    batch = spark.createDataFrame(
        [("k1", 2, dt.datetime(2024, 1, 1), 10), ("k1", 3, dt.datetime(2024, 2, 1), 5), ("k3", 4, dt.datetime(2024, 1, 1), 7)],
        "identifier string, v int, datestamp timestamp_ntz, change_id long",
    )
    once = upsert(target, batch, order=("datestamp", "change_id"))
    rows = {r.identifier: r.v for r in once.collect()}
    # The latest batch row replaces k1 although the stored row is newer;
    # keys differing in case or blanks stay separate.
    assert rows == {"k1": 3, "k2": 1, "K1 ": 1, "k3": 4}
    twice = upsert(once, batch, order=("datestamp", "change_id"))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_url_normalisation(spark):
    cases = [
        ("  HTTPS://Repo.Example/OAI/ ", "https://repo.example/OAI"),
        ("http://a.example", "http://a.example"),
        ("ftp://b.example/x//", "ftp://b.example/x/"),
        ("not a url", "not a url"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "u string")
    assert [r.n for r in df.select(normalize_url(F.col("u")).alias("n")).collect()] == [c[1] for c in cases]


def test_column_mapping_checks_and_unmapped_tables(spark, sf001):
    import pytest

    from metaharvest.plans.local_copy import local_copy, map_columns

    records = local_copy(spark, sf001)
    with pytest.raises(ValueError):
        map_columns(records, {"x": "title"})
    with pytest.raises(TypeError):
        map_columns(records, {"x": "datestamp"}, {"x": "string"})
    assert map_columns(records, {"foo": None}).count() == 0
    typed = map_columns(records, {"id": "identifier", "n": None}, {"n": "bigint"})
    assert dict(typed.dtypes) == {"id": "string", "n": "bigint"}


def _python_datestamp(text):
    """Independent reading of a datestamp: day form, or day, T or blank,
    time, optional fraction (kept to microseconds), optional Z."""
    import re

    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d+))?Z?)?", text)
    if not m or not text.isascii():
        return None
    y, mo, d, hh, mi, ss, frac = m.groups()
    try:
        return dt.datetime(
            int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0), int((frac or "0")[:6].ljust(6, "0"))
        )
    except ValueError:
        return None


def test_datestamp_parser_matches_independent_reading(spark):
    import random

    rng = random.Random(11)
    pieces = ["2024", "2023", "0999", "-", "01", "02", "13", "29", "30", "31", "T", " ", "t", "00", "23", "24", "59",
              "60", ":", ".", "5", "123456789", "Z", "z", "+01:00", ""]
    samples = []
    for _ in range(300):
        y, m, d = rng.choice(["2024", "2023", "1999"]), f"{rng.randint(0, 13):02d}", f"{rng.randint(0, 32):02d}"
        base = f"{y}-{m}-{d}"
        if rng.random() < 0.6:
            base += rng.choice(["T", " ", "t"]) + f"{rng.randint(0, 24):02d}:{rng.randint(0, 60):02d}:{rng.randint(0, 60):02d}"
            base += rng.choice(["", "", ".5", ".123456789", "."]) + rng.choice(["", "Z", "Z", "+01:00", "z"])
        samples.append(base)
    samples += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 8))) for _ in range(300)]
    df = spark.createDataFrame([(s,) for s in samples], "d string")
    got = [r.ts for r in df.select(parse_datestamp("d").alias("ts")).collect()]
    assert got == [_python_datestamp(s) for s in samples]


def test_similar_pairs_make_each_set_once_and_miss_none(spark):
    import itertools
    import random

    from metaharvest.operators.similarity import similar_pairs

    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    sets = [rng.sample(words, rng.randint(1, 12)) for _ in range(60)]
    sets += [s[:-1] for s in sets if len(s) > 9] + [s + ["extra"] for s in sets if len(s) > 3] + sets[:30] + [[], sets[0][::-1]]
    rows = [(f"k{i:03}", i % 3, tokens) for i, tokens in enumerate(sets)]
    made = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            made.add(len(frame))
            yield frame

    table = spark.createDataFrame(rows, "key string, repo int, tokens array<string>").repartition(4)
    got = similar_pairs(table.mapInPandas(count, table.schema), "key", "tokens", 0.8, group="repo").collect()
    assert made.value == len(rows)

    expected = {}
    for (a, repo_a, x), (b, repo_b, y) in itertools.combinations(rows, 2):
        likeness = len(set(x) & set(y)) / max(1, len(set(x) | set(y)))
        if repo_a != repo_b and likeness >= 0.8:
            expected[a, b] = likeness
    found = {(r.key_a, r.key_b): r.similarity for r in got}
    assert len(found) == len(got) and found.items() <= expected.items()
    assert {pair for pair, likeness in expected.items() if likeness >= 0.9} <= found.keys()
    assert min(expected.values()) < 0.9 < max(expected.values()) == 1.0
