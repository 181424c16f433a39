"""The corpus operators against the tokenizer libraries, brute force and
known answers.  All texts are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from metaharvest.llm import chunks, fingerprints, jaccard_join, language_id, packing, piece_encoding, quality, token_counts, toxicity, vector_links, warc

random.seed(5)
PARTS = ["a", "B", " ", "  ", "\n", "\t", "é", "'s", "1", "!", "▁", "\xa0", "<|endoftext|>", "the", "\x1d", "ß", "😀", "\0", "_"]
ODD = ["", None, " ", "don't  stop\n now", "x " * 3000] + ["".join(random.choices(PARTS, k=random.randint(1, 14))) for _ in range(500)]


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def odd_texts(spark):
    return table(spark, list(enumerate(ODD)))


def test_token_counts_match_the_library(odd_texts):
    import tokenizers

    content = chunks.tokenizer_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_buffer(content)
    found = odd_texts.select("doc_id", token_counts.count(F.col("text"), content).alias("n")).collect()
    assert all(row.n == len(library.encode(ODD[row.doc_id] or "", add_special_tokens=False)) for row in found)


def test_pieces_match_the_library_and_decode(odd_texts):
    import sentencepiece

    content = chunks.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=content)
    encoded = odd_texts.select("doc_id", piece_encoding.encode(F.col("text"), content).alias("ids"))
    for row in encoded.select("*", piece_encoding.decode(F.col("ids"), content).alias("text")).collect():
        ids = library.encode(ODD[row.doc_id] or "")
        assert row.ids == ids and row.text == library.decode(ids)


def test_packing_keeps_every_token(odd_texts):
    import tokenizers

    library = tokenizers.Tokenizer.from_buffer(chunks.tokenizer_file("word_bpe_49k.json"))
    pieces, sequences = {}, {}
    for row in packing.pack_documents(odd_texts).collect():
        pieces.setdefault(row.doc_id, []).append((row.piece, row.start, row.length, row.ids_crc32))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc, text in enumerate(ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        cut = [ids[i : i + 2048] for i in range(0, len(ids), 2048)]
        assert sorted(pieces[doc]) == [(k, 2048 * k, len(c), zlib.crc32(struct.pack(f"<{len(c)}I", *c))) for k, c in enumerate(cut)]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_packing_of_nothing(spark):
    assert packing.pack_documents(table(spark, [])).count() == 0


def words(count, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def edited_copies():
    """Texts with copies of growing distance, short ones, ties and odd rows."""
    rows = [None, "", " \n", "one two", "ONE two", "one two", "a b c d e"]
    for base in range(6):
        text = words(80 + 15 * base, base)
        for edits in range(0, 12):
            copy = list(text)
            for k in range(edits):
                copy[(k * 17 + edits) % len(copy)] = f"edit{edits}x{k}"
            rows.append(" ".join(copy))
    return rows


def shingles(text):
    found = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def test_jaccard_join_finds_the_same_components_as_all_pairs(spark):
    texts = edited_copies()
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    docs = table(spark, [(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    found = jaccard_join.link_documents(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(i, len(sets[i]), label[i]) for i in range(len(texts))]
    kept = jaccard_join.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(label))


def test_outlines_tell_unrelated_texts_apart_and_lose_no_link(spark):
    texts = [*edited_copies()[7:], " ".join(words(5000, 40)), " ".join(words(4000, 40))]
    outlines = table(spark, list(enumerate(texts))).select("doc_id", "text", jaccard_join.outline("text").alias("outline"))
    a, b = (outlines.select(*(F.col(c).alias(f"{c}_{side}") for c in outlines.columns)) for side in "ab")
    link, may = jaccard_join.similar("text_a", "text_b"), jaccard_join.may_link("outline_a", "outline_b")
    found = a.join(b, F.col("doc_id_a") < F.col("doc_id_b")).select("doc_id_a", "doc_id_b", link.alias("link"), may.alias("may")).collect()
    assert (len(texts) - 2, len(texts) - 1, True, True) in found
    assert all(row.may for row in found if row.link)
    assert not any(row.may for row in found if not shingles(texts[row.doc_id_a]) & shingles(texts[row.doc_id_b]))
    assert all(len(row.outline) < len(row.text) / 10 for row in outlines.collect())


def test_jaccard_join_links_sets_that_differ_only_from_the_first_of_their_group(spark):
    middle = [words(12, 10_000 + k) for k in range(400)]
    copies = [middle, [[*w[:-1], "last"] for w in middle], [["first", *w[1:]] for w in middle]]
    # Made-up texts; the three of each kind are in different partitions.
    parts = [table(spark, [(3 * k + i, " ".join(w)) for k, w in enumerate(texts)]) for i, texts in enumerate(copies)]
    found = jaccard_join.link_documents(parts[0].union(parts[1]).union(parts[2])).collect()
    assert [r for r in found if r.component_id != r.doc_id // 3 * 3] == []


@pytest.mark.parametrize("joined", [1_000_000, 40])
def test_links_joined_in_tasks_give_the_components(spark, monkeypatch, joined):
    monkeypatch.setattr(jaccard_join, "LINKS_JOINED", joined)
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(-60, 0)] + [(rng.randrange(1, 150), rng.randrange(1, 150)) for _ in range(70)]
    smallest = {end: end for link in links for end in link}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = jaccard_join._components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((row.set, row.component) for row in found) == sorted(smallest.items())
    nothing = spark.createDataFrame([], "a long, b long")
    assert jaccard_join._components(nothing).count() == 0


def test_jaccard_join_with_missing_ids(spark):
    text = words(60, 77)
    near, alone = " ".join([*text[:-1], "changed"]), " ".join(words(60, 78))
    docs = table(spark, [(None, " ".join(text)), (4, " ".join(text)), (7, near), (None, alone), (None, None)])
    found = jaccard_join.link_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in found) == [(0, 0, 0, True), (0, 56, 0, True), (0, 56, 4, False), (4, 56, 4, True), (7, 56, 4, False)]
    kept = jaccard_join.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, alone), (4, " ".join(text))]


def test_fingerprints(spark):
    texts = ["", None, *(" ".join(words(40 + 60 * k, k)) for k in range(12))]
    texts += [texts[-1], texts[-1] + " and more words than before"]
    rows = table(spark, list(enumerate(texts))).select("doc_id", fingerprints.sketch(F.col("text")).alias("s")).collect()
    held = {r.doc_id: r.s for r in rows}
    pairs = table(spark, [(i, held[i], held[j], j) for i in held for j in held], "i int, a array<long>, b array<long>, j int")
    a, b = F.col("a"), F.col("b")
    for r in pairs.select("i", "j", fingerprints.resemblance(a, b).alias("r"), fingerprints.distinct_shingles(a).alias("n"), fingerprints.containment(a, b).alias("c")).collect():
        x, y = shingles(texts[r.i]), shingles(texts[r.j])
        assert abs(r.r - (len(x & y) / len(x | y) if x | y else 1)) < 0.12
        assert abs(r.n - len(x)) <= 0.25 * len(x)
        assert abs(r.c - (len(x & y) / len(x) if x else 0)) < 0.3


def test_next_document_goes_round(spark):
    docs = table(spark, [(i * i, f"text {i}") for i in range(50)]).select("doc_id", "text")
    found = {r.doc_id: r.next_text for r in fingerprints.with_next_document(docs).collect()}
    assert found == {i * i: f"text {(i - 1) % 50}" for i in range(50)}


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 300_000
    rows = [(1, "http://a.example/", long), (2, "u", long), (3, None, None), (4, "u", "x" * 999), (5, "u", "x" * 999), (6, "u", ""), (7, "a\nb", "WARC/1.1\r\n\r\n")]
    files = warc.write(table(spark, rows, "page_id long, url string, html string"), str(tmp_path)).checkpoint()
    for path in tmp_path.glob("*.warc.gz"):
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
    found = {}
    for r in warc.read(files, str(tmp_path)).orderBy("page_id", "chunk").collect():
        found.setdefault(r.page_id, []).append(r)
    for page, _, html in rows:
        data, last = (html or "").encode(), found[page][-1]
        assert last.last and last.payload_bytes == len(data) and last.payload_digest == hashlib.sha1(data).hexdigest()
        assert (last.record_type, last.refers_to) == (("revisit", 2) if page == 1 else ("response", None))
        assert page == 1 or b"".join(r.content for r in found[page]) == data


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(120, 32))
    vectors = np.concatenate([base, base[:40] + rng.normal(scale=0.1, size=(40, 32)), base[0] + rng.normal(scale=0.12, size=(60, 32))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [1.0]), (904, [])]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = {r.vec_id: r for r in vector_links.link_vectors(table(spark, rows, "vec_id long, embedding array<float>")).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(900, 905))


def between(a, b, cosine):
    """A unit vector with this cosine to ``a``, towards ``b``."""
    side = b - (a @ b) * a
    return cosine * a + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


def test_vector_links_leave_dense_groups(spark):
    rng = np.random.default_rng(8)
    a, c, other, *noise = (x / np.linalg.norm(x) for x in rng.normal(size=(83, 32)))
    copies = [a] * 20 + [between(a, other, 0.96)] * 20
    # Two groups of nearly equal vectors, and copies that link with nothing else.
    near = [v + 0.002 * x for v, x in zip([c] * 40 + [between(c, other, 0.96)] * 40, noise, strict=True)]
    vectors = np.array([*copies, *near, other, other], np.float32)
    found = {r.vec_id: r for r in vector_links.link_vectors(table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")).collect()}
    expected = [(39, 0)] * 40 + [(79, 40)] * 80 + [(1, 120)] * 2
    assert [(found[i].n_links, found[i].component_id) for i in range(len(vectors))] == expected


def test_vector_links_missed_beside_a_large_group_are_found(spark, monkeypatch):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(31, 32))
    vectors = np.concatenate([base[:1].repeat(600, 0), base[1:].repeat(2, 0)]) + rng.normal(scale=0.01, size=(660, 32))
    search = vector_links._neighbours
    # The search finds the large group only, and the audits see a part of the pairs.
    monkeypatch.setattr(vector_links, "_neighbours", lambda ordered: search(ordered).where("a < 600"))
    monkeypatch.setattr(vector_links, "QUERIES", 200)
    monkeypatch.setattr(vector_links, "MOST_AUDITS", 2)
    found = {r.vec_id: r for r in vector_links.link_vectors(table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")).collect()}
    assert [(found[i].n_links, found[i].component_id) for i in range(660)] == [(599, 0)] * 600 + [(1, i // 2 * 2) for i in range(600, 660)]


def test_language_is_recognised():
    texts = {"en": "the cat sat on the mat with another cat ", "de": "die Katze saß auf der Matte und schlief ", "fr": "le chat était assis sur le tapis avec "}
    rows = [(text * (1 + k % 3), name) for k in range(40) for name, text in texts.items()]
    model = language_id.train([t for t, _ in rows], [n for _, n in rows])
    assert [model.predict(text)[0] for text in texts.values()] == list(texts)
    assert model.predict(None) == model.predict("12 ?!") == ("und", 0.0)


def test_misspelled_terms_and_stems_are_found():
    automaton = toxicity.LexiconAutomaton({"moron$": 3.0, "scum$": 2.0, "lowei": 1.0})
    assert automaton.match("moron") == (3.0, 0)
    assert {automaton.match(w) for w in ("morron", "mron", "moran", "moronx")} == {(3.0, 1)}
    assert automaton.match("loweischaft") == (1.0, 0)
    assert automaton.match("scun") is automaton.match("lowe") is automaton.match("") is automaton.match("maroon") is None
    text = 'he wrote "what a moron" there'
    start = text.index("moron")
    assert toxicity.in_quotation(text, start, start + 5) and not toxicity.in_quotation("you moron", 4, 9)


@pytest.mark.parametrize(("job", "label"), [(toxicity.document_toxicity, "toxic"), (quality.document_quality, "quality")])
def test_classifiers_on_held_out_rows(spark, sf001, job, label):
    found = job(spark, sf001).join(spark.read.parquet(os.path.join(sf001, "labels.parquet")), "doc_id").where("held_out")
    right, total = found.agg(F.count_if(F.col("predicted") == F.col(label)), F.count("*")).first()
    assert right >= 0.93 * total
