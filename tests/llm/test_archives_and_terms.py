"""Web archives, the source audit and lexical search on small invented rows, against plain Python versions of the same work."""

import base64
import datetime as dt
import gzip
import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from storelift.llm import divergence, lexical, warc
from storelift.llm.words import hash_words

LOWER = {i: i + 32 for i in range(65, 91)}
WRITTEN = dt.datetime(2024, 5, 6, 7, 8, 9)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# Payloads made up for the test: markers of the archive format, lone bytes of UTF-8, and line breaks at the ends.
PAYLOADS = [b"", None, b"\r\n\r\n", b"a\r\n", b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", b"\xc3", "é".encode() * 40_000,
            b"\r\n" * 30_000, bytes(range(256)) * 300, b"0\r\n\r\n", b"plain"]


def archive(spark, tmp_path, rows, **options):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "id long, uri string, payload binary"), path, WRITTEN)
    return path


def test_archives_read_back_every_payload(spark, tmp_path):
    rows = [(i, f"http://example.com/{i} ä", payload) for i, payload in enumerate(PAYLOADS)]
    found = {int(row["record_id"].split(":")[2]): row for row in warc.read_archives(spark, archive(spark, tmp_path, rows)).collect()}
    assert len(found) == len(PAYLOADS)
    for i, payload in enumerate(PAYLOADS):
        payload = payload or b""
        revisit = i == 1
        assert found[i]["problem"] is None
        assert found[i]["record_type"] == ("revisit" if revisit else "response")
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), digest(payload))
        assert found[i]["payload"] is None if revisit else bytes(found[i]["payload"]) == payload
        assert found[i]["target_uri"] == f"http://example.com/{i}%20%C3%A4"
    assert found[1]["refers_to"] == found[0]["record_id"]


def test_copies_refer_to_the_smallest_page(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "COMMON_SHARE", 2)
    long = b"x" * 100_000
    rows = [(9, None, b"a"), (4, None, b"a"), (None, None, b"a"), (4, None, b"a"), (7, None, b"b"), (8, None, b"b"), (None, "u", b"c"),
            (5, None, long), (5, None, long), (6, None, long)] + [(i, None, b"often") for i in range(20, 40)]
    records = warc.read_archives(spark, archive(spark, tmp_path, rows))
    found = records.select(warc.page_of_record("record_id"), "record_type", warc.page_of_record("refers_to"), "payload_bytes", "problem").collect()
    expected = [("9", "revisit", "4", 1), ("4", "response", None, 1), (None, "revisit", "4", 1), ("4", "response", None, 1), ("7", "response", None, 1),
                ("8", "revisit", "7", 1), (None, "response", None, 1), ("5", "response", None, 100_000), ("5", "response", None, 100_000),
                ("6", "revisit", "5", 100_000), ("20", "response", None, 5)] + [(str(i), "revisit", "20", 5) for i in range(21, 40)]
    assert Counter(tuple(row) for row in found) == Counter((*row, None) for row in expected)


def test_damaged_archives_are_told(spark, tmp_path):
    path = archive(spark, tmp_path, [(1, None, b"y" * 100_000), (2, None, b"short")])
    files = [os.path.join(path, name) for name in os.listdir(path) if name.endswith(".gz")]
    records = b"".join(gzip.open(name).read() for name in files).split(b"WARC/1.1")[1:]
    # Made up for the test: a lost segment, a changed payload, something that is no record, and a record cut short.
    damaged = [x for x in records if b"Segment-Number: 2" not in x]
    damaged = b"junk\r\n\r\nmore junk\r\n\r\n" + b"".join(b"WARC/1.1" + x.replace(b"short", b"shirt") for x in damaged)
    os.mkdir(tmp_path / "damaged")
    with gzip.open(tmp_path / "damaged" / "a.warc.gz", "wb") as file:
        file.write(damaged)
    with gzip.open(tmp_path / "damaged" / "b.warc.gz", "wb") as file:
        file.write(b"WARC/1.1\r\nWARC-Record-ID: <cut>\r\nWARC-Type: metadata\r\nContent-Length: 50\r\n\r\nonly this")
    found = warc.read_archives(spark, str(tmp_path / "damaged")).collect()
    assert sorted((row["record_type"] or "", row["problem"]) for row in found) == [
        ("", "no record"), ("metadata", "truncated record"), ("response", "missing segments"), ("response", "wrong digest")]


def test_archives_of_other_tools(spark, tmp_path):
    """Each record compressed by itself, and records that are no HTTP messages."""
    with open(tmp_path / "a.warc.gz", "wb") as file:
        for kind, block in (("warcinfo", b"software: none"), ("metadata", b""), ("resource", b"a\r\n\r\nb")):
            record = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nContent-Length: {len(block)}\r\n\r\n".encode()
            file.write(gzip.compress(record + block + b"\r\n\r\n"))
    found = {row["record_type"]: row for row in warc.read_archives(spark, str(tmp_path)).collect()}
    assert {kind: bytes(row["payload"]) for kind, row in found.items()} == {"warcinfo": b"software: none", "metadata": b"", "resource": b"a\r\n\r\nb"}
    assert found["metadata"]["record_id"] == "urn:metadata" and found["metadata"]["problem"] is None


def test_no_pages_give_no_records(spark, tmp_path):
    assert warc.read_archives(spark, archive(spark, tmp_path, [])).count() == 0


def words_of(text, pattern):
    return [word.translate(LOWER) for word in re.findall(pattern, text or "")]


def test_pointers_sort_like_the_terms():
    rng = np.random.default_rng(0)
    terms = ["".join(rng.choice(["a", "b", "é"], rng.integers(1, 12))) for _ in range(2000)] + ["a" * n for n in (7, 8, 9, 16, 63, 64, 65, 200, 200)] * 2
    data, start, end, _, _ = hash_words(pa.array([" ".join(terms)]), kinds=divergence.LETTERS)
    order, begins = divergence.sort_pointers(np.append(data, np.zeros(8, np.uint8)), start, end)
    ordered = [terms[i].encode() for i in order]
    assert ordered == sorted(ordered)
    assert np.flatnonzero(begins).tolist() == [i for i in range(len(ordered)) if i == 0 or ordered[i] != ordered[i - 1]]


@pytest.mark.parametrize("shard_terms", [1 << 20, 5])
def test_source_audit_matches_brute_force(spark, monkeypatch, shard_terms):
    monkeypatch.setattr(divergence, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 8)
    rng = np.random.default_rng(1)
    vocabulary = ["a", "B", "b", "Été", "x9y", "don't", "日本語", "long" * 30, "long" * 30 + "er"]
    rows = [(" ".join(rng.choice(vocabulary, rng.integers(0, 30))), str(rng.choice(["en", "fr"])), f"s{rng.integers(0, 4)}", 7) for _ in range(60)]
    rows += [(None, "en", "silent", 7), ("rare words", None, None, 7), ("", None, "s1", 7), rows[0], rows[0]]
    documents = spark.createDataFrame(rows, "text string, lang string, source string, value long")
    found = [tuple(row) for row in divergence.audit_sources(documents, min_documents=3, top=2).collect()]
    uses, held = {}, {}
    for text, lang, source, _ in rows:
        terms = words_of(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        uses.setdefault((lang or "", source or ""), Counter()).update(terms)
        held.setdefault(lang or "", Counter()).update(set(terms))
    expected = []
    for lang, documents_with in held.items():
        kept = [term for term, n in documents_with.items() if n >= 3]
        sources = {source: counts for (x, source), counts in uses.items() if x == lang}
        shares = {}
        for source, counts in [*sources.items(), (None, sum(sources.values(), Counter()))]:
            total = sum(counts[term] for term in kept)
            shares[source] = {term: 1 + 1_000_000_000 * (counts[term] + 2) // (total + 2 * len(kept)) for term in kept}
        def differ(p, q):
            return (p - q) ** 2 // (p + q)
        for source in sources:
            own, whole = shares[source], shares[None]
            pairs = [(-sum(differ(own[t], shares[x][t]) for t in kept), x.encode()) for x in sources if x != source]
            terms = [(-differ(own[t], whole[t]), t.encode()) for t in kept if sources[source][t] and own[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:2])):
                expected += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    assert sorted(found) == sorted(expected)
    assert divergence.audit_sources(documents.where("false")).count() == 0


def brute_force_ranking(documents, items, k):
    texts = [(i, Counter(words_of(text, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))) for i, text in documents]
    count, total = sum(1 for _, terms in texts if terms), sum(sum(terms.values()) for _, terms in texts)
    held = Counter(term for _, terms in texts for term in terms)
    ranked = []
    for item, text in items:
        wanted = Counter(words_of(text, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
        scores = []
        for i, terms in texts:
            scale = 25 + 75 * sum(terms.values()) * count // total
            score = sum(n * math.floor(1000 * math.log((2 * count + 2) / (2 * held[term] + 1))) * (10**9 * terms[term] // (1000 * terms[term] + 8 * scale))
                        for term, n in wanted.items() if terms[term])
            if score > 0:
                scores.append((-score, i is None, i or 0))
        ranked += [(item, rank, None if missing else i, -score) for rank, (score, missing, i) in enumerate(sorted(scores)[:k], 1)]
    return ranked


@pytest.mark.parametrize("block_bytes,cells", [(4 << 20, 1 << 24), (600, 2000)])
def test_lexical_search_matches_brute_force(spark, monkeypatch, block_bytes, cells):
    monkeypatch.setattr(lexical, "ITEM_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical, "TABLE_CELLS", cells)
    rng = np.random.default_rng(2)
    vocabulary = np.array(["Zoë", "a", "A1", "b-c", "日本"] + [f"w{i}" for i in range(150)])
    chances = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 60), p=chances / chances.sum())) for _ in range(400)]
    documents = [*enumerate(texts), (400, None), (401, ""), (None, texts[3]), (402, texts[3]), (402, texts[3]), (403, "a " * 3000)]
    items = [(i, text[:120]) for i, text in enumerate(texts[:40])] + [(40, None), (41, "unheard of"), (0, texts[0][:120]), (None, texts[5]), (42, "a a a w7")]
    found = lexical.rank_documents(
        spark.createDataFrame([(i, text, 1.0) for i, text in documents], "doc_id long, text string, score double"),
        spark.createDataFrame([(i, text, 1) for i, text in items], "item_id long, text string, rank int"), k=5)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    items.pop(-3)
    assert Counter(tuple(row) for row in found.collect()) == Counter(brute_force_ranking(documents, items, 5))


def test_lexical_search_without_documents_or_items(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert lexical.rank_documents(documents.where("false"), items).count() == 0
    assert lexical.rank_documents(documents, items.where("false")).count() == 0
    assert lexical.rank_documents(documents, items).first()["item_id"] == "x"


def test_bounds_prune_most_pairs():
    """Documents on other subjects than an item are never compared with it."""
    rng = np.random.default_rng(3)
    known = 400
    subjects = np.repeat(np.arange(8), 512)
    rows = np.repeat(np.arange(len(subjects)), 10)
    terms = np.concatenate([rng.choice(50, 10, replace=False) + 50 * subject for subject in subjects])
    table = np.zeros((len(subjects), known), dtype=np.float32)
    order = lexical.by_heaviest_term(rows, terms, np.ones(len(rows)))
    table[rows, terms] = 1000
    own = rows % 64 == 0
    items = np.unique(rows[own])
    tree = lexical.item_tree(np.searchsorted(items, rows[own]), terms[own], np.ones(own.sum(), dtype=np.int64))
    best = lexical.BestDocuments(len(items), 3)
    levels = lexical.document_levels(table[order])
    best.search(tree, levels, len(levels) - 1, np.arange(len(levels[-1])), order)
    scores = table @ table[items].T / 1000
    assert (best.scores == -np.sort(-scores, axis=0)[:3].T).all()
    assert best.compared < len(subjects) * len(items) / 4
