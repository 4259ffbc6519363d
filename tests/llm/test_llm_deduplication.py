"""Near duplicates, exact duplicates and repeated passages against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from comparison import rows
from rillet.llm import components, exact, repeats, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, component_id string, kept string"  # the last two clash with result names


def made_up_texts(seed: int, n: int) -> list[tuple]:
    """Invented texts: copies, copies with small changes, shared passages, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(400)]
    passage = [rng.choice(words) for _ in range(70)]
    texts = [None, "", " \t\n", "one", "Two words", "two  WORDS", "é", "x" * 3_000_000]
    while len(texts) < n:
        text = [rng.choice(words) for _ in range(rng.choice([3, 40, 60, 200]))]
        if rng.random() < 0.4:
            at = rng.randrange(len(text))
            text[at:at] = passage[rng.randrange(15):]
        texts.append(" ".join(text))
        if rng.random() < 0.4:
            texts.append(" ".join(text) + rng.choice(["", " ", "\n", " more"]))
    return [(k * 3 % (3 * n + 1), t, "x", None) for k, t in enumerate(texts)]


def test_simhash_groups_match_all_pairs(spark, monkeypatch):
    data = made_up_texts(1, 150)
    prints = {}
    for i, text, *_ in data:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    expected = sorted((i, p - (1 << 64) if p >> 63 else p, root[i]) for i, p in prints.items())
    docs = spark.createDataFrame(data, DOCS)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    monkeypatch.setattr(simhash, "CROWD", 0)  # every link through values in between
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("crowd", [0, 64])
def test_fingerprint_links_connect_what_is_near(spark, monkeypatch, distance, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.default_rng(distance)
    centres = rng.integers(0, 2**63, 12)
    prints = sorted({int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, k)) for c in centres for k in range(5)})
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "print long"), distance)
    found = dict(map(tuple, components.connected_components(links).collect()))
    root = {p: p for p in prints}
    for _ in range(6):
        for p in prints:
            root[p] = min(root[q] for q in prints if (p ^ q).bit_count() <= distance)
    assert {p: found.get(p, p) for p in prints} == root


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(k, k + 1) for k in range(40)]
    star = [(100, k) for k in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (5, 4)], "a long, b long")
    assert dict(map(tuple, components.connected_components(links).collect())) == \
        {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 160)}}
    assert components.connected_components(links.limit(0)).count() == 0


def test_repeats_match_a_plain_search(spark, monkeypatch):
    data = made_up_texts(2, 150)
    seen, expected = {}, []
    for i, text, *_ in sorted(data, key=lambda r: r[0]):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sum(r[2] for r in expected) > 500
    docs = spark.createDataFrame(data, DOCS)
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 100_000)  # several chunks and ranges
    monkeypatch.setattr(repeats, "RANGE_WORDS", 100_000)
    assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == expected


def test_a_full_digest_index_is_handed_on_between_digests(monkeypatch):
    monkeypatch.setattr(exact, "HELD_DIGESTS", 5)
    data = sorted((hashlib.sha256(str(k % 40).encode()).digest(), k, k % 3, 1) for k in range(200))
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*data[at:at + 7])],
                                          ["digest", "keep_id", "keep_chars", "copies"]) for at in range(0, 200, 7)]
    merged = list(exact._merge(iter(batches)))
    assert len(merged) == 8
    expected = {d: max((chars, -i) for e, i, chars, _ in data if e == d) for d, *_ in data}
    assert sorted(tuple(r.values()) for b in merged for r in b.to_pylist()) == \
        sorted((d, -i, chars, 5) for d, (chars, i) in expected.items())


def test_exact_duplicates_match_a_dictionary(spark):
    data = made_up_texts(3, 120)
    groups: dict[bytes, list] = {}
    for i, text, *_ in data:
        groups.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).digest(), []).append(
            (-len(text or ""), i))
    expected = [(i, min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g]
    found = exact.exact_duplicates(spark.createDataFrame(data, DOCS))
    assert sorted(map(tuple, found.drop("digest").collect())) == sorted(expected)


def test_cuckoo_index_grows_and_deletes():
    index, digests = exact.CuckooIndex(buckets=1), [hashlib.sha256(str(k).encode()).digest() for k in range(3000)]
    for k, digest in enumerate(digests):
        index.put(digest, k)
    assert [index.get(d) for d in digests] == list(range(3000)) and index.size == 3000 and index.buckets > 512
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.get(d) for d in digests[:4]] == [None, 1, None, 3] and len(list(index.items())) == 1500


def test_digest_index_takes_changes(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "ab"), (3, "c")], "doc_id long, text string")
    index = exact.digest_index(docs)
    changed = exact.update_index(index, added=exact.digest_index(docs.where("doc_id = 2")),
                                 deleted=index.where("keep_id = 1").select("digest"))
    assert rows(changed.drop("digest")) == [(2, 2, 1), (3, 1, 1)]


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    for find in (simhash.near_duplicates, repeats.remove_repeats, exact.exact_duplicates):
        assert find(empty).count() == 0
    twice = spark.createDataFrame([(1, "same text", "x", "y")] * 2 + [(None, "same text", "x", "y")], DOCS)
    assert [r.component_id for r in simhash.near_duplicates(twice).collect()] == [1, 1, 1]
    assert {r.n_removed for r in repeats.remove_repeats(twice).collect()} == {0}
    assert sorted((r.group_size, r.kept) for r in exact.exact_duplicates(twice).collect()) == \
        [(3, False), (3, True), (3, True)]
