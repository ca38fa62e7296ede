"""Deduplication operators against brute-force versions on made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from lakeshift.llm import line_dedup, near_dedup, substring_dedup, suffix_dedup
from lakeshift.llm.components import connected_components
from lakeshift.llm.repeats import Keep, pack_ints, unpack_ints

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(nodes, linked) -> dict:
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("length, capacity", [(3, 2_000_000), (13, 2_000_000), (5, 40)])
def test_repeated_passages(docs, by_id, length, capacity):
    words = {i: WORD.findall(t or "") for i, t in by_id.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k : k + length]), i)
    gone = {i: {k + j for k in range(len(w) - length + 1) if first[tuple(w[k : k + length])] < i for j in range(length)}
            for i, w in words.items()}
    spans = substring_dedup.repeated_passages(docs, length, capacity).collect()
    assert {r.doc_id: {k for a, b in zip(r.starts, r.ends) for k in range(a, b)} for r in spans} == {
        i: g for i, g in gone.items() if g}
    if capacity > 40:
        found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in
                 substring_dedup.remove_repeated_passages(docs, length).collect()}
        assert found == {i: (len(w), len(gone[i]), " ".join(x for k, x in enumerate(w) if k not in gone[i]))
                         for i, w in words.items()}


@pytest.mark.parametrize("keep", [Keep.FIRST, Keep.NONE])
@pytest.mark.parametrize("length", [24, 100])
def test_repeated_strings(docs, by_id, length, keep):
    raw = {i: (t or "").encode() for i, t in by_id.items()}
    places = {}
    for i in sorted(raw):
        for k in range(len(raw[i]) - length + 1):
            places.setdefault(raw[i][k : k + length], []).append((i, k))
    edges = {i: np.zeros(len(b) + 1, dtype=int) for i, b in raw.items()}
    for found in places.values():
        for i, k in found[keep is Keep.FIRST :] if len(found) > 1 else []:
            edges[i][k] += 1
            edges[i][k + length] -= 1
    expected = {}
    for i, b in raw.items():
        gone = np.cumsum(edges[i][:-1]) > 0
        runs = int((np.diff(gone.astype(int), prepend=0) > 0).sum())
        expected[i] = (len(b), int(gone.sum()), runs, bytes(np.frombuffer(b, np.uint8)[~gone]))
    found = suffix_dedup.remove_repeated_strings(docs, length, keep).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_repeated_lines(docs, by_id):
    seen, expected = {}, {}
    for i in sorted(by_id):
        if by_id[i] is None:
            expected[i] = None
            continue
        lines = by_id[i].split("\n")
        filled = [k for k, line in enumerate(lines) if WORD.search(line)]
        gone = set()
        for k in range(len(filled) - 2):
            at = filled[k : k + 3]
            if seen.setdefault(tuple(lines[n] for n in at), (i, k)) != (i, k):
                gone |= set(range(at[0], at[2] + 1))
        if not filled or set(filled) - gone:
            expected[i] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    found = line_dedup.remove_repeated_lines(docs)
    assert found.schema == docs.schema
    kept = {r.doc_id: r.text for r in found.collect()}
    assert kept.keys() == expected.keys()
    for i, text in expected.items():
        assert (kept[i] or "").strip("\n") == (text or "").strip("\n")


def fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, by_id):
    prints = {i: fingerprint(t) for i, t in by_id.items()}
    groups = components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3])
    found = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == groups
    kept = near_dedup.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


def test_crowded_cells_lose_no_link(spark):
    """Many fingerprints that differ in a few bits, in cells far smaller than their number."""
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 6, dtype=np.uint64)
    prints = [int(b) ^ sum(1 << int(k) for k in set(rng.integers(0, 64, rng.integers(0, 6)))) for b in base for _ in range(60)]
    rows = [(i, p - 2**64 if p >> 63 else p) for i, p in enumerate(prints)]
    expected = components(range(len(prints)), [(a, b) for a in range(len(prints)) for b in range(a)
                                               if (prints[a] ^ prints[b]).bit_count() <= 3])
    table = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    for cell_rows in (16, 16_384):
        found = near_dedup.near_duplicate_groups(table, 3, cell_rows=cell_rows).collect()
        assert {r.doc_id: r.component_id for r in found} == expected


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == components({n for p in links[:-1] for n in p}, links[:-1])


def test_packed_numbers_come_back():
    values = np.array([0, 1, 254, 255, 256, 509, 510, 511, 100_000, 0])
    assert unpack_ints(pack_ints(values)).tolist() == values.tolist()
    assert len(unpack_ints(pack_ints(values[:0]))) == 0


def test_empty_tables_and_repeated_rows(spark, nothing, docs):
    for operator in (substring_dedup.remove_repeated_passages, suffix_dedup.remove_repeated_strings,
                     line_dedup.remove_repeated_lines, near_dedup.near_duplicates, near_dedup.keep_one_of_each_group):
        assert operator(nothing).count() == 0
    twice = docs.union(docs).union(spark.createDataFrame([(None, "a\nb\nc\nd", None, None, None)], docs.schema))
    n = 2 * docs.count() + 1
    assert substring_dedup.remove_repeated_passages(twice).count() == n
    assert suffix_dedup.remove_repeated_strings(twice).count() == n
    assert line_dedup.remove_repeated_lines(twice).where("doc_id is null").count() == 1
    assert near_dedup.keep_one_of_each_group(twice).where("doc_id is null").count() == 1
