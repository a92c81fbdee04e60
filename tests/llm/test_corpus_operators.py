"""Operators that compare documents, against brute force over all of them."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rollwise.llm import decontamination, jobs, recompression
from rollwise.llm.common import Workspace
from rollwise.llm.components import connected_components
from rollwise.llm.decontamination import benchmark_leaks
from rollwise.llm.sharding import shard_documents
from rollwise.llm.simhash import close_pairs, near_duplicates
from .helpers import SCHEMA, odd_rows, prose


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def components(nodes: list, links: list[tuple]) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_paths_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(159, 50), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "src BIGINT, dst BIGINT"), Workspace(spark, "test"))
    want = components(sorted({n for link in links for n in link}), links)
    assert {r.node: r.component for r in found.collect()} == want
    assert not connected_components(spark.createDataFrame([], "src BIGINT, dst BIGINT"), Workspace(spark, "test")).collect()


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_close_fingerprints_are_all_found(spark, distance):
    rng = np.random.default_rng(distance)
    prints = {int(x) for x in rng.integers(0, 1 << 63, 40)}
    for centre in list(prints)[:3]:  # crowds whose members share most of their blocks
        prints |= {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 20, (150, 2))}
    prints = sorted(prints)
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint BIGINT, rep BIGINT")
    found = {tuple(sorted(r)) for r in close_pairs(rows, distance, Workspace(spark, "test")).collect()}
    assert found == {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints)
                     if i < j and (a ^ b).bit_count() <= distance}


def test_near_duplicates_equal_brute_force(spark, odd, sf001):
    docs = jobs.read(spark, sf001, "documents").select("doc_id", "text").collect()
    prints = {r.doc_id: simhash(r.text) for r in docs}
    ids = sorted(prints)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:] if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = components(ids, links)
    found = jobs.near_duplicates_job(spark, sf001).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", want[i]) for i in ids}

    rows = near_duplicates(odd).collect()
    assert len(rows) == len(odd_rows())
    by_id = defaultdict(set)
    for r in rows:
        by_id[r.doc_id].add(r.component_id)
    assert by_id[0] == by_id[1] == by_id[2] == {0} and by_id[6] == by_id[7] == {6}


def removed(texts: list[str | None], window: int = 35) -> list[tuple]:
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        hit = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((len(w), len(hit), b" ".join(x for i, x in enumerate(w) if i not in hit).decode()))
    return out


def test_repeats_equal_brute_force(spark, odd, sf001):
    docs = jobs.read(spark, sf001, "documents").select("doc_id", "text").collect()
    want = {r.doc_id: (n, k, hashlib.sha256(t.encode()).hexdigest()) for r, (n, k, t) in zip(docs, removed([r.text for r in docs]))}
    assert {r[0]: tuple(r[1:]) for r in jobs.repeated_passages_job(spark, sf001).collect()} == want
    rows = recompression.remove_repeats(odd).collect()
    assert Counter(map(tuple, rows)) == Counter((r[0], *w) for r, w in zip(odd_rows(), removed([r[1] for r in odd_rows()])))


def test_repeats_with_edits_loops_and_edges(spark):
    """Passages shared at text ends, loops of one to three words, and copies with a changed word."""
    shared = prose(5, 60).split()
    changed = [*shared[:36], "changed", *shared[37:]]
    texts = [" ".join(shared), prose(6, 20) + " " + " ".join(shared[10:]), " ".join(shared[:45]) + " " + prose(7, 9),
             " ".join(changed), "a b " * 60, "a b c " * 30, "a " * 35, "a " * 34, "b a " * 18, prose(8, 34), prose(8, 34)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")
    found = sorted(map(tuple, recompression.remove_repeats(docs).collect()))
    assert found == [(i, *w) for i, w in enumerate(removed(texts))]


def leaks_by_hand(docs: list[tuple], items: list[tuple], least: float = 0.8) -> set[tuple]:
    def shingles(text):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        return [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))] if words else []

    out = set()
    for doc_id, text in docs:
        own = shingles(text)
        for item_id, wanted in items:
            want = Counter(shingles(wanted))
            size = min(want.total(), len(own))
            for i in range(len(own) - size + 1 if size else 0):
                window = Counter(own[i:i + size])
                if (window & want).total() / (window | want).total() >= least:
                    out.add((doc_id, item_id))
                    break
    return out


def test_many_copies_of_one_row_are_compared_once(spark):
    """Copies lose all words, and so does the part of another text that equals them."""
    copied, own = prose(31, 60), prose(32, 50)
    docs = spark.range(10_000).select(F.lit(7).cast("bigint").alias("doc_id"), F.lit(copied).alias("text"))
    docs = docs.unionByName(spark.createDataFrame([(8, f"{own} {copied}"), (9, prose(33, 60))], "doc_id BIGINT, text STRING"))
    found = recompression.remove_repeats(docs).groupBy("doc_id", "n_removed", "kept").count().collect()
    assert sorted(map(tuple, found)) == [(7, 60, "", 10_000), (8, 60, own, 1), (9, 0, prose(33, 60), 1)]


def test_leaks_equal_brute_force(spark, odd, sf001):
    items = [(i, prose(50 + i, 15 + 3 * i)) for i in range(12)] + [(90, None), (91, ""), (92, "just three words"), (None, prose(77, 20))]
    docs = []
    for i, (_, text) in enumerate(items[:12]):
        words = text.split()
        for edit in range(8):
            new = list(words)
            if edit == 1:
                new[len(new) // 2] = "other"
            elif edit == 2:
                new.insert(3, "more")
            elif edit == 3:
                del new[-4]
            elif edit == 4:
                new[0], new[-1] = "first", "last"
            elif edit == 5:
                new = [w.upper() + "," for w in new]
            elif edit == 6:
                new = new[:len(new) * 9 // 10]
            elif edit == 7:
                new = new[::-1]
            docs.append((100 * i + edit, f"{prose(200 + edit, 30)} {' '.join(new)} {prose(300 + edit, 5 * edit)}"))
    docs += [(5000, items[3][1]), (5001, "so just THREE words"), (5002, "just three words"), (5003, items[15][1])]
    split, moved = prose(78, 59).split(), prose(79, 100).split()  # their best windows lie between those that shingles line up
    items += [(93, " ".join(split)), (94, " ".join(moved))]
    split = ["first", *split[1:29], "two", "more", *split[29:-1], "last"]
    docs += [(5004, f"{prose(400, 30)} {' '.join(split)} {prose(401, 30)}"),
             (5005, f"{prose(402, 120)} {' '.join(moved[50:] + moved[:50])} {prose(403, 120)}")]
    assert {(5004, 93), (5005, 94)} <= leaks_by_hand(docs[-2:], items)
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id BIGINT, text STRING"),
                            spark.createDataFrame(items, "item_id BIGINT, text STRING")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaks_by_hand(docs, items)
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})

    benchmark = jobs.read(spark, sf001, "benchmark")
    assert not benchmark_leaks(odd, benchmark).collect()
    assert not benchmark_leaks(odd, benchmark.limit(0)).collect()
    held = {(d.doc_id, i.item_id) for d in jobs.read(spark, sf001, "documents").collect()
            for i in benchmark.collect() if i.text in d.text}
    assert held and held <= {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks_job(spark, sf001).collect()}


def test_leaks_are_the_same_for_a_large_benchmark(spark, odd, sf001, monkeypatch):
    docs = jobs.read(spark, sf001, "documents").select("doc_id", "text").unionByName(odd.select("doc_id", "text"))
    items = jobs.read(spark, sf001, "benchmark").unionByName(
        odd.where("length(text) BETWEEN 5 AND 2000").select(F.col("doc_id").alias("item_id"), "text"))
    want = sorted(map(str, benchmark_leaks(docs, items).collect()))
    monkeypatch.setattr(decontamination, "BROADCAST_SHINGLES", 0)
    assert sorted(map(str, benchmark_leaks(docs, items).collect())) == want
    assert any("doc_id=None" in leak for leak in want)


def test_shards(spark, odd, sf001, data_root):
    for folder in (sf001, f"{data_root}/sf0.1"):
        docs = {r.doc_id: r.text for r in jobs.read(spark, folder, "documents").collect()}
        rows = jobs.shards_job(spark, folder).collect()
        assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
            i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in docs.items()}
        sizes, slots = Counter(), defaultdict(list)
        for r in rows:
            sizes[r.shard] += r.size
            slots[r.shard].append(r.slot)
        even = sum(sizes.values()) / 8
        assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(abs(s - even) for s in sizes.values()) <= max(0.004 * even, max(r.size for r in rows))
    assert len(shard_documents(odd).collect()) == len(odd_rows())


def test_a_huge_group_of_equal_texts_is_split(spark):
    rows = [(i, "the same text in very many documents") for i in range(3000)] + [(5000 + i, prose(i, 8)) for i in range(3000)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), 8).groupBy("shard").sum("size").collect()
    sizes = [r[1] for r in found]
    assert len(sizes) == 8 and max(sizes) / min(sizes) < 1.02


def test_a_small_group_of_equal_texts_stays_together(spark):
    rows = [(1000 * g + i, prose(g, 8), i, "a", "b") for g in range(200) for i in range(10)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, start INT, text_key STRING, cell STRING")
    found = shard_documents(table, 8)
    assert found.columns == [*table.columns, "size", "shard", "slot"]
    placed = found.collect()
    assert len({(r.text, r.shard) for r in placed}) == len({r.text for r in placed})
    assert {tuple(r)[:5] for r in placed} == set(rows)


def test_rows_without_an_id_link_documents(spark):
    def apart(a: str, b: str) -> int:
        return (simhash(a) ^ simhash(b)).bit_count()

    words, limit = prose(1, 400).split(), 4
    steps = [" ".join(["other"] * n + words[n:]) for n in range(0, 60)]
    first = steps[0]
    middle, last = next((b, c) for b in steps for c in steps if 0 < apart(first, b) <= limit
                        and apart(b, c) <= limit < apart(first, c))
    docs = spark.createDataFrame([(1, first), (None, middle), (2, last), (None, prose(9, 50))], "doc_id BIGINT, text STRING")
    found = near_duplicates(docs, max_distance=limit).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 1), (1, 1), (2, 1)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert not near_duplicates(none).collect()
    assert not recompression.remove_repeats(none).collect()
    assert not shard_documents(none).collect()
