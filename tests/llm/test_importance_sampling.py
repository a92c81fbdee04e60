"""Importance weights and draws against a plain count of features."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rollwise.llm.importance_sampling import bit_planes, sample_like_target, weigh
from .helpers import SCHEMA, odd_rows, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets(text: str | None) -> tuple[int, Counter]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(r.encode()) % 10_000 for r in runs)


def expected(docs: list[tuple], target: list[tuple], percent: int) -> list[tuple]:
    found = [(row[0], *buckets(row[1])) for row in docs]
    corpus, wanted = sum((c for *_, c in found), Counter()), sum((buckets(t)[1] for _, t in target), Counter())
    s_all, t_all = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
            for b in corpus}
    rows = []
    for i, words, counts in found:
        weight = sum(gain[b] * n for b, n in counts.items())
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, words, counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32)))))
    fit = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    ranks = {id(r): n for n, r in enumerate(fit[:len(fit) * percent // 100], 1)}
    return [(i, n, weight, score, ranks.get(id(row))) for row in rows for i, _, n, weight, score in [row]]


def key(row: tuple) -> tuple:
    return tuple((x is not None, x) for x in row)


def test_weights_and_draw_match_a_plain_count(spark):
    docs = [*odd_rows(), *[(100 + i, prose(i, 15 + i) + " Straße, ÀB c3po!", None, None, None) for i in range(60)]]
    target = [(0, prose(7, 60)), (1, None), (2, ""), (3, "Same same " * 30), (3, "Same same " * 30)]
    wanted = spark.createDataFrame(target, "item_id BIGINT, text STRING")
    for percent in (5, 100):
        found = sample_like_target(spark.createDataFrame(docs, SCHEMA), wanted, percent)
        assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(docs, target, percent), key=key)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert not sample_like_target(empty, empty).collect()
    only = sample_like_target(spark.createDataFrame([(1, prose(1, 30))], "doc_id BIGINT, text STRING"), empty, 100).collect()
    assert [r.rank for r in only] == [1]


@settings(deadline=None, max_examples=40)
@given(st.lists(st.lists(st.integers(0, 70_000), min_size=5, max_size=5), min_size=1, max_size=4),
       st.lists(st.integers(-20_000, 20_000), min_size=5, max_size=5))
def test_planes_add_up_to_the_exact_product(counts, gains):
    rows, gain = np.array(counts), np.array([gains])
    signed = tuple(bit_planes(np.maximum(g, 0))[:, 0] for g in (gain, -gain))
    assert weigh(rows, signed).tolist() == (rows @ gain[0]).tolist()
