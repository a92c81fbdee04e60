"""Operators on single texts, compared with plain Python or with the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import Counter

import pytest

from rollwise.llm import jobs, quality_rules
from rollwise.llm.common import Workspace
from rollwise.llm.piece_encoding import encode_pieces
from rollwise.llm.token_counts import token_counts
from rollwise.llm.token_records import arrow_address, read_records, shuffled_records, write_records
from .helpers import SCHEMA, odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def as_bag(rows) -> Counter:
    return Counter(tuple(r) for r in rows)


def measured(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_rule_measurements(spark, odd, sf001):
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert as_bag(quality_rules.rule_ledger(odd).select(names).collect()) == Counter(
        (r[0], *measured(r[1])) for r in odd_rows())
    docs = jobs.read(spark, sf001, "documents").select("doc_id", "text").collect()
    found = jobs.quality_rules_job(spark, sf001).collect()
    assert as_bag(tuple(r[n] for n in names) for r in found) == Counter((r.doc_id, *measured(r.text)) for r in docs)
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_rule_ablation_counts_documents(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,), (1 << 40,)], "failed BIGINT")
    found = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablation(ledger, "v1").collect()}
    assert found == {"too_few_words": (3, 2), "repeated_windows": (1, 0), "many_symbols": (1, 1),
                     "many_repeated_lines": (0, 0), "odd_word_length": (0, 0)}


def pieces(texts: list[str]) -> list[list[int]]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [(ids, model.decode([1, *ids, 2])) for ids in model.encode(texts)]


def test_piece_encoding_equals_library(spark, odd, sf001):
    want = Counter((r[0], struct.pack(f"<{len(i) + 2}I", 1, *i, 2), t)
                   for r, (i, t) in zip(odd_rows(), pieces([r[1] or "" for r in odd_rows()])))
    assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in encode_pieces(odd).collect()) == want
    docs = jobs.read(spark, sf001, "documents").select("doc_id", "text").collect()
    want = {r.doc_id: (len(i) + 2, hashlib.sha256(struct.pack(f"<{len(i) + 2}I", 1, *i, 2)).hexdigest(),
                       hashlib.sha256(t.encode()).hexdigest()) for r, (i, t) in zip(docs, pieces([r.text for r in docs]))}
    assert {r[0]: tuple(r[1:]) for r in jobs.piece_encoding_job(spark, sf001).collect()} == want


def test_token_counts_use_the_cache(spark, odd, scratch_dir):
    want = Counter((r[0], len((r[1] or "").encode()), len(i))
                   for r, (i, _) in zip(odd_rows(), pieces([r[1] or "" for r in odd_rows()])))
    cache = f"{scratch_dir}/counts"
    assert as_bag(token_counts(odd, cache).collect()) == want
    stored = spark.read.parquet(cache)
    distinct = len({r[1] or "" for r in odd_rows()})
    assert stored.count() == distinct
    assert as_bag(token_counts(odd, cache).collect()) == want
    assert spark.read.parquet(cache).count() == distinct


def test_token_records_round_trip(spark, odd, sf001):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = lambda text: [*library.encode(text or "", add_special_tokens=False).ids, 2]
    ws = Workspace(spark, "records-test")
    manifest = write_records(odd, f"{ws.root}/files", ws, 2)
    found = sorted(read_records(manifest, f"{ws.root}/files").collect(), key=lambda r: r.start)
    rows = sorted(odd_rows(), key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    start = 0
    for r, want in zip(found, rows, strict=True):
        ids = encode(want[1])
        assert (r.id, r.start, bytes(r.ids)) == (want[0], start, struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    docs = jobs.read(spark, sf001, "documents").select("doc_id", "text").orderBy("doc_id").limit(200).collect()
    found = {r.doc_id: r for r in jobs.token_records_job(spark, sf001).collect()}
    start = 0
    for r in docs:
        ids = encode(r.text)
        assert tuple(found[r.doc_id])[1:] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_records_are_fetched_by_offset_in_any_order(spark, odd):
    ws = Workspace(spark, "shuffled")
    folder = f"{ws.root}/files"
    manifest = write_records(odd, folder, ws, 2)
    in_order = [(r.id, bytes(r.ids)) for r in read_records(manifest, folder).orderBy("start").collect()]
    one, same, other = ([(r.id, bytes(r.ids)) for r in shuffled_records(manifest, folder, seed).collect()] for seed in (1, 1, 2))
    assert one == same != other != in_order != one
    assert Counter(one) == Counter(other) == Counter(in_order)


def test_hadoop_addresses_of_object_stores():
    assert [arrow_address(a) for a in ("s3a://shop/records", "s3n://shop/r", "s3://shop/r", "file:/tmp/s3a://x")] == [
        "s3://shop/records", "s3://shop/r", "s3://shop/r", "file:/tmp/s3a://x"]


def test_damaged_record_is_refused(spark, odd):
    ws = Workspace(spark, "records-test")
    manifest = write_records(odd, f"{ws.root}/files", ws, 2)
    path = f"{ws.root}/files/{manifest.orderBy('part').first().records}".removeprefix("file:")
    with open(path, "r+b") as f:
        f.seek(13)
        byte = f.read(1)
        f.seek(13)
        f.write(bytes([byte[0] ^ 1]))
    with pytest.raises(Exception, match="damaged"):
        read_records(manifest, f"{ws.root}/files").collect()


def test_empty_tables(spark, scratch_dir):
    none = spark.createDataFrame([], SCHEMA)
    ws = Workspace(spark, "records-test")
    assert not quality_rules.rule_ledger(none).collect()
    assert not encode_pieces(none).collect()
    assert not token_counts(none, f"{scratch_dir}/none").collect()
    assert not read_records(write_records(none, f"{ws.root}/files", ws, 2), f"{ws.root}/files").collect()
