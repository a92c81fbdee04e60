"""Chat windows against a plain reading of the conversations. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rollwise.llm import jobs
from rollwise.llm.chat_windows import chat_windows, count_words, read_windows

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, section STRING, piece STRING"
NOISE = ["ja", "</turn>", "<text>", "\\", "\\l", "\\b", "\n", "<", "<turn>assistant<text>", "ß\U0001f600", "well then", ""]


def conversation(conv: int | None, turns: int, seed: int, system: bool) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for turn in range(turns):
        role = "system" if system and turn == 0 else ("user", "assistant")[turn % 2]
        rows.append((conv, turn, role, " ".join(rng.choices(NOISE, k=rng.randint(0, 12))), "x", "y"))
    return rows


def odd_rows() -> list[tuple]:
    return [*conversation(1, 9, 1, True), *conversation(2, 2, 2, False), *conversation(3, 700, 3, True),
            *conversation(4, 300, 4, False), *conversation(None, 3, 5, True), (5, 0, "system", "alone", None, None),
            (6, None, "user", "no number", None, None), (6, 3, None, None, None, None), (6, None, "assistant", "b", None, None),
            (7, 1, "user", "twice", "", ""), (7, 1, "user", "twice", "", ""), (8, 0, "assistant", "long " * 5000, None, None),
            (8, 400, "system", "late", None, None), (9, 0, "assistant", None, None, None)]


def in_order(rows: list[tuple]) -> dict:
    """Turns of each conversation: by number, then role and text; those without a number last."""
    found: dict = {}
    for conv, turn, role, text, *_ in rows:
        found.setdefault(conv, []).append((turn is None, turn or 0, role or "", text or ""))
    return {conv: [(role, text) for *_, role, text in sorted(turns)] for conv, turns in found.items()}


@pytest.mark.parametrize("budget, history", [(60, 0), (120, 50), (100_000, 500)])
def test_windows_give_back_every_turn_once(spark, budget, history):
    rows = odd_rows()
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA), budget, history).withColumn("size", count_words(F.col("text")))
    read = sorted(read_windows(windows, "conv_id", "section", "number", "size", "repeated", "text").collect(),
                  key=lambda r: (r.conv_id or 0, r.section, r.number))
    turns, targets = {}, {}
    for row in read:
        assert row.turns
        turns.setdefault(row.conv_id, []).extend((t.role, t.text) for t in row.turns)
        targets.setdefault(row.conv_id, []).extend(row.targets)
        if row.size > budget:
            assert len(row.turns) == 1 and row.repeated <= 1
        if row.number and row.conv_id in (1, 3):
            assert row.text.startswith("<turn>system<text>")
    want = in_order(rows)
    assert turns == want
    assert targets == {conv: [text for role, text in said if role == "assistant"] for conv, said in want.items()}


def test_sections_and_windows_repeat_the_system_turn_and_the_latest_history(spark):
    texts = [(1, i, "system" if i == 0 else "user", f"t{i}") for i in range(300)]
    windows = chat_windows(spark.createDataFrame(texts, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"),
                           budget=10, history=3, tokens=lambda piece: F.lit(1)).orderBy("section", "number").collect()
    seen = 0
    for window in windows:
        held = [int(part.rsplit("<text>t", 1)[1]) for part in window.text.split("</turn>\n")[:-1]]
        new = held[window.repeated:]
        assert new[0] == seen and len(held) <= 10
        assert held[:window.repeated] == ([0, *range(max(1, seen - 3), seen)] if seen else [])
        seen = new[-1] + 1
    assert seen == 300


def test_digests_describe_what_the_windows_hold(spark):
    rows = odd_rows()
    found = {r.conv_id: r for r in jobs.chat_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    for conv, said in in_order(rows).items():
        row, learnt = found.pop(conv), "".join(text for role, text in said if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(said), len(learnt))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        assert row.formatted_chars >= sum(len(r) + len(t) for r, t in said)
    assert not found


def test_no_turns_give_no_windows(spark):
    assert not chat_windows(spark.createDataFrame([], SCHEMA)).collect()
