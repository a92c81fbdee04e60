"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one failure bit per rule, so a policy (a named set of rules) is applied, or a
rule taken out of it, by bit operations alone and without reading texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.llm.common import map_texts

WHITE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that do not start a character
WINDOW = 5


class Rule(NamedTuple):
    """``fails`` is true for a document that breaks the rule. Bits are positions in RULES and never reused."""

    name: str
    fails: Callable[[], Column]


RULES = (
    Rule("too_few_words", lambda: F.col("n_words") < 10),
    Rule("repeated_windows", lambda: F.col("n_repeat_words") * 100 > F.col("n_words") * 20),
    Rule("many_symbols", lambda: F.col("n_symbols") * 10 > F.col("n_words")),
    Rule("many_repeated_lines", lambda: F.col("n_dup_lines") * 10 > F.col("n_lines") * 3),
    Rule("odd_word_length", lambda: (F.col("word_chars") < F.col("n_words") * 2)
         | (F.col("word_chars") > F.col("n_words") * 15)),
)

POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": ("too_few_words", "repeated_windows", "many_symbols", "many_repeated_lines", "odd_word_length"),
}


def repeated_words(words: list[bytes]) -> int:
    """Words covered by five-word windows that occur twice or more in the text, the first one included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    window = codes[:n]
    for k in range(1, WINDOW):  # ranks stay below the word count, so the product cannot overflow
        window = np.unique(window * len(ids) + codes[k:k + n], return_inverse=True)[1]
    repeated = np.bincount(window)[window] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:n] += repeated
    covered[WINDOW:] -= repeated
    return int((np.cumsum(covered) > 0).sum())


def measure(texts: list[bytes]) -> dict[str, list[int]]:
    out: dict[str, list[int]] = {k: [] for k in (
        "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")}
    for text in texts:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        out["n_words"].append(len(words))
        out["word_chars"].append(len(text.translate(None, WHITE + CONTINUATION)))
        out["n_symbols"].append(len(text) - len(text.translate(None, SYMBOLS)))
        out["n_lines"].append(len(lines))
        out["n_dup_lines"].append(len(lines) - len(set(lines)))
        out["n_repeat_words"].append(repeated_words(words))
    return out


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, measurements and ``failed``, the bits of the rules it breaks.

    Words are runs of anything but ASCII white space. A null or empty text has
    no words and so breaks ``too_few_words``. Repeated rows are measured each by
    itself; other columns of ``docs`` are not carried, whatever their names.
    """
    measured = map_texts(
        docs, text_col, [id_col],
        "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_lines BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT",
        lambda: measure)
    bits = F.lit(0).cast("bigint")
    for bit, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(rule.fails(), F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint"))
    return measured.withColumn("failed", bits)


def policy_mask(policy: str) -> int:
    """Bits of the rules that a policy applies."""
    names = [r.name for r in RULES]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def breaks(policy: str) -> Column:
    """True for ledger rows that a policy rejects."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(policy)).cast("bigint")) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents that break it, and those that only it rejects.

    Rows are first counted by bit pattern, of which there are at most
    two to the number of rules, so no text and no per-document row is shuffled.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask).cast("bigint")).alias("failed")).count()
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(policy_mask_bit(name)).cast("bigint").alias("bit"))
                      for name in POLICIES[policy]])
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.withColumn("r", F.explode(rules)).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this")))


def policy_mask_bit(rule: str) -> int:
    """The ledger bit of one rule."""
    return 1 << [r.name for r in RULES].index(rule)
