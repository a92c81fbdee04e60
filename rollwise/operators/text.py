"""Word frequencies over text lines.

Tokenising stays in JVM expressions (``regexp_replace``, ``split``,
``regexp_extract_all``) and counting is a combinable ``groupBy().count()``, so
frequent words are pre-counted in every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.functions.ranking import top_k_per_group

# Characters that separate words in the punctuation-aware count: the 32 ASCII
# punctuation characters, the four curly quotes and the bullet.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
EXTRA_SEPARATORS = "‘’“”•"
# Word splitting white space: space, tab, LF, CR and form feed.
WORD_SPACE = "[ \\t\\n\\r\\f]+"
# Words of the ASCII count: runs of ASCII letters, digits and hyphen-minus.
ASCII_WORD = "[A-Za-z0-9-]+"


def _class_of(chars: str) -> str:
    return "[" + "".join("\\" + c if c in "\\[]^-" else c for c in chars) + "]"


def words(lines: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word: punctuation, curly quotes and bullets become spaces, then lower-case and split."""
    cleaned = F.lower(F.regexp_replace(F.col(col), _class_of(ASCII_PUNCTUATION + EXTRA_SEPARATORS), " "))
    return (lines.filter(F.col(col).isNotNull())
                 .select(*keep, F.explode(F.split(cleaned, WORD_SPACE)).alias("word"))
                 .filter(F.col("word") != ""))


def ascii_words(lines: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per maximal run of ASCII letters, digits and hyphens, lower-cased."""
    return (lines.filter(F.col(col).isNotNull())
                 .select(*keep, F.explode(F.regexp_extract_all(F.col(col), F.lit(ASCII_WORD), 0)).alias("word"))
                 .select(*keep, F.lower("word").alias("word")))


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(word, count)`` with punctuation-aware tokenising."""
    return words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_ascii(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(word, count)`` over ASCII words."""
    return ascii_words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent words, ties by word; ``(rank, word, count)``.

    ``orderBy().limit()`` plans a TakeOrderedAndProject, so each partition
    sends only its own top k to the final merge.
    """
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    ranked = top_k_per_group(top.coalesce(1), [], [F.desc("count"), F.asc("word")], k)
    return ranked.select("rank", "word", "count")


def top_words_by_group(lines: DataFrame, group: str = "source_file", col: str = "line", k: int = 50) -> DataFrame:
    """Per ``group``: its ``k`` most frequent ASCII words, ``(group, rank, word, count)``."""
    counts = ascii_words(lines, col, keep=(group,)).groupBy(group, "word").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, [group], [F.desc("count"), F.asc("word")], k)
    return ranked.select(group, "rank", "word", "count")


def search_index(lines: DataFrame, document: str = "source_file", col: str = "line") -> DataFrame:
    """Per word, the documents that hold it, most occurrences first: ``(word, documents, total, postings)``.

    Words are those of ``word_count``. Occurrences are first counted per word and document, so a common
    word gathers one entry per document, not one per occurrence.
    """
    counts = words(lines, col, keep=(document,)).groupBy("word", document).agg(F.count(F.lit(1)).alias("count"))
    entry = F.struct((-F.col("count")).alias("less"), F.col(document).alias("document"))
    gathered = counts.groupBy("word").agg(F.count(F.lit(1)).alias("documents"), F.sum("count").alias("total"),
                                          F.sort_array(F.collect_list(entry)).alias("entries"))
    return gathered.select("word", "documents", "total", F.transform("entries", lambda e: F.struct(
        e["document"].alias(document), (-e["less"]).alias("count"))).alias("postings"))
