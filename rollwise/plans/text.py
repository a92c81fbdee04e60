"""Word-count jobs over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwise.operators.text import search_index, top_words, top_words_by_group, word_count, word_count_ascii
from rollwise.session import work_dir
from rollwise.sources.sinks import replace_table, write_delimited
from rollwise.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str, columns=("line",)) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines", list(columns))


def word_count_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Punctuation-aware word counts; with ``out`` also written as ``word TAB count`` lines."""
    counts = word_count(_lines(spark, tables_dir))
    if out:
        write_delimited(counts, out)
    return counts


def word_count_ascii_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words made of ASCII letters, digits and hyphens."""
    return word_count_ascii(_lines(spark, tables_dir))


def top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent ASCII words."""
    return top_words(word_count_ascii(_lines(spark, tables_dir)), 50)


def top_words_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most frequent ASCII words of each source document."""
    return top_words_by_group(_lines(spark, tables_dir, ("source_file", "line")), "source_file", "line", 50)


def search_index_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Word index over all documents, stored in word order, so a search reads only the files and groups of its word."""
    index = search_index(_lines(spark, tables_dir, ("source_file", "line")))
    return spark.read.parquet(replace_table(index, out or work_dir(spark, "search-index"), cluster_by=["word"]))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split_regex(
           lower(regexp_replace(line, '[!-/:-@\[-`{-~‘’“”•]', ' ', 'g')), '[ \t\n\r\f]+')) AS word
  FROM text_lines WHERE line IS NOT NULL
) WHERE word <> '' GROUP BY word
"""

WORD_COUNT_ASCII_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT lower(unnest(regexp_extract_all(line, '[A-Za-z0-9-]+'))) AS word
  FROM text_lines WHERE line IS NOT NULL
) GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_ASCII_SQL}) ORDER BY count DESC, word LIMIT 50
"""

TOP_WORDS_BY_SOURCE_SQL = r"""
SELECT source_file, rank, word, count FROM (
  SELECT source_file, word, count,
         CAST(row_number() OVER (PARTITION BY source_file ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM (
    SELECT source_file, word, count(*) AS count FROM (
      SELECT source_file, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9-]+'))) AS word
      FROM text_lines WHERE line IS NOT NULL
    ) GROUP BY source_file, word
  )
) WHERE rank <= 50
"""

SEARCH_INDEX_SQL = r"""
SELECT word, count(*) AS documents, CAST(sum(n) AS BIGINT) AS total,
       list(struct_pack(source_file := source_file, count := n) ORDER BY n DESC, source_file) AS postings
FROM (
  SELECT word, source_file, count(*) AS n FROM (
    SELECT source_file, unnest(string_split_regex(
             lower(regexp_replace(line, '[!-/:-@\[-`{-~‘’“”•]', ' ', 'g')), '[ \t\n\r\f]+')) AS word
    FROM text_lines WHERE line IS NOT NULL
  ) WHERE word <> '' GROUP BY word, source_file
) GROUP BY word
"""
