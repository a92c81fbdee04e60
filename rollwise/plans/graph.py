"""Link-graph jobs: edge loading, transition weights and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwise.operators.graph import (
    initial_ranks, normalize_ranks, pagerank, pagerank_converged, pagerank_step, prepare_graph, ranks_text,
    starting_ranks, transition_weights,
)
from rollwise.session import work_dir
from rollwise.sources.graph import load_graph, load_ranks
from rollwise.sources.sinks import publish, replace_table
from rollwise.sources.tables import read_table


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_graph(read_table(spark, tables_dir, "link_lines")).rows


def load_graph_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed edges; bad lines go to ``out/rejects``."""
    loaded = load_graph(read_table(spark, tables_dir, "link_lines"))
    if out:
        replace_table(loaded.rejects, f"{out}/rejects")
        replace_table(loaded.rows, f"{out}/edges")
    return loaded.rows


def transition_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every distinct link in the damped link matrix."""
    return transition_weights(_edges(spark, tables_dir), 0.85)


def pagerank_step_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One damped update from rank 1 on every page."""
    graph = prepare_graph(_edges(spark, tables_dir), "coded")
    return pagerank_step(graph, initial_ranks(graph), 0.85)


def normalize_ranks_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The one-step ranks scaled to sum to one; ``out`` gets ``node TAB rank`` lines (six decimals, half-even)."""
    ranks = normalize_ranks(pagerank_step_job(spark, tables_dir))
    if out:
        publish(lambda w, p: w.text(p), ranks_text(ranks), out)
    return ranks


def _ranks_job(spark, tables_dir, mode, out, state_dir):
    ranks = pagerank(_edges(spark, tables_dir), 15, 0.85, mode,
                     state_dir=state_dir or work_dir(spark, f"pagerank-{mode}"))
    if out:
        publish(lambda w, p: w.text(p), ranks_text(ranks), out)
    return ranks


def pagerank_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                 state_dir: str | None = None) -> DataFrame:
    """15 damped rounds from rank 1, then normalised; ``out`` gets ``node TAB rank`` lines.

    Each run uses a new state folder unless ``state_dir`` names one to resume.
    """
    return _ranks_job(spark, tables_dir, "coded", out, state_dir)


def pagerank_standard_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                          state_dir: str | None = None) -> DataFrame:
    """PageRank counting repeated links once and spreading rank of pages without out-links."""
    return _ranks_job(spark, tables_dir, "standard", out, state_dir)


def pagerank_converged_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard PageRank iterated until the mean change per page is below 0.0001."""
    edges = _edges(spark, tables_dir)
    return pagerank_converged(edges, 1e-4, 100, 0.85, state_dir=work_dir(spark, "pagerank-converged"))


def refresh_pagerank_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """PageRank of today's links from the ranks that an earlier run saved: ``(node, start_rank, rank)``.

    Both ranks are shares of their sum. ``out`` gets bad rank lines with their
    reason under ``rejects``, and under ``ranks`` a rank file for the next run, with
    enough decimals for graphs of many pages.
    """
    loaded, edges = load_ranks(read_table(spark, tables_dir, "rank_lines")), _edges(spark, tables_dir)
    start = starting_ranks(edges, loaded.rows)
    ranks = pagerank(edges, 15, 0.85, "coded", init=start, state_dir=work_dir(spark, "pagerank-refresh"))
    if out:
        replace_table(loaded.rejects, f"{out}/rejects")
        publish(lambda w, p: w.text(p), ranks_text(ranks, 17), f"{out}/ranks")
    return normalize_ranks(start).withColumnRenamed("rank", "start_rank").join(ranks, "node")


LOAD_GRAPH_SQL = r"""
WITH s AS (
  SELECT line_no, string_split_regex(regexp_replace(line, '^ +| +$', '', 'g'), '[\t,]') AS p
  FROM link_lines WHERE line IS NOT NULL AND regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') <> ''
)
SELECT line_no, CAST(p[1] AS BIGINT) AS src, CAST(p[2] AS BIGINT) AS dst FROM s
WHERE len(p) = 2 AND regexp_matches(p[1], '^[0-9]+$') AND regexp_matches(p[2], '^[0-9]+$')
  AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
"""

_GRAPH_CTES = f"""
e AS ({LOAD_GRAPH_SQL}),
nodes AS (SELECT src AS node FROM e UNION SELECT dst FROM e),
n AS (SELECT count(*) AS n FROM nodes),
deg_rows AS (SELECT src, count(*) AS deg FROM e GROUP BY src),
deg_links AS (SELECT src, count(*) AS deg FROM (SELECT DISTINCT src, dst FROM e) GROUP BY src),
links AS (SELECT DISTINCT src, dst FROM e)
"""


LOAD_RANKS_SQL = r"""
SELECT node, arg_max(rank, line_no) AS rank FROM (
  SELECT line_no, TRY_CAST(p[1] AS BIGINT) AS node, TRY_CAST(p[2] AS DOUBLE) AS rank
  FROM (SELECT line_no, string_split_regex(regexp_replace(line, '^ +| +$', '', 'g'), '[\t,]') AS p FROM rank_lines)
  WHERE len(p) = 2 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[2], '[0-9]+([.][0-9]+)?'))
WHERE node IS NOT NULL AND rank < 1e15 GROUP BY node
"""


def _rounds_sql(rounds: int, mode: str, d: float = 0.85, start: str = "SELECT node, 1.0::DOUBLE AS rank FROM nodes") -> str:
    deg = "deg_rows" if mode == "coded" else "deg_links"
    ctes = [_GRAPH_CTES, f"r0 AS ({start})"]
    for k in range(1, rounds + 1):
        p = f"r{k - 1}"
        dangling = (f" + (SELECT coalesce(sum(rank), 0) FROM {p} WHERE node NOT IN (SELECT src FROM {deg})) "
                    f"/ (SELECT n FROM n)") if mode == "standard" else ""
        ctes.append(f"""r{k} AS (
  SELECT nodes.node,
         (1 - {d}) * (SELECT coalesce(sum(rank), 0) FROM {p} WHERE node IN (SELECT src FROM {deg}))
           / (SELECT n FROM n){dangling}
         + {d} * coalesce(c.s, 0) AS rank
  FROM nodes LEFT JOIN (
    SELECT l.dst, sum(p.rank / g.deg) AS s FROM links l JOIN {deg} g ON g.src = l.src
    JOIN {p} p ON p.node = l.src GROUP BY l.dst) c ON c.dst = nodes.node
)""")
    return "WITH " + ",\n".join(ctes)


TRANSITION_WEIGHTS_SQL = f"""
WITH {_GRAPH_CTES}
SELECT l.src, l.dst, g.deg AS out_degree, (1 - 0.85) / (SELECT n FROM n) + 0.85 / g.deg AS weight
FROM links l JOIN deg_rows g ON g.src = l.src
"""

PAGERANK_STEP_SQL = _rounds_sql(1, "coded") + "\nSELECT node, rank FROM r1"

NORMALIZE_RANKS_SQL = _rounds_sql(1, "coded") + "\nSELECT node, rank / (SELECT sum(rank) FROM r1) AS rank FROM r1"

PAGERANK_SQL = _rounds_sql(15, "coded") + "\nSELECT node, rank / (SELECT sum(rank) FROM r15) AS rank FROM r15"

PAGERANK_STANDARD_SQL = (_rounds_sql(15, "standard")
                         + "\nSELECT node, rank / (SELECT sum(rank) FROM r15) AS rank FROM r15")

REFRESH_PAGERANK_SQL = _rounds_sql(15, "coded", start=f"""
  SELECT node, coalesce(rank, avg(rank) OVER (), 1.0) AS rank
  FROM nodes LEFT JOIN (SELECT * FROM ({LOAD_RANKS_SQL}) WHERE rank > 0) USING (node)""") + """
SELECT node, r0.rank / (SELECT sum(rank) FROM r0) AS start_rank, r15.rank / (SELECT sum(rank) FROM r15) AS rank
FROM r0 JOIN r15 USING (node)"""
