"""PageRank over a sparse edge list.

The dense link matrix is never built. One round is the sparse product

    next(j) = (1 - d) * S / N + [D / N] + d * sum over links i -> j of rank(i) / out_degree(i)

where S is the summed rank of pages with out-links and D that of pages
without. ``mode='coded'`` counts repeated links in ``out_degree`` (but sums each
distinct link once) and lets rank without out-links vanish; ``mode='standard'``
counts distinct links and spreads D evenly, so no rank is lost.

Links are cached hash-partitioned by source, heavy sources in several parts, so
each round shuffles only the small rank table to meet them; the sum by target aggregates partially on the
map side, so a portal page with a huge in-degree is pre-summed per task. S, D
and N are one-row aggregates read back as numbers. Round results are written
to a state folder (or checkpointed), which cuts the lineage and lets a
stopped job resume from its last finished round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollwise.sources.sinks import committed_attempt, list_children, publish

MODES = ("coded", "standard")
PART_LINKS = 100_000  # links of one source that are kept together


@dataclass
class LinkGraph:
    """A prepared edge list: distinct links with their source's out-degree, and every node."""

    links: DataFrame   # src, part, dst, out_degree
    nodes: DataFrame   # node, has_out, parts
    n_nodes: int
    mode: str

    def release(self) -> None:
        self.links.unpersist()
        self.nodes.unpersist()


def prepare_graph(edges: DataFrame, mode: str = "coded", keep: bool = False) -> LinkGraph:
    """Distinct links, out-degrees (rows or distinct links, by ``mode``) and the node set.

    ``keep`` caches them for several rounds, until the graph is released.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    pairs = edges.select("src", "dst")
    distinct_links = pairs.distinct()
    counted = pairs if mode == "coded" else distinct_links
    degree = counted.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    parts = F.ceil(F.col("out_degree") / PART_LINKS).cast("int")
    links = (distinct_links.join(degree, "src")
             .select("src", F.pmod(F.xxhash64("dst"), parts).cast("int").alias("part"), "dst", "out_degree"))
    node_ids = pairs.select(F.col("src").alias("node")).union(pairs.select(F.col("dst").alias("node"))).distinct()
    nodes = (node_ids.join(degree.select(F.col("src").alias("node"), parts.alias("parts")), "node", "left")
                     .select("node", F.col("parts").isNotNull().alias("has_out"), F.coalesce("parts", F.lit(0)).alias("parts")))
    if keep:
        count = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        links, nodes = links.repartition(count, "src", "part").persist(), nodes.repartition(count, "node").persist()
    return LinkGraph(links, nodes, nodes.count(), mode)


def transition_weights(edges: DataFrame, d: float = 0.85) -> DataFrame:
    """Weight of each distinct link in the damped matrix: ``(1 - d) / N + d / out_degree``.

    ``out_degree`` counts repeated link rows; pairs without a link weigh
    ``(1 - d) / N`` and are left implicit.
    """
    graph = prepare_graph(edges, "coded")
    return graph.links.select("src", "dst", "out_degree",
                              (F.lit((1 - d) / graph.n_nodes) + F.lit(d) / F.col("out_degree")).alias("weight"))


def initial_ranks(graph: LinkGraph, value: float = 1.0) -> DataFrame:
    return graph.nodes.select("node", F.lit(value).cast("double").alias("rank"))


def starting_ranks(edges: DataFrame, saved: DataFrame) -> DataFrame:
    """Ranks ``(node, rank)`` to start from, taken from an earlier run's ``saved`` ranks.

    Pages that the graph no longer has are left out. A page without a rank above
    zero starts at the mean of those that have one, or at 1 if none has.
    """
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    known = nodes.join(saved.filter("rank > 0").select("node", "rank"), "node", "left").checkpoint(eager=True)
    mean = known.agg(F.avg("rank")).first()[0]
    return known.fillna({"rank": 1.0 if mean is None else mean})


def _sum_columns():
    return [F.sum(F.when(F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("s"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("d")]


def rank_sums(graph: LinkGraph, ranks: DataFrame) -> tuple[float, float]:
    """Summed rank of nodes with out-links and of nodes without, as one-row aggregate."""
    row = graph.nodes.join(ranks, "node").agg(*_sum_columns()).first()
    return (row["s"] or 0.0), (row["d"] or 0.0)


def pagerank_step(graph: LinkGraph, ranks: DataFrame, d: float = 0.85,
                  sums: tuple[float, float] | None = None, observation: Observation | None = None,
                  previous: DataFrame | None = None, tol: float = 0.0) -> DataFrame:
    """One damped update of ``ranks`` (``node, rank``) over ``graph``.

    ``sums`` are the ranks' ``rank_sums`` when the caller already has them.
    With ``observation``, the new ranks' own sums (``s``, ``d``) are collected
    while the result is written, so the next round needs no separate pass;
    with ``previous`` as well, so are the mean absolute change (``mean``) and
    the share of nodes that changed by less than ``tol`` (``share``).
    """
    s, dangling = sums if sums is not None else rank_sums(graph, ranks)
    base = (1 - d) * s / graph.n_nodes + (dangling / graph.n_nodes if graph.mode == "standard" else 0.0)
    sent = (graph.nodes.where("has_out").join(ranks, "node")
                 .select(F.col("node").alias("src"), "rank", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    contrib = (graph.links.join(sent, ["src", "part"])
                          .groupBy("dst").agg(F.sum(F.col("rank") / F.col("out_degree")).alias("_in")))
    new = (graph.nodes.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
                      .select("node", "has_out",
                              (F.lit(base) + F.lit(d) * F.coalesce("_in", F.lit(0.0))).alias("rank")))
    if observation is not None:
        metrics = _sum_columns()
        if previous is not None:
            new = new.join(previous.select("node", F.col("rank").alias("_old")), "node")
            change = F.abs(F.col("rank") - F.col("_old"))
            metrics += [F.avg(change).alias("mean"), F.avg((change < tol).cast("double")).alias("share")]
        new = new.observe(observation, *metrics)
    return new.select("node", "rank")


def normalize_ranks(ranks: DataFrame) -> DataFrame:
    """Ranks divided by their total, so they sum to one."""
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))


def ranks_text(ranks: DataFrame, decimals: int = 6) -> DataFrame:
    """Text form ``node TAB rank`` with the rank rounded half-even to six decimals, or to as many as asked for."""
    return ranks.select(F.concat_ws("\t", F.col("node").cast("string"),
                                    F.format_string(f"%.{decimals}f", F.bround("rank", decimals))).alias("value"))


class RoundStore:
    """Finished rounds of an iteration, published as versions labelled by round number.

    A round counts only once a committed attempt exists, so a round cut short
    by a failure is recomputed into a new attempt folder and nothing is
    deleted. Without a folder the ranks are checkpointed into the session's
    checkpoint folder instead.
    """

    def __init__(self, spark: SparkSession, path: str | None):
        self.spark, self.path = spark, path.rstrip("/") if path else None

    def last_round(self) -> int:
        if not self.path:
            return 0
        done = [int(name.split("=")[1]) for name in list_children(self.spark, self.path, "v=")
                if committed_attempt(self.spark, f"{self.path}/{name}")]
        return max(done, default=0)

    def load(self, k: int) -> DataFrame:
        path = committed_attempt(self.spark, f"{self.path}/v={k:04d}")
        return self.spark.read.schema("node BIGINT, rank DOUBLE").parquet(path)

    def save(self, k: int, ranks: DataFrame) -> tuple[DataFrame, bool]:
        """Keep round ``k``; returns the stored ranks and whether this call computed them."""
        if not self.path:
            return ranks.checkpoint(eager=True), True
        if committed_attempt(self.spark, f"{self.path}/v={k:04d}"):
            return self.load(k), False
        path = publish(lambda w, p: w.parquet(p), ranks, self.path, label=f"{k:04d}")
        return self.spark.read.schema("node BIGINT, rank DOUBLE").parquet(path), True


def _initial_sums(graph: LinkGraph) -> tuple[float, float]:
    with_out = graph.nodes.filter("has_out").count()
    return float(with_out), float(graph.n_nodes - with_out)


def _observed(obs: Observation, wrote: bool, fallback) -> dict:
    return obs.get if wrote else fallback()


def pagerank(edges: DataFrame, iterations: int = 15, d: float = 0.85, mode: str = "coded",
             init: DataFrame | None = None, state_dir: str | None = None) -> DataFrame:
    """``iterations`` damped rounds from ``init`` (rank 1 on every node by default), then normalised.

    With ``state_dir`` each finished round is saved there and a rerun with the
    same folder resumes after the last saved round, or returns the round asked
    for if it is saved; use a new folder for a fresh run so no earlier state leaks in. Each round is one write job: the
    sums the next round needs are observed while it is written.
    """
    graph = prepare_graph(edges, mode, keep=True)
    store = RoundStore(edges.sparkSession, state_dir)
    start = min(store.last_round(), iterations)
    if start:
        ranks = store.load(start)
        sums = rank_sums(graph, ranks)
    elif init is not None:
        ranks, sums = init, rank_sums(graph, init)
    else:
        ranks, sums = initial_ranks(graph), _initial_sums(graph)
    for k in range(start + 1, iterations + 1):
        obs = Observation(f"pagerank-round-{k}")
        ranks, wrote = store.save(k, pagerank_step(graph, ranks, d, sums, obs))
        got = _observed(obs, wrote, lambda: dict(zip(("s", "d"), rank_sums(graph, ranks))))
        sums = ((got["s"] or 0.0), (got["d"] or 0.0))
    result = normalize_ranks(ranks)
    graph.release()
    return result


def pagerank_converged(edges: DataFrame, tol: float = 1e-4, max_iter: int = 100, d: float = 0.85,
                       stable_share: float | None = None, state_dir: str | None = None) -> DataFrame:
    """Standard PageRank until the mean absolute change per node is below ``tol``.

    Changes are measured on unnormalised ranks (mean 1). With
    ``stable_share``, iteration also stops once that share of nodes changed by
    less than ``tol``. Adds ``iterations``, the number of rounds run. The next
    round's sums and the stopping statistics are observed while each round is
    written.
    """
    graph = prepare_graph(edges, "standard", keep=True)
    store = RoundStore(edges.sparkSession, state_dir)
    ranks, rounds, sums = initial_ranks(graph), 0, _initial_sums(graph)
    while rounds < max_iter:
        rounds += 1
        obs = Observation(f"pagerank-converge-{rounds}")
        new, wrote = store.save(rounds, pagerank_step(graph, ranks, d, sums, obs, previous=ranks, tol=tol))

        def recompute(new=new, old=ranks):
            change = F.abs(F.col("rank") - F.col("_old"))
            row = (new.join(old.withColumnRenamed("rank", "_old"), "node").join(graph.nodes, "node")
                      .agg(*_sum_columns(), F.avg(change).alias("mean"),
                           F.avg((change < tol).cast("double")).alias("share")).first())
            return row.asDict()

        stats = _observed(obs, wrote, recompute)
        ranks, sums = new, ((stats["s"] or 0.0), (stats["d"] or 0.0))
        if stats["mean"] < tol or (stable_share is not None and stats["share"] >= stable_share):
            break
    result = normalize_ranks(ranks).withColumn("iterations", F.lit(rounds))
    graph.release()
    return result
