"""Recommendation jobs: catalogue and rating loading, statistics, item-CF,
tag similarity, factor-model scoring and similarity, ALS fitting and tuning,
and the batch form of the live re-ranker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.operators.blocks import similar_lists
from rollwise.operators.cooccurrence import cooccurrence, item_cf
from rollwise.operators.factors import (
    factor_similar, factor_similar_lists, fit_als, model_factors, predict_scores, rmse, split_ratings, tune_als,
    user_recommendations,
)
from rollwise.operators.history import (
    found_shares, hide_newest, neighbour_ranks, popularity_ranks, refresh_ratings,
)
from rollwise.operators.home import home_lists
from rollwise.operators.live import Catalogue, candidate_products, recent_ratings, score_candidates, triggers
from rollwise.operators.nesting import flatten_recommendations, nest_recommendations
from rollwise.operators.popularity import average_scores, monthly_popular, popular_products
from rollwise.operators.tfidf import cosine_above, tag_tfidf_exact, tag_tfidf_hashed, tag_vectors
from rollwise.session import work_dir
from rollwise.sources.catalog import load_products, load_rating_events, load_ratings
from rollwise.sources.sinks import replace_table
from rollwise.sources.tables import read_table


def _products(spark, tables_dir):
    return load_products(read_table(spark, tables_dir, "product_lines")).rows


def _ratings(spark, tables_dir):
    return load_ratings(read_table(spark, tables_dir, "rating_lines")).rows


def _events(spark, tables_dir):
    return load_rating_events(read_table(spark, tables_dir, "rating_feed")).rows


def _factors(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def _write(df: DataFrame, out: str | None, cluster_by=()) -> DataFrame:
    if out:
        return df.sparkSession.read.parquet(replace_table(df, out, cluster_by=cluster_by))
    return df


# Loading and statistics

def load_products_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The product table, one row per pid; bad lines go to ``out/rejects``."""
    loaded = load_products(read_table(spark, tables_dir, "product_lines"))
    if out:
        replace_table(loaded.rejects, f"{out}/rejects")
        return _write(loaded.rows, f"{out}/products", ["pid"])
    return loaded.rows


def load_ratings_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The rating table, one row per valid line; bad lines go to ``out/rejects``."""
    loaded = load_ratings(read_table(spark, tables_dir, "rating_lines"))
    if out:
        replace_table(loaded.rejects, f"{out}/rejects")
        return _write(loaded.rows, f"{out}/ratings", ["uid", "pid"])
    return loaded.rows


def popular_products_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """All-time rating counts per product, most rated first."""
    return _write(popular_products(_ratings(spark, tables_dir)), out)


def average_scores_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Mean score per product, highest first."""
    return _write(average_scores(_ratings(spark, tables_dir)), out)


def monthly_popular_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Ratings per product per month, newest month first."""
    return _write(monthly_popular(_ratings(spark, tables_dir)), out)


# Item co-occurrence

def cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-user rating pairs per ordered product pair, repeats multiplying."""
    return cooccurrence(_ratings(spark, tables_dir))


def cooccurrence_distinct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Co-rating users per ordered product pair, each user once per product."""
    return cooccurrence(_ratings(spark, tables_dir), distinct=True)


def item_cf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's 20 best co-rated neighbours."""
    return item_cf(cooccurrence(_ratings(spark, tables_dir), best=20), 20)


def item_cf_lists_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One best-first neighbour list per rated product; empty when it has none."""
    ratings = _ratings(spark, tables_dir)
    lists = nest_recommendations(item_cf(cooccurrence(ratings, best=20), 20), "pid", "other_pid", "sim",
                                 keys=ratings.select("pid"))
    return _write(lists, out, ["pid"])


# Tag similarity

def tag_tfidf_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF weight of each product's exact tag terms."""
    return tag_tfidf_exact(_products(spark, tables_dir))


def tag_tfidf_hashed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF tag vectors hashed into 800 slots: ``(pid, slot, weight)``."""
    return tag_tfidf_hashed(_products(spark, tables_dir), 800)


def content_similar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs with tag cosine above 0.4, both directions."""
    return cosine_above(tag_tfidf_exact(_products(spark, tables_dir)), 0.4)


def content_similar_hashed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs with cosine above 0.4 between 800-slot hashed tag vectors."""
    return cosine_above(tag_tfidf_hashed(_products(spark, tables_dir), 800), 0.4, term="slot")


def content_similar_lists_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each product's tag-similar products, best first; products with none are absent."""
    vectors = tag_vectors(tag_tfidf_exact(_products(spark, tables_dir)))
    return _write(similar_lists(vectors, "pid", 0.4, strict=True), out)


# Stored factor model

def factor_similar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs with stored-factor cosine at least 0.7."""
    return factor_similar(_factors(spark, tables_dir, "item_factors"), 0.7)


def factor_similar_lists_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One best-first list of factor-similar products per product."""
    return _write(factor_similar_lists(_factors(spark, tables_dir, "item_factors"), 0.7), out)


def flatten_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored factor-similarity lists unpacked into a flat product-pair lookup."""
    path = work_dir(spark, "factor-similar-lists")
    stored = factor_similar_lists_job(spark, tables_dir, out=path)
    return flatten_recommendations(stored, "pid")


def predict_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-model predictions for every rated user-product pair the model knows."""
    pairs = _ratings(spark, tables_dir).select("uid", "pid").distinct()
    return predict_scores(pairs, _factors(spark, tables_dir, "user_factors"),
                          _factors(spark, tables_dir, "item_factors"))


def rating_rmse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the stored model over the rating history."""
    ratings = _ratings(spark, tables_dir)
    preds = predict_scores(ratings.select("uid", "pid").distinct(), _factors(spark, tables_dir, "user_factors"),
                           _factors(spark, tables_dir, "item_factors"))
    return rmse(ratings, preds)


def user_recommendations_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Top 20 non-negative products per rating user by the stored model; ``out`` gets nested lists."""
    ratings = _ratings(spark, tables_dir)
    users = _factors(spark, tables_dir, "user_factors").join(
        ratings.select(F.col("uid").cast("bigint").alias("uid")).distinct(), "uid", "left_semi")
    items = _factors(spark, tables_dir, "item_factors").join(
        ratings.select(F.col("pid").cast("bigint").alias("pid")).distinct(), "pid", "left_semi")
    recs = user_recommendations(users, items, 20, 0.0)
    if out:
        replace_table(nest_recommendations(recs, "uid", "pid", "score"), out, cluster_by=["uid"])
    return recs


# Fitting

def split_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rating tagged train or validation, 80 to 20, seed 0."""
    return split_ratings(_ratings(spark, tables_dir), (0.8, 0.2), 0)


def fit_als_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit rank-10 ALS (20 iterations, reg 0.01, seed 0) on all ratings; predictions for rated pairs.

    The fitted user and product factors are saved to ``model_path`` (or a new
    working folder).
    """
    ratings = _ratings(spark, tables_dir)
    model = fit_als(ratings, 10, 20, 0.01, 0)
    users, items = model_factors(model)
    path = model_path or work_dir(spark, "als-model")
    user_path = replace_table(users, f"{path}/user_factors", cluster_by=["uid"])
    item_path = replace_table(items, f"{path}/item_factors", cluster_by=["pid"])
    return predict_scores(ratings.select("uid", "pid").distinct(),
                          spark.read.parquet(user_path), spark.read.parquet(item_path))


def tune_als_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE over ranks 10-50 and regularisation 0.01, 0.1, 0.5, 1 on the seed-0 split."""
    split = split_ratings(_ratings(spark, tables_dir), (0.8, 0.2), 0)
    return tune_als(split.filter(F.col("subset") == "train"), split.filter(F.col("subset") == "validation"))


def offline_recommend_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fit ALS on all ratings, then write per-user top-20 lists and the product similarity table.

    Returns the per-user lists ``(uid, recs)``.
    """
    ratings = _ratings(spark, tables_dir)
    model = fit_als(ratings, 10, 20, 0.01, 0)
    users, items = model_factors(model)
    base = out or work_dir(spark, "offline-recommend")
    users = spark.read.parquet(replace_table(users, f"{base}/user_factors", cluster_by=["uid"]))
    items = spark.read.parquet(replace_table(items, f"{base}/item_factors", cluster_by=["pid"]))
    rated_items = items.join(ratings.select(F.col("pid").alias("pid")).distinct(), "pid", "left_semi")
    recs = user_recommendations(users, rated_items, 20, 0.0)
    user_recs = replace_table(nest_recommendations(recs, "uid", "pid", "score"), f"{base}/user_recs",
                              cluster_by=["uid"])
    replace_table(factor_similar_lists(items, 0.7), f"{base}/product_recs")
    return spark.read.parquet(user_recs)


# Live re-ranking in batch form

def read_rating_stream_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rating messages, each delivered message once."""
    return _events(spark, tables_dir)


def recent_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 20 latest live ratings, newest first."""
    return recent_ratings(_events(spark, tables_dir), 20)


def _rated(ratings: DataFrame, events: DataFrame) -> DataFrame:
    return ratings.select("uid", "pid").unionByName(events.select("uid", "pid"))


def candidate_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: the 20 products most similar to their latest rated one that they have not rated."""
    events = _events(spark, tables_dir).checkpoint()
    products = Catalogue(_factors(spark, tables_dir, "item_factors"), 0.7)
    return candidate_products(triggers(events), products, _rated(_ratings(spark, tables_dir), events), 20)


def score_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: candidates scored against recent ratings, best first."""
    events = _events(spark, tables_dir).checkpoint()
    products = Catalogue(_factors(spark, tables_dir, "item_factors"), 0.7)
    cands = candidate_products(triggers(events), products, _rated(_ratings(spark, tables_dir), events), 20)
    return score_candidates(cands, recent_ratings(events, 20), products, 0.6, 3.0)


# History and home page

def refresh_ratings_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each user's current rating of every product, live ratings included; ``out`` gets it as a new version."""
    return _write(refresh_ratings(_ratings(spark, tables_dir), _events(spark, tables_dir)), out, ["uid", "pid"])


def recommender_backtest_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Where each user's hidden newest product stands in their item-CF list and among popular products.

    Both lists have 20 places. ``out/shares`` gets the share of users found by each.
    """
    hidden, training = hide_newest(_ratings(spark, tables_dir))
    hidden, training = hidden.checkpoint(), training.checkpoint()
    owned = training.select("uid", "pid").distinct().join(hidden.select("uid"), "uid", "left_semi").checkpoint()
    neighbours = item_cf(cooccurrence(training, best=20), 20).checkpoint()
    ranks = (hidden.join(neighbour_ranks(hidden, owned, neighbours, 20), ["uid", "pid"], "left")
                   .join(popularity_ranks(hidden, owned, training, 20), ["uid", "pid"], "left"))
    if out:
        ranks = _write(ranks, f"{out}/ranks", ["uid"])
        replace_table(found_shares(ranks), f"{out}/shares")
    return ranks


def user_home_lists_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One list of 20 named products for every user, from their live list, their offline list and popular products."""
    ratings = _ratings(spark, tables_dir)
    users = ratings.select("uid").unionByName(_events(spark, tables_dir).select("uid"))
    lists = home_lists(users, score_candidates_job(spark, tables_dir), user_recommendations_job(spark, tables_dir),
                       popular_products(ratings), _products(spark, tables_dir).select("pid", "name").checkpoint(), 20)
    return _write(lists, out, ["uid", "rank"])


# Plain-SQL statements of the same results over the raw tables.

_BLANK = "regexp_replace({c}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') <> ''"
_INT = "(regexp_matches({c}, '^-?[0-9]+$') AND TRY_CAST({c} AS INTEGER) IS NOT NULL)"


def _rating_fields_sql(source: str, value: str, sep: str, keep: str) -> str:
    return f"""
WITH s AS (SELECT {keep}, string_split({value}, '{sep}') AS p FROM {source}
           WHERE {value} IS NOT NULL AND {_BLANK.format(c=value)}),
t AS (SELECT {keep}, trim(p[1]) AS a, trim(p[2]) AS b, trim(p[3]) AS c, trim(p[4]) AS e FROM s WHERE len(p) = 4)
SELECT {keep}, CAST(a AS INTEGER) AS uid, CAST(b AS INTEGER) AS pid, CAST(c AS DOUBLE) AS score,
       make_timestamp(CAST(e AS BIGINT) * 1000000) AS ts
FROM t
WHERE {_INT.format(c='a')} AND {_INT.format(c='b')}
  AND regexp_matches(c, '^-?[0-9]+(\\.[0-9]+)?$')
  AND regexp_matches(e, '^[0-9]+$') AND TRY_CAST(e AS BIGINT) < 4102444800
"""


LOAD_RATINGS_SQL = _rating_fields_sql("rating_lines", "line", ",", "line_no")

READ_RATING_STREAM_BATCH_SQL = _rating_fields_sql(
    "(SELECT DISTINCT feed_partition, msg_offset, log_time, value FROM rating_feed)", "value", "|",
    "feed_partition, msg_offset, log_time")

LOAD_PRODUCTS_SQL = f"""
WITH s AS (SELECT line_no, string_split(line, '^') AS p FROM product_lines
           WHERE line IS NOT NULL AND {_BLANK.format(c='line')}),
v AS (SELECT line_no, CAST(trim(p[1]) AS INTEGER) AS pid, trim(p[2]) AS name, trim(p[5]) AS image_url,
             trim(p[6]) AS categories, trim(p[7]) AS tags
      FROM s WHERE len(p) >= 7 AND {_INT.format(c='trim(p[1])')})
SELECT pid, name, image_url, categories, tags FROM (
  SELECT *, row_number() OVER (PARTITION BY pid ORDER BY line_no DESC) AS rn FROM v) WHERE rn = 1
"""

POPULAR_PRODUCTS_SQL = f"SELECT pid, count(*) AS count FROM ({LOAD_RATINGS_SQL}) GROUP BY pid"

AVERAGE_SCORES_SQL = f"SELECT pid, avg(score) AS avg_score FROM ({LOAD_RATINGS_SQL}) GROUP BY pid"

MONTHLY_POPULAR_SQL = f"""
SELECT pid, count(*) AS count, CAST(strftime(ts, '%Y%m') AS BIGINT) AS date
FROM ({LOAD_RATINGS_SQL}) GROUP BY pid, date
"""


def _cooccurrence_sql(distinct: bool, ratings: str = LOAD_RATINGS_SQL) -> str:
    n = "1" if distinct else "count(*)"
    return f"""
WITH r AS ({ratings}),
u AS (SELECT uid, pid, {n} AS n FROM r GROUP BY uid, pid),
c AS (SELECT pid, sum(n) AS cnt FROM u GROUP BY pid),
x AS (SELECT a.pid, b.pid AS other_pid, sum(a.n * b.n) AS count
      FROM u a JOIN u b ON a.uid = b.uid AND a.pid <> b.pid GROUP BY a.pid, b.pid)
SELECT x.pid, x.other_pid, CAST(x.count AS BIGINT) AS count, CAST(c1.cnt AS BIGINT) AS count1,
       CAST(c2.cnt AS BIGINT) AS count2
FROM x JOIN c c1 ON c1.pid = x.pid JOIN c c2 ON c2.pid = x.other_pid
"""


COOCCURRENCE_SQL = _cooccurrence_sql(False)
COOCCURRENCE_DISTINCT_SQL = _cooccurrence_sql(True)


def _item_cf_sql(cooccurrence_sql: str) -> str:
    return f"""
SELECT pid, other_pid, sim, rank FROM (
  SELECT pid, other_pid, count / sqrt(count1 * count2) AS sim,
         CAST(row_number() OVER (PARTITION BY pid ORDER BY round(count / sqrt(count1 * count2), 9) DESC, other_pid)
              AS INTEGER) AS rank
  FROM ({cooccurrence_sql})
) WHERE rank <= 20
"""


ITEM_CF_SQL = _item_cf_sql(COOCCURRENCE_SQL)

ITEM_CF_LISTS_SQL = f"""
WITH cf AS ({ITEM_CF_SQL}),
p AS (SELECT DISTINCT pid FROM ({LOAD_RATINGS_SQL}))
SELECT p.pid, coalesce(list(struct_pack(pid := cf.other_pid, score := cf.sim) ORDER BY cf.rank)
                       FILTER (WHERE cf.other_pid IS NOT NULL), []) AS recs
FROM p LEFT JOIN cf ON cf.pid = p.pid GROUP BY p.pid
"""

TAG_TFIDF_EXACT_SQL = f"""
WITH p AS ({LOAD_PRODUCTS_SQL}),
m AS (SELECT count(*) AS m FROM p),
t AS (SELECT pid, unnest(string_split_regex(lower(replace(tags, '|', ' ')), '[ \\t\\n\\r\\f]+')) AS term
      FROM p WHERE tags IS NOT NULL),
tf AS (SELECT pid, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY pid, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT pid, term, tf * ln((m + 1.0) / (df + 1.0)) AS weight FROM tf JOIN df USING (term), m
"""

CONTENT_SIMILAR_SQL = f"""
WITH w AS ({TAG_TFIDF_EXACT_SQL}),
n AS (SELECT pid, sqrt(sum(weight * weight)) AS nrm FROM w GROUP BY pid HAVING sum(weight * weight) > 0),
d AS (SELECT a.pid, b.pid AS other_pid, sum(a.weight * b.weight) AS dot
      FROM w a JOIN w b ON a.term = b.term AND a.pid <> b.pid GROUP BY a.pid, b.pid)
SELECT d.pid, d.other_pid, dot / (na.nrm * nb.nrm) AS sim
FROM d JOIN n na ON na.pid = d.pid JOIN n nb ON nb.pid = d.other_pid
WHERE dot / (na.nrm * nb.nrm) > 0.4
"""

CONTENT_SIMILAR_LISTS_SQL = f"""
SELECT pid, list(struct_pack(pid := other_pid, score := sim) ORDER BY sim DESC, other_pid) AS recs
FROM ({CONTENT_SIMILAR_SQL}) GROUP BY pid
"""

FACTOR_SIMILAR_SQL = """
WITH f AS (SELECT pid, factors FROM item_factors WHERE list_dot_product(factors, factors) > 0)
SELECT CAST(a.pid AS INTEGER) AS pid, CAST(b.pid AS INTEGER) AS other_pid,
       list_cosine_similarity(a.factors, b.factors) AS sim
FROM f a JOIN f b ON a.pid <> b.pid WHERE list_cosine_similarity(a.factors, b.factors) >= 0.7
"""

FACTOR_SIMILAR_LISTS_SQL = f"""
SELECT pid, list(struct_pack(pid := other_pid, score := sim) ORDER BY sim DESC, other_pid) AS recs
FROM ({FACTOR_SIMILAR_SQL}) GROUP BY pid
"""

FLATTEN_RECOMMENDATIONS_SQL = FACTOR_SIMILAR_SQL

PREDICT_SCORES_SQL = f"""
SELECT r.uid, r.pid, list_dot_product(u.factors, i.factors) AS prediction
FROM (SELECT DISTINCT uid, pid FROM ({LOAD_RATINGS_SQL})) r
JOIN user_factors u ON u.uid = r.uid JOIN item_factors i ON i.pid = r.pid
"""

RATING_RMSE_SQL = f"""
SELECT sqrt(avg((r.score - p.prediction) * (r.score - p.prediction))) AS rmse, count(*) AS n
FROM ({LOAD_RATINGS_SQL}) r JOIN ({PREDICT_SCORES_SQL}) p ON p.uid = r.uid AND p.pid = r.pid
"""

USER_RECOMMENDATIONS_SQL = f"""
WITH r AS ({LOAD_RATINGS_SQL}),
u AS (SELECT * FROM user_factors WHERE uid IN (SELECT uid FROM r)),
i AS (SELECT * FROM item_factors WHERE pid IN (SELECT pid FROM r)),
s AS (SELECT CAST(u.uid AS INTEGER) AS uid, CAST(i.pid AS INTEGER) AS pid,
             list_dot_product(u.factors, i.factors) AS score FROM u, i)
SELECT uid, pid, score, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, pid) AS INTEGER) AS rank
  FROM s WHERE score >= 0) WHERE rank <= 20
"""

RECENT_RATINGS_SQL = f"""
SELECT uid, position, pid, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY uid ORDER BY ts DESC, feed_partition DESC, msg_offset DESC)
                 AS INTEGER) AS position
  FROM ({READ_RATING_STREAM_BATCH_SQL})) WHERE position <= 20
"""

_LIVE_CTES = f"""
e AS ({READ_RATING_STREAM_BATCH_SQL}),
sims AS ({FACTOR_SIMILAR_SQL}),
trig AS (SELECT uid, arg_max(pid, struct_pack(a := log_time, b := feed_partition, c := msg_offset)) AS pid
         FROM e GROUP BY uid),
rated AS (SELECT uid, pid FROM ({LOAD_RATINGS_SQL}) UNION SELECT uid, pid FROM e),
cand AS (SELECT uid, rank, pid, sim FROM (
  SELECT t.uid, s.other_pid AS pid, s.sim,
         CAST(row_number() OVER (PARTITION BY t.uid ORDER BY s.sim DESC, s.other_pid) AS INTEGER) AS rank
  FROM trig t JOIN sims s ON s.pid = t.pid
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.uid = t.uid AND r.pid = s.other_pid)) WHERE rank <= 20),
recent AS ({RECENT_RATINGS_SQL})
"""

CANDIDATE_PRODUCTS_SQL = f"WITH {_LIVE_CTES} SELECT uid, rank, pid, sim FROM cand"

SCORE_CANDIDATES_SQL = f"""
WITH {_LIVE_CTES},
j AS (SELECT c.uid, c.pid, r.score AS rs, coalesce(s.sim, 0) AS sim
      FROM cand c JOIN recent r ON r.uid = c.uid LEFT JOIN sims s ON s.pid = c.pid AND s.other_pid = r.pid),
g AS (SELECT uid, pid, avg(sim * rs) + ln(greatest(count(*) FILTER (WHERE rs > 3), 1))
             - ln(greatest(count(*) FILTER (WHERE rs <= 3), 1)) AS score
      FROM j WHERE sim > 0.6 GROUP BY uid, pid)
SELECT uid, pid, score, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, pid) AS INTEGER) AS rank
FROM g
"""

REFRESH_RATINGS_SQL = f"""
WITH r AS (
  SELECT uid, pid, score, ts, false AS is_live, 0 AS part, line_no AS place FROM ({LOAD_RATINGS_SQL})
  UNION ALL
  SELECT uid, pid, score, ts, true, feed_partition, msg_offset FROM ({READ_RATING_STREAM_BATCH_SQL})),
n AS (SELECT *, count(*) OVER (PARTITION BY uid, pid) AS n_ratings,
             row_number() OVER (PARTITION BY uid, pid
                                ORDER BY ts DESC, is_live DESC, part DESC, place DESC, score DESC) AS rn FROM r)
SELECT uid, pid, score, ts, is_live, n_ratings FROM n WHERE rn = 1
"""

_HIDDEN_SQL = f"""
SELECT uid, arg_max(pid, struct_pack(a := ts, b := line_no, c := pid)) AS pid
FROM ({LOAD_RATINGS_SQL}) GROUP BY uid HAVING count(DISTINCT pid) >= 2
"""
_TRAINING_SQL = f"SELECT * FROM ({LOAD_RATINGS_SQL}) WHERE (uid, pid) NOT IN (SELECT (uid, pid) FROM ({_HIDDEN_SQL}))"

RECOMMENDER_BACKTEST_SQL = f"""
WITH h AS MATERIALIZED ({_HIDDEN_SQL}),
train AS MATERIALIZED ({_TRAINING_SQL}),
own AS MATERIALIZED (SELECT DISTINCT uid, pid FROM train WHERE uid IN (SELECT uid FROM h)),
cf AS MATERIALIZED ({_item_cf_sql(_cooccurrence_sql(False, "SELECT * FROM train"))}),
c AS (SELECT own.uid, cf.other_pid AS pid, max(round(cf.sim, 9)) AS sim FROM own JOIN cf ON cf.pid = own.pid GROUP BY ALL),
c_rank AS (SELECT uid, pid, row_number() OVER (PARTITION BY uid ORDER BY sim DESC, pid) AS place
           FROM c ANTI JOIN own USING (uid, pid)),
pop AS (SELECT pid, count(*) AS n FROM train GROUP BY pid),
p_rank AS (SELECT h.uid, h.pid, 1 + count(*) FILTER (
             (b.n > a.n OR (b.n = a.n AND b.pid < a.pid)) AND own.pid IS NULL) AS place
           FROM h JOIN pop a ON a.pid = h.pid CROSS JOIN pop b LEFT JOIN own ON own.uid = h.uid AND own.pid = b.pid
           GROUP BY h.uid, h.pid)
SELECT h.uid, h.pid, CAST(CASE WHEN c_rank.place <= 20 THEN c_rank.place END AS INTEGER) AS cf_rank,
       CAST(CASE WHEN p_rank.place <= 20 THEN p_rank.place END AS INTEGER) AS popular_rank
FROM h LEFT JOIN c_rank USING (uid, pid) LEFT JOIN p_rank USING (uid, pid)
"""

USER_HOME_LISTS_SQL = f"""
WITH popular AS (SELECT pid, row_number() OVER (ORDER BY count DESC, pid) AS rank FROM ({POPULAR_PRODUCTS_SQL})),
users AS (SELECT uid FROM ({LOAD_RATINGS_SQL}) UNION SELECT uid FROM ({READ_RATING_STREAM_BATCH_SQL})),
picks AS (SELECT uid, pid, 0 AS turn, rank FROM ({SCORE_CANDIDATES_SQL})
          UNION ALL SELECT uid, pid, 1, rank FROM ({USER_RECOMMENDATIONS_SQL})
          UNION ALL SELECT uid, pid, 2, rank FROM users, popular WHERE rank <= 20),
firsts AS (SELECT uid, pid, min(struct_pack(turn := turn, rank := rank)) AS place FROM picks GROUP BY uid, pid),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY uid ORDER BY place) AS INTEGER) AS list_rank FROM firsts)
SELECT uid, list_rank AS rank, ranked.pid, ['live', 'offline', 'popular'][place.turn + 1] AS source, name
FROM ranked LEFT JOIN ({LOAD_PRODUCTS_SQL}) p ON p.pid = ranked.pid WHERE list_rank <= 20
"""


def factor_similar_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factor-similar product pairs found by LSH and verified exactly (recall near, not at, 100%)."""
    from rollwise.operators.approx import factor_similar_approx
    return factor_similar_approx(_factors(spark, tables_dir, "item_factors"), 0.7)


def content_similar_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag-similar product pairs with exact cosines: all those above 0.5 and most of the others."""
    from rollwise.operators.approx import content_similar_approx
    return content_similar_approx(tag_tfidf_exact(_products(spark, tables_dir)), 0.4)
