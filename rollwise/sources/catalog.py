"""Loaders for the product catalogue and rating history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollwise.functions.parsing import epoch_seconds_to_ntz, int_or_null, is_blank
from rollwise.functions.ranking import latest_per_key
from rollwise.sources.tables import Loaded, line_id

# Epoch seconds must fall before 2100-01-01 UTC, so millisecond times are refused.
EPOCH_LIMIT = 4102444800
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def load_products(product_lines: DataFrame) -> Loaded:
    """The product table ``(pid, name, image_url, categories, tags)``, one row per pid.

    Lines split on ``^`` with empty fields kept; fields 0, 1, 4, 5 and 6 are
    kept with spaces removed at both ends. The line with the greatest
    ``line_no`` wins for a repeated pid.
    """
    fields = F.split(F.col("line"), "\\^", -1)
    part = [F.trim(F.get(fields, i)) for i in range(7)]
    pid = int_or_null(part[0])
    reason = (F.when(F.size(fields) < 7, F.lit("fewer than 7 fields"))
               .when(pid.isNull(), F.lit("product id is not a 32-bit integer")))
    parsed = product_lines.select(
        *line_id(product_lines), "line", is_blank(F.col("line")).alias("skip"), reason.alias("reason"),
        pid.alias("pid"), part[1].alias("name"), part[4].alias("image_url"),
        part[5].alias("categories"), part[6].alias("tags"),
    ).filter(~F.col("skip"))
    good = parsed.filter(F.col("reason").isNull())
    rows = latest_per_key(good, ["pid"], ["line_no"], ["name", "image_url", "categories", "tags"])
    return Loaded(rows.select("pid", "name", "image_url", "categories", "tags"),
                  parsed.filter(F.col("reason").isNotNull()).select(*line_id(product_lines), "line", "reason"))


def parse_rating_fields(text: Column, sep_regex: str) -> tuple[Column, dict[str, Column]]:
    """Split a rating record into uid, pid, score and ts; returns ``(reason, columns)``."""
    fields = F.split(text, sep_regex, -1)
    part = [F.trim(F.get(fields, i)) for i in range(4)]
    uid, pid = int_or_null(part[0]), int_or_null(part[1])
    score = F.when(part[2].rlike(DECIMAL_PATTERN), part[2].try_cast("double"))
    secs = F.when(part[3].rlike(r"^[0-9]+\z"), part[3].try_cast("bigint"))
    secs = F.when(secs < F.lit(EPOCH_LIMIT), secs)
    reason = (F.when(F.size(fields) != 4, F.lit("expected 4 fields"))
               .when(uid.isNull(), F.lit("user id is not a 32-bit integer"))
               .when(pid.isNull(), F.lit("product id is not a 32-bit integer"))
               .when(score.isNull(), F.lit("score is not a decimal number"))
               .when(secs.isNull(), F.lit("time is not epoch seconds before 2100")))
    return reason, {"uid": uid, "pid": pid, "score": score, "ts": epoch_seconds_to_ntz(secs)}


def load_ratings(rating_lines: DataFrame) -> Loaded:
    """The rating table ``(line_no, uid, pid, score, ts)`` from ``user,product,score,epoch`` lines."""
    reason, cols = parse_rating_fields(F.col("line"), ",")
    parsed = rating_lines.select(
        *line_id(rating_lines), "line", is_blank(F.col("line")).alias("skip"), reason.alias("reason"),
        *[c.alias(n) for n, c in cols.items()],
    ).filter(~F.col("skip"))
    return Loaded(parsed.filter(F.col("reason").isNull()).select("line_no", "uid", "pid", "score", "ts"),
                  parsed.filter(F.col("reason").isNotNull()).select(*line_id(rating_lines), "line", "reason"))


FEED_ID = ["feed_partition", "msg_offset"]
RATING_EVENT_COLUMNS = ["feed_partition", "msg_offset", "log_time", "uid", "pid", "score", "ts"]


def parse_rating_messages(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse ``user|product|score|epoch_seconds`` messages; works on batch and streaming frames.

    Adds the typed fields, ``skip`` for null or blank values and ``reason``
    (null when valid).
    """
    reason, cols = parse_rating_fields(F.col(value_col), "\\|")
    return feed.select("*", is_blank(F.col(value_col)).alias("skip"), reason.alias("reason"),
                       *[c.alias(n) for n, c in cols.items()])


def load_rating_events(feed: DataFrame) -> Loaded:
    """Valid rating messages, each delivered message once, and the bad ones with a reason."""
    parsed = parse_rating_messages(feed).filter(~F.col("skip"))
    rows = parsed.filter(F.col("reason").isNull()).select(*RATING_EVENT_COLUMNS).dropDuplicates(FEED_ID)
    rejects = (parsed.filter(F.col("reason").isNotNull())
                     .select(*FEED_ID, "log_time", "value", "reason").dropDuplicates(FEED_ID))
    return Loaded(rows, rejects)
