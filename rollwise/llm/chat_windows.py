"""Conversations as training texts that fit a token budget, with DataFrame operations only.

Every turn is written as ``<turn>role<text>words</turn>`` and a line break. Prefix sums
of the turns' tokens choose windows of whole turns. A window repeats the
conversation's system turn and the last turns before it, up to a limit, so that a
reply keeps its context; the loss mask covers only assistant texts that no earlier window had.

Long conversations are cut into sections of turn numbers, so no task holds more than
one section of a conversation at a time. A section gets copies of what its
first windows repeat.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECTION_TURNS = 256
HISTORY_TURNS = 32  # turns at a section's end that the next section can repeat
OPEN, BODY, CLOSE = "<turn>", "<text>", "</turn>\n"
LAST_SECTION = (1 << 63) - 1  # of turns without a number
SYSTEM, EARLIER, OWN = 0, 1, 2  # what a turn is to a section, in the order of a window


def escape(text: Column) -> Column:
    """Text without ``<``, so that it can't hold a mark; ``unescape`` gives it back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def count_words(text: Column) -> Column:
    """Runs of letters, runs of digits, and other visible characters: a cheap stand-in for tokens."""
    return F.regexp_count(text, F.lit(r"\p{L}+|\p{N}+|[^\p{L}\p{N}\s]"))


def _opening(role: str) -> Column:
    return F.lit(f"{OPEN}{role}{BODY}")


def _running(sizes: Column) -> Column:
    """Sums of the elements before each place, and of all: one element more than ``sizes``."""
    return F.aggregate(sizes, F.array(F.lit(0).cast("bigint")),
                       lambda sums, size: F.array_append(sums, F.element_at(sums, -1) + size))


def _sections(turns: DataFrame) -> DataFrame:
    """Each section's turns in order, led by the conversation's first turn if that is in an earlier section."""
    last = F.pmod("turn", F.lit(SECTION_TURNS)) >= SECTION_TURNS - HISTORY_TURNS
    own = F.struct(F.col("section"), F.lit(OWN).alias("kind"))
    copies = F.when(last, F.array(own, F.struct((F.col("section") + 1).alias("section"), F.lit(EARLIER).alias("kind"))))
    placed = turns.select("conv", "turn", "piece", "tokens", F.inline(F.coalesce(copies, F.array(own))))

    heads = turns.groupBy("conv", "section").agg(F.min(F.struct("turn", "piece", "tokens")).alias("head"))
    lead = F.min(F.struct("section", "head")).over(Window.partitionBy("conv"))  # sees one row for each section
    later = heads.withColumn("lead", lead).where("section > lead.section").select(
        "conv", "lead.head.*", "section", F.lit(SYSTEM).alias("kind"))
    return (placed.unionByName(later).groupBy("conv", "section")
            .agg(F.sort_array(F.collect_list(F.struct("kind", "turn", "piece", "tokens"))).alias("turns"))
            .where(F.element_at("turns", -1)["kind"] == OWN))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512, conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                 tokens: Callable[[Column], Column] = count_words) -> DataFrame:
    """Windows of every conversation: ``(conv_id, section, number, text, repeated, loss)``.

    ``section`` and ``number`` put a conversation's windows in order; the first
    ``repeated`` turns of one stand in an earlier window too. ``loss`` holds the
    ``start`` and ``length``, in characters, of each text to be learnt. ``tokens``
    gives a turn's size from its formatted text. A window stays within ``budget`` unless
    the system turn and a single turn are too long together; a turn is never cut.

    Turns are ordered by number, then by role and text; those without a number
    come last. Null roles and texts count as empty, rows without a conversation
    form one, and repeated rows are turns of their own. Other columns are not carried.
    """
    piece = F.concat(F.lit(OPEN), escape(F.coalesce(F.col(role_col), F.lit(""))), F.lit(BODY),
                     escape(F.coalesce(F.col(text_col), F.lit(""))), F.lit(CLOSE))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("bigint").alias("turn"), piece.alias("piece"))
    rows = rows.select("conv", "turn", "piece", F.greatest(tokens(F.col("piece")), F.lit(1)).cast("bigint").alias("tokens"),
                       F.coalesce(F.floor(F.col("turn") / SECTION_TURNS), F.lit(LAST_SECTION)).alias("section"))

    first = F.element_at("turns", 1)
    system = F.when((first["kind"] != EARLIER) & F.startswith(first["piece"], _opening("system")), first)
    body = _sections(rows).select(
        "conv", "section", system.alias("system"), (first["kind"] == SYSTEM).alias("later"),
        F.filter("turns", lambda t: t["kind"] != SYSTEM).alias("turns"))
    body = body.select("*", _running(F.transform("turns", lambda t: t["tokens"])).alias("before"),
                       F.size(F.filter("turns", lambda t: t["kind"] == EARLIER)).alias("own"))

    def tokens_at(place: Column) -> Column:
        return F.get("before", place)

    def context(place: Column) -> Column:
        """Tokens before the first turn that a window starting at ``place`` repeats."""
        spare = budget - F.coalesce("system.tokens", F.lit(0)) - (tokens_at(place + 1) - tokens_at(place))
        least = tokens_at(place) - F.greatest(F.least(spare, F.lit(history)), F.lit(0))
        return F.array_min(F.filter("before", lambda b: b >= least))

    def size(since: Column, place: Column) -> Column:
        """Tokens of a window from a running sum to the turn at ``place``, with the system turn."""
        apart = F.when(F.col("later") | (since > 0), F.coalesce("system.tokens", F.lit(0))).otherwise(F.lit(0))
        return tokens_at(place + 1) - since + apart

    def extend(state: Column, place: Column) -> Column:
        full = size(state["since"], place) > budget
        return F.when(full & (place > F.element_at(state["starts"], -1)), F.struct(
            F.array_append(state["starts"], place).alias("starts"), context(place).alias("since"))).otherwise(state)

    begin = F.struct(F.array("own").alias("starts"), context(F.col("own")).alias("since"))
    chosen = F.aggregate(F.sequence("own", F.size("turns") - 1), begin, extend, lambda state: state["starts"])
    begun = F.transform("starts", lambda start: F.struct(
        start.alias("start"), (F.array_position("before", context(start)) - 1).cast("int").alias("from")))
    cut = F.transform("begun", lambda w, i: F.struct(
        i.alias("number"), (w["start"] - w["from"]).alias("before"), (F.col("later") | (w["from"] > 0)).alias("apart"),
        F.slice("turns", w["from"] + 1, F.coalesce(F.get("starts", i + 1), F.size("turns")) - w["from"]).alias("turns")))
    # The outer form keeps Spark from testing first whether there are windows, which would compute them twice.
    windows = body.withColumn("starts", chosen).withColumn("begun", begun).select(
        "conv", "section", F.col("system.piece").alias("system"), F.inline_outer(cut))

    windows = windows.select(
        "conv", "section", "number", "before", F.coalesce(F.when(F.col("apart"), F.col("system")), F.lit("")).alias("prefix"),
        F.transform("turns", lambda t: t["piece"]).alias("pieces"))
    windows = windows.withColumn("chars", _running(F.transform("pieces", lambda p: F.length(p).cast("bigint"))))
    head = len(OPEN) + len("assistant") + len(BODY)
    targets = F.transform("pieces", lambda p, i: F.when(
        (i >= F.col("before")) & F.startswith(p, _opening("assistant")),
        F.struct((F.length("prefix") + F.get("chars", i) + head).cast("int").alias("start"),
                 (F.length(p) - head - len(CLOSE)).alias("length"))))
    return windows.select(
        F.col("conv").alias(conv_col), "section", "number", F.concat("prefix", F.array_join("pieces", "")).alias("text"),
        (F.col("before") + (F.col("prefix") != "").cast("int")).alias("repeated"),
        F.filter(targets, lambda t: t.isNotNull()).alias("loss"))


def read_windows(windows: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep``, the new ``turns`` of each window as role and text, and its ``targets``: the texts under the mask."""
    parts = F.split("text", CLOSE)
    new = F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated"))
    return windows.select(
        *keep, F.transform(new, lambda t: F.struct(
            unescape(F.substring(F.split_part(t, F.lit(BODY), F.lit(1)), len(OPEN) + 1, 1 << 30)).alias("role"),
            unescape(F.split_part(t, F.lit(BODY), F.lit(2))).alias("text"))).alias("turns"),
        F.transform("loss", lambda s: unescape(F.substring("text", s["start"] + 1, s["length"]))).alias("targets"))
