"""Call-record jobs: from the raw call feed to typed calls, the salted call
store, range requests and the per-phone call summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwise.operators.calls import (
    STORE_COLUMNS, call_store_balance, check_range_requests, call_summary, calls_by_party, calls_in_range, dedupe_calls,
    with_store_layout,
)
from rollwise.operators.capacity import line_capacity
from rollwise.operators.statements import directory_names, monthly_statement
from rollwise.session import work_dir
from rollwise.sources.calls import load_calls, load_contacts
from rollwise.sources.sinks import (
    latest_version, read_partition_versions, replace_partitions, replace_table, write_jdbc,
)
from rollwise.sources.tables import read_table


def _calls(spark: SparkSession, tables_dir: str, distinct_messages: bool = False) -> DataFrame:
    return load_calls(read_table(spark, tables_dir, "call_feed"), distinct_messages).rows


def load_calls_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Typed calls, one row per delivered message; bad lines go to ``out/rejects``."""
    loaded = load_calls(read_table(spark, tables_dir, "call_feed"))
    if out:
        replace_table(loaded.rejects, f"{out}/rejects")
        replace_table(loaded.rows, f"{out}/calls")
    return loaded.rows


def load_contacts_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The phone directory as a table ``(line_no, tel, name)``."""
    loaded = load_contacts(read_table(spark, tables_dir, "phone_book"))
    if out:
        replace_table(loaded.rejects, f"{out}/rejects")
        replace_table(loaded.rows, f"{out}/contacts", cluster_by=["tel"])
    return loaded.rows


def dedupe_calls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One call per caller, callee and call time, the latest delivered duration winning."""
    return dedupe_calls(_calls(spark, tables_dir))


def calls_by_party_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each de-duplicated call under both parties, flagged outgoing (1) or incoming (0)."""
    return calls_by_party(dedupe_calls(_calls(spark, tables_dir)))


def call_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party calls with the store's month and salt bucket."""
    return with_store_layout(calls_by_party(dedupe_calls(_calls(spark, tables_dir))))


def write_call_store(rows: DataFrame, path: str) -> str:
    """Publish the store partitioned by month and bucket; it replaces only the months it holds.

    Files carry Bloom filters of their phones, so a search for one phone skips those that do not hold it.
    """
    return replace_partitions(rows.select(*STORE_COLUMNS), path, ["month", "bucket"],
                              sort_by=["telephone", "call_time"], search_by=["telephone"])


def read_call_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the call store back with its declared column types (``month`` stays text)."""
    schema = ("telephone STRING, peer STRING, call_time TIMESTAMP_NTZ, duration BIGINT, is_caller INT, "
              "month STRING, bucket INT")
    return read_partition_versions(spark, path, schema, "month")


def call_store_buckets_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The call store: party calls laid out by month and salt bucket."""
    rows = call_store_rows(spark, tables_dir)
    if out:
        write_call_store(rows, out)
        return read_call_store(spark, out)
    return rows


def calls_in_range_job(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Answer every call range request from the call store; refused requests go to ``out/rejects``.

    A store at ``store_path`` is read as it is. Where there is none yet, it is
    written first (to a new working folder without a path), so that each
    request reads only the month and bucket partitions it needs.
    """
    path = store_path or work_dir(spark, "call-store")
    if latest_version(spark, path) is None:
        write_call_store(call_store_rows(spark, tables_dir), path)
    answered = calls_in_range(read_call_store(spark, path), read_table(spark, tables_dir, "call_ranges"))
    if out:
        replace_table(answered.rejects, f"{out}/rejects")
    return answered.rows


def call_range_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests refused by the range job, each with its reason."""
    return check_range_requests(read_table(spark, tables_dir, "call_ranges")).rejects


def call_feed_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report: each bad, non-blank call message once, with its id and reason."""
    return load_calls(read_table(spark, tables_dir, "call_feed")).rejects


def call_store_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How evenly the salt buckets spread each month's party calls."""
    return call_store_balance(call_store_rows(spark, tables_dir))


def call_summary_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Flagship: calls and talk time per phone per day, month and year, from the raw feed.

    Parses the feed, keeps the latest duration per call and credits both
    parties. With ``out`` the summary table is replaced there, so a rerun
    never duplicates rows.
    """
    summary = call_summary(dedupe_calls(_calls(spark, tables_dir)))
    if out:
        return spark.read.parquet(replace_table(summary, out, cluster_by=["telephone", "call_date"]))
    return summary


def line_capacity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phone and month: most calls at once, when that was first, and the time with any call."""
    return line_capacity(calls_by_party_job(spark, tables_dir))


def monthly_statement_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each phone's calls, talk time and top contact by month; ``out`` gets them by month, replacing those months."""
    names = directory_names(load_contacts(read_table(spark, tables_dir, "phone_book")).rows).checkpoint()
    rows = monthly_statement(calls_by_party(dedupe_calls(_calls(spark, tables_dir))), names)
    if out:
        replace_partitions(rows, out, ["month"], sort_by=["telephone"])
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
        return read_partition_versions(spark, out, schema, "month").select(*rows.columns)
    return rows


def call_summary_to_database_job(spark: SparkSession, tables_dir: str, url: str, table: str,
                                 properties: dict[str, str] | None = None, mode: str = "overwrite",
                                 batchsize: int = 10_000) -> DataFrame:
    """Deliver the call summary to a relational table through JDBC and read it back.

    The target table is created beforehand with a database-assigned id column
    (identity or auto-increment) plus ``telephone``, ``call_date``,
    ``total_call`` and ``total_duration``; only those four are written, so the
    database assigns the ids. ``mode='overwrite'`` truncates instead of
    dropping, which keeps that definition and means a rerun leaves the same
    rows rather than twice as many. Write errors fail the job.
    """
    summary = call_summary(dedupe_calls(_calls(spark, tables_dir)))
    write_jdbc(summary, url, table, mode=mode, properties=properties, batchsize=batchsize)
    return spark.read.jdbc(url, table, properties=properties or {})


# Plain-SQL statements of the same results over the raw tables.

LOAD_CALLS_SQL = r"""
SELECT feed_partition, msg_offset, log_time, p[1] AS caller, p[2] AS callee,
       try_strptime(p[3], '%Y%m%d%H%M%S') AS call_time, CAST(p[4] AS BIGINT) AS duration
FROM (
  SELECT feed_partition, msg_offset, log_time, string_split(l, chr(9)) AS p
  FROM (
    SELECT DISTINCT feed_partition, msg_offset, log_time,
           regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS l
    FROM call_feed WHERE line IS NOT NULL
  ) WHERE l <> ''
)
WHERE len(p) = 4
  AND regexp_matches(p[1], '^[0-9]{11}$') AND regexp_matches(p[2], '^[0-9]{11}$')
  AND regexp_matches(p[3], '^[0-9]{14}$') AND try_strptime(p[3], '%Y%m%d%H%M%S') IS NOT NULL
  AND regexp_matches(p[4], '^[0-9]{4}$')
"""

DEDUPE_CALLS_SQL = f"""
SELECT caller, callee, call_time,
       arg_max(duration, struct_pack(a := log_time, b := feed_partition, c := msg_offset)) AS duration
FROM ({LOAD_CALLS_SQL}) GROUP BY caller, callee, call_time
"""

CALLS_BY_PARTY_SQL = f"""
WITH d AS ({DEDUPE_CALLS_SQL})
SELECT caller AS telephone, callee AS peer, call_time, duration, 1 AS is_caller FROM d
UNION ALL
SELECT callee AS telephone, caller AS peer, call_time, duration, 0 AS is_caller FROM d
"""

# 31-multiplier string hash with 32-bit wrap-around, as DuckDB lambdas.
_HASH = ("list_reduce(list_transform(string_split({s}, ''), lambda c: unicode(c)), "
         "lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT)")


def _signed(x: str) -> str:
    return f"(CASE WHEN {x} >= 2147483648 THEN {x} - 4294967296 ELSE {x} END)"


CALL_STORE_BUCKETS_SQL = f"""
WITH p AS ({CALLS_BY_PARTY_SQL}),
m AS (SELECT *, strftime(call_time, '%Y%m') AS month FROM p),
x AS (SELECT *, {_signed("xor(" + _HASH.format(s="right(telephone, 4)") + ", " + _HASH.format(s="month") + ")")} AS x
      FROM m)
SELECT telephone, peer, call_time, duration, is_caller, month,
       CAST(CASE WHEN telephone IS NULL OR length(telephone) < 4 THEN 0
                 WHEN x = -2147483648 THEN x % 6 ELSE abs(x) % 6 END AS INTEGER) AS bucket
FROM x
"""

CALL_STORE_BALANCE_SQL = f"""
WITH s AS ({CALL_STORE_BUCKETS_SQL}),
b AS (SELECT month, bucket, count(*) AS party_calls, count(DISTINCT telephone) AS phones
      FROM s GROUP BY month, bucket)
SELECT month, bucket, party_calls, phones,
       party_calls / sum(party_calls) OVER (PARTITION BY month) AS share
FROM b
"""

CALLS_IN_RANGE_SQL = f"""
WITH p AS ({CALLS_BY_PARTY_SQL}),
r AS (
  SELECT * FROM call_ranges
  WHERE telephone IS NOT NULL AND start_month IS NOT NULL AND end_month IS NOT NULL
    AND regexp_matches(start_month, '^[0-9]{{6}}$') AND regexp_matches(end_month, '^[0-9]{{6}}$')
    AND try_strptime(start_month || '01', '%Y%m%d') IS NOT NULL
    AND try_strptime(end_month || '01', '%Y%m%d') IS NOT NULL
    AND start_month < end_month
)
SELECT r.req_id, p.telephone, p.peer, p.call_time, p.duration, p.is_caller
FROM r JOIN p ON p.telephone = r.telephone
 AND strftime(p.call_time, '%Y%m') >= r.start_month AND strftime(p.call_time, '%Y%m') < r.end_month
"""

CALL_SUMMARY_SQL = f"""
WITH d AS ({DEDUPE_CALLS_SQL}),
credit AS (
  SELECT caller AS telephone, call_time, duration FROM d
  UNION ALL SELECT callee, call_time, duration FROM d
),
periods AS (
  SELECT telephone, strftime(call_time, '%Y%m%d') AS call_date, duration FROM credit
  UNION ALL SELECT telephone, strftime(call_time, '%Y%m'), duration FROM credit
  UNION ALL SELECT telephone, strftime(call_time, '%Y'), duration FROM credit
)
SELECT telephone, call_date, count(*) AS total_call, CAST(sum(duration) AS BIGINT) AS total_duration
FROM periods GROUP BY telephone, call_date
"""

CALL_RANGE_REJECTS_SQL = r"""
SELECT req_id, telephone, start_month, end_month,
  CASE WHEN telephone IS NULL OR start_month IS NULL OR end_month IS NULL THEN 'missing telephone, start or end'
       WHEN NOT regexp_matches(start_month, '^[0-9]{6}$') OR try_strptime(start_month || '01', '%Y%m%d') IS NULL
         THEN 'start is not a yyyyMM month'
       WHEN NOT regexp_matches(end_month, '^[0-9]{6}$') OR try_strptime(end_month || '01', '%Y%m%d') IS NULL
         THEN 'end is not a yyyyMM month'
       ELSE 'start is not before end' END AS reason
FROM call_ranges
WHERE NOT (telephone IS NOT NULL AND start_month IS NOT NULL AND end_month IS NOT NULL
    AND regexp_matches(start_month, '^[0-9]{6}$') AND regexp_matches(end_month, '^[0-9]{6}$')
    AND try_strptime(start_month || '01', '%Y%m%d') IS NOT NULL
    AND try_strptime(end_month || '01', '%Y%m%d') IS NOT NULL AND start_month < end_month)
"""

LOAD_CONTACTS_SQL = r"""
WITH l AS (
  SELECT line_no, line, strpos(line, chr(9)) AS tab FROM phone_book
  WHERE line IS NOT NULL
    AND regexp_replace(line, '^[ \t\r\n\x{3000}]+|[ \t\r\n\x{3000}]+$', '', 'g') <> ''
),
s AS (
  SELECT line_no,
         regexp_replace(substr(line, 1, tab - 1), '^[ \t\r\n\x{3000}]+|[ \t\r\n\x{3000}]+$', '', 'g') AS tel,
         regexp_replace(substr(line, tab + 1), '^[ \t\r\n\x{3000}]+|[ \t\r\n\x{3000}]+$', '', 'g') AS name
  FROM l WHERE tab > 0
)
SELECT line_no, tel, nullif(name, '') AS name FROM s WHERE regexp_matches(tel, '^[0-9]{11}$')
"""

MONTHLY_STATEMENT_SQL = f"""
WITH names AS (SELECT tel, name FROM (
  SELECT *, row_number() OVER (PARTITION BY tel ORDER BY line_no DESC, name DESC NULLS LAST) AS rn
  FROM ({LOAD_CONTACTS_SQL})) WHERE rn = 1),
p AS (SELECT *, strftime(call_time, '%Y%m') AS month FROM ({CALLS_BY_PARTY_SQL})),
peer_seconds AS (SELECT telephone, month, peer, sum(duration) AS seconds FROM p GROUP BY ALL),
top AS (SELECT telephone, month, peer AS top_peer FROM (
  SELECT *, row_number() OVER (PARTITION BY telephone, month ORDER BY seconds DESC, peer) AS rn FROM peer_seconds)
  WHERE rn = 1),
t AS (SELECT telephone, month, count(*) FILTER (is_caller = 1) AS calls_out,
             CAST(coalesce(sum(duration) FILTER (is_caller = 1), 0) AS BIGINT) AS seconds_out,
             count(*) FILTER (is_caller = 0) AS calls_in,
             CAST(coalesce(sum(duration) FILTER (is_caller = 0), 0) AS BIGINT) AS seconds_in,
             count(DISTINCT peer) AS peers
      FROM p GROUP BY telephone, month)
SELECT t.telephone, t.month, a.name, calls_out, seconds_out, calls_in, seconds_in, peers, top_peer,
       b.name AS top_peer_name
FROM t JOIN top USING (telephone, month) LEFT JOIN names a ON a.tel = t.telephone LEFT JOIN names b ON b.tel = top_peer
"""

LINE_CAPACITY_SQL = f"""
WITH c AS (SELECT telephone, call_time AS s, call_time + duration * INTERVAL 1 SECOND AS e
           FROM ({CALLS_BY_PARTY_SQL}) WHERE duration > 0),
m AS (SELECT *, unnest([date_trunc('month', s), date_trunc('month', s) + INTERVAL 1 MONTH])::TIMESTAMP AS m FROM c),
p AS (SELECT telephone, m, greatest(s, m) AS s, least(e, m + INTERVAL 1 MONTH) AS e FROM m
      WHERE greatest(s, m) < least(e, m + INTERVAL 1 MONTH)),
n AS (SELECT a.telephone, a.m, a.s, count(*) AS n FROM (SELECT DISTINCT telephone, m, s FROM p) a
      JOIN p b ON b.telephone = a.telephone AND b.m = a.m AND b.s <= a.s AND b.e > a.s GROUP BY ALL),
peak AS (SELECT telephone, m, n, s FROM n QUALIFY row_number() OVER (PARTITION BY telephone, m ORDER BY n DESC, s) = 1),
r AS (SELECT *, max(e) OVER (PARTITION BY telephone, m ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held FROM p),
busy AS (SELECT telephone, m, sum(greatest(0, epoch(e) - epoch(greatest(s, coalesce(held, s))))) AS busy FROM r GROUP BY ALL)
SELECT telephone, strftime(m, '%Y%m') AS month, n AS peak_calls, s AS peak_time, CAST(busy AS BIGINT) AS busy_seconds
FROM peak JOIN busy USING (telephone, m)
"""
