"""Web-server access logs: raw Common Log Format lines to a typed request table.

Parsing is one regular expression evaluated by the JVM (``regexp_extract``),
so it stays inside whole-stage codegen; a line that does not match is kept
with ``valid = false`` and NULL fields instead of failing the job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.operators.segments import numbered_runs
from starlane.session import read_table
from starlane.sources.readers import text_scan
from starlane.sources.sinks import replace_table

# host ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD endpoint PROTOCOL" status size
LINE_PATTERN = (r'^(\S+) (\S+) (\S+) \[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) '
                r'([+-])(\d{2})(\d{2})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)')

# English month abbreviations, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

REQUEST_COLUMNS = ["line", "valid", "host", "client_identd", "user_id", "date_time", "method",
                   "endpoint", "protocol", "response_code", "content_size"]


_SEP = " "  # the one character that no captured field can hold


def parse_access_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """One typed request row per line; ``date_time`` is the UTC instant of the local time.

    The pattern runs twice per line, not once per field: once to test the
    line, once to rewrite it into its seventeen captured fields joined by
    blanks, which ``split`` then turns into an array.
    """
    line = F.col(column)
    valid = F.coalesce(line.rlike(LINE_PATTERN), F.lit(False))
    groups = _SEP.join(f"${i}" for i in range(1, 18))
    fields = F.split(F.regexp_replace(line, "(?s)" + LINE_PATTERN + ".*$", groups), _SEP, -1)
    parsed = lines.select(line.alias("line"), valid.alias("valid"),
                          F.when(valid, fields).alias("_f"))

    def g(i: int):
        return F.col("_f")[i - 1]

    months = F.create_map(*[x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m), F.lit(i))])
    local = F.try_make_timestamp_ntz(g(6).cast("int"), months[g(5)], g(4).cast("int"),
                                     g(7).cast("int"), g(8).cast("int"), g(9).cast("int"))
    offset = (g(11).cast("int") * 60 + g(12).cast("int")) * F.when(g(10) == "-", -1).otherwise(1)
    size = g(17)
    content_size = (F.when(size == "-", F.lit(0).cast("bigint"))
                    .when(size.rlike(r"^[0-9]+$"), size.try_cast("bigint")))
    return parsed.select(
        "line", "valid",
        g(1).alias("host"), g(2).alias("client_identd"), g(3).alias("user_id"),
        F.timestamp_add("MINUTE", -offset, local).alias("date_time"),
        g(13).alias("method"), g(14).alias("endpoint"), g(15).alias("protocol"),
        g(16).cast("int").alias("response_code"), content_size.alias("content_size"))


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """Parse plain or gzip log files (one request per line)."""
    return parse_access_lines(text_scan(spark, path))


def load_access_log(spark: SparkSession, path: str, name: str, root: str) -> DataFrame:
    """Load log files into table ``name`` by day and report each day's traffic.

    Lines that are no request, or whose date doesn't exist, go to table
    ``<name>_quarantine`` as text.  Files are read and parsed once for both
    tables, which a rerun replaces.  Returns ``log_date``, ``n_lines``,
    ``n_hosts`` and ``n_bytes``; the row without a date counts the quarantined
    lines, if there are any.
    """
    day = F.to_date("date_time").alias("log_date")
    parsed = read_access_log(spark, path).select("*", day).persist(StorageLevel.DISK_ONLY)
    try:
        requests = replace_table(parsed.where(F.col("log_date").isNotNull()), name, root, ["log_date"])
        others = replace_table(parsed.where(F.col("log_date").isNull()).select("line"), f"{name}_quarantine", root)
    finally:
        parsed.unpersist()
    days = requests.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("host").alias("n_hosts"),
        F.coalesce(F.sum("content_size"), F.lit(0)).alias("n_bytes"))
    zero = F.lit(0).cast("bigint")
    aside = others.agg(F.count(F.lit(1)).alias("n_lines")).where("n_lines > 0")
    return days.unionByName(aside.select(F.lit(None).cast("date").alias("log_date"), "n_lines",
                                         zero.alias("n_hosts"), zero.alias("n_bytes")))


def _valid_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return access_log_table(spark, sf_dir).where("valid")


def top_by_count(requests: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The ``k`` values of ``column`` with most requests (ties by value)."""
    counts = requests.groupBy(column).agg(F.count(F.lit(1)).alias("requests"))
    return counts.orderBy(F.desc("requests"), F.asc(column)).limit(k)


def web_visits_of(requests: DataFrame, idle: str = "30 minutes", partitions: int | None = None) -> DataFrame:
    """Visits of each host: longest runs of requests, each at most ``idle`` after the one before.

    Requests of a host at one instant for one endpoint are counted together
    first, and a busy host's requests are split over tasks by time.
    """
    dated = requests.where(F.col("valid") & F.col("date_time").isNotNull())
    at = ["date_time", "endpoint"]
    rows = dated.groupBy("host", *at).agg(F.count(F.lit(1)).alias("n"), F.sum("content_size").alias("bytes"))
    starts = F.col("_before").isNull() | (F.col("date_time") > F.col("_before.date_time") + F.expr(f"INTERVAL {idle}"))
    visits = numbered_runs(rows, "host", at, ["date_time"], starts, partitions)
    found = visits.groupBy("host", "run").agg(
        F.min(F.struct(*at)).alias("first"), F.max(F.struct(*at)).alias("last"),
        F.sum("n").alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("n_bytes"))
    return found.select("host", F.col("first.date_time").alias("visit_start"), F.col("last.date_time").alias("visit_end"),
                        "requests", "n_bytes", F.col("first.endpoint").alias("entry_endpoint"),
                        F.col("last.endpoint").alias("exit_endpoint"))


def web_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    return web_visits_of(access_log_table(spark, sf_dir))


def access_log_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_access_lines(read_table(spark, sf_dir, "access_lines"))


def top_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_by_count(_valid_requests(spark, sf_dir), "host")


def top_endpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_by_count(_valid_requests(spark, sf_dir), "endpoint")


def largest_responses(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    req = _valid_requests(spark, sf_dir).select("endpoint", "content_size")
    return req.orderBy(F.desc_nulls_last("content_size"), F.asc("endpoint")).limit(k)


# --- the same results in DuckDB SQL ----------------------------------------------------------------

_PARSED_SQL = r"""
parsed AS (
  SELECT value AS line, regexp_matches(value, '{p}') AS valid,
         regexp_extract(value, '{p}', ['host', 'ident', 'uid', 'dd', 'mon', 'yyyy', 'hh', 'mi', 'ss',
                                       'sign', 'oh', 'om', 'method', 'endpoint', 'protocol',
                                       'status', 'size']) AS m
  FROM access_lines),
req AS (
  SELECT line, valid,
         CASE WHEN valid THEN m.host END AS host,
         CASE WHEN valid THEN m.ident END AS client_identd,
         CASE WHEN valid THEN m.uid END AS user_id,
         CASE WHEN valid THEN make_timestamp(TRY_CAST(m.yyyy AS BIGINT),
                list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], m.mon),
                TRY_CAST(m.dd AS BIGINT), TRY_CAST(m.hh AS BIGINT), TRY_CAST(m.mi AS BIGINT),
                TRY_CAST(m.ss AS DOUBLE))
              - to_minutes(((TRY_CAST(m.oh AS INT) * 60 + TRY_CAST(m.om AS INT)) * CASE WHEN m.sign = '-' THEN -1 ELSE 1 END)::BIGINT)
         END AS date_time,
         CASE WHEN valid THEN m.method END AS method,
         CASE WHEN valid THEN m.endpoint END AS endpoint,
         CASE WHEN valid THEN m.protocol END AS protocol,
         CASE WHEN valid THEN TRY_CAST(m.status AS INT) END AS response_code,
         CASE WHEN valid AND m.size = '-' THEN 0::BIGINT
              WHEN valid AND regexp_full_match(m.size, '[0-9]+') THEN TRY_CAST(m.size AS BIGINT) END
           AS content_size
  FROM parsed)
""".replace("{p}", LINE_PATTERN.replace("'", "''"))

ACCESS_LOG_TABLE_SQL = f"WITH {_PARSED_SQL} SELECT * FROM req"
TOP_HOSTS_SQL = (f"WITH {_PARSED_SQL} SELECT host, COUNT(*) AS requests FROM req WHERE valid "
                 "GROUP BY host ORDER BY requests DESC, host LIMIT 10")
TOP_ENDPOINTS_SQL = (f"WITH {_PARSED_SQL} SELECT endpoint, COUNT(*) AS requests FROM req WHERE valid "
                     "GROUP BY endpoint ORDER BY requests DESC, endpoint LIMIT 10")
LARGEST_RESPONSES_SQL = (f"WITH {_PARSED_SQL} SELECT endpoint, content_size FROM req WHERE valid "
                         "ORDER BY content_size DESC NULLS LAST, endpoint LIMIT 10")
WEB_VISITS_SQL = f"""
WITH {_PARSED_SQL},
r AS (SELECT host, date_time, endpoint, content_size, LAG(date_time) OVER w AS before FROM req
      WHERE valid AND date_time IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY date_time)),
v AS (SELECT *, SUM(CASE WHEN before IS NULL OR date_time > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY host ORDER BY date_time, before NULLS FIRST ROWS UNBOUNDED PRECEDING) AS visit FROM r),
e AS (SELECT host, visit, MIN(date_time) AS visit_start, MAX(date_time) AS visit_end, COUNT(*) AS requests,
             COALESCE(SUM(content_size), 0)::BIGINT AS n_bytes FROM v GROUP BY 1, 2)
SELECT host, visit_start, visit_end, requests, n_bytes,
       (SELECT MIN(endpoint) FROM v WHERE v.host = e.host AND v.date_time = e.visit_start) AS entry_endpoint,
       (SELECT MAX(endpoint) FROM v WHERE v.host = e.host AND v.date_time = e.visit_end) AS exit_endpoint FROM e
"""
