"""Operators over access-log and application-log lines.

Access-log rows may be delivered more than once; copies share their line_id, so every count
here counts distinct line_ids. ``count_distinct`` plans a partial aggregation on
(key, line_id) followed by a count per key, so a client holding a large share of all lines is
spread over many tasks before its final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.functions.lines import bracket_date, parent_folder, strip_cr
from linework.sources.parse import access_lines_keyed, leading_tokens


def keyed_access_lines(access: DataFrame, *extra: str) -> DataFrame:
    """(line_id, ip, *extra) for every access-log row whose line is not made only of spaces."""
    keyed = access_lines_keyed(access.select("line_id", "line", *extra))
    return keyed.where(F.col("ip").isNotNull()).select("line_id", "ip", *extra)


def ip_hit_counts(access: DataFrame) -> DataFrame:
    """(ip, hits): distinct line_ids per leading token of the line."""
    return (keyed_access_lines(access)
            .groupBy("ip").agg(F.count_distinct("line_id").alias("hits")))


def ip_daily_hits(access: DataFrame) -> DataFrame:
    """(ip, date, hits): hits per address and the dd/Mon/yyyy date after the first '['.

    The date is as written in the line's own zone; lines without a stamp have a null date.
    """
    keyed = access_lines_keyed(access.select("line_id", "line")).where(F.col("ip").isNotNull())
    return (keyed.withColumn("date", bracket_date("text"))
                 .groupBy("ip", "date").agg(F.count_distinct("line_id").alias("hits")))


def ip_hits_by_server(access: DataFrame) -> DataFrame:
    """(server, ip, hits), the server being the folder that holds the log file."""
    return (keyed_access_lines(access, "log_file")
            .withColumn("server", parent_folder("log_file"))
            .groupBy("server", "ip").agg(F.count_distinct("line_id").alias("hits")))


def ip_first_last_seen(access: DataFrame) -> DataFrame:
    """(ip, hits, first_ingested_at, last_ingested_at, files) per address."""
    return (keyed_access_lines(access, "ingested_at", "log_file")
            .groupBy("ip")
            .agg(F.count_distinct("line_id").alias("hits"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"),
                 F.count_distinct("log_file").alias("files")))


def top_ips(access: DataFrame, k: int = 10) -> DataFrame:
    """(rank, ip, hits): the ``k`` addresses with most hits, ties by ip ascending.

    ``orderBy(...).limit(k)`` plans a per-partition top-k followed by a merge of k rows per
    partition, so no task sees the whole table; ranks are numbered over those k rows only.
    """
    top = ip_hit_counts(access).orderBy(F.desc("hits"), F.asc("ip")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("hits"), F.asc("ip"))).cast("int")
    return top.select(rank.alias("rank"), "ip", "hits")


def access_redelivery_report(access: DataFrame) -> DataFrame:
    """(log_file, rows, lines, redelivered, blank) per log file."""
    per_line = (access.select("log_file", "line_id", "line")
                .groupBy("log_file", "line_id")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.max(F.translate(strip_cr("line"), " ", "") == "").alias("blank")))
    return (per_line.groupBy("log_file")
            .agg(F.sum("copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("copies") > 1, True)).alias("redelivered"),
                 F.count(F.when(F.col("blank"), True)).alias("blank")))


def distinct_dates(app_log: DataFrame) -> DataFrame:
    """(date): distinct leading tokens of application log lines, compared as exact text."""
    return leading_tokens(app_log.select("line"), "date").select("date").distinct()


def dated_line_counts(app_log: DataFrame) -> DataFrame:
    """(date, lines, hosts): lines and distinct non-null hosts per exact leading token."""
    return (leading_tokens(app_log.select("host", "line"), "date")
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("host").alias("hosts")))


def _ymd(y, m, d):
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


# Day spellings read by normalized_date_counts.
_DASHED = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
_SLASHED = r"^([0-9]{4})/([0-9]{2})/([0-9]{2})\z"
_NAMED = r"^([0-9]{2})-([A-Za-z]{3})-([0-9]{4})\z"
_STAMPED = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def token_day(token) -> F.Column:
    """The calendar day a leading date token names, or null.

    Accepted spellings: yyyy-m-d and yyyy-mm-dd, yyyy/mm/dd, dd-Mon-yyyy (English month
    abbreviation, any case) and yyyy-mm-ddTHH:MM:SSZ. Impossible dates name no day.
    """
    from linework.functions.lines import _month_number

    t = F.col(token) if isinstance(token, str) else token

    def g(p, i):
        return F.regexp_extract(t, p, i)

    return (F.when(t.rlike(_DASHED), _ymd(g(_DASHED, 1), g(_DASHED, 2), g(_DASHED, 3)))
             .when(t.rlike(_SLASHED), _ymd(g(_SLASHED, 1), g(_SLASHED, 2), g(_SLASHED, 3)))
             .when(t.rlike(_NAMED), _ymd(g(_NAMED, 3), _month_number(g(_NAMED, 2)).cast("string"),
                                         g(_NAMED, 1)))
             .when(t.rlike(_STAMPED), _ymd(g(_STAMPED, 1), g(_STAMPED, 2), g(_STAMPED, 3))))


def normalized_date_counts(app_log: DataFrame) -> DataFrame:
    """(day, lines, spellings): lines per calendar day across the common date spellings."""
    tokens = leading_tokens(app_log.select("line"), "token")
    return (tokens.withColumn("day", token_day("token"))
                  .where(F.col("day").isNotNull())
                  .groupBy("day")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.count_distinct("token").alias("spellings")))


def path_report(requests: DataFrame) -> DataFrame:
    """(path, requests, clients, client_errors, server_errors, bytes); re-sent lines count once."""
    lines = requests.select("line_id", "path", "client", "status", "size").distinct()
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client").alias("clients"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"), F.sum("size").alias("bytes"))


def visits(stamped: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(ip, visit_start, visit_end, hits): lines of an address with no more than the gap between them.

    Lines are first joined into runs within each hour, which spreads a busy address over many tasks.
    What is left for the whole address are a few runs per hour.
    """
    def runs(df, *within):
        order = Window.partitionBy("ip", *within).orderBy("first")
        late = F.col("first") > F.lag("last").over(order) + F.make_dt_interval(mins=F.lit(gap_minutes))
        return (df.withColumn("late", F.coalesce(late, F.lit(False)).cast("int"))
                .withColumn("run", F.sum("late").over(order)).groupBy("ip", *within, "run")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("hits").alias("hits")).drop("run"))

    seconds = stamped.groupBy("ip", F.col("time").alias("first")).agg(F.count_distinct("line_id").alias("hits"))
    hour = F.floor(F.unix_timestamp("first") / 3600)
    hourly = runs(seconds.withColumn("last", F.col("first")).withColumn("hour", hour), "hour").drop("hour")
    return runs(hourly).select("ip", F.col("first").alias("visit_start"), F.col("last").alias("visit_end"), "hits")
