"""Parsers that turn raw line tables into typed records plus a quarantine.

Each ``parse_*`` function keeps every input row and adds typed columns and a ``reason``
column: null for a valid line, otherwise why it was rejected. ``valid`` and ``quarantine``
split that frame. Keeping both in one expression means a job that writes results and a
quarantine reads and parses each line with the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.functions.lines import (
    bracket_event_time,
    field,
    fields,
    is_blank,
    is_decimal,
    is_signed_int,
    leading_token,
    parent_folder,
    strip_cr,
)


def valid(parsed: DataFrame) -> DataFrame:
    """Rows a parser accepted."""
    return parsed.where(F.col("reason").isNull())


def quarantine(parsed: DataFrame, *keep: str) -> DataFrame:
    """Rows a parser rejected, with the columns ``keep`` (the stored line included) and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, "reason")


def access_lines_keyed(df: DataFrame) -> DataFrame:
    """Access-log rows with ``text`` (CR dropped), ``blank`` and ``ip``.

    ``ip`` is the text before the first space (the whole line when none, '' for an empty line
    or one starting with a space); it is null for a line made only of spaces, which no count
    includes.
    """
    text = strip_cr("line")
    return (df.withColumn("text", text)
              .withColumn("blank", F.translate(F.col("text"), " ", "") == "")
              .withColumn("ip", F.when(~is_blank("text"), leading_token("text"))))


def leading_tokens(df: DataFrame, name: str = "token") -> DataFrame:
    """Rows of a line table keyed by the text before the first space of each line.

    Drops one trailing carriage return and skips lines made only of spaces.
    """
    text = strip_cr("line")
    return df.where(~is_blank(text)).withColumn(name, leading_token(text))


def parse_traffic(df: DataFrame) -> DataFrame:
    """Parse ``phone up down`` usage lines.

    Adds phone (field 1, exact text), up and down (fields 2 and 3 as 64-bit integers), day (the
    folder holding source_file, when present) and reason: 'too_few_fields', 'bad_up',
    'bad_down' or null. Later fields are ignored.
    """
    f = fields(strip_cr("line"), " ")
    out = (df.withColumn("_f", f)
             .withColumn("reason",
                         F.when(F.size("_f") < 3, F.lit("too_few_fields"))
                          .when(~is_signed_int(field("_f", 2)), F.lit("bad_up"))
                          .when(~is_signed_int(field("_f", 3)), F.lit("bad_down")))
             .withColumn("phone", field("_f", 1))
             .withColumn("up", F.when(F.col("reason").isNull(), field("_f", 2).try_cast("bigint")))
             .withColumn("down", F.when(F.col("reason").isNull(), field("_f", 3).try_cast("bigint"))))
    if "source_file" in df.columns:
        out = out.withColumn("day", parent_folder("source_file"))
    return out.drop("_f")


def parse_orders(df: DataFrame) -> DataFrame:
    """Parse ``order_id product_id price [extra...]`` lines.

    Adds order_id and product_id (exact text), price (double), extra (later fields joined by
    single spaces, null when none) and reason: 'too_few_fields', 'bad_price' or null.
    """
    f = fields(strip_cr("line"), " ")
    return (df.withColumn("_f", f)
              .withColumn("reason",
                          F.when(F.size("_f") < 3, F.lit("too_few_fields"))
                           .when(~is_decimal(field("_f", 3)), F.lit("bad_price")))
              .withColumn("order_id", field("_f", 1))
              .withColumn("product_id", field("_f", 2))
              .withColumn("price", F.when(F.col("reason").isNull(),
                                          field("_f", 3).try_cast("double")))
              .withColumn("extra", F.when(F.size("_f") > 3,
                                          F.array_join(F.slice("_f", 4, F.size("_f") - 3), " ")))
              .drop("_f"))


def parse_friend_lists(df: DataFrame) -> DataFrame:
    """Parse ``person:friend,friend,...`` lines.

    Adds person (text before the first ':'), friends (the rest split at ',', empty names
    dropped, nothing trimmed) and reason: 'no_colon' or null.
    """
    text = strip_cr("line")
    rest = F.substring(text, F.instr(text, ":") + 1, F.lit(2**31 - 1))
    return (df.withColumn("reason", F.when(F.instr(text, ":") == 0, F.lit("no_colon")))
              .withColumn("person", F.when(F.col("reason").isNull(), F.substring_index(text, ":", 1)))
              .withColumn("friends", F.when(F.col("reason").isNull(),
                                            F.array_remove(F.split(rest, ","), ""))))


def parse_interactions(df: DataFrame) -> DataFrame:
    """Parse behaviour CSV lines ``user_id,item_id,action[,...]``.

    The line at byte_offset 0 of each file is its header and is removed. Adds text (the line
    without one trailing CR), user_id and item_id (exact text), action (64-bit integer) and
    reason: 'too_few_fields', 'bad_action' or null. No quoting rules apply.
    """
    return _behaviour_fields(df.where(F.col("byte_offset") != 0).withColumn("text", strip_cr("line")))


def _behaviour_fields(df: DataFrame) -> DataFrame:
    return (df.withColumn("_f", fields(F.col("text"), ","))
              .withColumn("reason",
                          F.when(F.size("_f") < 3, F.lit("too_few_fields"))
                           .when(~is_signed_int(field("_f", 3)), F.lit("bad_action")))
              .withColumn("user_id", field("_f", 1))
              .withColumn("item_id", field("_f", 2))
              .withColumn("action", F.when(F.col("reason").isNull(),
                                           field("_f", 3).try_cast("bigint")))
              .drop("_f"))


def interaction_records(df: DataFrame) -> DataFrame:
    """Distinct valid behaviour records: (text, user_id, item_id, action).

    Repeats of a whole line count once; lines that differ anywhere, time included, all stay.
    The de-duplication shuffles on the line text, so a hot user is spread over many tasks.
    """
    texts = df.where(F.col("byte_offset") != 0).select(strip_cr("line").alias("text")).distinct()
    return valid(_behaviour_fields(texts)).select("text", "user_id", "item_id", "action")


# The first '"' of the line, then: method, target, protocol, '"', status, size.
_REQUEST = r'^[^"]*"[A-Za-z]+ ([^ ]+) HTTP/[0-9.]+" ([0-9]{3}) ([0-9]+|-)( |\z)'


def parse_requests(df: DataFrame) -> DataFrame:
    """Parse the request of access-log lines.

    Adds client (text before the first space), path (the target before its first '?', exact), status,
    size ('-' is 0) and reason: 'no_request' or null.
    """
    text = strip_cr("line")
    size = F.regexp_extract(text, _REQUEST, 3)
    return (df.withColumn("size", F.when(size == "-", F.lit(0)).otherwise(size.try_cast("bigint")))
              .withColumn("reason", F.when(F.col("size").isNull(), F.lit("no_request")))
              .withColumn("client", leading_token(text))
              .withColumn("path", F.substring_index(F.regexp_extract(text, _REQUEST, 1), "?", 1))
              .withColumn("status", F.regexp_extract(text, _REQUEST, 2).try_cast("int")))


def parse_stamped(df: DataFrame) -> DataFrame:
    """Parse client and time of access-log lines.

    Adds ip (text before the first space), time (the stamp after the first '[', in UTC) and reason:
    'no_time' or null.
    """
    text = strip_cr("line")
    return (df.withColumn("ip", leading_token(text)).withColumn("time", bracket_event_time(text))
              .withColumn("reason", F.when(F.col("time").isNull(), F.lit("no_time"))))
