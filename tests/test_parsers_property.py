"""Line parsers against a plain-Python statement of the same rules, on random lines."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linework.sources import parse

ALPHABET = st.sampled_from(list("0123456789 +-.eE,:\tab\r") + ["12", "  ", "1.5E+03", "N/A", "ü"])
LINES = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=40)


def _fields(line, sep):
    if line.endswith("\r"):
        line = line[:-1]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _int_ok(s):
    return re.fullmatch(r"[+-]?[0-9]+", s) is not None and -2**63 <= int(s) < 2**63


def traffic_reason(line):
    f = _fields(line, " ")
    if len(f) < 3:
        return "too_few_fields"
    if not _int_ok(f[1]):
        return "bad_up"
    if not _int_ok(f[2]):
        return "bad_down"
    return None


def order_reason(line):
    f = _fields(line, " ")
    if len(f) < 3:
        return "too_few_fields"
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?", f[2]) is None:
        return "bad_price"
    return None


def interaction_reason(line):
    f = _fields(line, ",")
    if len(f) < 3:
        return "too_few_fields"
    return None if _int_ok(f[2]) else "bad_action"


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(LINES)
def test_traffic_parser(spark, lines):
    df = spark.createDataFrame([(i, "traffic/20261001/g.dat", line) for i, line in enumerate(lines)],
                               "record_id bigint, source_file string, line string")
    got = {r["record_id"]: (r["reason"], r["phone"], r["up"], r["down"])
           for r in parse.parse_traffic(df).collect()}
    for i, line in enumerate(lines):
        reason = traffic_reason(line)
        assert got[i][0] == reason, (line, got[i])
        if reason is None:
            f = _fields(line, " ")
            assert got[i][1:] == (f[0], int(f[1]), int(f[2]))


@SETTINGS
@given(LINES)
def test_order_parser(spark, lines):
    df = spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)],
                               "line_id bigint, source_file string, line string")
    got = {r["line_id"]: (r["reason"], r["price"], r["extra"]) for r in parse.parse_orders(df).collect()}
    for i, line in enumerate(lines):
        reason = order_reason(line)
        assert got[i][0] == reason, (line, got[i])
        if reason is None:
            f = _fields(line, " ")
            assert got[i][1] == float(f[2])
            assert got[i][2] == (" ".join(f[3:]) if len(f) > 3 else None)


@SETTINGS
@given(LINES)
def test_interaction_parser(spark, lines):
    df = spark.createDataFrame([(i, "a.csv", i + 1, line) for i, line in enumerate(lines)],
                               "line_id bigint, file_name string, byte_offset bigint, line string")
    got = {r["line_id"]: r["reason"] for r in parse.parse_interactions(df).collect()}
    for i, line in enumerate(lines):
        assert got[i] == interaction_reason(line), line
