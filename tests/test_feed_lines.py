"""The Spark line parser against a plain character-by-character parser, over every landed line."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from ingot.plans import ingest
from ingot.sources.feed_lines import parse
from ingot.sources.schemas import BRONZE, FEEDS, text_width
from pyspark.sql import types as T

INT_RANGES = {T.IntegerType: (-(2**31), 2**31 - 1), T.LongType: (-(2**63), 2**63 - 1)}


def split_line(line):
    """Field values of a CSV line (None for a bare empty field), or None when quoting is broken."""
    if line.endswith("\r"):
        line = line[:-1]
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = i
            while j < n and line[j] != ",":
                if line[j] == '"':
                    return None
                j += 1
            fields.append(None if j == i else line[i:j])
            if j == n:
                return fields
            i = j + 1


def judge(feed, line):
    """(reason, typed values) of a data line."""
    schema = BRONZE[feed]
    values = split_line(line)
    if values is None or len(values) != len(schema.fields):
        return "field_count", None
    typed = []
    for v, f in zip(values, schema.fields):
        if isinstance(f.dataType, (T.IntegerType, T.LongType)) and v is not None:
            s = v.strip(" ")
            lo, hi = INT_RANGES[type(f.dataType)]
            if not re.fullmatch(r"[+-]?[0-9]+", s) or not lo <= int(s) <= hi:
                return "integer", None
    for v, f in zip(values, schema.fields):
        if isinstance(f.dataType, T.DateType) and v is not None:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
                return "date", None
            try:
                dt.date.fromisoformat(v)
            except ValueError:
                return "date", None
    for v, f in zip(values, schema.fields):
        if isinstance(f.dataType, T.StringType) and v is not None:
            w = text_width(feed, f.name)
            if len(v) > w and v[w:].strip(" "):
                return "width", None
    for v, f in zip(values, schema.fields):
        if v is None:
            typed.append(None)
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            typed.append(int(v.strip(" ")))
        elif isinstance(f.dataType, T.DateType):
            typed.append(dt.date.fromisoformat(v))
        else:
            w = text_width(feed, f.name)
            typed.append(v[:w] if feed != "crm_prd_info" and len(v) > w else v)
    return None, typed


def expected(folder):
    rows = pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()
    latest = {}
    for r in rows:
        latest[r["file_name"]] = max(latest.get(r["file_name"], r["landed_at"]), r["landed_at"])
    bad, good = set(), {f: set() for f in FEEDS}
    for r in rows:
        if r["landed_at"] != latest[r["file_name"]] or r["line_no"] == 1:
            continue
        reason, typed = judge(r["feed"], r["line"])
        if reason:
            bad.add((r["feed"], r["file_name"], r["landed_at"], r["line_no"], reason))
        else:
            good[r["feed"]].add((*typed, r["file_name"], r["line_no"]))
    return bad, good


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request):
    from tests.conftest import data_root

    folder = f"{data_root()}/{request.param}"
    return folder, expected(folder)


def test_split_line_cases():
    # Made-up lines exercising the quoting rules.
    assert split_line("a,,b") == ["a", None, "b"]
    assert split_line(',a,""') == [None, "a", ""]
    assert split_line('"x, y","say ""hi"""') == ["x, y", 'say "hi"']
    assert split_line("a,b\r") == ["a", "b"]
    assert split_line('a"b,c') is None
    assert split_line('"open,c') is None


def test_bad_lines_match(spark, landed):
    folder, (bad, _) = landed
    got = {tuple(r) for r in ingest.validate_feed_lines(spark, folder).collect()}
    assert got == bad
    assert bad, "the landed files are expected to hold bad lines"


@pytest.mark.parametrize("feed", ["crm_sales_details", "crm_cust_info", "crm_prd_info"])
def test_typed_rows_match(spark, landed, feed):
    folder, (_, good) = landed
    df = ingest.ingest_files(spark, folder, feed)
    assert df.columns == [f.name for f in BRONZE[feed].fields] + ["file_name", "line_no"]
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    assert set(got) == good[feed]


def test_lines_of_any_length_are_judged(spark):
    # Made-up lines: a very long quoted field, very many commas, and an integer before a carriage return.
    lines = ['1,"' + "x" * 100_000 + '",a,b,S,M,2024-01-01', "," * 100_000, '"12\r",k,a,b,S,M,2024-01-01', "1,k,a,b,S,M,2024-01-01"]
    rows = [("crm_cust_info", "f.csv", dt.datetime(2024, 1, 1), i, line) for i, line in enumerate(lines, 2)]
    landed = spark.createDataFrame(rows, "feed string, file_name string, landed_at timestamp_ntz, line_no long, line string")
    reasons = {r.line_no: r._reason for r in parse(landed, "crm_cust_info").collect()}
    assert reasons == {2: "width", 3: "field_count", 4: "integer", 5: None}
