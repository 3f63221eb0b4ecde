"""The label-file parser against a straightforward sequential parser written
here, on the label text at two scales and on made-up text with hard cases."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.errors import PySparkException

from starmart.plans import jobs
from starmart.sources.codebook import decode_countries, decode_ports, load_codebook
from tests.conftest import data_root, normalised


def sequential_parse(lines: list[str]) -> list[tuple[str, str, str]]:
    """Character-by-character reading of the label text: the obvious way on one machine."""
    text = "\n".join(l.replace("\r", "") for l in lines)
    # Remove comments.
    out, i, in_comment = [], 0, False
    while i < len(text):
        if not in_comment and text.startswith("/*", i):
            in_comment, i = True, i + 2
        elif in_comment and text.startswith("*/", i):
            in_comment, i = False, i + 2
        else:
            if not in_comment:
                out.append(text[i])
            i += 1
    clean = "".join(out)
    rows, block = [], None
    quoted = r"'(?:[^']|'')*'|\"(?:[^\"]|\"\")*\""
    token = re.compile(rf"value\s+(\$?[A-Za-z0-9_]+)|;|({quoted}|[^\s=;'\"]+)\s*=\s*({quoted})")
    for m in token.finditer(clean):
        if m.group(1):
            block = m.group(1)
        elif m.group(0) == ";":
            block = None
        elif block:
            def unq(s):
                if s[0] in "'\"":
                    q = s[0]
                    return s[1:-1].replace(q + q, q)
                return s
            rows.append((block, unq(m.group(2)), unq(m.group(3)).strip(" ")))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_codebook_matches_sequential_parse(spark, scale):
    root = data_root(scale)
    lines = [r[0] for r in duckdb.sql(f"SELECT line FROM '{root}/label_text.parquet' ORDER BY line_no").fetchall()]
    expected = sequential_parse(lines)
    got = [tuple(r) for r in jobs.load_codebook(spark, root).collect()]
    assert normalised(got) == normalised(expected)
    assert len(got) > 900


def test_hard_cases(spark):
    # Made-up label text: comments across lines with quotes and '=', tabs,
    # bare and quoted codes, doubled quotes, terminators on entry lines and
    # on their own lines, entries outside blocks.
    lines = [
        "libname library 'x' ;\r",
        "/* header 'a' = 'b'\r",
        "   still comment ; value fake */",
        "  value $ports\r",
        "   'AB1'\t=\t'ALPHA, AA  ' \r",
        "   'A''B' = 'O''HARE, IL'",
        "   /* inline */ 'CD2' = 'BETA; X, BB' ;",
        " 'ZZ' = 'outside'",
        "value nums",
        "\t1 = 'One' /* trailing",
        " comment */ 2='Two'",
        ";",
        "value empty ;",
    ]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")
    got = sorted(tuple(r) for r in load_codebook(df).collect())
    assert got == sorted(sequential_parse(lines))
    assert got == sorted([
        ("$ports", "AB1", "ALPHA, AA"), ("$ports", "A'B", "O'HARE, IL"), ("$ports", "CD2", "BETA; X, BB"),
        ("nums", "1", "One"), ("nums", "2", "Two"),
    ])


def test_entries_interrupted_by_comments_and_line_breaks(spark):
    # Made-up label text.
    lines = ["value $x", " 'A' = /* note", " more */ 'alpha'", " 'B'", "", "  =", " 'beta' 'C'", " = 'gamma' ;", " 'D' =", " 'outside'"]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")
    assert sorted(tuple(r) for r in load_codebook(df).collect()) == [("$x", "A", "alpha"), ("$x", "B", "beta"), ("$x", "C", "gamma")]


def test_repeated_code_fails(spark):
    lines = ["value x", " 1 = 'a'", " 1 = 'b' ;"]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")
    with pytest.raises(PySparkException):
        load_codebook(df).collect()


def test_port_and_country_lookups(spark):
    # Made-up code list rows.
    rows = [("$i94prtl", "P1", "ALPHA, AA   "), ("$i94prtl", "P2", "ALPHA AA"), ("$i94prtl", "P3", "ALPHA, DOCK, AA"),
            ("$i94prtl", "P4", "ALPHA, AA (X)"), ("i94cntyl", "101", "NORTH, ISLES"),
            ("i94cntyl", "102", "INVALID: NOWHERE"), ("i94cntyl", "103", " Collapsed (x)")]
    labels = spark.createDataFrame(rows, "fmt string, code string, label string")
    ports = sorted(tuple(r) for r in decode_ports(labels).collect())
    assert ports == [("P1", "alpha", "aa"), ("P2", None, None), ("P3", "alpha", "dock"), ("P4", "alpha", "aa (x)")]
    assert [tuple(r) for r in decode_countries(labels).collect()] == [(101, "north, isles")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_codebook_revision_diff(spark, scale):
    root = data_root(scale)
    lines = [r[0] for r in duckdb.sql(f"SELECT line FROM '{root}/label_text.parquet' ORDER BY line_no").fetchall()]
    new = {(f, c): l for f, c, l in sequential_parse(lines)}
    old = {(f, c): l.strip(" ") for f, c, l in
           duckdb.sql(f"SELECT fmt, code, label FROM '{root}/code_labels.parquet'").fetchall()}
    expected = []
    for key in set(new) | set(old):
        if key not in old:
            expected.append((*key, "added", None, new[key]))
        elif key not in new:
            expected.append((*key, "removed", old[key], None))
        elif old[key] != new[key]:
            expected.append((*key, "relabelled", old[key], new[key]))
    got = [tuple(r) for r in jobs.codebook_revision_diff(spark, root).collect()]
    assert normalised(got) == normalised(expected)
    assert {r[2] for r in got} == {"added", "removed", "relabelled"}
