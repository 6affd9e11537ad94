"""Landing CSV loads against a brute-force reading of the same files."""

from __future__ import annotations

import decimal
import random
import re

import pytest

from sales_star.sources import landing as L
from sales_star.sources.tables import read_landing, read_layout

from .compare import normalise


def brute_records(body: str):
    """Character-by-character reading of the landing dialect."""
    recs, fields, cur, quoted, inq, start, i = [], [], [], False, False, 0, 0
    while i < len(body):
        ch = body[i]
        if inq:
            if ch == '"':
                if i + 1 < len(body) and body[i + 1] == '"':
                    cur.append('"')
                    i += 2
                    continue
                inq = False
            else:
                cur.append(ch)
        elif ch == '"':
            inq = quoted = True
        elif ch == ",":
            fields.append("".join(cur) if (cur or quoted) else None)
            cur, quoted = [], False
        elif ch in "\r\n":
            end = i
            if ch == "\r" and i + 1 < len(body) and body[i + 1] == "\n":
                i += 1
            fields.append("".join(cur) if (cur or quoted) else None)
            recs.append((body[start:end], fields, False))
            fields, cur, quoted, start = [], [], False, i + 1
        else:
            cur.append(ch)
        i += 1
    if inq:
        fields.append("".join(cur))
        recs.append((body[start:], fields, True))
    elif start < len(body):
        fields.append("".join(cur) if (cur or quoted) else None)
        recs.append((body[start:], fields, False))
    return recs


def brute_bad(fields, unterminated, layout):
    if unterminated or len(fields) != len(layout):
        return True
    for v, spec in zip(fields, layout):
        if v is None:
            if spec["not_null"]:
                return True
            continue
        kind = spec["sql_type"]
        if kind == "INTEGER":
            if not re.fullmatch(r"\s*[+-]?\d+\s*", v) or not -(2**31) <= int(v) < 2**31:
                return True
        elif kind == "NUMERIC":
            p, s = int(spec["num_precision"]), int(spec["num_scale"])
            if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v):
                return True
            d = decimal.Decimal(v.strip()).quantize(decimal.Decimal(1).scaleb(-s), rounding=decimal.ROUND_HALF_UP)
            if abs(d) >= 10 ** (p - s):
                return True
        elif kind == "VARCHAR" and len(v) > spec["max_length"]:
            return True
    return False


@pytest.fixture(scope="module", params=["sf0001", "sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_lines_follow_the_dialect(spark):
    # Made-up texts exercising the dialect's corners, then random ones of its special characters.
    rng = random.Random(5)
    bodies = ["", "h", "h\n", "h\n\n", "h\r\na\rb\n\r\n", 'h1,h2,h3\na,"b ""q"", c",\n"",x,"multi\nline"\n\n1,2,"open', 'h\n""""\n"a"b"c"\n"""a"\n"', "h\n,\n,,"]
    bodies += ["h\n" + "".join(rng.choice('ab,""\n\r ') for _ in range(rng.randrange(40))) for _ in range(400)]
    files = spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "path string, body string")
    found = {(int(r.path), r.line): (r.raw, r.unterminated, r.fields) for r in L.landing_lines(files).collect()}
    expected = {(i, n): record for i, b in enumerate(bodies) for n, record in enumerate(brute_records(b)) if n}
    assert found.keys() == expected.keys()
    for place, (raw, fields, open_quote) in expected.items():
        assert found[place][:2] == (raw, open_quote), place
        assert open_quote or found[place][2] == fields, place


def test_status_and_bad_lines_match_brute_force(spark, folder):
    files = read_landing(spark, folder)
    layout = read_layout(spark, folder)
    spec = [r.asDict() for r in layout.orderBy("position").collect()]
    want_bad, want_status = set(), {}
    for r in files.collect():
        recs = brute_records(r.body)[1:]
        bad = [i for i, (_, f, u) in enumerate(recs, 1) if brute_bad(f, u, spec)]
        want_bad |= {(r.path, i) for i in bad}
        m = re.fullmatch(r"(.*)/mock_data_([1-9]|10)\.csv", r.path)
        if m:
            want_status[(m.group(1), int(m.group(2)))] = ("Skipped", 0) if bad else ("Imported", len(recs))
    got_bad = {(r.path, r.line) for r in L.bad_lines(files, layout).collect()}
    assert got_bad == want_bad
    status = L.file_status(files, layout).collect()
    folders = {f for f, _ in want_status} | {r.path.rsplit("/", 1)[0] for r in files.collect()}
    assert len(status) == 10 * len(folders)
    for r in status:
        assert (r.status, r.rows) == want_status.get((r.folder, r.file_number), ("Skipped", 0))
        assert (r.error == "") == (r.status == "Imported")


def test_loaded_rows_match_brute_force(spark, folder):
    files = read_landing(spark, folder)
    layout = read_layout(spark, folder)
    spec = [r.asDict() for r in layout.orderBy("position").collect()]
    want = []
    for r in files.collect():
        m = re.fullmatch(r"(.*)/mock_data_([1-9]|10)\.csv", r.path)
        if not m:
            continue
        recs = brute_records(r.body)[1:]
        if any(brute_bad(f, u, spec) for _, f, u in recs):
            continue
        for i, (_, f, _) in enumerate(recs, 1):
            vals = []
            for v, s in zip(f[1:], spec[1:]):
                if v is not None and s["sql_type"] == "INTEGER":
                    v = int(v)
                elif v is not None and s["sql_type"] == "NUMERIC":
                    v = decimal.Decimal(v.strip()).quantize(
                        decimal.Decimal(1).scaleb(-int(s["num_scale"])), rounding=decimal.ROUND_HALF_UP
                    )
                vals.append(v)
            want.append((m.group(1), int(m.group(2)), i, *vals))
    got = L.loaded_rows(files, layout).collect()
    assert normalise(got) == normalise(want)


def test_ignored_and_duplicate_files(spark, folder):
    import duckdb

    files = read_landing(spark, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW landing_files AS SELECT * FROM read_parquet('{folder}/landing_files.parquet')")
    assert normalise(L.ignored_files(files).collect()) == normalise(con.execute(L.IGNORED_FILES_SQL).fetchall())
    assert normalise(L.duplicate_files(files).collect()) == normalise(con.execute(L.DUPLICATE_FILES_SQL).fetchall())
