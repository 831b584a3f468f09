"""File ingestion: CSV error modes, quarantine, JSON files, product deliveries, text lines."""

from __future__ import annotations

import gzip
import json
import os
from pathlib import Path

from pyspark.sql import functions as F

from storeflow.ingest import files
from storeflow.operators import nested

HEADER = "id,name,age,salary,address,nominee"
# Invented employee lines: good, a seventh field, too few fields, a word as id,
# a decimal age, an empty address, and a quoted address holding a comma.
EMPLOYEE_LINES = [
    '1,Ann Lee,30,1000,"4 Mill Road, Eastham",Bo Lee',
    '2,Bo Lee,31,2000,"5 Mill Road, Eastham",Ann Lee,extra',
    "3,Cy Dee,32",
    "x4,Di Fox,33,4000,Somewhere,",
    "5,Ed Ray,34.5,5000,Somewhere,Fa Ray",
    "6,Fa Ray,35,6000,,Ed Ray",
    '7,Gus Ho,36,7000,"1 Lane, Town",',
]
GOOD_IDS = {1, 6, 7}


def _employee_files(folder: str) -> str:
    os.makedirs(f"{folder}/in", exist_ok=True)
    for part, lines in enumerate([EMPLOYEE_LINES[:4], EMPLOYEE_LINES[4:]]):
        with open(f"{folder}/in/employees_{part}.csv", "w") as fh:
            fh.write("\n".join([HEADER, *lines]) + "\n")
    return f"{folder}/in"


def test_quarantine_splits_every_line(spark, scratch):
    src = _employee_files(scratch)
    good = files.employee_csv_ingest(spark, src, f"{scratch}/out")
    assert {r.id for r in good.collect()} == GOOD_IDS
    bad = spark.read.parquet(f"{scratch}/out/quarantine")
    assert good.count() + bad.count() == len(EMPLOYEE_LINES)
    assert set(r.corrupt_record for r in bad.collect()) == {
        EMPLOYEE_LINES[i] for i in range(len(EMPLOYEE_LINES)) if i + 1 not in GOOD_IDS
    }
    row7 = [r for r in good.collect() if r.id == 7][0]
    assert row7.address == "1 Lane, Town" and row7.nominee is None


def test_quarantine_does_not_depend_on_projection(spark, scratch):
    src = _employee_files(scratch)
    bad = files.quarantine_corrupt(spark, src, f"{scratch}/q")
    assert bad.count() == bad.select("corrupt_record").filter(F.col("corrupt_record").isNotNull()).count() == 4


def test_reader_modes(spark, scratch):
    src = _employee_files(scratch)
    permissive = files.csv_permissive(spark, src).collect()
    assert len(permissive) == 7
    extra = [r for r in permissive if r.id == "2"][0]
    assert extra.nominee == "Ann Lee"
    short = [r for r in permissive if r.id == "3"][0]
    assert short.salary is None and short.address is None
    dropped = files.csv_dropmalformed(spark, src, f"{scratch}/d")
    assert dropped.count() == len(dropped.collect()) == 5
    declared = {r.emp_id: r for r in files.csv_declared(spark, src).collect()}
    assert declared[5].age_years is None and declared[None].full_name == "Di Fox"
    verdict = files.csv_failfast(spark, src).first()
    assert verdict.ok is False and verdict.error


def test_failfast_passes_clean_files(spark, scratch):
    os.makedirs(f"{scratch}/clean")
    with open(f"{scratch}/clean/e.csv", "w") as fh:
        fh.write(HEADER + "\n" + EMPLOYEE_LINES[0] + "\n")
    assert files.csv_failfast(spark, f"{scratch}/clean").first().ok is True


# Invented product deliveries: a full body, a pretty-printed body, an empty list,
# no products key, and a body cut off mid-way.
BODIES = [
    {"products": [{"id": 1, "name": "A", "features": {"RAM": "8GB", "storage": "1TB"}, "tags": ["x"]}], "source": "s"},
    {"products": [{"id": 2, "name": "B", "tags": None}, {"id": 3, "name": None, "features": {"RAM": "8GB"}, "tags": []}]},
    {"products": []},
    {"source": "t"},
]


def _feed(spark):
    texts = [json.dumps(BODIES[0]), json.dumps(BODIES[1], indent=2), json.dumps(BODIES[2]), json.dumps(BODIES[3])]
    texts.append(texts[0][:25])
    rows = [(i + 1, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "feed_id bigint, received_at timestamp, body string")


def test_product_feed_parse(spark):
    parsed = nested.parse_feed(_feed(spark))
    assert [r.feed_id for r in nested.invalid_bodies(parsed).collect()] == [5]
    products = nested.feed_products(parsed)
    got = sorted((r.feed_id, r.product_id, r.ram, r.tags) for r in products.collect())
    assert got == [(1, 1, "8GB", ["x"]), (2, 2, None, None), (2, 3, "8GB", [])]
    names = {r.feed_id: r.product_names for r in nested.product_names(parsed).collect()}
    assert names == {1: ["A"], 2: ["B", None], 3: [], 4: None}
    assert sorted(r.product_id for r in nested.products_with_ram(products, "8GB").collect()) == [1, 3]


def test_json_lines_and_array(spark, scratch):
    os.makedirs(f"{scratch}/jl")
    with open(f"{scratch}/jl/feed.json", "w") as fh:
        fh.write(json.dumps(BODIES[0]) + "\n" + json.dumps(BODIES[1], indent=2) + "\n")
    rows = files.json_lines(spark, f"{scratch}/jl", f"{scratch}/jl-out").collect()
    whole = [r for r in rows if r.corrupt_record is None]
    assert len(whole) == 1 and whole[0].source == "s"
    assert len(rows) == 1 + len(json.dumps(BODIES[1], indent=2).splitlines())
    os.makedirs(f"{scratch}/ja")
    with open(f"{scratch}/ja/feed.json", "w") as fh:
        fh.write("[\n" + ",\n".join(json.dumps(b, indent=2) for b in BODIES) + "\n]")
    assert files.json_multiline(spark, f"{scratch}/ja").count() == len(BODIES)


def test_gzip_lines_and_positional_columns(spark, scratch):
    os.makedirs(f"{scratch}/gz")
    # Invented catalogue lines: a comment, an empty line, a short line and a long line.
    lines = ["# c", "", "a\tb", "\t".join(str(i) for i in range(13)), "x\t\ty"]
    with gzip.open(f"{scratch}/gz/part.tsv.gz", "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = [r.value for r in files.raw_lines(spark, f"{scratch}/gz").collect()]
    assert raw == ["# c", "a\tb", "\t".join(str(i) for i in range(13)), "x\t\ty"]
    cols = files.tsv_gzip_glob(spark, f"{scratch}/gz/*.gz").collect()
    assert len(cols) == 4
    assert cols[1]._c1 == "b" and cols[1]._c2 is None
    assert cols[2]._c11 == "11"
    assert cols[3]._c1 is None and cols[3]._c2 == "y"


def test_is_json_looks_at_the_syntax_only(spark):
    """Bodies made up for the test: mistyped but whole, and blank, cut off or followed by other text."""
    from storeflow.operators import nested

    good = ['{"products": [{"id": "x1"}]}', '{"products": [{"id": 1.5}]}', ' {"a": null}\n', "[]"]
    bad = ["", "  ", '{"a": 1} xyz', '{"a": 1}, {"b": 2}', '{"products": [{"id"', None]
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string")
    assert [r[0] for r in rows.select(nested.is_json(rows.body)).collect()] == [True] * 4 + [False] * 6


def test_lines_without_text_are_accounted_for(spark, scratch):
    """A made-up delivery with an empty line, one of blanks and one of tabs."""
    from pathlib import Path

    from storeflow.ingest import files

    Path(scratch, "in").mkdir()
    Path(scratch, "in", "a.csv").write_text("id,name,age,salary,address,nominee\n1,A,30,10,here,B\n\n   \n2,C,x,1,d,e\n")
    good, bad = files.parse_with_quarantine(spark, f"{scratch}/in", files.EMPLOYEE_SCHEMA, f"{scratch}/out")
    assert good.count() == 1
    assert sorted(r[0] for r in bad.collect()) == ["", "   ", "2,C,x,1,d,e"]
    Path(scratch, "tsv").mkdir()
    Path(scratch, "tsv", "a.tsv").write_text("a\tb\n\t\t\n   \n\nc\n")
    assert files.tsv_gzip_glob(spark, f"{scratch}/tsv").count() == 4


def test_lenient_reads_keep_blank_lines(spark, scratch):
    """A made-up delivery of four data lines, two of them blank."""
    Path(scratch, "staff.csv").write_text("id,name,age,salary,address,nominee\n1,Ann,30,9,here,\n\n  \n2,Bo\n")
    permissive, declared = (sorted(map(str, read(spark, scratch).select(*cols).collect())) for read, cols in (
        (files.csv_permissive, ("id", "name")), (files.csv_declared, ("emp_id", "full_name")),
    ))
    assert permissive == sorted(["Row(id='1', name='Ann')", "Row(id=None, name=None)", "Row(id='  ', name=None)", "Row(id='2', name='Bo')"])
    assert declared == sorted(["Row(emp_id=1, full_name='Ann')", *["Row(emp_id=None, full_name=None)"] * 2, "Row(emp_id=2, full_name='Bo')"])


def test_quarantine_tells_field_count_from_bad_integer(spark, scratch):
    """Invented lines; commas between quotes part no fields, and a line with both faults has a wrong count."""
    lines = {
        '1,Ann,30,10,"Elm, 5",Bo': None, "2,Bo,,,,": None, "x,Cy,30,10,Oak,": "bad_integer", "3,Di,30.5,10,Oak,": "bad_integer",
        "4,Ed,30,9999999999,Oak,": "bad_integer", "5,Flo,30": "field_count", "y,Gus,30,10,Oak,Hal,Ida": "field_count", "": "field_count", "  ": "field_count",
    }
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w") as out:
        out.write("\n".join(["id,name,age,salary,address,nominee", *lines]) + "\n")
    found = {r.corrupt_record: r.reason for r in files.quarantine_reasons(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert found == {line: reason for line, reason in lines.items() if reason}
