"""CSV files read as numbered lines across many file blocks, then loaded into bronze."""

import os
import random

import pytest

from ingot.plans import loads as L
from ingot.sources.csv_files import read_csv_lines
from ingot.sources.publish import Warehouse

# Made-up customer and category files: quoting, CRLF line ends and an empty field.
CUSTOMERS = ["cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"] + [
    f'{i},CK{i:011d},"Name, {i}","Last ""{i}""",S,,2020-01-{(i % 28) + 1:02d}' for i in range(1, 400)
]
CATEGORIES = ["ID,CAT,SUBCAT,MAINTENANCE", "CA_TE,Camping,Tents,Yes", "CA_SB,Camping, Sleeping Bags,No"]


def _write(path, lines, end="\n"):
    with open(path, "w", newline="") as f:
        f.write(end.join(lines) + end)


def test_line_numbers_survive_block_splits(spark, scratch):
    folder = f"{scratch}/landing/source_crm"
    os.makedirs(folder)
    _write(f"{folder}/cust_info.csv", CUSTOMERS, end="\r\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        lines = read_csv_lines(spark, folder, "crm_cust_info")
        got = sorted((r.line_no, r.line) for r in lines.collect())
        blocks = spark.read.text(folder).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert blocks > 5
    assert got == [(i + 1, text + "\r") for i, text in enumerate(CUSTOMERS)]


def test_csv_files_load_into_bronze(spark, scratch):
    base = f"{scratch}/landing"
    os.makedirs(f"{base}/crm")
    os.makedirs(f"{base}/erp")
    _write(f"{base}/crm/cust_info.csv", CUSTOMERS)
    _write(f"{base}/erp/PX_CAT_G1V2.csv", CATEGORIES)
    lines = read_csv_lines(spark, f"{base}/crm", "crm_cust_info").unionByName(
        read_csv_lines(spark, f"{base}/erp", "erp_px_cat_g1v2")
    )
    result = {r.feed: r for r in L.load_bronze_lines(spark, lines, f"{scratch}/wh").collect()}
    assert {r.status for r in result.values()} == {"loaded"}
    assert result["crm_cust_info"].data_lines == len(CUSTOMERS) - 1
    wh = Warehouse(spark, f"{scratch}/wh")
    customers = {r.cst_id: r for r in wh.read("bronze", "crm_cust_info").collect()}
    assert customers[7].cst_firstname == "Name, 7"
    assert customers[7].cst_lastname == 'Last "7"'
    assert customers[7].cst_gndr is None
    cats = {r.id: r.subcat for r in wh.read("bronze", "erp_px_cat_g1v2").collect()}
    assert cats == {"CA_TE": "Tents", "CA_SB": " Sleeping Bags"}


def records(text):
    """The records of a file's text, one character at a time."""
    found, start, inside = [], 0, False
    for at, letter in enumerate(text):
        inside ^= letter == '"'
        if letter == "\n" and not inside:
            found.append(text[start:at])
            start = at + 1
    rest = text[start:]
    return found + ([rest.split("\n")[0]] if inside else [rest] if rest else [])


@pytest.mark.parametrize("seed", range(3))
def test_records_with_line_breaks_across_blocks(spark, scratch, monkeypatch, seed):
    rng = random.Random(seed)
    folder = f"{scratch}/files"
    os.makedirs(folder)
    texts = {}
    for name in ("a.csv", "b.csv", "c.csv"):
        # Made-up fields with quotes, commas and line breaks inside; the last file ends in a quote that never closes.
        field = lambda: rng.choice(["x", "", '"a\nb"', '"\n\n"', '"say ""hi"",\n"', '"' + "long\n" * 80 + '"', "é" * 40])
        lines = [",".join(field() for _ in range(3)) for _ in range(150)]
        texts[name] = "\n".join(lines) + rng.choice(["", "\n"]) + ('\n1,"open\n2\n3\n' if name == "c.csv" else "")
        with open(f"{folder}/{name}", "w", newline="") as out:
            out.write(texts[name])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        found = read_csv_lines(spark, folder, "crm_cust_info").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for name, text in texts.items():
        got = sorted((r.line_no, r.line) for r in found if r.file_name.endswith(name))
        assert got == list(enumerate(records(text), 1))


def test_quoted_line_breaks_load_into_bronze(spark, scratch):
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    # Made-up categories, one with a line break in its name.
    _write(f"{folder}/px.csv", [CATEGORIES[0], 'CA_TE,"Camping\nand more",Tents,Yes'])
    lines = read_csv_lines(spark, folder, "erp_px_cat_g1v2")
    assert [r.status for r in L.load_bronze_lines(spark, lines, f"{scratch}/wh").collect()] == ["loaded"]
    assert [tuple(r) for r in Warehouse(spark, f"{scratch}/wh").read("bronze", "erp_px_cat_g1v2").collect()] == [("CA_TE", "Camping\nand more", "Tents", "Yes")]
