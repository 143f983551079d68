"""Bronze tables written as CSV files and restored: every value and every copy comes back."""

import csv
import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StringType

from ingot.plans.bronze_files import export_bronze, import_bronze, read_csv, restore_bronze
from ingot.sources.publish import Warehouse
from ingot.sources.schemas import BRONZE, FEEDS
from tests.test_feed_lines import judge, split_line
from tests.test_csv_files import records

# Made-up texts that CSV files easily lose.
TEXTS = [None, "", " ", "a,b", '"', '""', 'say "x"', "\r", "a\r\n", "\n", "\nb\n", "\t x ", "é漢́", "w" * 80, "null", "1,\n\"2\","]


@pytest.fixture
def bronze(spark):
    rows = [(i if i % 3 else None, t, u, t, "M", None, dt.date(1, 1, 1) if i % 2 else None) for i, t in enumerate(TEXTS) for u in TEXTS]
    tables = {t: spark.createDataFrame([], BRONZE[t]) for t in FEEDS}
    tables["crm_cust_info"] = spark.createDataFrame(rows + rows[:9], BRONZE["crm_cust_info"]).repartition(5)
    tables["erp_loc_a101"] = spark.createDataFrame([(t, u) for t in TEXTS for u in TEXTS], BRONZE["erp_loc_a101"])
    return tables


def test_every_value_comes_back_from_any_block(spark, scratch, bronze):
    here, there = Warehouse(spark, f"{scratch}/here"), Warehouse(spark, f"{scratch}/there")
    paths = export_bronze(here, bronze)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        restored = import_bronze(there, paths)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for table in FEEDS:
        assert restored[table].schema == BRONZE[table]
        assert Counter(restored[table].collect()) == Counter(bronze[table].collect())
    with open(paths["erp_loc_a101"].removeprefix("file:"), newline="", encoding="utf-8") as text:
        rows = list(csv.reader(text))
    assert rows[0] == ["cid", "cntry"] and len(rows) == 1 + len(TEXTS) ** 2
    # Again: the files and tables are replaced, and the parts are gone.
    assert import_bronze(there, export_bronze(here, bronze))["erp_loc_a101"].count() == len(TEXTS) ** 2
    assert here.tables(here.published()["csv"], "csv_parts") == []


def test_a_broken_file_replaces_nothing(spark, scratch, bronze):
    wh = Warehouse(spark, f"{scratch}/wh")
    paths = export_bronze(wh, bronze)
    import_bronze(wh, paths)
    before = wh.published()
    broken = f"{scratch}/locations.csv"
    with open(broken, "w") as out:
        out.write("cid,cntry\nCK-1,Germany\nCK-2\n")
    with pytest.raises(Exception, match="record 3: field_count"):
        read_csv(spark, broken, "erp_loc_a101").collect()
    with pytest.raises(Exception, match="field_count"):
        import_bronze(wh, paths | {"erp_loc_a101": broken})
    assert wh.published() == before


def test_given_tables_and_whole_files_are_restored(spark, sf0001, scratch):
    want = Counter()
    text = lambda value: None if value is None else str(value)
    for table in FEEDS:
        columns = [f.name for f in BRONZE[table].fields]
        for row in pq.read_table(f"{sf0001}/{table}.parquet", columns=columns).to_pylist():
            want[table, tuple(text(row[c]) for c in columns)] += 1
    latest = {}
    for row in sorted(pq.read_table(f"{sf0001}/feed_files.parquet").to_pylist(), key=lambda r: r["landed_at"]):
        latest[row["file_name"]] = row
    for row in latest.values():
        for record in records(row["content"])[1:]:
            reason, values = judge(row["feed"], record)
            if reason is None:
                # Text stays as it is, also where it is over its width.
                texts = [raw if isinstance(f.dataType, StringType) else text(v) for f, v, raw in zip(BRONZE[row["feed"]].fields, values, split_line(record))]
                want[row["feed"], tuple(texts)] += 1
    got = restore_bronze(spark, sf0001, scratch).collect()
    assert {(r.table_name, tuple(r.fields)): r.copies for r in got} == want
