"""Import of CSV files that the test writes, with made-up sales."""

from __future__ import annotations

import os

from tests.test_ingest import HEADER
from tillroll.plans import load
from tillroll.sources import csv_files

GOOD = "{},2023-01-01,10:00:00,7,Female,30,Beauty,1,5.00,1.00,5.00"


def write(folder, name, text):
    path = os.path.join(folder, "in", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(text.encode())


def test_lines_are_numbered_across_blocks(spark, scratch_dir):
    lines = [f"{i} {'é' * (i % 50)}" + "\r" * (i % 3) for i in range(5_000)]
    write(scratch_dir, "a/big +1.csv", "\n".join(lines))
    write(scratch_dir, "small.csv", 'x\n\n"y\nz"\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        found = csv_files.numbered_lines(spark, f"{scratch_dir}/in", f"{scratch_dir}/work").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in found)
    assert rows[:5_000] == [("a/big +1.csv", i + 1, line) for i, line in enumerate(lines)]
    assert rows[5_000:] == [("small.csv", i + 1, line) for i, line in enumerate(["x", "", '"y', 'z"'])]


def test_import_checks_headers_and_lines_and_loads_files_once(spark, scratch_dir):
    write(scratch_dir, "good.csv", f"﻿{HEADER}\r\n{GOOD.format(1)}\n\n{GOOD.format('x')}\n{GOOD.format(2)}")
    write(scratch_dir, "renamed.csv", f"{HEADER.replace('total_sale', 'amount')}\n{GOOD.format(3)}\n")
    assert load.import_sales_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert load.import_sales_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out") is None
    write(scratch_dir, "later [1].csv", f"{HEADER}\n{GOOD.format(4)}\n")
    assert load.import_sales_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    sales = load.loaded_sales(spark, f"{scratch_dir}/out").collect()
    assert sorted((r["file_name"], r["line_no"], r["transactions_id"]) for r in sales) == [
        ("good.csv", 2, 1), ("good.csv", 5, 2), ("later [1].csv", 2, 4)
    ]
    read = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch_dir}/out/_read")
    opened = {r["file_name"]: r["count"] for r in read.groupBy("file_name").count().collect()}
    assert opened == {"good.csv": 5, "renamed.csv": 2, "later [1].csv": 2}  # each file once
    rejected = load.quarantined_lines(spark, f"{scratch_dir}/out").collect()
    assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in rejected) == [
        ("good.csv", 4, "bad_transactions_id"), ("renamed.csv", 1, "bad_header"), ("renamed.csv", 2, "bad_header")
    ]
