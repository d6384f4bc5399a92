"""Deliveries that are easily lost or misread (all files, names and accounts are made up for the tests)."""

import io
import os
import time
import zipfile

from pyspark.sql import functions as F

from usagelens import jobs
from usagelens.functions.numbers import rounded_mean
from usagelens.layers import stored_gold
from usagelens.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, SOURCE_MONTH


def line(lab, report="R", runs=1):
    return f"{lab},June 2025,/p,{report},dom\\ann,{runs},{runs},1,1,1,1,1,1,1,1\n"


def changed(book: bytes, part: str, old: str, new: str) -> bytes:
    """The workbook with one piece of one part's XML replaced."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as src, zipfile.ZipFile(out, "w") as dst:
        for name in src.namelist():
            text = src.read(name).decode()
            assert name != part or old in text
            dst.writestr(name, text.replace(old, new) if name == part else text)
    return out.getvalue()


def test_means_of_large_groups(spark):
    big = spark.range(10_000_000).select(F.lit(564_052.0).alias("v"))
    assert big.agg(rounded_mean("v", 2)).first()[0] == 564_052.0
    odd = spark.createDataFrame([(-1.005,), (-1.005,), (None,)], "v double")
    assert odd.agg(rounded_mean("v", 2)).first()[0] == -1.01


def raw_row(spark, lab, batch):
    values = {"Entity": lab, "Month": "June 2025", "ReportName": "R", SOURCE_MONTH: batch, "UserExecCount": 1}
    return spark.createDataFrame([tuple(values.get(c) for c in BRONZE_COLUMNS)], BRONZE_SCHEMA)


def test_reports_follow_their_input_and_read_only_what_they_need(spark, data_root, scratch):
    for table in ("usage_extract", "extract_files", "batches"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    before = {r.Entity: r[1] for r in jobs.rows_by_lab(spark, scratch).collect()}
    again = spark.read.parquet(f"{data_root}/sf0.001/usage_extract.parquet")
    again.write.mode("append").parquet(f"{scratch}/usage_extract.parquet")
    assert {r.Entity: r[1] for r in jobs.rows_by_lab(spark, scratch).collect()} == {lab: 2 * n for lab, n in before.items()}
    plan = stored_gold(spark, scratch).where("Month = '2025-06'").select("Entity")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(Month,2025-06)" in plan and "ReportName" not in plan
