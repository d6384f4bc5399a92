"""The layers stay cheap for each row: the JVM never optimises a generated method of more than 8,000 bytes."""

import datetime
import os

from usagelens import jobs, layers
from usagelens.functions.numbers import rounded_mean
from usagelens.operators.gold import summarize
from usagelens.operators.silver import clean
from usagelens.schema import BRONZE_SCHEMA, EXTRACT_COLUMNS, SILVER_SCHEMA
from usagelens.workspace import workspace


def largest_method(spark, df):
    """Bytes of the largest method that Spark generates for a plan."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = df._jdf.queryExecution().debug().codegenToSeq()
        return max((parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())), default=0)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def stored(spark, schema, scratch):
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(scratch)
    return spark.read.schema(schema).parquet(scratch)


def test_summary_is_optimised(spark, scratch):
    assert largest_method(spark, summarize(stored(spark, SILVER_SCHEMA, scratch))) < 8000


def test_month_patterns_stay_out_of_the_row_method(spark, scratch):
    assert largest_method(spark, clean(stored(spark, BRONZE_SCHEMA, scratch))) < 1500


def test_means_round_half_away_from_zero_for_small_and_huge_totals(spark):
    values = {
        "half": ([1.005], 1.01), "negative half": ([-1.005], -1.01), "below half": ([1.0, 1.009], 1.0), "mixed signs": ([-3.0, 1.0, 1.0], -0.33),
        "huge": ([9e11] * 20, 9e11), "huge and negative": ([-9e11] * 20, -9e11), "cancelled": ([9e11, -9e11, 0.015], 0.01), "null": ([None], None),
    }
    df = spark.createDataFrame([(name, v) for name, (group, _) in values.items() for v in group], "name string, v double")
    got = {r["name"]: r["m"] for r in df.groupBy("name").agg(rounded_mean("v", 2).alias("m")).collect()}
    assert got == {name: mean for name, (_, mean) in values.items()}


def write_tables(spark, folder):
    """Delivered tables with one file of three equal rows."""
    now, header = datetime.datetime(2025, 7, 1), ",".join(EXTRACT_COLUMNS)
    tables = {
        "extract_files": ([(1, "June", "Stats-L.csv", header, b"Enti", now)], "file_id long, batch string, file_name string, header string, magic binary, delivered_at timestamp"),
        "batches": ([("June", True, now)], "batch string, enabled boolean, added_at timestamp"),
        "usage_extract": (
            [(1, None, "L", "Jun-25", "/R", "R", "solo", *["2"] * 10, None)] * 3,
            "file_id long, sheet string, " + ", ".join(f"{c} string" for c in [*EXTRACT_COLUMNS, "Notes"]),
        ),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")


def test_a_summary_does_not_store_the_clean_layer(spark, scratch):
    write_tables(spark, scratch)
    summary = layers.stored_gold(spark, scratch).select("Month", "Total_Executions").collect()
    assert [tuple(r) for r in summary] == [("2025-06", 6)]
    assert os.listdir(os.path.dirname(workspace(spark, scratch, "any"))) == ["layer-gold"]
    stored = layers.stored_silver(spark, scratch, ["file_id"])
    assert layers.silver_once(spark, scratch, ["file_id"]).inputFiles() == stored.inputFiles()


def test_the_first_report_reads_only_what_it_needs(spark, scratch):
    write_tables(spark, scratch)
    first, second = (jobs.monthly_trend_by_lab(spark, scratch) for _ in range(2))
    assert not any("layer-gold" in path for path in first.inputFiles())
    scans = first._jdf.queryExecution().executedPlan().toString()
    assert "UserExecCount" in scans and "Avg_TotalDuration_Sec" not in scans
    assert all("layer-gold" in path for path in second.inputFiles())
    assert first.collect() == second.collect() == [("L", "2025-06", 6, 1, None, None)]
