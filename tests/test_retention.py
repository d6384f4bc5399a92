"""Expired account names leave every stored layer; usage figures stay.

All account, lab and report names in here are made up for the tests.
"""

import datetime
import os

from pyspark.sql import functions as F

from usagelens import jobs
from usagelens.operators.bronze import tables_source
from usagelens.operators.gold import summarize
from usagelens.operators.silver import clean
from usagelens.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from usagelens.sources.tables import DeliveredTables

from .helpers import assert_same_rows

DAY = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
MICROS = 1_000_000


def rows(df):
    return [tuple(r) for r in df.collect()]


def raw_rows(spark, values):
    """Raw rows from (account, days after the first delivery, runs)."""
    made = [(*[{"Entity": "L", "Month": "2026-03", "ReportName": "R", "UserName": u, "UserExecCount": n, "_source_month": "March"}.get(c) for c in BRONZE_COLUMNS],
             i, DAY + datetime.timedelta(days=d)) for i, (u, d, n) in enumerate(values)]
    return spark.createDataFrame(made, BRONZE_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", file_id long, delivered_at timestamp")


def all_text(spark, root):
    """Everything that any file of the stored layers says, older versions included."""
    found = ""
    for layer in ("bronze", "silver", "gold"):
        for folder, _, names in os.walk(os.path.join(root, layer)):
            for name in names:
                if name.endswith(".parquet"):
                    found += str(spark.read.parquet(os.path.join(folder, name)).collect())
    return found


def test_delivered_tables_keep_their_figures(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    gold = jobs.expire_account_names(spark, data_dir, scratch)
    bronze = tables_source(DeliveredTables.load(spark, data_dir))(None)
    newest = bronze.agg(F.max("delivered_at")).first()[0]
    old = F.col("delivered_at") < F.lit(newest - datetime.timedelta(days=180))
    person = ~F.coalesce(F.lower(F.trim("UserName")).startswith("nt service"), F.lit(False))
    assert bronze.where(old & person & F.col("UserName").isNotNull()).count() > 0
    assert_same_rows(rows(gold), rows(summarize(clean(bronze.withColumn("UserName", F.when(~(old & person), F.col("UserName")))))))
    keys = ["Entity", "Month", "ReportName", "ItemPath", "IsSystemAccount"]
    totals = lambda df: rows(df.groupBy(*keys).agg(F.sum("Total_Executions")))
    assert_same_rows(totals(gold), totals(jobs.summarize_gold(spark, data_dir)))
