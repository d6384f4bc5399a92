"""Reports on small summary rows built here: ties, nulls, empty input and selections.

All lab, report and account names below are made up for the tests.
"""

from pyspark.sql import functions as F

from usagelens.plans import checks, kpis
from usagelens.schema import GOLD_SCHEMA


def gold_rows(spark, rows):
    """Gold rows from (Entity, Month, ReportName, UserName_Clean, IsSystemAccount, Total_Executions, Avg_Byte_Count)."""
    full = []
    for e, m, r, u, sys_, n, b in rows:
        full.append((e, m, r, f"/{e}/{r}", u, u, "DOM", sys_, n, 1.0, 2.0, 1.5, 0.5, 0.25, 0.25, 10.0, b))
    return spark.createDataFrame(full, GOLD_SCHEMA)


def test_usage_summary_of_empty_gold(spark):
    empty = spark.createDataFrame([], GOLD_SCHEMA)
    row = kpis.usage_summary(empty).first()
    assert tuple(row) == (None, 0, 0, 0)


def test_only_system_accounts_count_executions_not_users(spark):
    g = gold_rows(spark, [("L1", "2026-03", "R", "sched", True, 5, 1.0)])
    row = kpis.executions_by_lab(g).first()
    assert (row["Total_Executions"], row["Active_Users"]) == (5, 0)


def test_top_reports_breaks_ties_by_keys(spark):
    rows = [("L1", "2026-03", f"R{i:02d}", "u", False, 10 if i < 12 else 1, 1.0) for i in range(15)]
    rows.append(("L1", "2026-03", None, "u", False, 10, 1.0))
    out = kpis.top_reports(gold_rows(spark, rows)).collect()
    assert len(out) == 10
    assert [r["ReportName"] for r in out] == [f"R{i:02d}" for i in range(10)], "nulls sort last among ties"


def test_rank_cut_off_keeps_ties(spark):
    # Eleven reports; two tie for the tenth-largest byte count.
    rows = [("L1", "2026-03", f"R{i:02d}", "u", False, 1, float(100 - i)) for i in range(9)]
    rows += [("L1", "2026-03", "T1", "u", False, 1, 50.0), ("L2", "2026-03", "T2", "v", False, 1, 50.0)]
    rows += [("L1", "2026-03", "LOW", "u", False, 1, 1.0), ("L1", "2026-03", None, "u", False, 1, 1000.0)]
    out = kpis.heaviest_reports_detail(gold_rows(spark, rows)).collect()
    names = {r["ReportName"]: r["global_rank"] for r in out}
    assert names["T1"] == names["T2"] == 10
    assert "LOW" not in names and None not in names
    per_lab = kpis.heaviest_reports_by_lab(gold_rows(spark, rows), n=1).collect()
    assert {(r["Entity"], r["ReportName"], r["lab_rank"]) for r in per_lab} == {("L1", "R00", 1), ("L2", "T2", 1)}


def test_filters_are_exact_and_null_never_matches(spark):
    rows = [("L1", "2026-03", "R", "ann", False, 1, 1.0), ("l1", "2026-03", "R", "bob", False, 2, 1.0),
            (None, "2026-03", "R", "cy", False, 4, 1.0)]
    g = gold_rows(spark, rows)
    assert kpis.execution_detail(g, labs=["L1", "L1"]).count() == 1
    assert kpis.execution_detail(g, labs=[]).count() == 3
    assert kpis.execution_detail(g, labs=[None]).count() == 0
    filters = spark.createDataFrame(
        [(1, ["L1"], None, None), (2, None, [], None), (3, ["nowhere"], None, None), (4, None, ["R"], ["bob", "bob"]),
         (5, [None], None, None)],
        "filter_id bigint, labs array<string>, reports array<string>, users array<string>",
    )
    got = {r["filter_id"]: tuple(r)[1:] for r in kpis.filtered_usage_summary(g, filters).collect()}
    assert got[1] == (1, 1, 1, 1)
    assert got[2] == (7, 1, 3, 2)
    assert got[3] == (None, 0, 0, 0)
    assert got[4] == (2, 1, 1, 1)
    assert got[5] == (None, 0, 0, 0)


def test_monthly_trend_needs_the_calendar_previous_month(spark):
    rows = [("L1", "2026-01", "R", "u", False, 5, 1.0), ("L1", "2026-02", "R", "u", False, 7, 1.0),
            ("L1", "2026-04", "R", "u", False, 3, 1.0), ("L1", "2026-13", "R", "u", False, 3, 1.0)]
    out = {r["Month"]: (r["Prev_Executions"], r["Change"]) for r in kpis.monthly_trend_by_lab(gold_rows(spark, rows)).collect()}
    assert out == {"2026-01": (None, None), "2026-02": (5, 2), "2026-04": (None, None)}


def test_duplicate_deliveries_match_brute_force(spark):
    from usagelens.schema import EXTRACT_COLUMNS

    cols = ["file_id", "sheet"] + EXTRACT_COLUMNS + ["Notes"]

    def row(fid, entity, user, runs):
        vals = {c: None for c in cols}
        vals.update(file_id=fid, Entity=entity, UserName=user, UserExecCount=runs)
        return tuple(vals[c] for c in cols)

    rows = [row(1, "L1", "a", "1"), row(1, "L1", "b", "2"), row(2, "L1", "b", "2"), row(2, "L1", "a", "1"),
            row(3, "L1", "a", "1"), row(3, "L1", "a", "1"), row(4, "L1", "a", "1"), row(4, None, "b", "2"),
            row(5, "L1", "a", "1"), row(5, "L1", "b", "2")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'file_id' else 'string'}" for c in cols))
    got = {r["file_id"]: (r["first_file_id"], r["copies"], r["rows"]) for r in checks.duplicate_deliveries(df).collect()}
    # Brute force: compare sorted row lists per file.
    by_file = {}
    for r in rows:
        by_file.setdefault(r[0], []).append(tuple("\x00" if v is None else v for v in r[1:]))
    groups = {}
    for fid, rs in by_file.items():
        groups.setdefault(tuple(sorted(rs)), []).append(fid)
    expected = {fid: (min(ids), len(ids), len(by_file[fid])) for ids in groups.values() if len(ids) > 1 for fid in ids}
    assert got == expected


def test_multi_valued_lists_are_sorted_and_distinct(spark):
    from usagelens.schema import SILVER_SCHEMA

    def s(entity, report, path):
        return (entity, "2026-03", report, path) + (None,) * 15

    silver = spark.createDataFrame(
        [s("L1", "R", "/b"), s("L1", "R", "/a"), s("L1", "R", "/a"), s("L1", "Q", "/a"), s("L1", None, "/x"), s("L1", None, "/y")],
        SILVER_SCHEMA,
    )
    out = checks.report_name_paths(silver).collect()
    assert [(r["ReportName"], r["path_count"], r["paths"]) for r in out] == [("R", 2, ["/a", "/b"])]


def test_clean_layer_plans_no_shuffle(spark, data_root):
    import os

    from usagelens.layers import UsageLayers

    silver = UsageLayers.load(spark, os.path.join(data_root, "sf0.001")).silver()
    plan = silver._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert not shuffles, "cleaning is one projection over a broadcast join, with no shuffle"
    assert "BroadcastHashJoin" in plan, "the file manifest is broadcast after its size check"
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, data_root):
    import os

    from usagelens.layers import UsageLayers

    layers = UsageLayers.load(spark, os.path.join(data_root, "sf0.001"))
    plan = kpis.account_split(layers.gold())._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "usage_extract" in line][0]
    assert "Notes" not in scan, "unused delivered columns are not read"


def test_dataset_views_answer_sql(spark):
    rows = [("L1", "2026-03", "R", "ann", False, 3, 1.0), ("L2", "2026-03", "R", "bob", False, 4, 1.0)]
    names = kpis.register_dataset_views(gold_rows(spark, rows), prefix="t_")
    assert "t_executions_by_lab" in names
    got = spark.sql("SELECT Entity, Total_Executions FROM t_executions_by_lab ORDER BY Entity").collect()
    assert [tuple(r) for r in got] == [("L1", 3), ("L2", 4)]


def test_union_by_name_keeps_duplicates_and_fills_gaps(spark):
    from usagelens.operators.filters import union_by_name

    a = spark.createDataFrame([("x", 1)], "k string, v int")
    b = spark.createDataFrame([(2, "x"), (2, "x")], "v int, k string")
    c = spark.createDataFrame([("y",)], "k string")
    got = sorted((r["k"], r["v"]) for r in union_by_name([a, b, c]).collect())
    assert got == [("x", 1), ("x", 2), ("x", 2), ("y", None)]


# Made-up file manifest rows: a padded header with a byte-order mark, a wrapped tab header,
# a reordered header without P95, a lock file, a damaged file and an unconfigured folder.
FULL = ("Entity,Month,ItemPath,ReportName,UserName,UserExecCount,NbExecutions,Avg_TotalDuration_Sec,"
        "Max_TotalDuration_Sec,P95_TotalDuration_Sec,Avg_DataRetrieval_Sec,Avg_Processing_Sec,"
        "Avg_Rendering_Sec,Avg_RowCount,Avg_ByteCount")


def manifest_rows(spark):
    import datetime

    t = datetime.datetime(2026, 1, 5)
    files = [
        (1, "June", "Stats-A.csv", "\ufeff" + FULL.replace("Month", " Month ") + ",Notes", bytearray(b"\xef\xbb\xbfE"), t),
        (2, "June", "Stats-B.csv", '"' + FULL.replace(",", "\t") + '"', bytearray(b'"Ent'), t),
        (3, "July", "Stats-C.xlsx", FULL.replace("Month,", "").replace("P95_TotalDuration_Sec,", "") + ",Month", bytearray(b"PK\x03\x04"), t),
        (4, "July", "~$Stats-C.xlsx", None, bytearray(b"\x00\x00\x00\x00"), t),
        (5, "July", "broken.csv", None, bytearray(b"4\x86O\x16"), t),
        (6, "Misc", "Stats-D.csv", FULL, bytearray(b"Enti"), t),
        (7, "June", "notes.txt", "free text", bytearray(b"free"), t),
    ]
    fschema = "file_id bigint, batch string, file_name string, header string, magic binary, delivered_at timestamp"
    batches = spark.createDataFrame([("June", True, t), ("July", True, t), ("August", True, t), ("Old", False, t)],
                                    "batch string, enabled boolean, added_at timestamp")
    usage = spark.createDataFrame(
        [(1, None, "A", " 12 "), (1, None, "A", "1,204"), (3, "C", "C", "7"), (6, None, "D", "1")],
        "file_id bigint, sheet string, Entity string, UserExecCount string",
    )
    from usagelens.schema import EXTRACT_COLUMNS

    for c in EXTRACT_COLUMNS + ["Notes"]:
        if c not in usage.columns:
            usage = usage.withColumn(c, F.lit(None).cast("string"))
    return spark.createDataFrame(files, fschema), batches, usage


def test_header_check_and_formats(spark):
    files, _, _ = manifest_rows(spark)
    got = {r["file_id"]: (r["missing"], r["extra"], r["reordered"]) for r in checks.header_column_check(files).collect()}
    assert got[1] == ([], ["Notes"], False)
    assert got[2] == ([], [], False)
    assert got[3] == (["P95_TotalDuration_Sec"], [], True)
    assert set(got) == {1, 2, 3, 6, 7}
    fmt = {r["file_id"]: (r["format"], r["name_mismatch"]) for r in checks.detect_file_formats(files).collect()}
    assert fmt == {1: ("csv", False), 2: ("wrapped_tsv", False), 3: ("workbook", False),
                   4: ("unreadable", False), 5: ("unreadable", False), 6: ("csv", False), 7: ("csv", True)}


def test_file_load_report_statuses(spark):
    files, batches, usage = manifest_rows(spark)
    got = {(r["batch"], r["file_id"]): (r["status"], r["rows"], r["n_columns"], r["cast_failures"])
           for r in checks.file_load_report(files, batches, usage).collect()}
    assert got[("June", 1)] == ("loaded", 2, 16, 1)
    assert got[("July", 3)] == ("loaded", 1, 14, 0)
    assert got[("July", 4)] == ("unreadable", None, None, None), "a lock file keeps the workbook extension"
    assert got[("July", 5)] == ("unreadable", None, None, None)
    assert got[("Misc", 6)] == ("not_configured", None, None, None)
    assert got[("June", 7)] == ("skipped_name", None, None, None)
    assert got[("August", None)] == ("missing_folder", None, None, None)
