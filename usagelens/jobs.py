"""Runnable reports: each takes a Spark session and a folder of delivered tables.

These are the functions a scheduler or notebook calls. Each reads the
delivered tables in ``data_dir``, builds the layers it needs and returns the
report as a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .layers import UsageLayers, gold_once, input_version, silver_once, stored_gold, stored_silver
from .operators.bronze import loaded_rows, tables_source, to_bronze
from .plans import analytics, audits, checks, folders, kpis, names, publishing, quarantine, recommendations, redeliveries, retention, storage
from .sources.files import folder_versions
from .sources.ingest import NoInputError, ingest_files
from .sources.tables import DeliveredTables
from .workspace import workspace


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_gold(spark, data_dir)


def ingest_bronze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw layer built straight from the delivered tables."""
    return UsageLayers.load(spark, data_dir).bronze()


def clean_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_silver(spark, data_dir)


def summarize_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir)


def usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.usage_summary(gold_once(spark, data_dir))


def executions_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.executions_by_lab(gold_once(spark, data_dir))


def top_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_reports(gold_once(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_users(gold_once(spark, data_dir))


def slowest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.slowest_reports(gold_once(spark, data_dir))


def heaviest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.heaviest_reports(gold_once(spark, data_dir))


def account_split_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.account_split_by_lab(gold_once(spark, data_dir))


def heaviest_reports_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.heaviest_reports_detail(_gold(spark, data_dir))


def account_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.account_split(gold_once(spark, data_dir))


def reports_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.reports_by_lab(gold_once(spark, data_dir))


def top_users_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_users_by_lab(gold_once(spark, data_dir))


def slowest_reports_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.slowest_reports_by_lab(gold_once(spark, data_dir))


def heaviest_reports_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.heaviest_reports_by_lab(gold_once(spark, data_dir))


def duration_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.duration_breakdown(gold_once(spark, data_dir))


def execution_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """All Gold rows: the dashboard's selections default to none."""
    return kpis.execution_detail(_gold(spark, data_dir))


def filtered_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    filters = DeliveredTables.load(spark, data_dir, with_filters=True).saved_filters
    return kpis.filtered_usage_summary(_gold(spark, data_dir), filters)


def gold_for_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.gold_for_month(_gold(spark, data_dir))


def top_reports_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_reports_overall(gold_once(spark, data_dir))


def top_users_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.top_users_overall(gold_once(spark, data_dir))


def monthly_trend_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.monthly_trend_by_lab(gold_once(spark, data_dir))


# ---------------------------------------------------------------- audits

LINEAGE = ["file_id", "sheet", "delivered_at"]


def rows_by_batch_and_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.rows_by_batch_and_lab(UsageLayers.load(spark, data_dir).bronze())


def rows_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.rows_by_batch(UsageLayers.load(spark, data_dir).bronze())


def month_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.month_values(stored_silver(spark, data_dir))


def domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.domain_values(stored_silver(spark, data_dir))


def account_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.account_sample(stored_silver(spark, data_dir))


def account_rows_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.account_rows_by_lab(stored_silver(spark, data_dir))


def rows_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.rows_by_lab(stored_silver(spark, data_dir))


def account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.account_rows(stored_silver(spark, data_dir))


def distinct_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.distinct_sample(stored_silver(spark, data_dir))


def layer_profile_unstored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the three layers as computed (before storing)."""
    layers = UsageLayers.load(spark, data_dir)
    return audits.layer_profile(
        {"bronze": layers.bronze(), "silver": stored_silver(spark, data_dir), "gold": _gold(spark, data_dir)}
    )


def month_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = UsageLayers.load(spark, data_dir).tables
    rows = loaded_rows(tables).withColumn("Month_Raw", F.col("Month"))
    return audits.month_mapping(to_bronze(rows, keep=["Month_Raw"]))


def account_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.account_mapping(UsageLayers.load(spark, data_dir).bronze())


# ---------------------------------------------------------------- checks


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = UsageLayers.load(spark, data_dir)
    return checks.reconcile_layers(layers.bronze(), silver_once(spark, data_dir), _gold(spark, data_dir))


def report_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.report_total_check(UsageLayers.load(spark, data_dir).bronze(keep=LINEAGE))


def duration_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.duration_component_check(stored_silver(spark, data_dir))


def report_name_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.report_name_paths(stored_silver(spark, data_dir))


def accounts_multi_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.accounts_multi_domain(stored_silver(spark, data_dir))


def lab_label_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.lab_label_mismatch(UsageLayers.load(spark, data_dir).bronze())


def batch_month_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.batch_month_mismatch(stored_silver(spark, data_dir, keep=["_source_month"]))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = UsageLayers.load(spark, data_dir).tables
    return checks.duplicate_deliveries(loaded_rows(tables))


def header_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.header_column_check(DeliveredTables.load(spark, data_dir).extract_files)


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.cast_failures(DeliveredTables.load(spark, data_dir).usage_extract)


def lab_month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.lab_month_completeness(stored_silver(spark, data_dir, keep=["file_id", "delivered_at"]))


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = DeliveredTables.load(spark, data_dir)
    return checks.file_load_report(t.extract_files, t.batches, t.usage_extract)


def detect_file_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.detect_file_formats(DeliveredTables.load(spark, data_dir).extract_files)


def lab_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    t = DeliveredTables.load(spark, data_dir)
    return checks.file_labs(t.extract_files, t.usage_extract)


# ---------------------------------------------------------------- analytics


def new_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.new_users_by_month(gold_once(spark, data_dir))


def dormant_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.dormant_reports(_gold(spark, data_dir))


def approx_active_users_by_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_active_users_by_lab(gold_once(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_duration_quantiles(stored_silver(spark, data_dir))


def approx_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_top_users(_gold(spark, data_dir))


def duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duration_anomalies(gold_once(spark, data_dir))


def execution_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast per lab from the latest delivery of each month, so a file sent twice counts once."""
    rows = silver_once(spark, data_dir, keep=["file_id", "delivered_at"])
    return analytics.execution_forecast(storage.latest_delivery(rows, ["Entity", "Month"]))


def report_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.report_usage_clusters(_gold(spark, data_dir))


# ---------------------------------------------------------------- stored layers


def _refreshed(spark: SparkSession, data_dir: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The delivered tables change as a whole, so their files' sizes and times tell whether to load them again."""
    source = tables_source(DeliveredTables.load(spark, data_dir))
    versions = {storage.ALL_BATCHES: input_version(spark, data_dir)}
    return storage.refresh_layers(spark, source, root or workspace(spark, data_dir, "layers"), versions=versions)


def refresh_layers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring all three stored layers up to date, in the shared folder unless ``root`` names another; return the stored summary."""
    return _refreshed(spark, data_dir, root)[0]


def expire_account_names(spark: SparkSession, data_dir: str, root: str | None = None, days: int = 180) -> DataFrame:
    """Remove people's account names from the layers that ``refresh_layers`` stores; return the stored summary.

    Names expire in files delivered more than ``days`` days of 24 hours before
    the newest file with rows. Usage figures stay, and later refreshes don't
    bring the names back.
    """
    tables = DeliveredTables.load(spark, data_dir)
    newest = loaded_rows(tables).agg(F.unix_micros(F.max("delivered_at").cast("timestamp"))).first()[0]
    before = None if newest is None else newest - days * 24 * 3600 * 1_000_000
    versions = {storage.ALL_BATCHES: input_version(spark, data_dir)}
    return retention.expire_account_names(spark, tables_source(tables), root or workspace(spark, data_dir, "layers"), before, versions)


def refresh_from_folders(spark: SparkSession, base: str, batches: list[str], root: str) -> DataFrame:
    """Bring the layers stored under ``root`` up to date with the files in batch folders; return the stored summary.

    Only batches whose files changed are loaded. Fails when nothing was stored
    yet and no file can be loaded.
    """
    versions = folder_versions(spark, base, batches)

    def source(changed: list[str]) -> DataFrame:
        return ingest_files(spark, base, changed, require_input=len(changed) == len(versions)).bronze

    if not versions:
        raise NoInputError(f"no files in {batches} under {base}")
    return storage.refresh_layers(spark, source, root, versions=versions)[0]


def reload_batches(spark: SparkSession, data_dir: str, bronze_path: str, batches: list[str]) -> DataFrame:
    """Replace the chosen batches of a stored raw table; store a report on their files beside it, return the table."""
    tables = DeliveredTables.load(spark, data_dir)
    table = storage.reload_batches(spark, tables_source(tables), bronze_path, batches)
    report = checks.file_load_report(tables.extract_files, tables.batches, tables.usage_extract)
    storage.write_layer(report.where(F.col("batch").isin(list(batches))), f"{bronze_path.rstrip('/')}-load-report")
    return table


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of each stored layer, read back from the stored tables.

    Uses the same stored layers as ``refresh_layers``: a first run stores them,
    later runs on unchanged input reuse them.
    """
    return _refreshed(spark, data_dir)[1].select("layer", "row_count", "column_count")


def merge_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of the most recently delivered file per lab and month."""
    return storage.merge_redeliveries(stored_silver(spark, data_dir, keep=["file_id", "delivered_at"]))


def export_lab_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the summary as CSV per lab into the shared folder; return rows written per lab."""
    return storage.export_lab_csv(_gold(spark, data_dir), workspace(spark, data_dir, "export", fresh=True))


def lab_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.lab_delivery_gaps(gold_once(spark, data_dir))


def report_path_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.report_path_moves(gold_once(spark, data_dir))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that re-sent extracts added, removed or changed."""
    return redeliveries.redelivery_changes(stored_silver(spark, data_dir, keep=["file_id", "delivered_at"]))


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return folders.folder_usage(_gold(spark, data_dir))


def report_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.report_name_mapping(_gold(spark, data_dir))


def report_server_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.report_server_time(stored_silver(spark, data_dir))


def pseudonymize_summary(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Store a copy of the summary with pseudonyms for account names; return it.

    The secret comes from the environment variable ``USAGELENS_SECRET`` unless
    the caller passes one.
    """
    shared = names.pseudonymize_summary(_gold(spark, data_dir), secret or os.environ["USAGELENS_SECRET"])
    path = workspace(spark, data_dir, "shared-summary", fresh=True)
    storage.write_layer(shared, path)
    return spark.read.schema(shared.schema).parquet(path)


def publish_dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all dashboard datasets of the current summary together; return their row counts."""
    return publishing.publish_datasets(_gold(spark, data_dir), workspace(spark, data_dir, "dashboards"))


def lab_speed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.lab_speed_comparison(_gold(spark, data_dir))


def recommend_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendations.recommend_reports(_gold(spark, data_dir))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store loaded rows as a clean table and a quarantine, each row in one of them; return the quarantine."""
    tables = DeliveredTables.load(spark, data_dir)
    judged = quarantine.with_reasons(loaded_rows(tables))
    quarantined = quarantine.quarantined_rows(judged, tables.usage_extract.columns)
    accepted_path, path = (workspace(spark, data_dir, purpose) for purpose in ("accepted-rows", "quarantined-rows"))
    storage.write_layer(quarantine.accepted_rows(judged), accepted_path)
    storage.write_layer(quarantined, path)
    return spark.read.schema(quarantined.schema).parquet(path)
