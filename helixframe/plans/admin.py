"""Named queries over a table folder: sheets, parameters, scheduler and storage audits.

Each function takes ``(spark, root)`` where ``root`` holds one parquet file per
table, and returns a DataFrame.  What a job writes goes to a new folder on
the shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixframe.operators import jobs, params, sheets, storage, handoff
from helixframe.session import cut_lineage, new_folder
from helixframe.sources import catalog as cat
from helixframe.sources import sheets as sheet_src
from helixframe.sources.tables import Tables


def sheet_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The cells of all readable sheets; the others are written to a quarantine table with their reason."""
    lines = Tables(spark, root).sheet_lines
    sheet_src.quarantine(lines).write.parquet(new_folder(spark, "sheet-quarantine"))
    return sheet_src.ingest(lines)


def check_contrast_sheets(spark: SparkSession, root: str) -> DataFrame:
    return sheets.check_contrast_sheets(Tables(spark, root).sheet_lines)


def build_contrast_sheets(spark: SparkSession, root: str) -> DataFrame:
    """The rebuilt contrasts; the sheets are written as files, and what a new check of these finds as a table."""
    lines = Tables(spark, root).sheet_lines
    folder = new_folder(spark, "contrast-sheets")
    written = sheets.write_rebuilt_contrasts(lines, f"{folder}/sheets")
    sheets.check_contrast_sheets(written).write.parquet(f"{folder}/issues")
    return sheets.build_contrast_sheets(lines)


def check_samplesheets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sheets.check_samplesheets(t.run_requests, t.sheet_lines)


def sheet_preflight(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sheets.sheet_preflight(t.run_requests, t.sheet_lines)


def sheet_issue_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sheets.sheet_issue_summary(t.run_requests, t.sheet_lines)


def merge_lanes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sheets.merge_lanes(t.run_requests, t.sheet_lines)


def config_defaults(spark: SparkSession, root: str) -> DataFrame:
    return cat.config_defaults(Tables(spark, root).catalog)


def parse_overrides(spark: SparkSession, root: str) -> DataFrame:
    return params.parse_overrides(Tables(spark, root).run_requests)


def validate_params(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return params.validate_params(t.run_requests, t.catalog)


def strip_defaults(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return params.strip_defaults(t.run_requests, t.catalog)


def infer_species(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return params.infer_species(t.run_requests, t.catalog, t.sheet_lines)


def fill_references(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return params.fill_references(t.run_requests, t.catalog, t.sheet_lines)


def resolve_run_params(spark: SparkSession, root: str) -> DataFrame:
    """The parameters of every run, written as a file for each run; issues are written as a table."""
    t = Tables(spark, root)
    folder = new_folder(spark, "run-params")
    resolved = cut_lineage(params.resolve_run_params(t.run_requests, t.catalog, t.sheet_lines))
    params.write_param_files(resolved, f"{folder}/files")
    params.run_param_issues(t.run_requests, t.catalog, t.sheet_lines).write.parquet(f"{folder}/issues")
    return resolved


def list_params(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return params.list_params(t.run_requests, t.catalog)


def model_name_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return params.model_name_check(t.run_requests, t.catalog)


def species_model_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return params.species_model_mismatch(t.run_requests, t.catalog, t.sheet_lines)


def param_cross_rules(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return params.param_cross_rules(t.run_requests, t.catalog, t.sheet_lines)


def job_record_fields(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_record_fields(Tables(spark, root).job_events)


def job_states(spark: SparkSession, root: str) -> DataFrame:
    return jobs.job_states(Tables(spark, root).job_events)


def queue_usage(spark: SparkSession, root: str) -> DataFrame:
    return jobs.queue_usage(Tables(spark, root).job_events)


def dependency_check(spark: SparkSession, root: str) -> DataFrame:
    return jobs.dependency_check(Tables(spark, root).job_events)


def stuck_jobs(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stuck_jobs(Tables(spark, root).job_events)


def job_ownership(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return jobs.job_ownership(t.job_events, t.run_requests)


def latest_step(spark: SparkSession, root: str) -> DataFrame:
    return jobs.latest_step(Tables(spark, root).run_log)


def run_status_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return jobs.run_status_audit(t.job_events, t.run_log, t.run_requests)


def submit_preflight(spark: SparkSession, root: str) -> DataFrame:
    return jobs.submit_preflight(Tables(spark, root).job_events)


def download_audit(spark: SparkSession, root: str) -> DataFrame:
    return storage.download_audit(Tables(spark, root).storage_listing)


def largest_files(spark: SparkSession, root: str) -> DataFrame:
    return storage.largest_files(Tables(spark, root).storage_listing)


def cleanup_plan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return storage.cleanup_plan(t.storage_listing, t.run_requests)


def work_dir_scope(spark: SparkSession, root: str) -> DataFrame:
    return storage.work_dir_scope(Tables(spark, root).run_requests)


def missing_inputs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return storage.missing_inputs(t.run_requests, t.storage_listing)


def handoff_paths(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return handoff.handoff_paths(t.run_requests, t.catalog, t.gene_counts)
