import json
from base64 import b64encode
from secrets import token_bytes

import pytest

from millrace import cli
from millrace.plans.manufacturing import sql as manufacturing_sql
from millrace.plans.payments import sql as payments_sql
from millrace.plans.retail import sql as retail_sql
from millrace.plans.transit import sql as transit_sql
from millrace.sinks.database import Database, DatabaseTable
from millrace.sinks.folder_table import FolderTable
from millrace.workspace import unique_name
from tests.support.feeds import JobHarness, split_in_order
from tests.support.tables import assert_same_rows, collect_tuples


@pytest.fixture
def run(spark, sample, tmp_path):
    def run_command(*args):
        cli.main(
            [*args, "--input", sample.path, "--output", str(tmp_path / "out")], spark
        )
        return lambda table="": FolderTable(spark, str(tmp_path / "out" / table)).read()

    return run_command


@pytest.mark.parametrize("job", cli.STREAM_JOBS)
def test_job_help_lists_location_flags(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    usage = capsys.readouterr().out
    assert all(flag in usage for flag in ("--input", "--output", "--progress"))


def test_query_writes_result(run, sample):
    assert_same_rows(
        run("query", "payments.upsell_lead_history")(),
        sample.sql(payments_sql.LEAD_HISTORY),
    )


def test_backfill_writes_named_database_table_read_by_dashboard(
    spark, run, sample, tmp_path
):
    database = Database.embedded(spark, str(tmp_path / "database"))
    options = (
        "--database",
        database.url,
        "--table",
        "history",
        "--disorder",
        "unlimited",
        "--finish",
    )
    run("production-history", "--progress", str(tmp_path / "progress"), *options)
    assert_same_rows(
        DatabaseTable(spark, database, "history").read(),
        sample.sql(manufacturing_sql.PRODUCTION_HISTORY),
    )

    panels_path = str(tmp_path / "panels")
    location_args = (
        "--input",
        database.url,
        "--table",
        "history",
        "--output",
        panels_path,
    )
    cli.main(["live-dashboard", *location_args, "--refreshes", "1"], spark)
    assert_same_rows(
        FolderTable(spark, f"{panels_path}/headline").read(),
        sample.sql(manufacturing_sql.HEADLINE),
    )


def test_session_funnel_writes_result(run, sample):
    assert_same_rows(
        run("session-funnel")("funnel"), sample.sql(retail_sql.SESSION_FUNNEL)
    )


def test_audit_builds_missing_mirror_only_with_repair_flag(run, tmp_path):
    audit_args = ("mirror-audit", "--mirror", str(tmp_path / "mirror"))
    assert (
        run(*audit_args)().count()
        == run(*audit_args, "--repair")().filter("finding = 'missing'").count()
        > 0
    )
    assert run(*audit_args)().isEmpty()


def test_encryption_keys_are_loaded_from_file(run, tmp_path):
    keys_file = tmp_path / "keys.json"
    keys_file.write_text(json.dumps({"NORTH": b64encode(token_bytes(16)).decode()}))
    read_output = run(
        "profile-protection",
        "--progress",
        str(tmp_path / "progress"),
        "--keys",
        str(keys_file),
    )
    encrypted_df = read_output("profile_changes").filter(
        "after_row.ssn_or_tax_id IS NOT NULL"
    )
    assert collect_tuples(encrypted_df.select("after_row.home_region").distinct()) == [
        ("NORTH",)
    ]


def test_dashboard_accepts_line_and_stage_filters(run, sample):
    read_output = run(
        "shopfloor-dashboard",
        "--lines",
        "BELT-1",
        "BELT-2",
        "--stages",
        "Fabrication",
        "Assembly",
    )
    assert_same_rows(
        read_output("telemetry_trend"), sample.sql(manufacturing_sql.TELEMETRY_TREND)
    )


def test_station_directory_writes_data_quality_reports(run, sample):
    read_output = run("station-directory")
    assert_same_rows(
        read_output("suspicious_gaps"), sample.sql(transit_sql.SUSPICIOUS_GAPS)
    )
    stops_without_coordinates = sample.sql(
        f"FROM ({transit_sql.STOP_COORDINATES}) WHERE latitude IS NULL"
    )
    assert_same_rows(read_output("unplaced_stops"), stops_without_coordinates)


def test_lake_job_resumes_after_compaction(spark, sample, tmp_path):
    harness = JobHarness(tmp_path)
    table_name = unique_name("trades")
    locations = harness.locations
    ingest_args = [
        "trade-lake",
        "--input",
        locations.input,
        "--output",
        locations.output,
        "--progress",
        locations.progress,
    ]
    *backlog, last_batch = split_in_order(sample.table("trades"))
    for trades in backlog:
        harness.deliver(trades=trades)
    cli.main([*ingest_args, "--table", table_name, "--max-files", "1"], spark)
    cli.main(["compact-lake", f"{locations.output}/lake", table_name], spark)
    assert len(spark.table(table_name).inputFiles()) == 1
    harness.deliver(trades=last_batch)
    cli.main([*ingest_args, "--table", table_name], spark)
    assert_same_rows(spark.table(table_name), sample.table("trades"))


def test_lake_maintenance_compacts_table_independently_of_ingestion(
    spark, sample, tmp_path
):
    harness = JobHarness(tmp_path)
    table_name = unique_name("trades")
    for trades in split_in_order(sample.table("trades")):
        harness.deliver(trades=trades)
    location_args = [
        "--input",
        harness.locations.input,
        "--output",
        harness.locations.output,
        "--progress",
        harness.locations.progress,
    ]
    cli.main(
        [
            "maintained-trade-lake",
            *location_args,
            "--table",
            table_name,
            "--compact-every",
            "0",
        ],
        spark,
    )
    assert len(spark.table(table_name).inputFiles()) == 3
    cli.main(
        [
            "lake-upkeep",
            f"{table_name}={harness.locations.output}/lake",
            "--report",
            str(tmp_path / "report"),
        ],
        spark,
    )
    assert len(spark.table(table_name).inputFiles()) == 1
    assert_same_rows(spark.table(table_name), sample.table("trades"))
