import pytest

from hiretally import cli
from hiretally.config import Config, ConfigError
from hiretally.deployment import Deployment
from hiretally.loads.warehouse import FACTS
from hiretally.schemas import JOB, STORED_FACTS, TRACKING
from hiretally.sources.folder_store import FolderStore
from tests.compare import assert_rows_equal
from tests.tables import change, event, make_fact, create_df, write_data_folder


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs CLI commands in the test Spark session with the given TOML config."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_commands(config, *commands):
        (tmp_path / "deployment.toml").write_text(config)
        for command in commands:
            cli.main(["--config", str(tmp_path / "deployment.toml"), *command.split()])

    return run_commands


def sections(folder, **tables):
    return "".join(
        f'[{section}]\npath = "{folder}/{table}"\n' for section, table in tables.items()
    )


def test_load_into_existing_database_table(spark, run, database, tmp_path, monkeypatch):
    write_data_folder(
        tmp_path, tracking=[event("2025-03-03 10:00:00"), event("2025-03-03 11:00:00")]
    )
    database.append(create_df(spark, [make_fact("2025-03-03")], STORED_FACTS), "events")
    database.append(create_df(spark, [{"id": 1, "company_id": 501}], JOB), "job")
    monkeypatch.setenv("WAREHOUSE_URL", database.options["url"])
    config = f"""
        {sections(tmp_path, log="tracking.parquet")}
        [jobs]
        format = "jdbc"
        url = "${{WAREHOUSE_URL}}"
        dbtable = "job"
        [store]
        url = "${{WAREHOUSE_URL}}"
        tables = {{ facts = "events" }}
    """
    run(config, "load --strict", "load")
    assert_rows_equal(
        database.read("events", STORED_FACTS).select("hours", "company_id"),
        [(10, 500), (11, 501)],
    )


def test_generate_stream_maintain_and_export_end_to_end(spark, run, tmp_path):
    changes = [change(1, "2025-03-03 10:00:00", "update", company_id=501)]
    write_data_folder(
        tmp_path,
        job=[{"id": 1, "company_id": 500}],
        master_publisher=[{"id": 7}],
        job_changes=changes,
    )
    inputs = {
        "jobs": "job.parquet",
        "publishers": "master_publisher.parquet",
        "job_changes": "job_changes.parquet",
    }
    run(
        sections(tmp_path, log="log", store="store", **inputs),
        "generate 240 --start 2025-04-02 --seconds 86400",
        f"stream append-facts --once --checkpoint {tmp_path}/checkpoint",
        "consolidate --dates 2025-04-02",
        "apply-job-changes",
        "restate",
        "compact facts",
        f"export facts --output {tmp_path}/exported",
    )
    exported_df = spark.read.parquet(f"{tmp_path}/exported")
    assert_rows_equal(
        exported_df.select("hours", "company_id"), [(hour, 501) for hour in range(24)]
    )


@pytest.mark.parametrize(
    "command",
    [
        "first-load",
        "upsert",
        "refresh",
        "refresh --by-date",
        "refresh-changed",
        "refresh-keys",
        "backfill",
        "poll --once",
    ],
)
def test_every_loader_populates_empty_store(spark, run, tmp_path, command):
    write_data_folder(tmp_path, tracking=[event("2025-03-03 10:00:00")])
    run(
        sections(tmp_path, log="tracking.parquet", jobs="job.parquet", store="store"),
        command,
    )
    assert_rows_equal(
        FolderStore(spark, f"{tmp_path}/store").read(FACTS).select("clicks"), [(1,)]
    )


def test_lists_and_runs_plans(run, odd_dir, capsys):
    run("", "plans", f"run warehouse_high_water {odd_dir}")
    stdout = capsys.readouterr().out
    assert "visitor_sessions" in stdout and "2025-03-10 10:20:30" in stdout


def test_only_models_accept_cutoff(spark, run, tmp_path):
    write_data_folder(
        tmp_path, tracking=[event("2025-03-03 10:00:00"), event("2025-03-04 10:00:00")]
    )
    run(
        "",
        f"run click_forecast {tmp_path} --cutoff 2025-03-04 --output {tmp_path}/forecast",
    )
    forecast_df = spark.read.parquet(f"{tmp_path}/forecast")
    assert_rows_equal(
        forecast_df.filter("actual_clicks > 0").select("forecast"), [(1.0,)]
    )
    with pytest.raises(SystemExit):
        run("", f"run hourly_funnel {tmp_path} --cutoff 2025-03-04")


def test_rejected_load_exits_with_error_message(run, tmp_path, capsys):
    # The event ID is deliberately invalid.
    write_data_folder(
        tmp_path, tracking=[event("2025-03-03 10:00:00", create_time="junk")]
    )
    with pytest.raises(SystemExit, match="1"):
        run(
            sections(
                tmp_path, log="tracking.parquet", jobs="job.parquet", store="store"
            ),
            "first-load --strict",
        )
    assert "1 of 1 rows have no valid id" in capsys.readouterr().err


def test_missing_config_section_is_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("", "upsert")
    assert "no [store] section" in capsys.readouterr().err


def test_secrets_are_read_from_environment_and_hidden_from_repr(monkeypatch):
    config = Config(
        {
            "jobs": {
                "format": "jdbc",
                "password": "${JOBS_PASSWORD}",
                "pushDownPredicate": True,
            }
        }
    )
    monkeypatch.delenv("JOBS_PASSWORD", raising=False)
    with pytest.raises(ConfigError, match="JOBS_PASSWORD"):
        config.source("jobs")
    # Dummy password, used only in this test.
    monkeypatch.setenv("JOBS_PASSWORD", "made-up")
    assert config.source("jobs").options == {
        "password": "made-up",
        "pushDownPredicate": "true",
    }
    assert "made-up" not in repr(config.source("jobs"))


def test_status_and_reports_reflect_latest_load_from_jdbc_log(
    spark, run, database, tmp_path
):
    write_data_folder(tmp_path, job=[{"id": 1, "company_id": 500}])
    log_options = {
        "format": "jdbc",
        "url": database.options["url"],
        "dbtable": "tracking",
    }
    config = sections(tmp_path, jobs="job.parquet", store="store") + "[log]\n"
    config += "".join(f'{key} = "{value}"\n' for key, value in log_options.items())
    source = Config({"log": log_options}).source("log")

    source.append(
        create_df(
            spark,
            [event("2025-03-03 10:00:00"), event("2025-03-03 11:00:00", bid=2.0)],
            TRACKING,
        )
    )
    run(config, "load")
    source.append(
        create_df(
            spark,
            [event("2025-03-03 10:30:00"), event("2025-03-03 12:00:00")],
            TRACKING,
        )
    )
    commands = {
        "backlog": "report detect_new_events",
        "statement": "report company_monthly_statement",
        "status": "status",
    }
    run(
        config,
        *(
            f"{command} --output {tmp_path}/{name}"
            for name, command in commands.items()
        ),
        "publish statements",
    )

    backlog_df, statement_df, status_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in commands
    )
    assert_rows_equal(
        backlog_df, [("2025-03-03 12:00:00", "2025-03-03 11:00:00", True, 2, 1)]
    )
    assert_rows_equal(
        statement_df.select("company_id", "clicks", "spend"), [(500, 2, 3.0)]
    )
    assert_rows_equal(
        status_df.drop("dates"), [(500, 2, 3.0, 1, 1, "2025-03-03 11:00:00", True)]
    )

    # The plan has no Filter node, so the high-water mark predicate was pushed down to the database.
    unloaded_df = Deployment(
        spark, Config.load(str(tmp_path / "deployment.toml"))
    ).unloaded_tracking()
    assert "Filter " not in unloaded_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(
        unloaded_df.select("ts"), [("2025-03-03 11:00:00",), ("2025-03-03 12:00:00",)]
    )


def test_database_log_supports_idempotent_generate_streaming_and_status(
    spark, run, tmp_path
):
    write_data_folder(
        tmp_path, job=[{"id": 1, "company_id": 500}], master_publisher=[{"id": 7}]
    )
    config = sections(
        tmp_path,
        jobs="job.parquet",
        publishers="master_publisher.parquet",
        store="store",
    )
    config += f'[log]\nformat = "dbapi"\nmodule = "sqlite3"\ndatabase = "{tmp_path}/log.db"\ntable = "tracking"\n'
    generate = "generate 30 --start 2025-04-02 --seed 1"
    stream = f"stream append-facts --checkpoint {tmp_path}/c"
    run(
        config,
        generate,
        generate,
        f"{stream} --once",
        "load",
        f"status --output {tmp_path}/status",
    )
    status_df = spark.read.parquet(f"{tmp_path}/status").select(
        "stored_events", "pending_events", "missed_events"
    )
    assert_rows_equal(status_df, [(30, 0, 0)])


def test_load_reads_captured_job_changes_from_bucketed_table(spark, run, tmp_path):
    config = sections(
        tmp_path,
        log="tracking.parquet",
        jobs="job.parquet",
        store="store",
        bucketed_jobs="copies",
    )
    for company_id in (500, 501):
        write_data_folder(
            tmp_path,
            tracking=[event("2025-03-03 10:00:00")],
            job=[{"id": 1, "company_id": company_id}],
        )
        run(
            config,
            "capture-job-changes",
            "apply-job-changes",
            "bucket-jobs --buckets 2",
        )
    run(config, "load")
    assert_rows_equal(
        FolderStore(spark, f"{tmp_path}/store").read(FACTS).select("company_id"),
        [(501,)],
    )
