"""The command line: ``hiretally --config deployment.toml COMMAND``."""

import argparse
import inspect
import logging
import time
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hiretally import schemas
from hiretally.config import Config, ConfigError
from hiretally.deployment import Deployment
from hiretally.loads import (
    backfill,
    dated_log,
    event_log,
    incremental,
    job_capture,
    job_table,
    key_refresh,
    maintenance,
    polling,
    publish,
    status,
    warehouse,
)
from hiretally.operators import sampling
from hiretally.plans.catalog import PLANS, REPORTS
from hiretally.session import build_session
from hiretally.sources import bucketed_jobs, database_log
from hiretally.sources.appends import append_once
from hiretally.sources.folder_store import FolderStore
from hiretally.sources.overlay import pending_table
from hiretally.sources.store import ConcurrentCommit, Store, Table
from hiretally.sources.tables import Tables
from hiretally.streaming import (
    batches,
    candidates,
    companies,
    facts,
    floods,
    intake,
    spend,
)

logger = logging.getLogger("hiretally")

_LOG = {"log": schemas.TRACKING}
_ARRIVALS = {"log": schemas.ARRIVALS}
_JOB_CHANGE_SCHEMAS = {"job_changes": schemas.JOB_CHANGES}
# Each stream's writer, the sections that it reads with their schemas, and whether it reads the job table.
STREAMS = {
    "append-facts": (facts.append_facts_writer, _LOG, True),
    "upsert-facts": (facts.upsert_facts_writer, _LOG, True),
    "closing-hours": (facts.closing_hours_writer, _ARRIVALS, True),
    "clean-log": (intake.clean_log_writer, _LOG, False),
    "feed-totals": (intake.feed_totals_writer, {"feed": schemas.FEED}, True),
    "job-changes": (intake.job_changes_writer, _JOB_CHANGE_SCHEMAS, False),
    "company-totals": (
        companies.company_totals_writer,
        _LOG | _JOB_CHANGE_SCHEMAS,
        False,
    ),
    "sliding-spend": (spend.sliding_spend_writer, _LOG, False),
    "spend-alerts": (spend.spend_alerts_writer, _LOG, False),
    "click-conversions": (candidates.click_conversions_writer, _ARRIVALS, False),
    "click-floods": (floods.click_floods_writer, _ARRIVALS, False),
    "overdue-applications": (candidates.overdue_applications_writer, _ARRIVALS, True),
}
_LOAD_MODULES = (
    warehouse,
    polling,
    event_log,
    dated_log,
    job_table,
    job_capture,
    publish,
)
_STREAM_MODULES = (facts, intake, spend, candidates, floods, companies)
TABLES = {
    table.name: table
    for module in _LOAD_MODULES + _STREAM_MODULES
    for table in vars(module).values()
    if isinstance(table, Table)
} | {"facts": warehouse.FACTS, "facts_with_late_events": facts.FACTS_WITH_LATE_EVENTS}
PUBLISH_TARGETS = {
    "fact-changes": (publish.publish_fact_changes, Deployment.tracking),
    "statements": (publish.publish_statements, Deployment.facts),
    "reach-sketches": (publish.publish_reach_sketches, Deployment.tracking),
}


class Commands:
    """One public method per command. Its parameters are the command's arguments."""

    def __init__(self, config: Config):
        self._config = config

    @cached_property
    def _spark(self) -> SparkSession:
        return build_session(settings=self._config.spark_settings())

    @cached_property
    def _tables(self) -> Deployment:
        return Deployment(self._spark, self._config)

    @property
    def _store(self) -> Store:
        return self._tables.store

    def _read(self, section: str, schema: StructType) -> DataFrame:
        return self._config.read(self._spark, section, schema)

    def _log(self, by_date: bool = False) -> DataFrame:
        return self._tables.tracking(
            schemas.WRITTEN_LOG if by_date else schemas.TRACKING
        )

    def _jobs(self) -> DataFrame:
        return self._tables.jobs()

    def _run(
        self,
        plan: str,
        inputs: str | Tables,
        cutoff: datetime | None,
        output: str | None,
    ) -> None:
        options = {"cutoff": cutoff} if cutoff else {}
        if not options.keys() <= inspect.signature(PLANS[plan]).parameters.keys():
            raise ConfigError(f"{plan} takes no cutoff")
        self._deliver(PLANS[plan](self._spark, inputs, **options), output)

    def _deliver(self, rows: DataFrame, output: str | None) -> None:
        if output:
            rows.write.parquet(output)
        else:
            rows.show(truncate=False)

    def plans(self) -> None:
        """List the plans that `run` knows."""
        for name, plan in PLANS.items():
            print(f"{name:<30}{inspect.getdoc(plan).splitlines()[0]}")

    def run(
        self, plan: str, data_dir: str, cutoff: datetime | None, output: str | None
    ) -> None:
        """Run a plan over a folder of Parquet tables."""
        self._run(plan, data_dir, cutoff, output)

    def report(self, plan: str, cutoff: datetime | None, output: str | None) -> None:
        """Run a check, report or model on the configured sources and the store's facts."""
        self._run(plan, self._tables, cutoff, output)

    def status(self, output: str | None) -> None:
        """Show per company and day what is loaded, what waits and what loads have passed over."""
        self._deliver(
            status.load_status(self._store, self._log(), self._jobs()), output
        )

    def publish(self, name: str) -> None:
        """Store a report that other systems read."""
        write, read = PUBLISH_TARGETS[name]
        write(self._store, read(self._tables))

    def first_load(self, strict: bool) -> None:
        """Load the whole log into an empty warehouse."""
        logger.info(
            "loaded up to %s",
            incremental.first_load(self._store, self._log(), self._jobs(), strict).time,
        )

    def load(self, strict: bool, every: float | None) -> None:
        """Append the facts of the events from the warehouse's mark on."""
        while True:
            self._store.refresh()
            mark = incremental.append_new_events(
                self._store, self._tables.unloaded_tracking(), self._jobs(), strict
            )
            logger.info(f"loaded up to {mark.time}" if mark else "no new events")
            if every is None:
                return
            time.sleep(every)

    def poll(self, every: float, once: bool) -> None:
        """Keep appending new events, each exactly once. The log needs write_time."""
        read_log = partial(self._read, "log", schemas.WRITTEN_LOG)
        if once:
            logger.info("%s", polling.poll_once(self._store, read_log(), self._jobs()))
        else:
            polling.poll(self._store, read_log, self._jobs, interval_seconds=every)

    def upsert(self) -> None:
        """Merge the new events into the facts, one row per key."""
        mark = incremental.upsert_new_events(
            self._store, self._tables.unloaded_tracking(), self._jobs()
        )
        logger.info("loaded up to %s", mark.time)

    def refresh(self, lookback_hours: float, by_date: bool) -> None:
        """Rebuild the dates that new or late events touch."""
        lookback = timedelta(hours=lookback_hours)
        logger.info(
            "rebuilt %s",
            incremental.refresh_dates(
                self._store, self._log(by_date), self._jobs(), lookback
            ),
        )

    def refresh_changed(self) -> None:
        """Rebuild the dates on which the log has changed, however late. The log needs write_time."""
        logger.info(
            "rebuilt %s",
            incremental.refresh_changed_dates(
                self._store, self._log(by_date=True), self._jobs()
            ),
        )

    def refresh_keys(self) -> None:
        """Correct only the keys for which the log has changed, however late. The log needs write_time."""
        done = key_refresh.refresh_changed_keys(
            self._store, self._log(by_date=True), self._jobs()
        )
        logger.info(
            "corrected %d keys and rebuilt %s", done.upserted_keys, done.rebuilt
        )

    def backfill(self, dates_per_piece: int) -> None:
        """Rebuild the warehouse from the whole log, or resume doing so."""
        logger.info(
            "rebuilt %s",
            backfill.backfill(self._store, self._log(), self._jobs(), dates_per_piece),
        )

    def consolidate(self, dates: list[date] | None) -> None:
        """Collapse the facts to one row per key."""
        maintenance.consolidate(
            self._store, dates and [day.isoformat() for day in dates]
        )

    def restate(self, output: str | None) -> None:
        """Correct the facts' companies from the job table, and report the spend that moved."""
        self._deliver(maintenance.restate_companies(self._store, self._jobs()), output)

    def repair(self, since: date, by_date: bool, output: str | None) -> None:
        """Rebuild the dates on which the warehouse disagrees with the log, and report what changed."""
        self._deliver(
            maintenance.repair_dates(
                self._store, self._log(by_date), self._jobs(), since
            ),
            output,
        )

    def compact(self, table: str) -> None:
        """Rewrite a stored table into fewer files."""
        maintenance.compact(self._store, TABLES[table])

    def unused(self, table: str, keep_commits: int) -> None:
        """List the folders of a stored table that recent commits no longer need."""
        if not isinstance(self._store, FolderStore):
            raise ConfigError("only a [store] with a path leaves unused folders")
        for part in (TABLES[table], pending_table(TABLES[table])):
            for path in self._store.unused_folders(part, keep_commits):
                print(path)

    def export(self, table: str, output: str | None) -> None:
        """Show a stored table, or copy it to plain Parquet."""
        self._deliver(self._store.read(TABLES[table]), output)

    def ingest(self) -> None:
        """Take the feed's lines into the store's log."""
        event_log.ingest(self._store, self._read("feed", schemas.FEED))

    def generate(
        self, rows: int, seconds: float, start: datetime | None, seed: int
    ) -> None:
        """Append synthetic events to the configured log, for a load test; the same ones only once."""
        span = timedelta(seconds=seconds)
        publishers = self._read(
            "publishers", schemas.select_fields(schemas.PUBLISHER, "id")
        )
        start = start or datetime.now(UTC) - span
        events = sampling.generate_tracking(
            self._jobs(), publishers, rows, start, span, seed
        )
        append_once(
            self._config.source("log"),
            events,
            f"generated-{rows}-{start.timestamp()}-{seconds}-{seed}",
        )

    def validate(self, output: str | None) -> None:
        """Split the log into passing and quarantined rows, and report the failures per rule."""
        self._deliver(
            event_log.validate(self._store, self._config.source("log")), output
        )

    def deduplicate(self) -> None:
        """Store the last write of each event."""
        event_log.deduplicate(self._store, self._read("log", schemas.FULL_TRACKING))

    def archive(self) -> None:
        """Copy the log into folders by event date."""
        logger.info(
            "archived %s",
            event_log.archive(self._store, self._read("log", schemas.FULL_TRACKING)),
        )

    def apply_job_changes(self, buckets: int | None) -> None:
        """Merge the change log into the store's job table."""
        job_table.import_jobs(self._store, self._tables.current_jobs(), buckets)
        job_table.apply_job_changes(self._store, self._tables.job_changes())

    def capture_job_changes(self, every: float | None) -> None:
        """Poll the configured job table, and append what changed to a change log in the store."""
        for now in (
            [datetime.now(UTC)] if every is None else polling.wall_clock_ticks(every)
        ):
            self._store.refresh()
            logger.info(
                "%d changes",
                job_capture.capture_changes(
                    self._store, self._read("jobs", schemas.JOB), now
                ),
            )

    def bucket_jobs(self, buckets: int | None) -> None:
        """Publish a copy of the job table that loads and streams join without shuffling it."""
        bucketed_jobs.publish_jobs(
            self._tables.current_jobs(),
            self._config.options("bucketed_jobs")["path"],
            buckets,
        )

    def stream(
        self, name: str, checkpoint: str, once: bool, buckets: int | None
    ) -> None:
        """Run a streaming job."""
        make_writer, sections, needs_jobs = STREAMS[name]
        if "job_changes" in sections:
            job_table.import_jobs(self._store, self._tables.current_jobs(), buckets)
        inputs = [
            self._config.source(section).stream(self._spark, schema)
            for section, schema in sections.items()
        ]
        writer: DataStreamWriter = make_writer(
            *inputs, *[self._jobs] * needs_jobs, self._store, checkpoint
        )
        if once and any(
            self._config.source(section).format == database_log.FORMAT
            for section in sections
        ):
            with batches.running(writer) as query:
                batches.process_available_data(query)
        else:
            (
                writer.trigger(availableNow=True) if once else writer
            ).start().awaitTermination()

    def close_floods(self) -> None:
        """Report the click floods in windows that are still open, once the log has ended."""
        floods.flush_open_windows(self._store)


def _utc_time(text: str) -> datetime:
    """An ISO date or time, which is in UTC unless it says otherwise."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def build_parser() -> argparse.ArgumentParser:
    """A parser with one subcommand for each method of ``Commands``."""
    parser = argparse.ArgumentParser(
        prog="hiretally", description="Job-advert tracking analytics on Spark."
    )
    parser.add_argument("--config", help="a TOML file that says where the tables are")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method, output: bool = False) -> argparse.ArgumentParser:
        summary = inspect.getdoc(method)
        added = commands.add_parser(
            method.__name__.replace("_", "-"), help=summary, description=summary
        )
        added.set_defaults(method=method)
        if output:
            added.add_argument(
                "--output",
                help="write Parquet to this new folder instead of showing the first rows",
            )
        return added

    strict = {
        "action": "store_true",
        "help": "fail on an invalid event id instead of quarantining it",
    }
    once = {"action": "store_true", "help": "stop after what is there now"}
    every = {
        "type": float,
        "nargs": "?",
        "const": polling.INTERVAL_SECONDS,
        "help": "repeat, seconds apart",
    }
    cutoff = {
        "type": _utc_time,
        "help": "a model learns from the events before this time",
    }
    buckets = {
        "type": int,
        "help": "the parts of a new job table; by default one for 10,000 jobs",
    }
    by_date = {
        "action": "store_true",
        "help": "keep a verified copy of the log by date, and rebuild from that; needs write_time",
    }
    command(Commands.plans)
    run = command(Commands.run, output=True)
    run.add_argument("plan", choices=PLANS, metavar="PLAN")
    run.add_argument("data_dir")
    run.add_argument("--cutoff", **cutoff)
    report = command(Commands.report, output=True)
    report.add_argument("plan", choices=REPORTS, metavar="PLAN")
    report.add_argument("--cutoff", **cutoff)
    command(Commands.status, output=True)
    command(Commands.publish).add_argument("name", choices=PUBLISH_TARGETS)
    command(Commands.first_load).add_argument("--strict", **strict)
    load = command(Commands.load)
    load.add_argument("--strict", **strict)
    load.add_argument("--every", **every)
    poll = command(Commands.poll)
    poll.add_argument(
        "--every",
        type=float,
        default=polling.INTERVAL_SECONDS,
        help="seconds between cycles",
    )
    poll.add_argument("--once", **once)
    command(Commands.upsert)
    lookback = incremental.LOOKBACK / timedelta(hours=1)
    refresh = command(Commands.refresh)
    refresh.add_argument("--lookback-hours", type=float, default=lookback)
    refresh.add_argument("--by-date", **by_date)
    command(Commands.refresh_changed)
    command(Commands.refresh_keys)
    command(Commands.backfill).add_argument(
        "--dates-per-piece", type=int, default=backfill.DATES_PER_PIECE
    )
    command(Commands.consolidate).add_argument(
        "--dates", type=date.fromisoformat, nargs="+", help="by default all"
    )
    command(Commands.restate, output=True)
    repair = command(Commands.repair, output=True)
    repair.add_argument(
        "since",
        type=date.fromisoformat,
        help="the first date for which the log is complete",
    )
    repair.add_argument("--by-date", **by_date)
    command(Commands.compact).add_argument("table", choices=TABLES)
    unused = command(Commands.unused)
    unused.add_argument("table", choices=TABLES)
    unused.add_argument(
        "--keep-commits",
        type=int,
        default=100,
        help="readers may still be at one of these",
    )
    command(Commands.export, output=True).add_argument("table", choices=TABLES)
    command(Commands.ingest)
    generate = command(Commands.generate)
    generate.add_argument("rows", type=int)
    generate.add_argument(
        "--seconds",
        type=float,
        default=10,
        help="how long a time the events are spread over",
    )
    generate.add_argument(
        "--start", type=_utc_time, help="by default, the events end now"
    )
    generate.add_argument(
        "--seed",
        type=int,
        default=int(time.time()),
        help="by default, a new one for each run",
    )
    command(Commands.validate, output=True)
    command(Commands.deduplicate)
    command(Commands.archive)
    command(Commands.apply_job_changes).add_argument("--buckets", **buckets)
    command(Commands.capture_job_changes).add_argument("--every", **every)
    command(Commands.bucket_jobs).add_argument(
        "--buckets", type=int, help="by default one for each core, or more"
    )
    stream = command(Commands.stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--checkpoint",
        required=True,
        help="a shared folder that belongs to this stream alone",
    )
    stream.add_argument("--once", **once)
    stream.add_argument("--buckets", **buckets)
    command(Commands.close_floods)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Failures that are no fault of the program end with a message alone."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    method = arguments.pop("method")
    path = arguments.pop("config")
    try:
        method(Commands(Config.load(path) if path else Config()), **arguments)
    except ConfigError as error:
        parser.error(str(error))
    except (warehouse.LoadRefused, ConcurrentCommit) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
