"""Table access for a live deployment: the configured sources and the tables that loaders maintain in the store."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hiretally import schemas
from hiretally.config import Config
from hiretally.loads import event_log, job_capture, job_table
from hiretally.loads.warehouse import FACTS, Mark
from hiretally.sources import bucketed_jobs
from hiretally.sources.store import Store
from hiretally.sources.tables import (
    Source,
    Tables,
    conform_to_schema,
    with_missing_columns,
)

# Only tables whose config section name differs from the table name are listed.
_CONFIG_SECTION_BY_TABLE = {
    "tracking": "log",
    "tracking_feed": "feed",
    "job": "jobs",
    "master_publisher": "publishers",
}


@dataclass(frozen=True)
class Deployment(Tables):
    """Exposes the loaders' input and output tables so checks and reports can run without an export."""

    spark: SparkSession
    config: Config

    @cached_property
    def store(self) -> Store:
        return self.config.store(self.spark)

    def source(self, table: str) -> Source:
        return self.config.source(_CONFIG_SECTION_BY_TABLE.get(table, table))

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.config.read(
            self.spark, _CONFIG_SECTION_BY_TABLE.get(table, table), schema
        )

    def tracking(
        self, schema: StructType = schemas.FULL_TRACKING, since: str | None = None
    ) -> DataFrame:
        """Read the configured log, falling back to the one that ``ingest`` writes to the store.

        For database sources, the ``ts >= since`` filter is pushed down.
        """
        if not self.config.has("log"):
            return conform_to_schema(
                with_missing_columns(self.store.read(event_log.LOG), schema), schema
            )
        return self.config.read(self.spark, "log", schema, since)

    def unloaded_tracking(self) -> DataFrame:
        """Read the log's eight ``TRACKING`` columns from the warehouse watermark on. May include earlier rows."""
        return self.tracking(schemas.TRACKING, Mark.of(self.store).time)

    def facts(self) -> DataFrame:
        return self.store.read(FACTS)

    def jobs(self) -> DataFrame:
        """Read the job table for joins, using its latest bucketed copy if ``[bucketed_jobs]`` is configured."""
        if self.config.has("bucketed_jobs"):
            return bucketed_jobs.read_latest_jobs(
                self.spark, self.config.options("bucketed_jobs")["path"]
            )
        return self.current_jobs()

    def job_changes(self) -> DataFrame:
        """The configured change log, or else the one that ``capture-job-changes`` fills in the store."""
        if self.config.has("job_changes") or not job_capture.has_polled(self.store):
            return super().job_changes()
        return conform_to_schema(
            self.store.read(job_capture.CAPTURED_CHANGES), schemas.JOB_CHANGES
        )

    def current_jobs(self) -> DataFrame:
        """Read the store's job table if it is maintained from a change log, otherwise the configured one."""
        if self.config.has("store") and job_table.has_jobs(self.store):
            return job_table.current_jobs(self.store)
        return super().jobs()
