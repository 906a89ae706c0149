"""Read and append to the input tables through any Spark data source."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from hiretally import schemas
from hiretally.functions.measures import bid_for_database, bid_from_database
from hiretally.sources import database_log
from hiretally.sources.files import Folder
from hiretally.sources.scratch import (
    is_single_machine,
    new_scratch_path,
    get_settings_by_prefix,
)

FILE_FORMATS = ("parquet", "orc", "json", "csv")
DATABASE_FORMATS = ("jdbc", database_log.FORMAT)
DBAPI_PREFIX = "spark.hiretally.dbapi."


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, in schema order and cast to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in schema
        )
    )


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any schema columns missing from ``df`` as nulls, as Spark's file readers do."""
    return df.withColumns(
        {name: F.lit(None) for name in schema.names if name not in df.columns}
    )


def replace_bid(df: DataFrame, bid: Column) -> DataFrame:
    """Replace the ``bid`` column with the given expression, if the column exists."""
    return df.withColumn("bid", bid) if "bid" in df.columns else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class Source:
    """A table accessed through a Spark data source, such as ``parquet``, ``jdbc``, ``dbapi`` or Cassandra.

    ``options`` are passed to the data source unchanged. They may contain passwords, so ``repr`` omits them.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)

    def with_options(self, **options: str) -> "Source":
        return Source(self.format, {**self.options, **options})

    def _format_in(self, spark: SparkSession) -> str:
        if self.format == database_log.FORMAT:
            database_log.register(spark)
        return self.format

    def _decoded(self, df: DataFrame) -> DataFrame:
        return (
            replace_bid(df, bid_from_database())
            if self.format in DATABASE_FORMATS
            else df
        )

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        schema: StructType,
    ) -> DataFrame:
        reader = reader.format(self._format_in(spark)).options(**self.options)
        accepts_schema = self.format in (*FILE_FORMATS, database_log.FORMAT)
        return self._decoded(
            reader.schema(schema).load()
            if accepts_schema
            else conform_to_schema(reader.load(), schema)
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Batch-read the table. File and ``dbapi`` sources are read with ``schema``; others are cast to it."""
        return self._load(spark, spark.read, schema)

    def read_as_stored(self, spark: SparkSession) -> DataFrame:
        """Read the table with its actual schema, for schema validation."""
        return spark.read.load(format=self._format_in(spark), **self.options)

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        if self.format == "jdbc":
            raise ValueError(
                f'JDBC cannot be streamed; reach the same table with format = "{database_log.FORMAT}"'
            )
        return self._load(spark, spark.readStream, schema)

    def append(self, df: DataFrame) -> None:
        """Append with the data source's own writer. For an idempotent append, see ``appends.append_once``."""
        df = (
            replace_bid(df, bid_for_database())
            if self.format in DATABASE_FORMATS
            else df
        )
        df.write.format(self._format_in(df.sparkSession)).options(**self.options).mode(
            "append"
        ).save()


def parquet(path: str, **options: str) -> Source:
    """Return a source for the Parquet table at ``path``."""
    return Source("parquet", {"path": path, **options})


def database_log_table(
    spark: SparkSession, table: str, options: Mapping[str, str] | None = None
) -> Source:
    """Return a source for a log table, configured by ``options`` or else by ``spark.hiretally.dbapi.*``.

    If neither is set, a single-machine session falls back to a new SQLite file in the shared directory for
    local testing. Executors serialize access with file locks, which are not reliable across machines.
    """
    if not (options := options or get_settings_by_prefix(spark, DBAPI_PREFIX)):
        folder = Folder(spark, new_scratch_path(spark, "log"))
        if not (is_single_machine(spark) and folder.uri("").startswith("file:")):
            raise ValueError(
                f"set {DBAPI_PREFIX}module and its options for a database that all executors can reach"
            )
        folder.make_folder("")
        options = {
            "module": "sqlite3",
            "database": folder.uri("log.db").removeprefix("file:"),
            "timeout": "600",
        }
    return Source(database_log.FORMAT, {**options, "table": table})


class Tables(ABC):
    """Storage-agnostic access to the input tables. Each call re-reads its table."""

    @abstractmethod
    def source(self, table: str) -> Source:
        """Return the table's data source."""

    @abstractmethod
    def _read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table with the given schema."""

    def tracking(self, schema: StructType = schemas.FULL_TRACKING) -> DataFrame:
        return self._read("tracking", schema)

    def feed(self) -> DataFrame:
        return self._read("tracking_feed", schemas.FEED)

    def facts(self) -> DataFrame:
        return self._read("warehouse_facts", schemas.STORED_FACTS)

    def jobs(self) -> DataFrame:
        return self._read("job", schemas.JOB)

    def job_changes(self) -> DataFrame:
        return self._read("job_changes", schemas.JOB_CHANGES)

    def publishers(self) -> DataFrame:
        return self._read("master_publisher", schemas.PUBLISHER)

    def budgets(self) -> DataFrame:
        return self._read("campaign_budget", schemas.CAMPAIGN_BUDGET)

    def click_reviews(self) -> DataFrame:
        return self._read("click_reviews", schemas.CLICK_REVIEWS)

    def foreign_events(self) -> DataFrame:
        return self._read("events", schemas.EXTERNAL_EVENTS)


@dataclass(frozen=True)
class DataFolder(Tables):
    """A directory with one ``<table>.parquet`` per input table."""

    spark: SparkSession
    path: str

    def source(self, table: str) -> Source:
        return parquet(f"{self.path.rstrip('/')}/{table}.parquet")

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.source(table).read(self.spark, schema)


def open_tables(spark: SparkSession, path_or_tables: str | Tables) -> Tables:
    """Return a ``Tables`` instance unchanged, or open a path as a ``DataFolder``."""
    return (
        path_or_tables
        if isinstance(path_or_tables, Tables)
        else DataFolder(spark, str(path_or_tables))
    )
