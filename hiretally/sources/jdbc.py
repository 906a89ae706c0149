"""JDBC access with partitioned reads and writes that stay idempotent under task retries.

Connection options are those of Spark's JDBC source (``url``, ``user``, ``password`` and so on) and
are always supplied by the caller.
"""

import math
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType

from hiretally.functions.measures import bid_for_database, bid_from_database
from hiretally.schemas import JOB, STRING, TIMESTAMP
from hiretally.sources.scratch import is_single_process, get_settings_by_prefix
from hiretally.sources.splits import split_conditions
from hiretally.sources.tables import conform_to_schema, replace_bid

# Rows are distributed evenly across the cluster's cores, within these per-task bounds.
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 250_000
# Maximum number of concurrent insert tasks, unless overridden by the numPartitions option.
WRITE_CONNECTIONS = 16
STAGING_ATTEMPTS = 3
SETTINGS_PREFIX = "spark.hiretally.jdbc."

# Spark-specific options that are not passed on as JDBC connection properties.
_SPARK_OPTIONS = {
    "url",
    "driver",
    "batchsize",
    "fetchsize",
    "numPartitions",
    "createTableColumnTypes",
}
# SQLSTATE class for integrity constraint violations, such as a duplicate primary key.
_CONSTRAINT_VIOLATION = "23"


class ConstraintViolationError(RuntimeError):
    """Raised when a statement violates a constraint, such as a primary key."""


class Connection:
    """A driver-side JDBC connection for statements and small queries. Bulk data goes through Spark tasks."""

    def __init__(self, connection):
        self._connection = connection
        self._quote = connection.getMetaData().getIdentifierQuoteString().strip()

    def quoted(self, *columns: str) -> str:
        return ", ".join(f"{self._quote}{column}{self._quote}" for column in columns)

    @contextmanager
    def _prepared(self, sql: str, params: Collection[str]):
        statement = self._connection.prepareStatement(sql)
        try:
            for index, value in enumerate(params, start=1):
                statement.setString(index, value)
            yield statement
        finally:
            statement.close()

    def execute(self, sql: str, *params: str) -> None:
        with self._prepared(sql, params) as statement:
            try:
                statement.executeUpdate()
            except Py4JJavaError as error:
                if (error.java_exception.getSQLState() or "").startswith(
                    _CONSTRAINT_VIOLATION
                ):
                    raise ConstraintViolationError(
                        error.java_exception.getMessage()
                    ) from error
                raise

    def rows(self, sql: str, *params: str, limit: int = 0) -> list[list[str | None]]:
        """Run a query and return its rows as lists of strings, capped at ``limit`` rows if it is nonzero."""
        with self._prepared(sql, params) as statement:
            statement.setMaxRows(limit)
            result_set, rows = statement.executeQuery(), []
            column_count = result_set.getMetaData().getColumnCount()
            while result_set.next():
                rows.append([result_set.getString(i + 1) for i in range(column_count)])
            return rows

    def first_row(self, sql: str) -> list[str | None] | None:
        return next(iter(self.rows(sql)), None)

    def count(self, table: str, where: str = "1 = 1") -> int:
        return int(self.first_row(f"SELECT COUNT(*) FROM {table} WHERE {where}")[0])

    def copy_rows(self, source: str, target: str, *columns: str) -> None:
        self.execute(
            f"INSERT INTO {target} ({self.quoted(*columns)}) SELECT {self.quoted(*columns)} FROM {source}"
        )

    def create_table(self, table: str, column_ddl: str) -> None:
        """Create the table if it does not exist."""
        if not self.has_table(table):
            self.execute(f"CREATE TABLE {table} ({column_ddl})")

    def create_index(self, table: str, *columns: str) -> None:
        """Create the table's lookup index, ``<table>_key``, if it does not exist."""
        owner, name = self._catalogued(table)
        indexes = self._connection.getMetaData().getIndexInfo(
            None, owner, name, False, True
        )
        index_names = set()
        try:
            while indexes.next():
                index_names.add((indexes.getString("INDEX_NAME") or "").lower())
        finally:
            indexes.close()
        if f"{name}_key".lower() not in index_names:
            self.execute(
                f"CREATE INDEX {name}_key ON {table} ({self.quoted(*columns)})"
            )

    def _catalogued(self, table: str) -> tuple[str, str]:
        """Return the table's owner and name, normalized to the catalog's identifier case."""
        metadata = self._connection.getMetaData()
        if metadata.storesUpperCaseIdentifiers():
            table = table.upper()
        elif metadata.storesLowerCaseIdentifiers():
            table = table.lower()
        qualifier, _, name = table.rpartition(".")
        # Some databases qualify tables by schema, others by catalog.
        return (
            qualifier or self._connection.getSchema() or self._connection.getCatalog(),
            name,
        )

    def has_table(self, table: str) -> bool:
        """Check the catalog for the table, since a failed probe query could also mean a lost connection."""
        owner, name = self._catalogued(table)
        matches = self._connection.getMetaData().getTables(None, None, name, None)
        try:
            while matches.next():
                found_owner = matches.getString("TABLE_SCHEM") or matches.getString(
                    "TABLE_CAT"
                )
                if (found_owner, matches.getString("TABLE_NAME")) == (owner, name):
                    return True
            return False
        finally:
            matches.close()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)


class Database:
    """A relational database reachable from every executor."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self.options = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "numPartitions": str(WRITE_CONNECTIONS),
            **options,
        }

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by the session's ``spark.hiretally.jdbc.*`` settings.

        If none are set, a single-process session falls back to a new in-memory Derby database for local testing.
        """
        if options := get_settings_by_prefix(spark, SETTINGS_PREFIX):
            return cls(spark, options)
        if not is_single_process(spark):
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            spark,
            {
                "url": f"jdbc:derby:memory:trial{uuid.uuid4().hex};create=true",
                "numPartitions": "2",
            },
        )

    @contextmanager
    def connect(self) -> Iterator[Connection]:
        """Open a driver-side connection and close it on exit."""
        jvm = self.spark._jvm
        if "driver" in self.options:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.options["driver"])
        properties = jvm.java.util.Properties()
        for key in self.options.keys() - _SPARK_OPTIONS:
            properties.setProperty(key, self.options[key])
        connection = jvm.java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            yield Connection(connection)
        finally:
            connection.close()

    def append(self, df: DataFrame, table: str) -> None:
        """Append with Spark's JDBC writer. Task retries can insert duplicates; ``append_once`` prevents that."""
        df = replace_bid(df, bid_for_database())
        df.write.format("jdbc").options(**self.options, dbtable=table).mode(
            "append"
        ).save()

    def _rows_per_task(self, row_count: int) -> int:
        rows_per_core = math.ceil(
            row_count / self.spark.sparkContext.defaultParallelism
        )
        return min(max(rows_per_core, MIN_ROWS_PER_TASK), MAX_ROWS_PER_TASK)

    @property
    def write_connections(self) -> int:
        return int(self.options["numPartitions"])

    def _writing_tasks(self, row_count: int) -> int:
        """Return the number of tasks to use for inserting ``row_count`` rows."""
        return min(
            math.ceil(row_count / self._rows_per_task(row_count)) or 1,
            self.write_connections,
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result, which should be small."""
        return self.spark.read.format("jdbc").options(**self.options, query=sql).load()

    @property
    def _product(self) -> str:
        return self.options["url"].split(":")[1]

    def table_definition(
        self, connection: Connection, table: str, schema: StructType
    ) -> str:
        return f"CREATE TABLE {table} ({self.column_definitions(connection, schema)})"

    def column_definitions(self, connection: Connection, schema: StructType) -> str:
        """Return column DDL for a new table, using Spark's JDBC type mapping and microsecond timestamps."""
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        dialect = jvm_sql.jdbc.JdbcDialects.get(self.options["url"])

        def to_sql_type(data_type: DataType) -> str:
            if data_type == TIMESTAMP and self._product in ("mysql", "mariadb"):
                # Their default TIMESTAMP has no fractional seconds and overflows in 2038.
                return "DATETIME(6)"
            jvm_type = jvm_sql.types.DataType.fromJson(data_type.json())
            return jvm_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
                jvm_type, dialect
            ).databaseTypeDefinition()

        return ", ".join(
            f"{connection.quoted(column.name)} {to_sql_type(column.dataType)}"
            for column in schema
        )

    def copy_definition(
        self, connection: Connection, table: str, template: str, schema: StructType
    ) -> str:
        """Return the DDL for an empty table with the same column types as the ``template`` table."""
        no_data_clause = (
            "WITH NO DATA" if self._product in ("derby", "db2") else "WHERE 1 = 0"
        )
        return f"CREATE TABLE {table} AS SELECT {connection.quoted(*schema.names)} FROM {template} {no_data_clause}"

    def _declared(self, connection: Connection, table: str, schema: StructType) -> str:
        """Return a subquery that selects the schema's columns, with ``ts`` as a comparable type.

        Derby cannot compare CLOBs, the type Spark uses for its string columns.
        """
        columns = {name: connection.quoted(name) for name in schema.names}
        if self._product == "derby" and "ts" in columns:
            columns["ts"] = (
                f"CAST({columns['ts']} AS VARCHAR(32672)) AS {columns['ts']}"
            )
        return f"(SELECT {', '.join(columns.values())} FROM {table}) declared"

    @contextmanager
    def staged(
        self, connection: Connection, df: DataFrame, template: str
    ) -> Iterator[str]:
        """Write each row of ``df`` exactly once to a new staging table, yield its name, and drop it on exit.

        If an executor is lost just after an insert, the retried task inserts duplicates. A row count check
        detects this, and the write is retried with a new table. Column types are copied from the ``template``
        table, so staging never truncates a value that table could hold.
        """
        with ExitStack() as cleanup:
            cleanup.callback(df.persist().unpersist)
            expected_count = df.count()
            for _ in range(STAGING_ATTEMPTS):
                staging_table = f"hiretally_staged_{uuid.uuid4().hex[:16]}"
                connection.execute(
                    self.copy_definition(connection, staging_table, template, df.schema)
                )
                cleanup.callback(connection.execute, f"DROP TABLE {staging_table}")
                self.append(
                    df.repartition(self._writing_tasks(expected_count)), staging_table
                )
                if connection.count(staging_table) == expected_count:
                    yield staging_table
                    return
            raise RuntimeError(
                f"could not stage exactly {expected_count} rows for {template}"
            )

    def read(
        self,
        table: str,
        schema: StructType,
        rows_per_task: int | None = None,
        where: str = "1 = 1",
    ) -> DataFrame:
        """Read the schema's columns from a table in parallel, range-partitioned on its integer columns.

        ``where`` is a SQL predicate that the database applies before partitioning. Later numeric and
        temporal filters are also pushed down. String filters are evaluated in Spark, because databases may
        ignore case or trailing spaces.
        """
        with self.connect() as connection:
            subquery = self._declared(connection, table, schema)
            int_columns = [
                connection.quoted(c.name)
                for c in schema
                if isinstance(c.dataType, IntegralType)
            ]
            predicates = split_conditions(
                connection.rows,
                subquery,
                where,
                int_columns,
                lambda count: rows_per_task or self._rows_per_task(count),
            )
        properties = {key: value for key, value in self.options.items() if key != "url"}
        df = self.spark.read.jdbc(
            self.options["url"], subquery, predicates=predicates, properties=properties
        )
        string_exprs = {
            column.name: F.concat(column.name, F.lit(""))
            for column in schema
            if column.dataType == STRING
        }
        return replace_bid(
            conform_to_schema(df, schema).withColumns(string_exprs), bid_from_database()
        )

    def read_since(self, table: str, schema: StructType, watermark: str) -> DataFrame:
        """Read the log rows whose ``ts`` is at or above ``watermark``, filtering in the database."""
        with self.connect() as connection:
            ts = connection.quoted("ts")
        # Some databases space-pad the shorter string, so >= alone would miss the watermark followed by a newline.
        return self.read(
            table,
            schema,
            where=f"{ts} >= {quote_sql_literal(watermark)} OR {ts} LIKE {quote_sql_literal(watermark + '%')}",
        )


def quote_sql_literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def read_jobs(
    database: Database, table: str = "job", rows_per_task: int | None = None
) -> DataFrame:
    """Read only the id, company, group and campaign columns of the job table."""
    return database.read(table, JOB, rows_per_task)
