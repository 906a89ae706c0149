"""The ``dbapi`` Spark data source, which streams from and appends to a database log table.

Spark's JDBC source can do neither safely, and a Python data source cannot call JDBC, so this
one connects through a DB-API driver such as ``pymysql``, ``psycopg`` or ``sqlite3``.

**Reading.** The table needs an auto-increment id column. Ids can become visible out of order, because
a transaction can commit long after a later one. An offset is therefore the set of all ids seen, encoded
as ranges, rather than the maximum id, and a micro-batch is the difference of two offsets. Gaps never expire.

**Writing.** Each task attempt stages its rows in chunks with unique ids (the ``piece`` column). The commit
records the chunks of the attempts that Spark accepted under the append id, then moves them into the table
in one transaction per chunk. Appends are idempotent: a retry finds its id and moves only the pending chunks.

Options: ``module``, ``table``, ``id_column``, ``rows_per_task``, ``since`` (the minimum ``ts`` for a batch
read), ``allow_deleted`` and ``append_id``. All other options are passed to the database driver's ``connect``.
"""

import importlib
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from weakref import WeakSet

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hiretally.schemas import FULL_TRACKING

FORMAT = "dbapi"
ROWS_PER_TASK = 250_000
# Each id gap adds a few bytes to the offset and one index lookup to every poll.
MAX_GAPS = 1_000_000

# Sorted, disjoint, half-open id ranges: [start, end).
IdRanges = list[tuple[int, int]]

_ALL_IDS = [(-(2**63), 2**63)]
_RANGES_PER_QUERY = 200
_FETCH_SIZE = 10_000
_DATA_SOURCE_OPTIONS = {
    "module",
    "table",
    "id_column",
    "rows_per_task",
    "since",
    "allow_deleted",
    "append_id",
}
_NUMERIC_OPTIONS = {"port", "timeout", "connect_timeout"}

# Standard SQL column types, followed by dialect-specific overrides.
_STANDARD_TYPES = {
    "id": "BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "string": "TEXT",
    "timestamp": "TIMESTAMP",
}
_MYSQL_TYPES = {"id": "BIGINT AUTO_INCREMENT PRIMARY KEY", "timestamp": "DATETIME(6)"}
_TYPE_OVERRIDES_BY_DRIVER = {
    "sqlite3": {"id": "INTEGER PRIMARY KEY AUTOINCREMENT", "timestamp": "TEXT"},
    **dict.fromkeys(("pymysql", "MySQLdb", "mysql.connector"), _MYSQL_TYPES),
}

_registered_sessions: WeakSet[SparkSession] = WeakSet()


def merge_ranges(runs: Iterable[Sequence[int]]) -> IdRanges:
    """Return the union of the id ranges, merging any that overlap or are adjacent."""
    result: IdRanges = []
    for start, end in sorted(map(tuple, runs)):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(result[-1][1], end))
        else:
            result.append((start, end))
    return result


def subtract_ranges(runs: IdRanges, excluded: IdRanges) -> IdRanges:
    """Return the ranges of ids that are in ``runs`` but not in ``excluded``."""
    result, index = [], 0
    for start, end in runs:
        while start < end:
            while index < len(excluded) and excluded[index][1] <= start:
                index += 1
            excluded_start, excluded_end = (
                excluded[index] if index < len(excluded) else (end, end)
            )
            if start < excluded_start:
                result.append((start, min(excluded_start, end)))
            start = excluded_end
    return result


def _split_into_partitions(runs: IdRanges, size: int) -> list[InputPartition]:
    """Split id ranges into input partitions of up to ``size`` ids. Each id is one row, so row counts are exact."""
    partitions, remaining = [[]], size
    for start, end in runs:
        while start < end:
            if not remaining:
                partitions.append([])
                remaining = size
            count = min(remaining, end - start)
            partitions[-1].append((start, start + count))
            start = start + count
            remaining = remaining - count
    return [InputPartition(ranges) for ranges in partitions]


class _LogTable:
    """A reference to a log table. It holds no connection, so it can be serialized to executors."""

    def __init__(self, options: Mapping[str, str]):
        self.options = dict(options)
        self.name = options["table"]
        self.id_column = options.get("id_column", "log_id")
        self.rows_per_task = int(options.get("rows_per_task", ROWS_PER_TASK))

    @property
    def marker(self) -> str:
        return (
            "?"
            if importlib.import_module(self.options["module"]).paramstyle == "qmark"
            else "%s"
        )

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a cursor on a new connection and commit unless the block raises."""
        connect_options = {
            key: value
            for key, value in self.options.items()
            if key not in _DATA_SOURCE_OPTIONS
        }
        connect_kwargs = {
            key: int(value) if key in _NUMERIC_OPTIONS else value
            for key, value in connect_options.items()
        }
        with closing(
            importlib.import_module(self.options["module"]).connect(**connect_kwargs)
        ) as connection:
            yield connection.cursor()
            connection.commit()

    def conditions(self, runs: IdRanges) -> Iterator[str]:
        for offset in range(0, len(runs), _RANGES_PER_QUERY):
            query_ranges = runs[offset : offset + _RANGES_PER_QUERY]
            yield " OR ".join(
                f"{self.id_column} BETWEEN {start} AND {end - 1}"
                for start, end in query_ranges
            )

    def visible(self, search_ranges: IdRanges) -> IdRanges:
        """Return the currently visible ids within ``search_ranges``.

        A gaps-and-islands query computes the ranges in the database, so individual ids are never fetched.
        """
        visible_ranges, id_col = [], self.id_column
        with self.transaction() as cursor:
            for condition in self.conditions(search_ranges):
                islands_sql = f"SELECT {id_col}, {id_col} - ROW_NUMBER() OVER (ORDER BY {id_col}) AS island FROM {self.name}"
                cursor.execute(
                    f"SELECT MIN({id_col}), MAX({id_col}) FROM ({islands_sql} WHERE {condition}) ids GROUP BY island"
                )
                visible_ranges += [
                    (min_id, max_id + 1)
                    for min_id, max_id in cursor.fetchmany(MAX_GAPS + 1)
                ]
                if len(visible_ranges) > MAX_GAPS:
                    raise ValueError(
                        f"{self.name}.{id_col} has over {MAX_GAPS} gaps; it must count up in steps of one"
                    )
        return merge_ranges(visible_ranges)

    def fetch(
        self, schema: StructType, runs: IdRanges, since: str | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Yield the rows in these id ranges. Schema columns missing from the table are null, as in file sources."""
        existing_columns = self.columns()
        arrow_schema = to_arrow_schema(schema)
        select_list = ", ".join(
            name if name in existing_columns else "NULL" for name in schema.names
        )
        since_filter, params = (
            (f"ts >= {self.marker}", (since,)) if since else ("1 = 1", ())
        )
        with self.transaction() as cursor:
            for condition in self.conditions(runs):
                cursor.execute(
                    f"SELECT {select_list} FROM {self.name} WHERE ({condition}) AND {since_filter}",
                    params,
                )
                while rows := cursor.fetchmany(_FETCH_SIZE):
                    yield pa.record_batch(
                        list(map(_to_arrow, zip(*rows), arrow_schema.types)),
                        schema=arrow_schema,
                    )

    def columns(self) -> set[str]:
        with self.transaction() as cursor:
            cursor.execute(f"SELECT * FROM {self.name} WHERE 1 = 0")
            cursor.fetchall()
            return {column[0].lower() for column in cursor.description}


def _to_arrow(values: Sequence, kind: pa.DataType) -> pa.Array:
    """Convert values to an Arrow array. Timestamps may be strings or datetimes; naive ones are treated as UTC."""
    if pa.types.is_timestamp(kind):
        return pa.array(values).cast(pa.timestamp("us")).cast(kind)
    return pa.array(values, kind)


def _from_arrow(values: pa.Array) -> list:
    is_timestamp = pa.types.is_timestamp(values.type)
    return (
        values.cast(pa.timestamp("us")).cast(pa.string()) if is_timestamp else values
    ).to_pylist()


class LogReader(DataSourceReader):
    def __init__(self, table: _LogTable, schema: StructType):
        self._table, self._schema = table, schema

    def partitions(self) -> list[InputPartition]:
        return _split_into_partitions(
            self._table.visible(_ALL_IDS), self._table.rows_per_task
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self._table.fetch(
            self._schema, partition.value, self._table.options.get("since")
        )


class LogStreamReader(DataSourceStreamReader):
    """Stream reader that scans all ids once at startup, then polls only for gaps and higher ids."""

    def __init__(self, table: _LogTable, schema: StructType):
        self._table = table
        self._schema = schema
        self._seen = []

    def initialOffset(self) -> dict:
        return {"runs": []}

    def latestOffset(self) -> dict:
        self._seen = merge_ranges(
            self._seen + self._table.visible(subtract_ranges(_ALL_IDS, self._seen))
        )
        return {"runs": self._seen}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return _split_into_partitions(
            subtract_ranges(end["runs"], start["runs"]), self._table.rows_per_task
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        missing_count = sum(end - start for start, end in partition.value)
        for batch in self._table.fetch(self._schema, partition.value):
            missing_count -= len(batch)
            yield batch
        if missing_count and self._table.options.get("allow_deleted") != "true":
            raise RuntimeError(
                f"{missing_count} rows left {self._table.name} before they were read; see allow_deleted"
            )


@dataclass
class StagedChunksMessage(WriterCommitMessage):
    """Commit message with the row count of each chunk staged by a task attempt."""

    rows: dict[str, int]


class LogWriter(DataSourceArrowWriter):
    """Idempotent writer, instantiated once per append on the Spark driver, where it creates any missing tables."""

    def __init__(self, table: _LogTable, schema: StructType):
        self._table = table
        self._append_id = table.options.get("append_id") or uuid.uuid4().hex
        self._columns = ", ".join(schema.names)
        self._appends = f"{table.name}_appends"
        self._waiting = f"{table.name}_waiting"
        self._staged = f"{table.name}_staged_{zlib.crc32(self._columns.encode()):08x}"
        sql_types = _STANDARD_TYPES | _TYPE_OVERRIDES_BY_DRIVER.get(
            table.options["module"], {}
        )
        columns_ddl = ", ".join(
            f"{field.name} {sql_types[field.dataType.simpleString()]}"
            for field in schema
        )
        append_id_ddl = "append_id VARCHAR(200)"
        chunk_id_ddl = "piece CHAR(32)"
        ddl_by_table = {
            table.name: f"{table.id_column} {sql_types['id']}, {columns_ddl}",
            self._appends: f"{append_id_ddl} PRIMARY KEY",
            self._waiting: f"{append_id_ddl}, {chunk_id_ddl}, PRIMARY KEY (append_id, piece)",
            self._staged: f"{append_id_ddl}, {chunk_id_ddl}, place INTEGER, {columns_ddl}, PRIMARY KEY (append_id, piece, place)",
        }
        with table.transaction() as cursor:
            for name, ddl in ddl_by_table.items():
                cursor.execute(f"CREATE TABLE IF NOT EXISTS {name} ({ddl})")
        self._is_repeat = self._is_recorded()

    def _execute(self, cursor, statement: str, *piece: str) -> None:
        """Execute a statement filtered to this append and, if ``piece`` is given, to that chunk."""
        predicates = (
            f"{column} = {self._table.marker}"
            for column in ("append_id", "piece")[: 1 + len(piece)]
        )
        cursor.execute(
            f"{statement} WHERE {' AND '.join(predicates)}", (self._append_id, *piece)
        )

    def _values(self, query: str, *piece: str) -> list:
        with self._table.transaction() as cursor:
            self._execute(cursor, query, *piece)
            return [value for (value,) in cursor.fetchall()]

    def _is_recorded(self) -> bool:
        return bool(self._values(f"SELECT append_id FROM {self._appends}"))

    def _insert(self, cursor, table: str, rows: list[tuple]) -> None:
        if rows:
            cursor.executemany(
                f"INSERT INTO {table} VALUES ({', '.join([self._table.marker] * len(rows[0]))})",
                rows,
            )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedChunksMessage:
        chunk_sizes, chunk_id = {}, None
        for batch in () if self._is_repeat else iterator:
            if chunk_id is None or chunk_sizes[chunk_id] >= self._table.rows_per_task:
                chunk_id = uuid.uuid4().hex
            indexed_rows = enumerate(
                zip(*map(_from_arrow, batch.columns)), chunk_sizes.get(chunk_id, 0)
            )
            rows = [
                (self._append_id, chunk_id, row_index, *row)
                for row_index, row in indexed_rows
            ]
            with self._table.transaction() as cursor:
                self._insert(cursor, self._staged, rows)
            chunk_sizes[chunk_id] = chunk_sizes.get(chunk_id, 0) + len(rows)
        return StagedChunksMessage(chunk_sizes)

    def _record(self, chunk_sizes: Mapping[str, int]) -> None:
        """Record the commit decision. After this the append can only roll forward, in this attempt or a retry."""
        if any(
            self._values(f"SELECT COUNT(*) FROM {self._staged}", chunk_id) != [size]
            for chunk_id, size in chunk_sizes.items()
        ):
            raise RuntimeError(
                f"another attempt of the append {self._append_id} has removed the staged rows"
            )
        with self._table.transaction() as cursor:
            self._insert(cursor, self._appends, [(self._append_id,)])
            self._insert(
                cursor,
                self._waiting,
                [(self._append_id, chunk_id) for chunk_id in chunk_sizes],
            )

    def _move(self, piece: str) -> None:
        with self._table.transaction() as cursor:
            # If callers race, only the one that deletes the pending entry moves the rows.
            self._execute(cursor, f"DELETE FROM {self._waiting}", piece)
            if cursor.rowcount:
                insert_sql = f"INSERT INTO {self._table.name} ({self._columns}) SELECT {self._columns} FROM {self._staged}"
                self._execute(cursor, insert_sql, piece)
                self._execute(cursor, f"DELETE FROM {self._staged}", piece)

    def _discard_staged(self) -> None:
        for chunk_id in self._values(f"SELECT DISTINCT piece FROM {self._staged}"):
            with self._table.transaction() as cursor:
                self._execute(cursor, f"DELETE FROM {self._staged}", chunk_id)

    def commit(self, messages: list[StagedChunksMessage]) -> None:
        if not self._is_recorded():
            self._record(
                {
                    chunk_id: size
                    for message in messages
                    for chunk_id, size in message.rows.items()
                }
            )
        for chunk_id in self._values(f"SELECT piece FROM {self._waiting}"):
            self._move(chunk_id)
        self._discard_staged()

    def abort(self, messages: list[StagedChunksMessage | None]) -> None:
        if not self._is_recorded():
            self._discard_staged()


class DatabaseLog(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        existing_columns = _LogTable(self.options).columns()
        return StructType(
            [field for field in FULL_TRACKING if field.name in existing_columns]
        )

    def reader(self, schema: StructType) -> LogReader:
        return LogReader(_LogTable(self.options), schema)

    def streamReader(self, schema: StructType) -> LogStreamReader:
        return LogStreamReader(_LogTable(self.options), schema)

    def writer(self, schema: StructType, overwrite: bool) -> LogWriter:
        if overwrite:
            raise ValueError("a log can only be appended to")
        return LogWriter(_LogTable(self.options), schema)


def register(spark: SparkSession) -> None:
    """Register ``dbapi`` with a session. This module is pickled by value, so executors need only the database driver."""
    if spark not in _registered_sessions:
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        spark.dataSource.register(DatabaseLog)
        _registered_sessions.add(spark)
