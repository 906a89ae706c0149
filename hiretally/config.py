"""Deployment configuration: table locations loaded from a TOML file. See the README for an example."""

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hiretally.operators.events import filter_since_watermark
from hiretally.sources import database_log
from hiretally.sources.folder_store import FolderStore
from hiretally.sources.jdbc import Database
from hiretally.sources.jdbc_store import JdbcStore
from hiretally.sources.store import Store
from hiretally.sources.tables import Source, conform_to_schema, with_missing_columns


class ConfigError(ValueError):
    """Raised when configuration required by a command is missing or invalid."""


def _resolve_env_var(match: re.Match) -> str:
    name = match.group(1)
    if name not in os.environ:
        raise ConfigError(f"the environment variable {name} is not set")
    return os.environ[name]


def _to_option_string(value: Any) -> str:
    text = str(value).lower() if isinstance(value, bool) else str(value)
    return re.sub(r"\$\{(\w+)\}", _resolve_env_var, text)


@dataclass(frozen=True)
class Config:
    """Options grouped by section. ``${NAME}`` expands to an environment variable, keeping secrets out of the file."""

    sections: Mapping[str, Mapping[str, Any]] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> "Config":
        with open(path, "rb") as file:
            return cls(tomllib.load(file))

    def has(self, section: str) -> bool:
        return section in self.sections

    def options(self, section: str) -> dict[str, str]:
        """Return a section's options as strings, excluding subsections."""
        if not self.has(section):
            raise ConfigError(f"the configuration has no [{section}] section")
        return {
            key: _to_option_string(value)
            for key, value in self.sections[section].items()
            if not isinstance(value, dict)
        }

    def spark_settings(self) -> dict[str, str]:
        return self.options("spark") if self.has("spark") else {}

    def source(self, section: str) -> Source:
        options = self.options(section)
        return Source(options.pop("format", "parquet"), options)

    def read(
        self,
        spark: SparkSession,
        section: str,
        schema: StructType,
        since: str | None = None,
    ) -> DataFrame:
        """Read a section's table, optionally filtered to rows with ``ts >= since``.

        JDBC tables are read in parallel automatically, unless the section defines its own partitioning.
        Schema columns missing from the database are filled with nulls, as they are for file sources.
        """
        source = self.source(section)
        options = dict(source.options)
        if (
            source.format != "jdbc"
            or "dbtable" not in options
            or "partitionColumn" in options
        ):
            push_down_filter = (
                since is not None and source.format == database_log.FORMAT
            )
            df = (
                source.with_options(since=since) if push_down_filter else source
            ).read(spark, schema)
            return df if since is None else filter_since_watermark(df, since)
        table = options.pop("dbtable")
        source_columns = {name.lower() for name in source.read_as_stored(spark).columns}
        database = Database(spark, options)
        read_schema = StructType([c for c in schema if c.name in source_columns])
        df = (
            database.read(table, read_schema)
            if since is None
            else database.read_since(table, read_schema, since)
        )
        return conform_to_schema(with_missing_columns(df, schema), schema)

    def store(self, spark: SparkSession) -> Store:
        """Create the ``[store]`` backend: a ``FolderStore`` for a ``path``, or a ``JdbcStore`` for a ``url``."""
        options = self.options("store")
        if "path" in options:
            return FolderStore(spark, options["path"])
        if "url" in options:
            return JdbcStore(
                Database(spark, options), names=self.sections["store"].get("tables")
            )
        raise ConfigError("[store] needs a path or a url")
