"""Register stored tables as catalog views, so that ``spark.table`` and SQL return exactly their current rows.

The views persist as long as the session's catalog. The underlying tables are external, so no data file is modified.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import SparkSession

from pitboss.sources.files import Folder, Marker
from pitboss.sources.outputs import Editions, PartitionedAppendTable

_PATH_PROPERTY = "pitboss.path"


class View:
    """A catalog view over a versioned table. In ``query``, ``{rows}`` is a placeholder for the table's current rows.

    The backing table ``<name>_folders`` has a partition for each directory that has been current. The view selects
    the latest version of each, so readers switch versions atomically and partition pruning still applies.
    """

    def __init__(
        self, spark: SparkSession, table: Editions, query: str = "SELECT * FROM {rows}"
    ) -> None:
        self._spark = spark
        self._table = table
        self._query = query
        self._name = Marker(spark, table.path, "published_as")

    def publish(self, name: str) -> None:
        """Create the view and store its name with the table, so that any job that writes to it can call ``update``."""
        self._define(_validate_identifier(name))
        self._name.set(name)

    def update(self) -> None:
        """Refresh the view to reflect the table's changes, if it has been published."""
        if name := self._name.text():
            self._define(name)

    def _define(self, name: str) -> None:
        table = self._table
        backing_table = f"{name}_folders"
        self._create(backing_table)
        by_version = defaultdict(list)
        for value, version in table.newest().items():
            by_version[f"{version:010d}"].append(value)
        current = {
            f"{table.label}={v}/{table.partition_by}={value}"
            for v in by_version
            for value in by_version[v]
        }
        registered = {
            partition
            for partition, in self._spark.sql(
                f"SHOW PARTITIONS {backing_table}"
            ).collect()
        }
        if added := current - registered:
            self._spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(_partitions(added))}"
            )
        partition_type = table.schema[table.partition_by].dataType.simpleString()
        is_current = " OR ".join(
            f"{table.label} = '{version}' AND {table.partition_by} IN ({_listed(values, partition_type)})"
            for version, values in by_version.items()
        )
        subquery = f"(SELECT {', '.join(table.schema.names)} FROM {backing_table} WHERE {is_current or 'false'})"
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS {self._query.format(rows=subquery)}"
        )
        version_dirs = set(Folder(self._spark, table.path).matches(f"{table.label}=*"))
        if deleted := {
            partition
            for partition in registered
            if partition.partition("/")[0] not in version_dirs
        }:
            self._spark.sql(
                f"ALTER TABLE {backing_table} DROP IF EXISTS {', '.join(_partitions(deleted))}"
            )
        self._spark.catalog.refreshTable(backing_table)

    def _create(self, backing_table: str) -> None:
        table = self._table
        location = Folder(self._spark, table.path).uri("")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table} ({table.schema.toNullable().toDDL()}, {table.label} string) "
            f"USING parquet PARTITIONED BY ({table.label}, {table.partition_by}) "
            f"LOCATION {_quote_literal(location)} TBLPROPERTIES ('{_PATH_PROPERTY}' = {_quote_literal(location)})"
        )
        [path_property] = self._spark.sql(
            f"SHOW TBLPROPERTIES {backing_table} ('{_PATH_PROPERTY}')"
        ).collect()
        if path_property.value != location:
            raise ValueError(
                f"the catalog's table {backing_table} is not that of {location}"
            )


def create_append_only_view(
    spark: SparkSession, table: PartitionedAppendTable, name: str
) -> None:
    """Create a view over an append-only table. It needs no updates, as all of the table's partitions are current."""
    columns = ", ".join(
        f"CAST({col.name} AS {col.dataType.simpleString()}) AS {col.name}"
        for col in table.schema
    )
    location = Folder(spark, table.path).uri("").replace("`", "``")
    spark.sql(
        f"CREATE OR REPLACE VIEW {_validate_identifier(name)} AS SELECT {columns} FROM parquet.`{location}`"
    )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain table name")
    return name


def _quote_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def _listed(values: Iterable[str], data_type: str) -> str:
    return ", ".join(
        f"CAST({_quote_literal(value)} AS {data_type})" for value in values
    )


def _partitions(paths: Iterable[str]) -> Iterable[str]:
    for path in sorted(paths):
        pairs = (part.partition("=") for part in path.split("/"))
        yield f"PARTITION ({', '.join(f'{column} = {_quote_literal(value)}' for column, _, value in pairs)})"
