"""Register stored tables in the SQL catalog, with their comments, partitioning and bucketing.

They are registered as external tables, so changing a location or dropping a table deletes no data.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from spokehouse.model.table import Table
from spokehouse.runtime.filesystem import unique_name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified_name(database: str, table: Table) -> str:
    return f"{_quote_identifier(database)}.{table.name}"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )


@contextmanager
def temporary_database(spark: SparkSession) -> Iterator[str]:
    """Yield a unique database name and drop that database on exit."""
    database = f"spokehouse_{unique_name()}"
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def drop_table(spark: SparkSession, database: str, table: Table) -> None:
    """Drop the table from the catalog. Do nothing if the table or database does not exist."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified_name(database, table)}")


def create_table(spark: SparkSession, name: str, table: Table, location: str) -> None:
    columns = ", ".join(
        f"{column} {data_type.simpleString()} COMMENT {_quote_literal(description)}"
        for column, data_type, description in table.fields
    )
    clauses = [f"CREATE TABLE {name} ({columns}) USING {table.file_format}"]
    if table.partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(table.partition_by)})")
    if table.buckets:
        bucket_columns = ", ".join(table.key)
        clauses.append(
            f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {table.buckets} BUCKETS"
        )
    clauses.append(
        f"COMMENT {_quote_literal(table.description)} LOCATION {_quote_literal(location)}"
    )
    spark.sql(" ".join(clauses))


def set_table_location(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}")
    spark.catalog.refreshTable(name)


def sync_partitions(
    spark: SparkSession,
    name: str,
    current: Mapping[str, str],
    target: Mapping[str, str],
) -> None:
    """Add, relocate or drop only the partitions whose locations differ between ``current`` and ``target``."""

    def format_spec(partition: str) -> str:
        return f"PARTITION ({partition.replace('/', ', ')})"

    if added := [
        f"{format_spec(new)} LOCATION {_quote_literal(target[new])}"
        for new in target
        if new not in current
    ]:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
    for partition, location in target.items():
        if current.get(partition, location) != location:
            spark.sql(
                f"ALTER TABLE {name} {format_spec(partition)} SET LOCATION {_quote_literal(location)}"
            )
    if dropped := [format_spec(old) for old in current if old not in target]:
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(dropped)}")
    spark.catalog.refreshTable(name)
