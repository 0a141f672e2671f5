"""Declarative table definitions."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# For trip files: Parquet v2 delta-encodes ids and timestamps, which vary little between adjacent rows.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class Field(NamedTuple):
    name: str
    data_type: DataType
    description: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, key and storage layout. Partition columns are non-null integers and come last."""

    name: str
    description: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    buckets: int = 0
    file_format: str = "parquet"
    file_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type, _ in self.fields]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        cast_exprs = (
            f"CAST({name} AS {data_type.simpleString()}) AS {name}"
            for name, data_type, _ in self.fields
        )
        return df.selectExpr(*cast_exprs)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the table's schema that the optimizer recognizes as empty."""
        return self.conform(
            spark.range(1).selectExpr(*(f"NULL AS {c}" for c in self.columns))
        ).limit(0)
