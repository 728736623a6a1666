"""Partitioned Parquet tables, either path-based or registered in the catalog."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from appvitals.schemas import SchemaError, conform_to_schema
from appvitals.session import session_settings
from appvitals.storage import (
    parse_catalog_name,
    list_folder,
    make_folder,
    partition_folder,
)

# Catalog tables take their partition overwrite mode from the session. If one thread restored the previous mode just
# before another wrote, that write would overwrite the whole table, so catalog writes are serialized with a lock.
_DYNAMIC_OVERWRITE = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
_overwrite_mode_lock = Lock()


def enforce_not_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Fail the job if a non-nullable column contains a null.

    Parquet does not enforce this. The check runs as part of the write, so it needs no extra pass and a
    failed write commits nothing.
    """
    required_columns = [field.name for field in schema if not field.nullable]
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"refusing to store a null in {name}"))
            for name in required_columns
        }
    )


def filter_new_rows(
    existing_df: DataFrame, incoming_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing_df``. Appending only these makes a load idempotent."""
    return incoming_df.join(existing_df, list(key_columns), "left_anti")


@dataclass(frozen=True)
class Table:
    """A Parquet table defined by its location, schema and physical layout.

    Set ``small_partitions`` for aggregate tables, whose partitions stay small regardless of log volume;
    each partition is written as one file. Other tables are rebalanced by size, so a skewed date partition
    is written by many tasks. A ``salt`` splits partitions that are known to be skewed, even when adaptive
    query execution is disabled or they are below its size threshold.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    small_partitions: bool = False
    salt: Column | None = None

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        table_name = parse_catalog_name(self.location)
        if table_name:
            partition_clause = (
                f"PARTITIONED BY ({', '.join(self.partition_by)})"
                if self.partition_by
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) USING parquet {partition_clause}",
                args={"name": table_name},
            )
        else:
            make_folder(self.spark, self.location)
            self._check_layout()
        return self

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        table_name = parse_catalog_name(self.location)
        df = (
            self.spark.table(table_name)
            if table_name
            else self.spark.read.schema(self.schema).parquet(self.location)
        )
        return df.select(*map(self._restored, self.schema))

    def read_dates(self, dates: Sequence[date]) -> DataFrame:
        """Read the given ``event_date`` partitions without listing the files in other partitions."""
        if parse_catalog_name(self.location):
            return self.read().filter(F.col("event_date").isin(list(dates)))
        partitions = {f"event_date={day}" for day in dates}
        paths = [
            f"{self.location}/{name}"
            for name in list_folder(self.spark, self.location)
            if name in partitions
        ]
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )
        return df.select(*map(self._restored, self.schema))

    def append(self, df: DataFrame) -> None:
        """Append rows to the table. Concurrent appends to the same table are not safe."""
        self._write(df, "append")

    def append_to_partition(self, df: DataFrame, **partition_spec: str) -> None:
        """Append rows to the single partition identified by the string values in ``partition_spec``.

        For path-based tables, writers to different partitions share no staging files and can run concurrently.
        """
        if parse_catalog_name(self.location):
            self.append(
                df.withColumns(
                    {name: F.lit(value) for name, value in partition_spec.items()}
                )
            )
            return
        path = "/".join(
            [
                self.location,
                *(
                    partition_folder(name, partition_spec[name])
                    for name in self.partition_by
                ),
            ]
        )
        data_schema = StructType(
            [field for field in self.schema if field.name not in partition_spec]
        )
        Table(self.spark, path, data_schema, sort_by=self.sort_by).append(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave the others untouched."""
        if not self.partition_by:
            raise ValueError("a table without partitions can only be appended to")
        self._write(df, "overwrite")

    def _check_layout(self) -> None:
        """Validate the partition layout. Spark ignores files next to partition folders, so a write would hide them."""
        if self.partition_by:
            valid_prefixes = (f"{self.partition_by[0]}=", "_", ".")
            unexpected = [
                name
                for name in list_folder(self.spark, self.location)
                if not name.startswith(valid_prefixes)
            ]
            if unexpected:
                raise SchemaError(
                    f"{self.location} is not stored by {self.partition_by[0]}: it holds {unexpected[0]}"
                )

    def _restored(self, field: StructField) -> Column | str:
        """Restore empty strings in non-nullable partition columns, since partition paths encode them as null."""
        if (
            field.name in self.partition_by
            and isinstance(field.dataType, StringType)
            and not field.nullable
        ):
            return F.coalesce(field.name, F.lit("")).alias(field.name)
        return field.name

    def _write(self, df: DataFrame, mode: str) -> None:
        df = enforce_not_null(
            conform_to_schema(df, self.schema, f"the rows for {self.location}"),
            self.schema,
        )
        if self.small_partitions:
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        elif self.salt is not None:
            df = (
                df.withColumn("salt", self.salt)
                .hint("rebalance", *self.partition_by, "salt")
                .drop("salt")
            )
        else:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)

        table_name = parse_catalog_name(self.location)
        if table_name:
            with _overwrite_mode_lock, session_settings(
                df.sparkSession, _DYNAMIC_OVERWRITE
            ):
                df.select(*self.spark.table(table_name).columns).write.mode(
                    mode
                ).insertInto(table_name)
            self.spark.catalog.refreshTable(table_name)
        else:
            writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*self.partition_by).parquet(self.location)
