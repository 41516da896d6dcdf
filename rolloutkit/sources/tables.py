"""Typed reads of the service's tables.

Every table is read with a declared schema, never an inferred one. Columns
that older files lack get their documented default, and timestamps are kept
as UTC instants truncated to milliseconds, the precision the service stores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rolloutkit.sources.files import open_folder

S, TS, B, L, I = T.StringType(), T.TimestampType(), T.BooleanType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # State tables of the service.
    "updates": _schema(("update_id", S), ("namespace", S), ("external_id", S), ("source_type", S), ("name", S),
                       ("description", S), ("created_at", TS), ("updated_at", TS)),
    "campaigns": _schema(("campaign_id", S), ("namespace", S), ("name", S), ("update_id", S), ("status", S),
                         ("main_campaign_id", S), ("failure_code", S), ("auto_accept", B), ("created_at", TS),
                         ("updated_at", TS)),
    "campaign_groups": _schema(("campaign_id", S), ("group_id", S)),
    "campaign_metadata": _schema(("campaign_id", S), ("type", S), ("value", S)),
    "campaign_cancels": _schema(("campaign_id", S), ("status", S)),
    "device_updates": _schema(("campaign_id", S), ("device_id", S), ("update_id", S), ("status", S),
                              ("result_code", S), ("result_description", S), ("updated_at", TS)),
    # Facts held by other services, kept as input tables.
    "tenants": _schema(("namespace", S), ("resolver_uri", S)),
    "devices": _schema(("device_id", S), ("namespace", S), ("oem_id", S)),
    "device_moves": _schema(("device_id", S), ("previous_id", S), ("moved_at", TS)),
    "group_members": _schema(("namespace", S), ("group_id", S), ("device_id", S)),
    "director_replies": _schema(("kind", S), ("namespace", S), ("external_id", S), ("device_id", S),
                                ("campaign_id", S), ("wave", L), ("message", S), ("replied_at", TS)),
    "device_offers": _schema(("namespace", S), ("device_id", S), ("external_id", S), ("size", L), ("seq", L)),
    # Inputs: consumed message topics and the API request log.
    "bus_messages": _schema(("topic", S), ("partition", I), ("offset", L), ("msg_key", S), ("value", S),
                            ("produced_at", TS)),
    "api_requests": _schema(("request_id", S), ("seq", L), ("namespace", S), ("method", S), ("path", S),
                            ("body", S), ("received_at", TS)),
}

# Defaults of columns added by later schema versions, applied when a file lacks the column.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "campaigns": {"auto_accept": True, "failure_code": None, "main_campaign_id": None},
    "device_updates": {"result_description": None},
}

STATE_TABLES = ["updates", "campaigns", "campaign_metadata", "campaign_cancels", "device_updates"]

# Tables a job may write before any reader has them; absent ones read as empty.
OPTIONAL_TABLES = {"campaign_groups"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether there is a Parquet table at `path`."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a frame to the declared schema: defaults for absent columns, millisecond UTC times.

    A table can mix older files without a column and newer ones with it. Spark
    reads the column as null from the older ones, so the default replaces nulls.
    """
    schema = SCHEMAS[name]
    cols = []
    for field in schema.fields:
        default = COLUMN_DEFAULTS.get(name, {}).get(field.name)
        c = F.lit(default) if field.name not in df.columns else F.col(field.name)
        if default is not None and field.name in df.columns:
            c = F.coalesce(c, F.lit(default))
        c = c.cast(field.dataType)
        if isinstance(field.dataType, T.TimestampType):
            c = F.date_trunc("millisecond", c)
        cols.append(c.alias(field.name))
    return df.select(cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return conform(spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name)), name)


class Tables:
    """The tables a job reads, loaded lazily by name.

    Frames may be supplied directly (for instance small frames built in a test
    or the next state returned by another job); missing ones are read from
    `<root>/<name>.parquet`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, name) if name in SCHEMAS else df

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            elif name in OPTIONAL_TABLES:
                try:
                    self._frames[name] = read_table(self.spark, self.root, name)
                except AnalysisException:
                    self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            else:
                self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced, for chaining jobs."""
        out = Tables(self.spark, self.root)
        out._frames = dict(self._frames)
        for name, df in frames.items():
            out._frames[name] = df
        return out


def columns_of_files(files: DataFrame) -> DataFrame:
    """`files` (a column `path` and others) with the columns that each Parquet file's footer names."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = []
            for uri in batch["path"]:
                store, path = open_folder(uri)
                with store.open_input_file(path) as file:
                    columns.append(pq.read_schema(file).names)
            yield batch.assign(columns=columns)
    return files.mapInPandas(read, T.StructType([*files.schema.fields, T.StructField("columns", T.ArrayType(S))]))


def scan_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each state table and the number of rows that received a column default.

    Which columns a row's file has is read from the file's footer, so older and newer files can be mixed.
    """
    rows = []
    for name in STATE_TABLES:
        stored = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
        files = stored.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("n"))
        defaults = list(COLUMN_DEFAULTS.get(name, {}))
        lacking = F.lit(0)
        if defaults:
            files = columns_of_files(files)
            known = F.size(F.array_intersect("columns", F.array(*map(F.lit, defaults))))
            lacking = F.when(known < len(defaults), F.col("n")).otherwise(0)
        rows.append(files.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                              F.coalesce(F.sum(lacking), F.lit(0)).cast("bigint").alias("defaulted"))
                    .select(F.lit(name).alias("table_name"), "row_count", "defaulted"))
    return reduce(DataFrame.unionByName, rows)
