"""State tables in buckets, so that a batch rewrites only those it changes.

Each table is partitioned by a hash of its first column: the campaign, or the update
in `updates`. The partition column's name holds the number of buckets, so readers
need no other description, and every job reads such tables like plain ones.

A batch first writes the buckets it changes aside. Once they are complete they
replace the old ones. A batch that stops before that starts anew from unchanged tables; one that
stops later is put in place by the next run. So none is lost or applied twice. One batch may
run at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rolloutkit.sources.sinks import append_batch, write_table
from rolloutkit.sources.tables import OPTIONAL_TABLES, SCHEMAS, STATE_TABLES, Tables, conform, is_stored, table_path

PREFIX = "bucket_of_"
TABLES = [*STATE_TABLES, *sorted(OPTIONAL_TABLES)]


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def replace_buckets(df: DataFrame, folder: str, buckets: int, numbers: list[int]) -> None:
    """Replace the buckets `numbers` of a table by the rows of `df`, which all belong there.

    Rows are dealt to tasks in sampled ranges, so a bucket with a very large campaign is written by several.
    """
    column = f"{PREFIX}{buckets}"
    rows = df.withColumn(column, bucket_of(df.columns[0], buckets))
    rows.repartitionByRange(column, *df.columns[:2]).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(column).parquet(folder)
    # Spark leaves a partition alone that gets no rows.
    filled = {r[0] for r in rows.select(column).distinct().collect()}
    for number in sorted(set(numbers) - filled):
        write_table(df.limit(0), f"{folder}/{column}={number}")


def bucket_tables(spark: SparkSession, root: str, out_root: str, buckets: int = 64) -> None:
    """Write the state tables under `root` to `out_root` in buckets.

    Choose the number so that one bucket of the device table is a fraction of what a batch may rewrite.
    """
    if buckets <= 0:
        raise ValueError("buckets must be positive")
    tables = Tables(spark, root)
    for name in TABLES:
        replace_buckets(tables.get(name), table_path(out_root, name), buckets, [0])


class BucketedState:
    """The bucketed state tables under `root`, and the batches applied to them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        columns = spark.read.parquet(table_path(self.root, "campaigns")).columns
        found = [int(c.removeprefix(PREFIX)) for c in columns if c.startswith(PREFIX)]
        if not found:
            raise ValueError(f"the state tables under {root} are not in buckets; write them with bucket_tables")
        self.buckets = found[0]

    def results(self, batch: str) -> str:
        return f"{self.root}/batches/results/{quote(batch, safe='')}"

    def _log(self, name: str) -> DataFrame:
        schema = "name string, changed map<string, array<int>>"
        folder = f"{self.root}/batches/{name}"
        if not is_stored(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder).select("name", "changed")

    def is_complete(self, batch: str) -> bool:
        return not self._log("complete").where(F.col("name") == batch).isEmpty()

    def read(self, name: str, numbers: list[int]) -> DataFrame:
        """Some buckets of a table; the others are not read."""
        stored = self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.root, name))
        return conform(stored.where(F.col(f"{PREFIX}{self.buckets}").isin(numbers)), name)

    def write(self, batch: str, changed_keys: dict[str, DataFrame],
              next_tables: Callable[[Tables], dict[str, DataFrame]]) -> None:
        """Write the changed buckets aside. `next_tables` computes them from the same buckets as they are."""
        changed = {}
        for name, keys in changed_keys.items():
            numbers = keys.select(bucket_of(keys.columns[0], self.buckets)).distinct().collect()
            if numbers:
                changed[name] = sorted(r[0] for r in numbers)
        parts = Tables(self.spark, self.root).with_frames(**{n: self.read(n, b) for n, b in changed.items()})
        after = next_tables(parts)
        for name, numbers in changed.items():
            own = bucket_of(SCHEMAS[name].names[0], self.buckets).isin(numbers)
            write_table(after[name].where(own), table_path(self.results(batch), name))
        self._note("complete", batch, changed)

    def put_in_place(self) -> None:
        """Replace the buckets of every complete batch that is not in place yet."""
        for row in self._log("complete").join(self._log("in_place"), "name", "left_anti").collect():
            for name, numbers in row.changed.items():
                part = self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.results(row.name), name))
                replace_buckets(part, table_path(self.root, name), self.buckets, numbers)
            self._note("in_place", row.name, row.changed)

    def _note(self, log: str, batch: str, changed: dict[str, list[int]]) -> None:
        row = self.spark.createDataFrame([(batch, changed)], "name string, changed map<string, array<int>>")
        append_batch(row, f"{self.root}/batches/{log}", batch)
