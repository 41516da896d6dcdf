"""Writing job outputs: next state tables and logs.

A next state table replaces what is under its name. Logs (the change feed, the
assignment outbox, dead letters) grow by a batch with each run instead. A batch
that is written again replaces itself, so a rerun adds nothing.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Logs and their columns. Jobs that do not know a column leave it null, so that all batches of a log fit together.
LOGS = {
    "change_feed": "campaign_id string, device_id string, position bigint, namespace string, status string, "
                   "result_code string, result_description string, updated_at timestamp",
    "assignment_outbox": "campaign_id string, wave bigint, namespace string, kind string, external_id string, "
                         "devices array<string>, device_count bigint",
    "dead_letters": "topic string, partition int, offset bigint, reason string, campaign_id string, device_id string",
}


def write_table(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def append_batch(df: DataFrame, folder: str, batch: str) -> str:
    """Add a batch to the log in `folder`, or replace it if it is there already; returns its own folder.

    The batch's partition is overwritten as a whole: a rerun that has no rows left
    leaves none, which overwriting only the partitions of the rows would not do.
    """
    own = f"{folder.rstrip('/')}/batch={quote(batch, safe='')}"
    write_table(df, own)
    return own


def write_outputs(outputs: dict[str, DataFrame], out_root: str, batch: str | None = None) -> dict[str, str]:
    """Write each named output to `<out_root>/<name>.parquet`, where table reads look; returns the folders written.

    `batch` names this run's part of the logs among them. Give a rerun the name of the run
    that it repeats. Without a name, each call adds a batch of its own.
    """
    written, batch = {}, batch or f"run-{uuid.uuid4().hex}"
    for name, df in outputs.items():
        folder = f"{out_root.rstrip('/')}/{name}.parquet"
        if name in LOGS:
            written[name] = append_batch(df.to(T.StructType.fromDDL(LOGS[name])), folder, batch)
        else:
            write_table(df, folder)
            written[name] = folder
    return written
