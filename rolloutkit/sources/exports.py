"""Client-facing documents and failure CSV files.

Documents are built with `to_json` on the executors: nulls are written as
null (never dropped) and instants as ISO-8601 UTC with milliseconds. Failure
reports become one semicolon-separated file per campaign and code.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from rolloutkit.functions.columns import FAILURE_CSV_HEADER, ordered_positions
from rolloutkit.sources.files import open_folder

# Characters in the name of a file or folder, which leaves room for what is put around it.
LONGEST_NAME = 200

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC"}


def to_document(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def campaign_documents(detail: DataFrame) -> DataFrame:
    """(campaign_id, document) from campaign_detail rows."""
    meta = F.transform("metadata", lambda m: F.struct(m["type"].alias("type"), m["value"].alias("value")))
    return detail.select(
        "campaign_id",
        to_document(
            F.col("namespace").alias("namespace"), F.col("campaign_id").alias("id"), F.col("name").alias("name"),
            F.col("update_id").alias("update"), F.col("status").alias("status"),
            F.col("created_at").alias("createdAt"), F.col("updated_at").alias("updatedAt"),
            F.col("main_campaign_id").alias("mainCampaignId"), F.col("retry_campaign_ids").alias("retryCampaignIds"),
            meta.alias("metadata"), F.col("auto_accept").alias("autoAccept"),
        ).alias("document"),
    )


def update_documents(updates: DataFrame) -> DataFrame:
    """(update_id, document) with a self link per update."""
    link = F.array(F.struct(F.lit("self").alias("rel"),
                            F.concat(F.lit("/api/v2/updates/"), F.col("update_id")).alias("uri")))
    return updates.select(
        "update_id",
        to_document(
            F.col("update_id").alias("uuid"),
            F.struct(F.col("external_id").alias("id"), F.col("source_type").alias("sourceType")).alias("source"),
            F.col("namespace").alias("namespace"), F.col("name").alias("name"),
            F.col("description").alias("description"), F.col("created_at").alias("createdAt"),
            F.col("updated_at").alias("updatedAt"), link.alias("_links"),
        ).alias("document"),
    )


def stats_documents(stats: DataFrame, breakdown: DataFrame) -> DataFrame:
    """(campaign_id, document): retry-aware totals with the failure list sorted by code."""
    failures = breakdown.groupBy("campaign_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("failure_code").alias("code"), F.col("failed_count").alias("count"),
        F.col("retry_status").alias("retryStatus")))).alias("failures"))
    empty = F.array().cast("array<struct<code:string,count:bigint,retryStatus:string>>")
    return stats.join(failures, "campaign_id", "left").select(
        "campaign_id",
        to_document(
            F.col("campaign_id").alias("campaign"), "status", "processed", "affected", "cancelled", "finished",
            "failed", "successful", F.coalesce("failures", empty).alias("failures"),
        ).alias("document"),
    )


def write_documents(docs: DataFrame, folder: str) -> None:
    """JSON lines files, one document per line."""
    docs.select("document").write.mode("overwrite").text(folder)


def _csv_field(c: Column, quoted: bool) -> Column:
    if not quoted:
        return c
    needs = c.contains(";") | c.contains("\n") | c.contains("\r") | c.contains('"')
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def failure_csv_lines(report: DataFrame, quoted: bool = False) -> DataFrame:
    """(campaign_id, failure_code, line_no, line): header first, then report lines in code-point order."""
    body = report.select(
        "campaign_id", "failure_code",
        F.concat_ws(";", _csv_field(F.col("oem_id"), quoted), _csv_field(F.col("failure_code"), quoted),
                    _csv_field(F.col("description"), quoted)).alias("line"))
    numbered = ordered_positions(body, ["campaign_id", "failure_code"], "line", "_pos")
    lines = numbered.select("campaign_id", "failure_code", (F.col("_pos") + 2).cast("bigint").alias("line_no"),
                            "line")
    header = report.select("campaign_id", "failure_code").distinct().select(
        "campaign_id", "failure_code", F.lit(1).cast("bigint").alias("line_no"), F.lit(FAILURE_CSV_HEADER).alias("line"))
    return header.unionByName(lines)


def path_name(text: str) -> str:
    """A file name for any text, different for different texts.

    Devices report codes, so separators, dots, blanks and other special characters are escaped. What
    grows too long for a file system ends in a digest instead.
    """
    name = quote(text, safe="").replace(".", "%2E").replace("~", "%7E")
    if name.startswith("_") or not name:  # such files count as hidden
        name = "%5F" + name[1:] if name else "_empty"
    if len(name) > LONGEST_NAME:
        name = f"{name[:LONGEST_NAME - 65]}~{hashlib.sha256(text.encode()).hexdigest()}"
    return name


def csv_path(campaign_id: str, code: str) -> str:
    """Where a failure report lies in the export's folder."""
    return f"{path_name(code)}/campaign-{path_name(campaign_id)}-device-failures.csv"


@dataclass
class WrittenReports(WriterCommitMessage):
    reports: int


class FailureCsvWriter(DataSourceWriter):
    """Writes (failure_code, campaign_id, line) rows, sorted by report, as one file for each report.

    A task writes a report under a name of its own and gives it its final name when it is complete,
    replacing an earlier one. So readers never see half a report, and a task that runs again does no harm.
    `_SUCCESS` appears once all reports of a run are there.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[Row]) -> WrittenReports:
        files, root = open_folder(self.folder)
        reports = 0
        for (code, campaign), rows in groupby(iterator, key=lambda r: (r.failure_code, r.campaign_id)):
            path = f"{root}/{csv_path(campaign, code)}"
            own = f"{path}.{uuid.uuid4().hex}.part"
            files.create_dir(path.rpartition("/")[0], recursive=True)
            with files.open_output_stream(own) as out:
                for row in rows:
                    out.write(row.line.encode() + b"\n")
            files.move(own, path)
            reports += 1
        return WrittenReports(reports)

    def commit(self, messages: list[WrittenReports | None]) -> None:
        files, root = open_folder(self.folder)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/_SUCCESS") as out:
            out.write(f"{sum(m.reports for m in messages if m)} reports\n".encode())


class FailureCsvSource(DataSource):
    """The format `failure_csv`, for writing only."""

    @classmethod
    def name(cls) -> str:
        return "failure_csv"

    def writer(self, schema: T.StructType, overwrite: bool) -> FailureCsvWriter:
        return FailureCsvWriter(self.options["path"])


def write_failure_csv(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Write one file per (campaign, code), `<folder>/<code>/campaign-<id>-device-failures.csv`, lines in order."""
    spark.dataSource.register(FailureCsvSource)
    (lines.repartition("failure_code", "campaign_id")
     .sortWithinPartitions("failure_code", "campaign_id", "line_no")
     .select("failure_code", "campaign_id", "line")
     .write.format("failure_csv").mode("append").save(folder))
