"""The daemon: message topics streamed into the state tables.

Structured Streaming reads the topic log, remembers in its own state which records it
has seen, and hands over one micro-batch after another. Each is replayed over the
state tables with the same code as in the batch jobs, and the tables are replaced by
what comes out. Batch jobs read and write the same tables, so each sees what the
other did.

A micro-batch first writes all its results under its own number. Only when they are
complete do they go into the state tables. If the job stops before that, the
micro-batch starts anew from unchanged tables; if it stops later, its results are put
in place again without another replay. So nothing is lost or applied twice.

Every micro-batch rewrites the device table, like any job that changes it. It is meant
to run at intervals and to take all records that have arrived since.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolloutkit.operators.events import replay, route
from rolloutkit.operators.rollout import cancel_sweep, rollout_run
from rolloutkit.session import checkpoint_dir
from rolloutkit.sources.bus import parse_messages, quarantined
from rolloutkit.sources.sinks import append_batch, write_outputs, write_table
from rolloutkit.sources.tables import SCHEMAS, Tables, conform, is_stored, read_table, table_path

STATE = ("device_updates", "campaigns", "campaign_cancels")
RECORD = ["topic", "partition", "offset"]


@dataclass
class Daemon:
    """Where a daemon reads and writes. All folders are on shared storage."""

    root: str        # tables of other services, and the state tables as long as `state_root` has none
    state_root: str  # the state tables that the daemon keeps current, and the logs it appends to
    work_dir: str    # the stream's checkpoint and the results of each micro-batch

    def tables(self, spark: SparkSession) -> Tables:
        """The tables as they are now."""
        tables = Tables(spark, self.root)
        return tables.with_frames(**{name: read_table(spark, self.state_root, name) for name in STATE
                                     if is_stored(spark, table_path(self.state_root, name))})

    def touched(self, spark: SparkSession) -> DataFrame:
        """campaign_id of every campaign that an event has changed so far."""
        log = f"{self.state_root}/touched_campaigns.parquet"
        if not is_stored(spark, log):
            return spark.createDataFrame([], "campaign_id string")
        return spark.read.parquet(log).select("campaign_id").distinct()

    def apply(self, messages: DataFrame, number: int) -> None:
        """Replay one micro-batch and put its results in place."""
        spark, name = messages.sparkSession, str(number)
        if not self.ready(spark, name):
            typed = parse_messages(conform(messages, "bus_messages"))
            result = replay(self.tables(spark), route(typed))
            append_batch(result.touched, f"{self.state_root}/touched_campaigns.parquet", name)
            self.write(spark, name, {"change_feed": result.change_feed, "dead_letters": result.dead_letters,
                                     "assignment_outbox": result.outbox},
                       {"device_updates": result.state, "campaigns": result.campaigns})
        self.put_in_place(spark, name)

    def roll_out(self, spark: SparkSession, name: str) -> None:
        """Assign the waves of the devices that are still requested."""
        result = rollout_run(self.tables(spark))
        self.write(spark, name, {"change_feed": result.change_feed, "assignment_outbox": result.outbox},
                   {"device_updates": result.device_updates, "campaigns": result.campaigns})

    def sweep(self, spark: SparkSession, name: str) -> None:
        """Work through the queued cancel tasks."""
        result = cancel_sweep(self.tables(spark))
        self.write(spark, name, {"change_feed": result.change_feed, "assignment_outbox": result.outbox},
                   {"device_updates": result.device_updates, "campaign_cancels": result.campaign_cancels})

    def write(self, spark: SparkSession, name: str, logs: dict[str, DataFrame], state: dict[str, DataFrame]) -> None:
        """Append to the logs and keep the next state tables aside, all under the name of this piece of work."""
        write_outputs(logs, self.state_root, batch=name)
        write_outputs(state, f"{self.work_dir}/results/{name}")
        write_table(spark.range(1), f"{self.work_dir}/results/{name}/complete")

    def ready(self, spark: SparkSession, name: str) -> bool:
        """Whether all results of a piece of work are written."""
        return is_stored(spark, f"{self.work_dir}/results/{name}/complete")

    def put_in_place(self, spark: SparkSession, name: str) -> None:
        """Make a piece of work's results the state tables."""
        results = f"{self.work_dir}/results/{name}"
        for table in STATE:
            if is_stored(spark, table_path(results, table)):
                write_table(read_table(spark, results, table), table_path(self.state_root, table))


def read_topics(spark: SparkSession, source_dir: str, pattern: str = "bus_messages.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic log as a stream in which each record comes once, however often it is delivered.

    `pattern` names files under `source_dir`, or folders of part files. There is no watermark: a record
    may arrive any time after its event.
    """
    reader = spark.readStream.schema(SCHEMAS["bus_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces it is a pattern whatever it holds. A stream takes a plain path for a folder, never for a file.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{pattern}}}").dropDuplicates(RECORD)


def consume(messages: DataFrame, work_dir: str, apply) -> None:
    """Call `apply(messages, number)` for all micro-batches of what is available now, then stop.

    Called again with the same `work_dir`, it goes on where it stopped.
    """
    messages.writeStream.foreachBatch(apply).option("checkpointLocation", f"{work_dir}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()


def run_daemon(spark: SparkSession, root: str, work_dir: str, state_root: str | None = None, source_dir: str | None = None,
               source_glob: str = "bus_messages.parquet", max_files_per_trigger: int | None = None) -> Daemon:
    """Apply every record now available under the source folder, then stop.

    `state_root` is where the state tables are kept current; by default a folder of the
    daemon's own, which leaves those under `root` as they are. Give it `root` to update them there.
    """
    daemon = Daemon(root, state_root or f"{work_dir.rstrip('/')}/tables", work_dir.rstrip("/"))
    consume(read_topics(spark, source_dir or root, source_glob, max_files_per_trigger), daemon.work_dir, daemon.apply)
    return daemon


def run_service(spark: SparkSession, root: str, work_dir: str, state_root: str | None = None, **source) -> Daemon:
    """Apply every record now available, then roll out and sweep once on the state reached.

    All three read and write the same state tables, so a device that reported success
    is not rolled out to again. `source` is passed on to `run_daemon`. A run that was
    stopped is taken up where it stopped: results that were complete go into the state tables before
    newer records are applied, and a job whose results are in place is not repeated.
    """
    daemon = Daemon(root, state_root or f"{work_dir.rstrip('/')}/tables", work_dir.rstrip("/"))
    log = f"{daemon.work_dir}/finished_jobs"
    done = {r.job for r in spark.read.parquet(log).select("job").collect()} if is_stored(spark, log) else set()
    # Two jobs a run: the log's length tells the number of this run.
    number = len(done) // 2
    jobs = {f"rollout-{number}": daemon.roll_out, f"sweep-{number}": daemon.sweep}

    def finish(job: str) -> None:
        daemon.put_in_place(spark, job)
        append_batch(spark.createDataFrame([(job,)], "job string"), log, job)
        done.add(job)

    for job in jobs:
        if job not in done and daemon.ready(spark, job):
            finish(job)
    run_daemon(spark, root, work_dir, state_root, **source)
    for job, work in jobs.items():
        if job not in done:
            work(spark, job)
            finish(job)
    return daemon


def fresh_work_dir(spark: SparkSession) -> str:
    """A new folder for a daemon run under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/daemon-{uuid.uuid4().hex}"


def live_device_state(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Device table after streaming every available record of the topic log."""
    return run_daemon(spark, root, work_dir or fresh_work_dir(spark)).tables(spark).device_updates


def daemon_run(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Status of every device of every campaign after events, rollout and cancel sweep."""
    return run_service(spark, root, work_dir or fresh_work_dir(spark)).tables(spark).device_updates.select(
        "campaign_id", "device_id", "status", "result_code")


def live_campaign_status(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Final status of every campaign touched by an applied event while streaming the topic log."""
    daemon = run_daemon(spark, root, work_dir or fresh_work_dir(spark))
    return daemon.tables(spark).campaigns.join(daemon.touched(spark), "campaign_id", "left_semi").select(
        "campaign_id", "status")


def live_install_results(spark: SparkSession, root: str, work_dir: str | None = None, source_dir: str | None = None,
                         source_glob: str = "bus_messages.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Successes and failures per update and hour, as devices report them.

    The stream adds each micro-batch's reports to a log, and sets aside records that
    cannot be parsed. A report that a device sends again counts once. Reports count in the hour of
    their event, however late they arrive, and whether or not a device row takes them.
    """
    work_dir = (work_dir or fresh_work_dir(spark)).rstrip("/")
    report = ["campaign_id", "device_id", "event_time", "success"]

    def keep(messages: DataFrame, number: int) -> None:
        messages = conform(messages, "bus_messages")
        reports = route(parse_messages(messages)).where("action = 'report' AND success IS NOT NULL AND event_time IS NOT NULL")
        append_batch(reports.select(*report).distinct(), f"{work_dir}/reports", str(number))
        append_batch(quarantined(messages), f"{work_dir}/quarantine", str(number))

    consume(read_topics(spark, source_dir or root, source_glob, max_files_per_trigger), work_dir, keep)
    schema = "campaign_id string, device_id string, event_time timestamp, success boolean, batch long"
    log = f"{work_dir}/reports"  # missing as long as no record has come
    stored = spark.read.schema(schema).parquet(log) if is_stored(spark, log) else spark.createDataFrame([], schema)
    reports = stored.select(*report).distinct()
    hour = F.timestamp_seconds(F.floor(F.unix_timestamp("event_time") / 3600) * 3600)
    return (
        reports.join(Tables(spark, root).campaigns.select("campaign_id", "update_id"), "campaign_id")
        .groupBy("update_id", hour.alias("hour"))
        .agg(F.count_if("success").alias("successful"), F.count_if(~F.col("success")).alias("failed"))
        .withColumn("failure_share", F.col("failed") / (F.col("successful") + F.col("failed")))
    )
