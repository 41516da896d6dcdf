"""Enumerations and column expressions of the rollout domain.

All expressions are JVM-side Columns, so they stay inside whole-stage code
generation wherever they are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolloutkit.session import cut_lineage

# Device statuses. The first three are open, the last four terminal.
DEVICE_STATUSES = ["requested", "scheduled", "accepted", "rejected", "cancelled", "successful", "failed"]
OPEN_STATUSES = ["requested", "scheduled", "accepted"]
TERMINAL_STATUSES = ["rejected", "successful", "cancelled", "failed"]

# Campaign statuses (a null status only appears in legacy rows).
CAMPAIGN_STATUSES = ["prepared", "launched", "finished", "cancelled"]

# Status of the retry of a failure code.
RETRY_STATUSES = ["not_launched", "launched", "finished"]

# Cancel task statuses.
CANCEL_TASK_STATUSES = ["error", "pending", "inprogress", "completed"]

# Update source types.
SOURCE_TYPES = ["external", "multi_target"]

# Campaign metadata types.
METADATA_TYPES = ["DESCRIPTION", "ESTIMATED_INSTALLATION_DURATION", "ESTIMATED_PREPARATION_DURATION"]

# Failure-code bucket for failed rows without a code.
MISSING_ERROR_CODE = "MISSING_ERROR_CODE"

# Result code and text written when an acceptance finds the device not eligible.
DEVICE_UPDATE_PROCESS_FAILED = "DEVICE_UPDATE_PROCESS_FAILED"
ACCEPT_FAILED_DESCRIPTION = "DeviceUpdateProcess#processDeviceAcceptedUpdate failed"

# Result code written for every device of a wave whose assignment call failed.
ASSIGN_UPDATE_FAILED = "ASSIGN_UPDATE_FAILED"

# Length limits of the stored columns (characters, except metadata in UTF-8 bytes).
MAX_NAME = 200
MAX_EXTERNAL_ID = 200
MAX_DESCRIPTION = 600
MAX_RESULT_CODE = 255
MAX_RESULT_DESCRIPTION = 1024
MAX_METADATA_BYTES = 65533

# Collations: case- and accent-blind order and matching, and the same ignoring
# trailing blanks for name uniqueness.
NAME_COLLATION = "UNICODE_CI_AI"
NAME_KEY_COLLATION = "UNICODE_CI_AI_RTRIM"

# Failure CSV layout.
FAILURE_CSV_HEADER = "Device ID;Failure Code;Failure Description"


def col_in(column: str | Column, values: list[str]) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return c.isin(*values)


def is_open(column: str = "status") -> Column:
    return col_in(column, OPEN_STATUSES)


def name_order(column: str | Column) -> Column:
    """Name compared without case or accents (Unicode root collation, primary strength)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.collate(c, NAME_COLLATION)


def name_key(column: str | Column) -> Column:
    """Key under which two campaign names count as the same name."""
    c = F.col(column) if isinstance(column, str) else column
    return F.collate(c, NAME_KEY_COLLATION)


def name_contains(column: str | Column, text: str | None) -> Column:
    """Literal substring match without case or accents; absent or empty text matches all."""
    if text is None or text == "":
        return F.lit(True)
    return F.contains(name_order(column), F.lit(text))


def retry_campaign_name(main_id: str | Column, code: str | Column) -> Column:
    """Name of the retry campaign of a failure code; unique per (main campaign, code)."""
    m = F.col(main_id) if isinstance(main_id, str) else main_id
    c = F.col(code) if isinstance(code, str) else code
    return F.concat(F.lit("retryCampaignWith-mainCampaign-"), m, F.lit("-failureCode-"), c)


def cap_chars(column: str | Column, limit: int) -> Column:
    """First `limit` characters (code points) of a text."""
    c = F.col(column) if isinstance(column, str) else column
    return F.substring(c, 1, limit)


def stable_uuid(*parts: str | Column) -> Column:
    """A UUID-shaped id hashed from a natural key, so reruns produce the same ids."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.sha2(F.concat_ws("\u0001", *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def utf8_bytes(column: str | Column) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return F.octet_length(c)


def ordered_places(df: DataFrame, order: list[str | Column], place: str = "_place") -> DataFrame:
    """Sort rows over all tasks and give each a number that rises in that order, with gaps.

    Spark samples the order's columns to split rows into ranges of about equal size,
    so neither a hot key nor a common prefix puts many rows into one task. A
    number holds its range from bit 33 on and the row's place in it below. The
    result is materialised, since another run could split elsewhere.
    """
    return cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        place, F.monotonically_increasing_id()))


def ordered_positions(df: DataFrame, keys: list[str], order: str | list[Column], position: str = "position",
                      tiebreak: list[str] | None = None) -> DataFrame:
    """Number rows 0, 1, 2 ... within each key group in the given order.

    A plain row_number window sorts a whole group in one task, which a group
    holding a third of all rows cannot afford. Here rows are sorted in ranges over all tasks,
    and each group's part of a range is moved on by the group's rows in earlier ranges.
    """
    placed = ordered_places(df, [*keys, *([order] if isinstance(order, str) else order), *(tiebreak or [])])
    part = F.shiftright("_place", 33)
    runs = placed.groupBy(*(F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)), part.alias("_part")).agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*(f"_key{i}" for i in range(len(keys)))).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    own = part == F.col("_part")
    for i, key in enumerate(keys):
        own &= F.col(key).eqNullSafe(F.col(f"_key{i}"))
    return placed.join(runs, own).select(
        *df.columns, (F.col("_place") - F.col("_first") + F.col("_before")).cast("bigint").alias(position))


def is_json_object(text: Column) -> Column:
    """Whether a text is one JSON object with nothing behind it (the lenient parser stops at its end)."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return text.isNotNull() & F.json_object_keys(text).isNotNull() & F.coalesce(alone, F.lit(False))
