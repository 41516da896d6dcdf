"""Data upkeep: integrity audit, legacy backfills, retry lineage and fleet reach."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolloutkit.functions.columns import (
    CAMPAIGN_STATUSES,
    CANCEL_TASK_STATUSES,
    DEVICE_STATUSES,
    MAX_DESCRIPTION,
    MAX_EXTERNAL_ID,
    MAX_METADATA_BYTES,
    MAX_NAME,
    MAX_RESULT_CODE,
    MAX_RESULT_DESCRIPTION,
    METADATA_TYPES,
    SOURCE_TYPES,
    name_key,
    stable_uuid,
)
from rolloutkit.session import cut_lineage
from rolloutkit.sources.tables import Tables

PRIMARY_KEYS = {
    "campaigns": ["campaign_id"],
    "updates": ["update_id"],
    "campaign_cancels": ["campaign_id"],
    "device_updates": ["campaign_id", "device_id"],
    "campaign_metadata": ["campaign_id", "type"],
}


def _violations(df: DataFrame, table: str, rules: dict[str, tuple[Column, list[str]]],
                unique: dict[str, list[str]]) -> DataFrame:
    """The keys of `df` that break a rule, with the number of rows involved, from one pass over its rows.

    `rules` have the condition of a broken row and the columns of its key. `unique` has keys that
    may occur once: each row reports them, and only those reported again stay.
    """
    def entry(rule: str, keys: list[str]) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.array(*(F.coalesce(F.col(k), F.lit("")) for k in keys)).alias("key"))
    entries = [entry(rule, keys) for rule, keys in unique.items()]
    entries += [F.when(broken, entry(rule, keys)) for rule, (broken, keys) in rules.items()]
    return (
        df.select(F.explode(F.array_compact(F.array(*entries))).alias("v"))
        .groupBy("v.rule", "v.key").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .where(~F.col("rule").isin(*unique) | (F.col("rows") > 1))
        .select(F.lit(table).alias("table_name"), "rule", F.array_join("key", "|").alias("key_value"), "rows")
    )


def _marked(df: DataFrame, column: str, ids: DataFrame, mark: str) -> DataFrame:
    """`df` with a column `mark` that is true where `column` names one of the (single-column) ids."""
    known = ids.distinct().toDF("_id").withColumn(mark, F.lit(True))
    return df.join(known, F.col(column) == F.col("_id"), "left").drop("_id")


def integrity_violations(t: Tables) -> DataFrame:
    """One row per broken key, uniqueness, reference, enum or length rule, with the rows involved."""
    def outside(column: str, values: list[str]) -> Column:
        return ~F.coalesce(F.col(column).isin(*values), F.lit(False))

    def longer(**limits: int) -> Column:
        return reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items()])

    ids = t.campaigns.select("campaign_id")
    campaigns = _marked(_marked(t.campaigns, "main_campaign_id", ids, "_main"), "update_id", t.updates.select("update_id"),
                        "_update")
    broken = {
        "campaigns": {
            "fk_main": (F.col("main_campaign_id").isNotNull() & F.col("_main").isNull(), ["main_campaign_id"]),
            "fk_update": (F.col("_update").isNull(), ["update_id"]),
            "bad_enum": (F.col("status").isNotNull() & outside("status", CAMPAIGN_STATUSES), None),
            "too_long": (longer(name=MAX_NAME, failure_code=MAX_RESULT_CODE), None),
        },
        "updates": {
            "bad_enum": (outside("source_type", SOURCE_TYPES), None),
            "too_long": (longer(name=MAX_NAME, external_id=MAX_EXTERNAL_ID, description=MAX_DESCRIPTION), None),
        },
        "device_updates": {
            "bad_enum": (outside("status", DEVICE_STATUSES), None),
            "too_long": (longer(result_code=MAX_RESULT_CODE, result_description=MAX_RESULT_DESCRIPTION), None),
        },
        "campaign_metadata": {
            "bad_enum": (outside("type", METADATA_TYPES), None),
            "too_long": (F.octet_length("value") > MAX_METADATA_BYTES, None),
        },
        "campaign_cancels": {"bad_enum": (outside("status", CANCEL_TASK_STATUSES), None)},
    }
    names = t.campaigns.select("namespace", "campaign_id", name_key("name").alias("_key"))
    out = [names.groupBy("namespace", "_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("campaign_id").alias("_low")).where("rows > 1").select(
        F.lit("campaigns").alias("table_name"), F.lit("unique_name").alias("rule"),
        F.concat_ws("|", "namespace", "_low").alias("key_value"), "rows")]
    for table, rules in broken.items():
        rows, unique = t.get(table), {"pk_duplicate": PRIMARY_KEYS[table]}
        if table == "campaigns":
            rows = campaigns
        elif table == "updates":
            unique["unique_external_id"] = ["namespace", "external_id"]
        else:
            rows = _marked(rows, "campaign_id", ids, "_campaign")
            rules["fk_campaign"] = (F.col("_campaign").isNull(), ["campaign_id"])
        out.append(_violations(rows, table, {rule: (bad, keys or PRIMARY_KEYS[table]) for rule, (bad, keys) in rules.items()},
                               unique))
    return reduce(DataFrame.unionByName, out)


def backfill_updates(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Repoint legacy campaigns to update ids; returns (rows, new updates, next campaigns)."""
    ids = t.updates.select("update_id").distinct()
    legacy = t.campaigns.join(ids, "update_id", "left_anti").select(
        "campaign_id", "namespace", "name", "created_at", F.col("update_id").alias("legacy_id"))
    by_ext = t.updates.groupBy("namespace", F.col("external_id").alias("legacy_id")).agg(
        F.min("update_id").alias("_match"))
    j = legacy.join(by_ext, ["namespace", "legacy_id"], "left")
    missing = j.where(F.col("_match").isNull())
    new_updates = missing.groupBy("namespace", "legacy_id").agg(
        F.min_by("name", "campaign_id").alias("name"), F.min("created_at").alias("created_at")).select(
        stable_uuid(F.lit("legacy-update"), "namespace", "legacy_id").alias("update_id"), "namespace",
        F.col("legacy_id").alias("external_id"), F.lit("multi_target").alias("source_type"), "name",
        F.lit(None).cast("string").alias("description"), "created_at", F.col("created_at").alias("updated_at"))
    rows = j.select(
        "campaign_id", "legacy_id",
        F.coalesce("_match", stable_uuid(F.lit("legacy-update"), "namespace", "legacy_id")).alias("new_update_id"),
        F.col("_match").isNull().alias("created"))
    campaigns = t.campaigns.join(rows.select("campaign_id", "new_update_id"), "campaign_id", "left").withColumn(
        "update_id", F.coalesce("new_update_id", "update_id")).select(*t.campaigns.columns)
    return rows, new_updates, campaigns


def retry_lineage(t: Tables) -> DataFrame:
    """Origin and depth of every campaign by following retry links, with pointer doubling.

    Each round joins the campaign-sized jump table with itself, doubling the
    distance every pointer covers, so a chain of length L needs about log2(L)
    rounds. Pointers that have not reached a campaign without a (known) main
    campaign once they could have covered every campaign are on or lead into
    a cycle.
    """
    c = t.campaigns.select("campaign_id", "main_campaign_id").dropDuplicates(["campaign_id"])
    known = c.select(F.col("campaign_id").alias("main_campaign_id"))
    parent = c.join(known.withColumn("_ok", F.lit(True)), "main_campaign_id", "left").select(
        "campaign_id", F.when(F.col("_ok"), F.col("main_campaign_id")).alias("parent"))
    jump = parent.select(
        F.col("campaign_id").alias("node"), F.coalesce("parent", "campaign_id").alias("ptr"),
        F.when(F.col("parent").isNotNull(), 1).otherwise(0).cast("bigint").alias("dist"),
        F.col("parent").isNull().alias("done"))
    jump = cut_lineage(jump)
    total = jump.count()
    covered = 1
    while covered < total:
        if jump.where(~F.col("done")).limit(1).count() == 0:
            break
        nxt = jump.alias("a").join(jump.alias("b"), F.col("a.ptr") == F.col("b.node")).select(
            F.col("a.node").alias("node"),
            F.when(F.col("a.done"), F.col("a.ptr")).otherwise(F.col("b.ptr")).alias("ptr"),
            F.when(F.col("a.done"), F.col("a.dist")).otherwise(F.col("a.dist") + F.col("b.dist")).alias("dist"),
            (F.col("a.done") | F.col("b.done")).alias("done"))
        jump = cut_lineage(nxt)
        covered *= 2
    return jump.select(
        F.col("node").alias("campaign_id"),
        F.when(F.col("done"), F.col("ptr")).alias("origin_id"),
        F.when(F.col("done"), F.col("dist")).cast("bigint").alias("depth"))


def device_reach_estimate(t: Tables, exact_below: int = 2000, lg_k: int = 14) -> DataFrame:
    """Distinct devices per (tenant, status): a mergeable HLL sketch, exact for small groups.

    The sketch (lg_k=14, about 0.8% standard error) is built per partition and
    merged, so no device ids are shuffled for large groups. Groups whose
    estimate is under `exact_below` are counted exactly, which keeps every
    count under 1,000 exact.
    """
    rows = t.device_updates.select("campaign_id", "device_id", "status").join(
        t.campaigns.select("campaign_id", "namespace").dropDuplicates(["campaign_id"]), "campaign_id")
    sketches = rows.groupBy("namespace", "status").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_k)).cast("double").alias("estimate"))
    small = sketches.where(F.col("estimate") < exact_below).select("namespace", "status")
    exact = (
        rows.join(small, ["namespace", "status"], "left_semi")
        .groupBy("namespace", "status").agg(F.count_distinct("device_id").cast("double").alias("exact"))
    )
    return sketches.join(exact, ["namespace", "status"], "left").select(
        "namespace", "status", F.coalesce("exact", "estimate").alias("devices"))
