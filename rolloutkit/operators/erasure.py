"""Erasing devices: their rows go where they only describe the device, and their ids go everywhere else.

Rows that campaign figures are counted from stay, with another id in place of the erased one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rolloutkit.operators.events import route_events
from rolloutkit.operators.fleet import earlier_ids
from rolloutkit.session import broadcast_if_small, cut_lineage
from rolloutkit.sources.tables import Tables

# Tables that lose the rows of erased devices, with the columns that name a device.
DELETED_FROM = {"devices": ["device_id"], "group_members": ["device_id"], "device_moves": ["device_id", "previous_id"],
                "device_offers": ["device_id"]}
# Tables that keep their rows, with other ids in all their text.
REPLACED_IN = ["device_updates", "director_replies", "bus_messages", "api_requests"]

# An id counts as named where none of these stands next to it.
WORD = r"[\p{L}\p{Nd}-]"


@dataclass
class Erasure:
    counts: DataFrame             # rows deleted and changed in each table
    tables: dict[str, DataFrame]  # all eight tables after the erasure


def erased_ids(t: Tables) -> DataFrame:
    """(device_id, replacement): the ids of devices to delete, earlier ones included, each with a random new id."""
    asked = route_events(t.bus_messages).where((F.col("action") == "delete") & (F.col("device_id") != "")).select(
        "device_id").distinct()
    earlier = earlier_ids(t.device_moves).join(asked, "device_id").select("used_id")
    return cut_lineage(asked.union(earlier).distinct().withColumn("replacement", F.expr("uuid()")))


def mark_deleted(df: DataFrame, columns: list[str], ids: DataFrame) -> DataFrame:
    """`df` with `_deleted`: whether one of the columns names an erased id."""
    marked = df
    for column in columns:
        marked = marked.join(ids.select(F.col("device_id").alias(column), F.lit(True).alias(f"_{column}")), column, "left")
    deleted = F.coalesce(*(F.col(f"_{c}") for c in columns), F.lit(False))
    return marked.select(*df.columns, deleted.alias("_deleted"), F.lit(False).alias("_changed"))


def replace_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """`df` with other ids in all its text, and `_changed`: whether there was one to replace.

    Rows meet the ids by whole words, so texts are not searched for every id. Of an id with several words, the
    first finds the rows. Where one id is part of another, the longer one is replaced.
    """
    ids = ids.withColumn("word", F.regexp_extract("device_id", f"{WORD}+", 0)).where("word != ''")
    shortest = ids.agg(F.min(F.length("word"))).first()[0] or 1
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    words = F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(f"{WORD}{{{shortest},}}+"), F.lit(0))
    rows = df.withColumn("_words", F.array_sort(F.array_distinct(words)))
    found = (
        rows.select("_words", F.explode("_words").alias("word")).join(broadcast_if_small(ids), "word")
        .groupBy("_words").agg(F.array_sort(F.collect_set(
            F.struct((-F.length("device_id")).alias("order"), "device_id", "replacement"))).alias("_found"))
    )

    def replaced(column: str):
        def one(text, found_id):
            quoted = F.concat(F.lit(rf"(?<!{WORD})\Q"), F.replace(found_id["device_id"], F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                              F.lit(rf"\E(?!{WORD})"))
            return F.regexp_replace(text, quoted, found_id["replacement"])
        return F.when(F.col("_found").isNull(), F.col(column)).otherwise(F.aggregate("_found", F.col(column), one))

    after = rows.join(broadcast_if_small(cut_lineage(found)), "_words", "left").withColumns(
        {f"_new_{c}": replaced(c) for c in texts})
    changed = reduce(lambda a, b: a | b, (~F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in texts))
    return after.select(*(F.col(f"_new_{c}").alias(c) if c in texts else F.col(c) for c in df.columns),
                        F.lit(False).alias("_deleted"), changed.alias("_changed"))


def erase_devices(t: Tables) -> Erasure:
    """Erase the devices whose deletion was requested from all tables and logs that name them.

    Campaigns keep their figures: device rows stay, under an id that is the same in all tables and
    tells nothing about the old one.
    """
    ids = erased_ids(t)
    small = broadcast_if_small(ids)
    marked = {name: mark_deleted(t.get(name), columns, small) for name, columns in DELETED_FROM.items()}
    marked |= {name: replace_ids(t.get(name), ids) for name in REPLACED_IN}
    counts = [df.agg(F.count_if("_deleted").alias("deleted"), F.count_if("_changed").alias("changed")).select(
        F.lit(name).alias("table_name"), "deleted", "changed") for name, df in marked.items()]
    return Erasure(reduce(DataFrame.unionByName, counts),
                   {name: df.where(~F.col("_deleted")).drop("_deleted", "_changed") for name, df in marked.items()})
