"""Bulk application of the service's write requests.

Requests are applied in `seq` order, each seeing the state left by the
earlier ones, without a driver-side loop:

* conflicts over a key (a tenant's external id, a campaign name, a retry
  name) are settled by taking the earliest request that passes every other
  check, per key;
* the status of a campaign (launch, cancel, and the refresh after a device
  cancellation) follows from a few per-campaign facts: the first cancel, the
  first launch, and the first device cancellation that leaves no open row
  (a running sum), so no campaign's requests are gathered into one row;
* new ids are hashes of the request, so a rerun of the same batch produces
  the same tables.

The single-route jobs (register_updates, create_campaigns, ...) are the same
engine applied to that route's requests alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rolloutkit.functions.columns import OPEN_STATUSES, col_in, name_key, retry_campaign_name, stable_uuid
from rolloutkit.operators.devices import withdrawal_requests
from rolloutkit.operators.rollout import feed_rows
from rolloutkit.functions.columns import TERMINAL_STATUSES
from rolloutkit.operators.stats import campaign_family, latest_failure_rows
from rolloutkit.session import broadcast_if_small, cut_lineage
from rolloutkit.sources.requests import parse_requests
from rolloutkit.sources.tables import SCHEMAS, Tables

# Requests that exist before any request of the batch are stamped with this seq.
BEFORE_BATCH = -1


@dataclass
class Effects:
    """What the accepted requests of a batch change."""

    updates: DataFrame         # new updates
    campaigns: DataFrame       # every campaign named or created, as it was at first; _since: the request that created it
    groups: DataFrame          # groups of new campaigns
    metadata: DataFrame        # metadata of new campaigns
    edits: DataFrame           # accepted edit requests
    status: DataFrame          # campaign_id, final_status, changed_at (null: unchanged)
    cancels: DataFrame         # campaign_id of cancelled campaigns
    device_cancels: DataFrame  # accepted device cancellations
    device_rows: DataFrame     # new device rows

    def next_tables(self, t: Tables) -> dict[str, DataFrame]:
        """The state tables after the batch. Given parts of the tables, those parts after it."""
        by_seq = Window.partitionBy("campaign_id").orderBy("seq")
        renamed = (
            self.edits.select("seq", "campaign_id", F.col("name").alias("_new_name"), "received_at")
            .join(self.campaigns.select("campaign_id", "name"), "campaign_id")
            .withColumn("_prev", F.coalesce(F.lag("_new_name").over(by_seq), F.col("name")))
            .withColumn("_changed_at", F.when(F.col("_new_name") != F.col("_prev"), F.col("received_at")))
            .groupBy("campaign_id").agg(F.max_by("_new_name", "seq").alias("_final_name"),
                                        F.max("_changed_at").alias("_name_at"))
        )
        status = self.status.select("campaign_id", F.col("final_status").alias("_final_status"),
                                    F.col("changed_at").alias("_status_at"))
        campaigns = (
            self.campaigns.join(renamed, "campaign_id", "left").join(status, "campaign_id", "left")
            .withColumn("name", F.coalesce("_final_name", "name"))
            .withColumn("status", F.when(F.col("_final_status").isNotNull() | F.col("_status_at").isNotNull(),
                                         F.col("_final_status")).otherwise(F.col("status")))
            .withColumn("updated_at", F.coalesce(F.greatest("_name_at", "_status_at"), "updated_at"))
            .select(*SCHEMAS["campaigns"].fieldNames())
        )
        edited = self.edits.groupBy("campaign_id").agg(F.max_by("metadata", "seq").alias("metadata"))
        edited_metadata = edited.select("campaign_id", F.explode(F.coalesce("metadata", F.array())).alias("m")).select(
            "campaign_id", F.col("m")["type"].alias("type"), F.col("m")["value"].alias("value"))
        cancelled = broadcast_if_small(self.device_cancels.groupBy("campaign_id", "device_id").agg(
            F.max_by("received_at", "seq").alias("_cancel_at")))
        kept = F.col("_cancel_at").isNull()
        return {
            "updates": t.updates.unionByName(self.updates),
            "campaigns": t.campaigns.join(self.campaigns, "campaign_id", "left_anti").unionByName(campaigns),
            "campaign_groups": t.campaign_groups.unionByName(self.groups),
            "campaign_metadata": t.campaign_metadata.unionByName(self.metadata)
            .join(edited, "campaign_id", "left_anti").unionByName(edited_metadata),
            "campaign_cancels": t.campaign_cancels.unionByName(
                self.cancels.select("campaign_id", F.lit("pending").alias("status"))),
            "device_updates": t.device_updates.unionByName(self.device_rows)
            .join(cancelled, ["campaign_id", "device_id"], "left")
            .withColumns({"status": F.when(kept, F.col("status")).otherwise("cancelled"),
                          "result_code": F.when(kept, F.col("result_code")),
                          "result_description": F.when(kept, F.col("result_description")),
                          "updated_at": F.coalesce("_cancel_at", "updated_at")})
            .select(*SCHEMAS["device_updates"].fieldNames()),
        }

    def changed_keys(self) -> dict[str, DataFrame]:
        """For each state table, the first column's values of all rows that are new, changed or gone."""
        created = self.campaigns.where(F.col("_since") != BEFORE_BATCH).select("campaign_id")
        edited = self.edits.select("campaign_id")
        return {
            "updates": self.updates.select("update_id"),
            "campaigns": created.union(edited).union(
                self.status.where(F.col("changed_at").isNotNull()).select("campaign_id")),
            "campaign_groups": self.groups.select("campaign_id"),
            "campaign_metadata": self.metadata.select("campaign_id").union(edited),
            "campaign_cancels": self.cancels,
            # Each created campaign has device rows, and no other one gets any.
            "device_updates": created.union(self.device_cancels.select("campaign_id")),
        }

    def withdrawals(self) -> DataFrame:
        """Requests to withdraw the assignments of cancelled devices."""
        return withdrawal_requests(self.device_cancels.select("namespace", "campaign_id", "device_id"))

    def change_feed(self, known_rows: DataFrame) -> DataFrame:
        """One row per device row written; `known_rows` has those of every campaign that a request names."""
        nothing = F.lit(None).cast("string")
        cancelled = self.device_cancels.join(
            known_rows.select("campaign_id", "device_id", "update_id").dropDuplicates(["campaign_id", "device_id"]),
            ["campaign_id", "device_id"]).select(
            "campaign_id", "device_id", "update_id", F.lit("cancelled").alias("status"), nothing.alias("result_code"),
            nothing.alias("result_description"), F.col("received_at").alias("updated_at"))
        return feed_rows(self.device_rows.unionByName(cancelled), broadcast_if_small(self.campaigns))


@dataclass
class BatchResult:
    outcomes: DataFrame          # seq, route, outcome, created_id
    updates: DataFrame           # register_updates rows
    creates: DataFrame           # create_campaigns rows
    edits: DataFrame             # edit_campaigns rows
    launches: DataFrame          # launch_campaigns rows
    cancels: DataFrame           # cancel_campaigns rows
    retries: DataFrame           # retry_failed rows
    device_cancels: DataFrame    # cancel_device rows
    effects: Effects
    next_tables: dict[str, DataFrame]
    change_feed: DataFrame


def _settle(df: DataFrame, needed: bool = True) -> DataFrame:
    """Materialise a small intermediate, or stand in an empty local frame when its route is absent.

    An empty local frame lets the optimizer drop every branch built on it.
    """
    if needed:
        return cut_lineage(df)
    return df.sparkSession.createDataFrame([], df.schema)


def _first_of(df: DataFrame, keys: list, flag: str) -> DataFrame:
    """Per key, the lowest seq among rows where `flag` holds (null when none)."""
    return df.where(F.col(flag)).groupBy(*keys).agg(F.min("seq").alias("_first_seq"))


def _register(p: DataFrame, t: Tables, needed: bool = True) -> tuple[DataFrame, DataFrame]:
    b = F.col("parsed")
    reqs = p.where((F.col("route") == "create_update") & F.col("valid")).select(
        "seq", "namespace", b["updateSource"]["id"].alias("external_id"),
        b["updateSource"]["sourceType"].alias("source_type"), b["name"].alias("name"),
        b["description"].alias("description"), "received_at")
    holders = t.updates.groupBy("namespace", "external_id").agg(F.min("update_id").alias("_holder"))
    j = reqs.join(holders, ["namespace", "external_id"], "left").withColumn("_free", F.col("_holder").isNull())
    j = j.join(_first_of(j, ["namespace", "external_id"], "_free"), ["namespace", "external_id"], "left")
    created = F.col("_free") & (F.col("_first_seq") == F.col("seq"))
    new_id = stable_uuid(F.lit("update"), "namespace", "external_id")
    rows = _settle(j.select(
        "seq", "namespace", "external_id",
        F.when(created, "created").otherwise("update_already_exists").alias("status"),
        F.coalesce("_holder", new_id).alias("update_id"),
        "source_type", "name", "description", "received_at",
    ), needed)
    new_updates = rows.where(F.col("status") == "created").select(
        "update_id", "namespace", "external_id", "source_type", "name", "description",
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
        F.col("seq").alias("_since"))
    return rows, new_updates


def _edits(p: DataFrame, t: Tables, needed: bool = True) -> DataFrame:
    """Edit requests with their checks that do not depend on other requests."""
    b = F.col("parsed")
    reqs = p.where((F.col("route") == "edit_campaign") & F.col("valid")).select(
        "seq", "namespace", "campaign_id", b["name"].alias("name"), b["metadata"].alias("metadata"), "received_at")
    before = t.campaigns.select(F.col("campaign_id").alias("_other"), "namespace",
                                name_key("name").alias("_key"))
    clash = (
        reqs.select("seq", "namespace", "campaign_id", name_key("name").alias("_key"))
        .join(before, ["namespace", "_key"])
        .where(F.col("_other") != F.col("campaign_id"))
        .select("seq").distinct().withColumn("_name_taken", F.lit(True))
    )
    types = F.transform(F.coalesce(F.col("metadata"), F.array()), lambda m: m["type"])
    return _settle(
        reqs.join(clash, "seq", "left")
        .withColumn("_name_taken", F.coalesce("_name_taken", F.lit(False)))
        .withColumn("_meta_dup", F.size(types) != F.size(F.array_distinct(types))), needed)


def _name_occupancy(t: Tables, edits_ok: DataFrame, needed: bool = True) -> DataFrame:
    """(namespace, _key, _from, _to): seq intervals during which a stored campaign holds a name."""
    base = t.campaigns.select("campaign_id", "namespace", "name", F.lit(BEFORE_BATCH).cast("bigint").alias("_from"))
    renames = edits_ok.select("campaign_id", "namespace", "name", F.col("seq").alias("_from"))
    names = base.unionByName(renames.join(t.campaigns.select("campaign_id"), "campaign_id", "left_semi"))
    w = Window.partitionBy("campaign_id").orderBy("_from")
    return _settle(names.select(
        "namespace", name_key("name").alias("_key"), "_from",
        F.coalesce(F.lead("_from").over(w), F.lit(2 ** 62).cast("bigint")).alias("_to"),
    ), needed)


def _audience(requests: DataFrame, members: DataFrame, needed: bool = True) -> DataFrame:
    """The requests' other columns with each distinct `device_id` that their `groups` list in their `namespace`.

    There are many times more such pairs than members. So they are neither stored nor compared with each
    other: members are gathered by device, and of a request's groups that list a device, only the first gives a pair.
    """
    keys = [c for c in requests.columns if c not in ("namespace", "groups")]
    group, filled = F.struct("group_id", "namespace"), "group_id IS NOT NULL AND namespace IS NOT NULL"
    asked = (
        requests.select(*keys, "namespace", F.explode("groups").alias("group_id")).where(filled)
        .groupBy(*keys).agg(F.collect_set(group).alias("_all"))
        .select(*keys, "_all", F.posexplode("_all").alias("_at", "_group"))
        .select(*keys, "_group", F.slice("_all", 1, F.col("_at")).alias("_earlier"))
    )
    asked = broadcast_if_small(cut_lineage(asked)) if needed else _settle(asked, False)
    devices = members.where(filled).groupBy("device_id").agg(F.collect_set(group).alias("_listed"))
    return (
        devices.select("device_id", "_listed", F.explode("_listed").alias("_group")).join(asked, "_group")
        .where(~F.arrays_overlap("_earlier", "_listed")).select(*keys, "device_id")
    )


def _creates(p: DataFrame, t: Tables, new_updates: DataFrame, occupancy: DataFrame, needed: bool = True):
    b = F.col("parsed")
    reqs = p.where((F.col("route") == "create_campaign") & F.col("valid")).select(
        "seq", "request_id", "namespace", b["name"].alias("name"), b["update"].alias("update_ref"),
        b["groups"].alias("groups"), b["metadata"].alias("metadata"),
        F.coalesce(~b["approvalNeeded"], F.lit(True)).alias("auto_accept"), "received_at")
    audience = _audience(reqs.select("seq", "namespace", "groups"), t.group_members, needed)
    sizes = _settle(audience.groupBy("seq").agg(F.count(F.lit(1)).cast("bigint").alias("devices")), needed)
    available = t.updates.select("namespace", "update_id", F.lit(BEFORE_BATCH).cast("bigint").alias("_since")) \
        .unionByName(new_updates.select("namespace", "update_id", "_since"))
    update_ok = (
        reqs.select("seq", "namespace", F.col("update_ref").alias("update_id"))
        .join(available, ["namespace", "update_id"])
        .where(F.col("_since") < F.col("seq")).select("seq").distinct().withColumn("_update_ok", F.lit(True))
    )
    taken = (
        reqs.select("seq", "namespace", name_key("name").alias("_key"))
        .join(occupancy, ["namespace", "_key"])
        .where((F.col("_from") < F.col("seq")) & (F.col("seq") < F.col("_to")))
        .select("seq").distinct().withColumn("_taken", F.lit(True))
    )
    types = F.transform(F.coalesce(F.col("metadata"), F.array()), lambda m: m["type"])
    j = (
        reqs.join(sizes, "seq", "left").join(update_ok, "seq", "left").join(taken, "seq", "left")
        .withColumn("devices", F.coalesce("devices", F.lit(0)).cast("bigint"))
        .withColumn("_update_ok", F.coalesce("_update_ok", F.lit(False)))
        .withColumn("_taken", F.coalesce("_taken", F.lit(False)))
        .withColumn("_meta_dup", F.size(types) != F.size(F.array_distinct(types)))
        .withColumn("_key", name_key("name"))
    )
    j = j.withColumn("_eligible", (F.col("devices") > 0) & ~F.col("_taken") & F.col("_update_ok") & ~F.col("_meta_dup"))
    j = j.join(_first_of(j, ["namespace", "_key"], "_eligible"), ["namespace", "_key"], "left")
    error = (
        F.when(F.col("devices") == 0, "campaign_without_devices")
        .when(F.col("_taken") | (F.coalesce(F.col("_first_seq") < F.col("seq"), F.lit(False))),
              "campaign_already_exists")
        .when(~F.col("_update_ok"), "missing_update_source")
        .when(F.col("_meta_dup"), "campaign_metadata_already_exists")
    )
    j = _settle(j.withColumn("error", error).withColumn(
        "campaign_id", F.when(F.col("error").isNull(), stable_uuid(F.lit("campaign"), "request_id", "seq"))), needed)
    ok = j.where(F.col("error").isNull())
    new_campaigns = ok.select(
        "campaign_id", "namespace", "name", F.col("update_ref").alias("update_id"), F.lit("prepared").alias("status"),
        F.lit(None).cast("string").alias("main_campaign_id"), F.lit(None).cast("string").alias("failure_code"),
        "auto_accept", F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
        F.col("seq").alias("_since"))
    groups = ok.select("campaign_id", F.explode(F.array_distinct("groups")).alias("group_id"))
    metadata = ok.select("campaign_id", F.explode(F.coalesce("metadata", F.array())).alias("m")).select(
        "campaign_id", F.col("m")["type"].alias("type"), F.col("m")["value"].alias("value"))
    targets = ok.select("seq", "campaign_id", F.col("update_ref").alias("update_id"), "received_at", "namespace", "groups")
    out = j.select("seq", "campaign_id", "error", "devices")
    return out, new_campaigns, groups, metadata, targets


def _requested_rows(targets: DataFrame, t: Tables, needed: bool = True) -> DataFrame:
    """The device rows of created campaigns: a requested one for each device of the campaign's groups."""
    return _audience(targets, t.group_members, needed).select(
        "campaign_id", "device_id", "update_id", F.lit("requested").alias("status"),
        F.lit(None).cast("string").alias("result_code"), F.lit(None).cast("string").alias("result_description"),
        F.col("received_at").alias("updated_at"), F.col("seq").alias("_since"))


def _retry_devices(t: Tables, reqs: DataFrame, roots: DataFrame, device_cancels: DataFrame) -> DataFrame:
    """(seq, campaign_id, failure_code, device_id): the latest family failures each retry request sees.

    A device cancellation earlier in the batch turns a family row into a newer
    cancelled row; only the (request, device) pairs it touches are ranked
    again, all others keep the result of the one window over the stored rows.
    """
    base = (
        latest_failure_rows(t, roots).where(F.col("result_code").isNotNull())
        .select(F.col("root_id").alias("campaign_id"), F.col("result_code").alias("failure_code"), "device_id")
        .distinct()
    )
    asked = reqs.select("seq", "campaign_id", "failure_code")
    family = campaign_family(t.campaigns).join(roots, "root_id", "left_semi").select(
        F.col("root_id").alias("campaign_id"), F.col("campaign_id").alias("_member"))
    cancels = device_cancels.select(F.col("campaign_id").alias("_member"), "device_id",
                                    F.col("seq").alias("_dc_seq"), F.col("received_at").alias("_dc_at"))
    hits = cut_lineage(
        asked.join(family, "campaign_id").join(cancels, "_member").where(F.col("_dc_seq") < F.col("seq"))
        .groupBy("seq", "campaign_id", "failure_code", "_member", "device_id")
        .agg(F.max_by("_dc_at", "_dc_seq").alias("_cancel_at")))
    touched = hits.select("seq", "campaign_id", "failure_code", "device_id").distinct()
    pairs = broadcast_if_small(cut_lineage(
        touched.join(family, "campaign_id").select("_member", "device_id").distinct()))
    rows = (
        t.device_updates.select(F.col("campaign_id").alias("_member"), "device_id", "status", "result_code",
                                "updated_at")
        .join(pairs, ["_member", "device_id"], "left_semi")
    )
    ranked = (
        touched.join(family, "campaign_id").join(rows, ["_member", "device_id"])
        .join(hits.select("seq", "_member", "device_id", "_cancel_at"), ["seq", "_member", "device_id"], "left")
        .select("seq", "campaign_id", "failure_code", "device_id",
                F.when(F.col("_cancel_at").isNotNull(), "cancelled").otherwise(F.col("status")).alias("status"),
                F.when(F.col("_cancel_at").isNull(), F.col("result_code")).alias("result_code"),
                F.coalesce("_cancel_at", "updated_at").alias("updated_at"))
        .where(col_in("status", TERMINAL_STATUSES))
    )
    newest = Window.partitionBy("seq", "device_id").orderBy(F.col("updated_at").desc())
    again = (
        ranked.withColumn("_rank", F.rank().over(newest))
        .where((F.col("_rank") == 1) & (F.col("status") == "failed") & (F.col("result_code") == F.col("failure_code")))
        .select("seq", "campaign_id", "failure_code", "device_id").distinct()
    )
    kept = asked.join(base, ["campaign_id", "failure_code"]).join(
        touched.select("seq", "device_id"), ["seq", "device_id"], "left_anti")
    return kept.unionByName(again)


def _retries(p: DataFrame, t: Tables, known: DataFrame, device_cancels: DataFrame, needed: bool = True):
    reqs = p.where((F.col("route") == "retry") & F.col("valid")).select(
        "seq", "namespace", "campaign_id", F.col("parsed")["failureCode"].alias("failure_code"), "received_at")
    roots = reqs.select(F.col("campaign_id").alias("root_id")).distinct()
    roots = broadcast_if_small(cut_lineage(roots)) if needed else _settle(roots, False)
    if needed:
        failed = cut_lineage(_retry_devices(t, reqs, roots, device_cancels))
    else:
        failed = _settle(reqs.select("seq", "campaign_id", "failure_code", F.lit("").alias("device_id")), False)
    counts = failed.groupBy("seq").agg(F.count(F.lit(1)).cast("bigint").alias("devices"))
    exists = (
        reqs.select("seq", "namespace", "campaign_id")
        .join(known.select("campaign_id", "namespace", "_since", F.col("update_id").alias("_update")),
              ["campaign_id", "namespace"])
        .where(F.col("_since") < F.col("seq")).select("seq", "_update").withColumn("_exists", F.lit(True))
    )
    names = t.campaigns.select("namespace", name_key("name").alias("_name_key")).distinct().withColumn(
        "_name_taken", F.lit(True))
    j = (
        reqs.join(exists, "seq", "left").join(counts, "seq", "left")
        .withColumn("_exists", F.coalesce("_exists", F.lit(False)))
        .withColumn("devices", F.coalesce("devices", F.lit(0)).cast("bigint"))
        .withColumn("_name", retry_campaign_name("campaign_id", "failure_code"))
        .withColumn("_name_key", name_key("_name"))
        .join(names, ["namespace", "_name_key"], "left")
        .withColumn("_name_taken", F.coalesce("_name_taken", F.lit(False)))
    )
    j = j.withColumn("_eligible", F.col("_exists") & (F.col("devices") > 0) & ~F.col("_name_taken"))
    j = j.join(_first_of(j, ["namespace", "_name_key"], "_eligible"), ["namespace", "_name_key"], "left")
    error = (
        F.when(~F.col("_exists"), "missing_campaign")
        .when(F.col("devices") == 0, "missing_failed_devices")
        .when(F.col("_name_taken") | F.coalesce(F.col("_first_seq") < F.col("seq"), F.lit(False)),
              "campaign_already_exists")
    )
    j = _settle(j.withColumn("error", error).withColumn(
        "retry_campaign_id", F.when(F.col("error").isNull(),
                                    stable_uuid(F.lit("retry"), "campaign_id", "failure_code"))), needed)
    ok = j.where(F.col("error").isNull())
    new_campaigns = ok.select(
        F.col("retry_campaign_id").alias("campaign_id"), "namespace", F.col("_name").alias("name"),
        F.col("_update").alias("update_id"), F.lit("launched").alias("status"),
        F.col("campaign_id").alias("main_campaign_id"), "failure_code", F.lit(True).alias("auto_accept"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"),
        F.col("seq").alias("_since"))
    new_rows = (
        failed.select("seq", "device_id")
        .join(ok.select("seq", "retry_campaign_id", "_update", "received_at"), "seq")
        .select(F.col("retry_campaign_id").alias("campaign_id"), "device_id", F.col("_update").alias("update_id"),
                F.lit("requested").alias("status"), F.lit(None).cast("string").alias("result_code"),
                F.lit(None).cast("string").alias("result_description"), F.col("received_at").alias("updated_at"),
                F.col("seq").alias("_since"))
    )
    out = j.select("seq", "campaign_id", "retry_campaign_id", "error", "devices")
    return out, new_campaigns, new_rows


def _campaign_events(p: DataFrame, known: DataFrame, rows_known: DataFrame, needed: bool = True) -> DataFrame:
    """Launch, cancel and device-cancel requests with the checks that do not depend on earlier ones."""
    reqs = p.where(F.col("route").isin("launch", "cancel", "cancel_device") & F.col("valid")).select(
        "seq", "route", "namespace", "campaign_id", "device_id", "received_at")
    camp = known.select("campaign_id", F.col("namespace").alias("_ns"), "_since", "auto_accept")
    j = reqs.join(camp, "campaign_id", "left")
    exists = F.col("_ns").isNotNull() & (F.col("_ns") == F.col("namespace")) & (F.col("_since") < F.col("seq"))
    asked = reqs.where(F.col("route") == "cancel_device").select("seq", "campaign_id", "device_id")
    asked = broadcast_if_small(cut_lineage(asked)) if needed else _settle(asked, False)
    pair = (
        asked
        .join(rows_known.join(asked.select("campaign_id", "device_id"), ["campaign_id", "device_id"], "left_semi")
              .select("campaign_id", "device_id", F.col("_since").alias("_row_since"),
                      F.col("status").alias("_row_status")), ["campaign_id", "device_id"])
        .where(F.col("_row_since") < F.col("seq")).select("seq", "_row_status")
    )
    j = j.join(pair, "seq", "left")
    static = (
        F.when(~exists, "missing_campaign")
        .when((F.col("route") == "cancel_device") & F.col("auto_accept"), "campaign_does_not_require_approval")
        .when((F.col("route") == "cancel_device") & F.col("_row_status").isNull(), "device_not_scheduled")
    )
    j = j.withColumn("static_error", static)
    # A device cancellation lowers the open count once: the first successful one of a pair that was open.
    ok_dc = (F.col("route") == "cancel_device") & F.col("static_error").isNull()
    first = Window.partitionBy("campaign_id", "device_id").orderBy("seq")
    j = j.withColumn("_ok_dc", ok_dc)
    j = j.withColumn("_nth", F.sum(F.col("_ok_dc").cast("int")).over(first))
    j = j.withColumn("dec", F.when(F.col("_ok_dc") & (F.col("_nth") == 1) & col_in("_row_status", OPEN_STATUSES), 1)
                     .otherwise(0))
    j = j.withColumn("old_status", F.when(F.col("_ok_dc"),
                                          F.when(F.col("_nth") == 1, F.col("_row_status")).otherwise("cancelled")))
    return _settle(j, needed)


def _resolve_campaigns(events: DataFrame, known: DataFrame, t: Tables, rows_known: DataFrame,
                       needed: bool = True) -> tuple[DataFrame, DataFrame]:
    """Per campaign, the effect of its launch, cancel and device-cancel requests in seq order.

    Returns (campaign_id, final_status, changed_at) for campaigns with requests,
    and (seq, error) for those requests. The order matters only through a few
    facts, each an aggregate or a running sum per campaign, so no campaign's
    requests are gathered into one row:

    * the first cancel succeeds when no cancel task exists; later ones fail;
    * open rows only decrease, so the first device cancellation after which
      the campaign has no open row is where a refresh may finish it; it does
      unless a cancel succeeded earlier or the campaign was already finished;
    * the first launch succeeds when the campaign was prepared and neither a
      cancel nor that finish came before it; later launches fail.
    """
    tasks = t.campaign_cancels.select("campaign_id").distinct().withColumn("task0", F.lit(True))
    ok = events.where(F.col("static_error").isNull() & F.col("_ns").isNotNull())
    with_events = ok.select("campaign_id").distinct()
    with_events = broadcast_if_small(cut_lineage(with_events)) if needed else _settle(with_events, False)
    opened = (
        rows_known.join(with_events, "campaign_id", "left_semi")
        .where(col_in("status", OPEN_STATUSES)).groupBy("campaign_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("open0"))
    )

    def first(route: str, prefix: str) -> DataFrame:
        return ok.where(F.col("route") == route).groupBy("campaign_id").agg(
            F.min("seq").alias(f"{prefix}_seq"), F.min_by("received_at", "seq").alias(f"{prefix}_at"))
    running = Window.partitionBy("campaign_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    empties = (
        ok.where(F.col("route") == "cancel_device")
        .withColumn("_cum", F.sum("dec").over(running))
        .join(opened, "campaign_id", "left")
        .where(F.coalesce("open0", F.lit(0)) - F.col("_cum") == 0)
        .groupBy("campaign_id").agg(F.min("seq").alias("f_seq"), F.min_by("received_at", "seq").alias("f_at"))
    )
    j = (
        with_events.join(known.select("campaign_id", F.col("status").alias("status0")), "campaign_id")
        .join(tasks, "campaign_id", "left")
        .join(first("cancel", "c"), "campaign_id", "left")
        .join(first("launch", "l"), "campaign_id", "left")
        .join(empties, "campaign_id", "left")
    )
    s0 = F.coalesce(F.col("status0"), F.lit(""))
    cancel_ok = F.col("c_seq").isNotNull() & F.col("task0").isNull()

    def cancel_before(at: Column) -> Column:
        return cancel_ok & (F.col("c_seq") < at)
    finish_ok = F.col("f_seq").isNotNull() & ~s0.isin("cancelled", "finished") & ~F.coalesce(
        cancel_before(F.col("f_seq")), F.lit(False))
    launch_ok = (
        F.col("l_seq").isNotNull() & (s0 == "prepared")
        & ~F.coalesce(cancel_before(F.col("l_seq")), F.lit(False))
        & ~F.coalesce(finish_ok & (F.col("f_seq") < F.col("l_seq")), F.lit(False))
    )
    j = j.select(
        "campaign_id", "status0", "c_seq", "c_at", "l_seq", "l_at", "f_seq", "f_at",
        cancel_ok.alias("cancel_ok"), launch_ok.alias("launch_ok"), F.coalesce(finish_ok, F.lit(False)).alias("finish_ok"))
    effects = F.array(
        F.when(F.col("cancel_ok"), F.struct(F.col("c_seq").alias("seq"), F.lit("cancelled").alias("status"),
                                            F.col("c_at").alias("at"))),
        F.when(F.col("launch_ok"), F.struct(F.col("l_seq").alias("seq"), F.lit("launched").alias("status"),
                                            F.col("l_at").alias("at"))),
        F.when(F.col("finish_ok"), F.struct(F.col("f_seq").alias("seq"), F.lit("finished").alias("status"),
                                            F.col("f_at").alias("at"))),
    )
    last = F.array_max(F.filter(effects, lambda e: e.isNotNull()))
    resolved = _settle(j.withColumn("_last", last), needed)
    state = resolved.select(
        "campaign_id", F.coalesce(F.col("_last.status"), F.col("status0")).alias("final_status"),
        F.col("_last.at").alias("changed_at"))
    verdict_of = ok.join(resolved.select("campaign_id", "c_seq", "l_seq", "cancel_ok", "launch_ok"), "campaign_id")
    errors = verdict_of.select(
        "seq",
        F.when((F.col("route") == "cancel") & ~(F.col("cancel_ok") & (F.col("seq") == F.col("c_seq"))),
               "campaign_already_cancelled")
        .when((F.col("route") == "launch") & ~(F.col("launch_ok") & (F.col("seq") == F.col("l_seq"))),
              "campaign_already_launched")
        .alias("error"))
    return state, errors


def apply_batch(t: Tables, requests: DataFrame | None = None, routes: list[str] | None = None) -> BatchResult:
    """Apply a batch of logged requests in seq order; `routes` restricts the batch to some routes."""
    p = parse_requests(t.api_requests if requests is None else requests)
    if routes is not None:
        p = p.where(F.col("route").isin(*routes))
    # Request-sized and campaign-sized intermediates are materialised in the
    # checkpoint folder: later steps join them several times, and a short
    # lineage keeps both planning and recovery cheap.
    p = cut_lineage(p)

    def has(*names: str) -> bool:
        return routes is None or any(n in routes for n in names)

    # Only campaigns that a request names can change, so the others are not carried along.
    named = broadcast_if_small(p.select("campaign_id"))
    stored = t.campaigns.join(named, "campaign_id", "left_semi").withColumn("_since", F.lit(BEFORE_BATCH).cast("bigint"))
    register_rows, new_updates = _register(p, t, has("create_update"))
    edits = _edits(p, t, has("edit_campaign"))
    static_edit_ok = ~F.col("_name_taken") & ~F.col("_meta_dup")
    pre_edit_ok = (
        edits.join(t.campaigns.select("campaign_id", "namespace"), ["campaign_id", "namespace"], "left_semi")
        .where(static_edit_ok)
    )
    occupancy = _name_occupancy(t, pre_edit_ok, has("create_campaign"))
    create_rows, created, groups, created_meta, targets = _creates(p, t, new_updates, occupancy, has("create_campaign"))
    # The rows are made when they are written. Other requests see those of campaigns that they name, which are few or none.
    created_du = _requested_rows(targets, t, has("create_campaign"))
    followed = _settle(targets.join(named, "campaign_id", "left_semi"), has("create_campaign"))
    followed_du = _requested_rows(followed, t, has("create_campaign") and not followed.isEmpty())
    known0 = cut_lineage(stored.unionByName(created))
    stored_du = t.device_updates.withColumn("_since", F.lit(BEFORE_BATCH).cast("bigint"))
    # Device cancellations do not depend on retries, so the ones that succeed
    # are settled first and retries see them.
    early = _campaign_events(p.where(F.col("route") == "cancel_device"), known0, stored_du.unionByName(followed_du),
                             has("retry") and has("cancel_device"))
    device_cancels = early.where(F.col("static_error").isNull()).select("campaign_id", "device_id", "seq",
                                                                         "received_at")
    retry_rows, retried, retried_du = _retries(p, t, known0, device_cancels, has("retry"))
    known = cut_lineage(known0.unionByName(retried)) if has("retry") else known0
    rows_known = stored_du.unionByName(followed_du).unionByName(retried_du)

    campaign_routes = has("launch", "cancel", "cancel_device")
    events = _campaign_events(p, known, rows_known, campaign_routes)
    campaign_state, order_errors = _resolve_campaigns(events, known, t, rows_known, campaign_routes)
    ev = events.join(order_errors.withColumnRenamed("error", "_ordered"), "seq", "left").withColumn(
        "error", F.coalesce("static_error", "_ordered"))
    launches = ev.where(F.col("route") == "launch").select("seq", "campaign_id", "error")
    cancels = ev.where(F.col("route") == "cancel").select("seq", "campaign_id", "error")
    device_cancels = ev.where(F.col("route") == "cancel_device").select(
        "seq", "campaign_id", "device_id", F.when(F.col("error").isNull(), F.col("old_status")).alias("old_status"),
        "error")

    # Edits: existence as of the request, plus the checks above.
    edit_exists = (
        edits.select("seq", "namespace", "campaign_id")
        .join(known.select("campaign_id", "namespace", "_since"), ["campaign_id", "namespace"])
        .where(F.col("_since") < F.col("seq")).select("seq").withColumn("_exists", F.lit(True))
    )
    edits = edits.join(edit_exists, "seq", "left").withColumn("error", (
        F.when(F.col("_exists").isNull(), "missing_campaign")
        .when(F.col("_name_taken"), "campaign_already_exists")
        .when(F.col("_meta_dup"), "campaign_metadata_already_exists")))
    edit_rows = edits.select("seq", "campaign_id", "error")

    outcomes = _outcomes(p, register_rows, create_rows, edit_rows, launches, cancels, retry_rows, device_cancels)
    effects = Effects(
        updates=new_updates.drop("_since"), campaigns=known, groups=groups, metadata=created_meta,
        edits=edits.where(F.col("error").isNull()), status=campaign_state,
        cancels=cancels.where(F.col("error").isNull()).select("campaign_id"),
        device_cancels=ev.where((F.col("route") == "cancel_device") & F.col("error").isNull()),
        device_rows=created_du.unionByName(retried_du).drop("_since"))
    return BatchResult(
        outcomes=outcomes,
        updates=register_rows.select("seq", "namespace", "external_id", "status", "update_id"),
        creates=create_rows, edits=edit_rows, launches=launches, cancels=cancels, retries=retry_rows,
        device_cancels=device_cancels, effects=effects, next_tables=effects.next_tables(t) | {"assignment_outbox": effects.withdrawals()},
        change_feed=effects.change_feed(rows_known),
    )


def _outcomes(p, register_rows, create_rows, edit_rows, launches, cancels, retry_rows, device_cancels) -> DataFrame:
    per_route = (
        register_rows.select("seq", F.when(F.col("status") == "created", None)
                             .otherwise(F.col("status")).alias("error"),
                             F.when(F.col("status") == "created", F.col("update_id")).alias("created_id"))
        .unionByName(create_rows.select("seq", "error", F.col("campaign_id").alias("created_id")))
        .unionByName(edit_rows.select("seq", "error", F.lit(None).cast("string").alias("created_id")))
        .unionByName(launches.select("seq", "error", F.lit(None).cast("string").alias("created_id")))
        .unionByName(cancels.select("seq", "error", F.lit(None).cast("string").alias("created_id")))
        .unionByName(retry_rows.select("seq", "error", F.col("retry_campaign_id").alias("created_id")))
        .unionByName(device_cancels.select("seq", "error", F.lit(None).cast("string").alias("created_id")))
    )
    return p.select("seq", "route", "reason").join(per_route, "seq", "left").select(
        "seq", "route", F.coalesce("reason", "error", F.lit("ok")).alias("outcome"), "created_id")


# Single-route jobs: the same engine over one route's requests.

def register_updates(t: Tables) -> DataFrame:
    return apply_batch(t, routes=["create_update"]).updates


def create_campaigns(t: Tables) -> DataFrame:
    return apply_batch(t, routes=["create_campaign"]).creates


def edit_campaigns(t: Tables) -> DataFrame:
    return apply_batch(t, routes=["edit_campaign"]).edits


def launch_campaigns(t: Tables) -> DataFrame:
    return apply_batch(t, routes=["launch"]).launches


def cancel_campaigns(t: Tables) -> DataFrame:
    return apply_batch(t, routes=["cancel"]).cancels


def retry_failed(t: Tables) -> DataFrame:
    return apply_batch(t, routes=["retry"]).retries


def cancel_device(t: Tables) -> DataFrame:
    return apply_batch(t, routes=["cancel_device"]).device_cancels


def apply_requests(t: Tables) -> DataFrame:
    return apply_batch(t).outcomes


def campaign_audience(t: Tables) -> DataFrame:
    """Distinct devices of each parsed campaign creation request's groups, in the request's tenant."""
    p = parse_requests(t.api_requests).where((F.col("route") == "create_campaign") & F.col("parsed").isNotNull())
    return _audience(p.select("seq", "namespace", F.col("parsed")["groups"].alias("groups")), t.group_members)


def retry_all_open_codes(t: Tables, at: Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Retry every code of every main campaign that has no retry yet; returns (rows, campaigns, device rows).

    A name that counts as taken is refused, as for a single retry. Of codes that differ only in case or
    accents, and so in no campaign name, the first in code-point order gets its retry.
    """
    from rolloutkit.operators.stats import failure_breakdown, latest_failure_rows
    from rolloutkit.functions.columns import MISSING_ERROR_CODE

    when = at if at is not None else F.current_timestamp()
    failures = latest_failure_rows(t)
    mains = t.campaigns.where(F.col("main_campaign_id").isNull()).select("campaign_id", "namespace", "update_id")
    open_codes = (
        failure_breakdown(t, failures).where((F.col("retry_status") == "not_launched")
                                             & (F.col("failure_code") != MISSING_ERROR_CODE))
        .select("campaign_id", "failure_code")
        .join(mains, "campaign_id")
        .withColumn("name", retry_campaign_name("campaign_id", "failure_code"))
        .withColumn("_key", name_key("name"))
        .join(t.campaigns.select("namespace", name_key("name").alias("_key")), ["namespace", "_key"], "left_anti")
        .withColumn("_first", F.min("failure_code").over(Window.partitionBy("namespace", "_key")))
        .where(F.col("failure_code") == F.col("_first"))
        .withColumn("retry_campaign_id", stable_uuid(F.lit("retry"), "campaign_id", "failure_code"))
    )
    devices = (
        failures.where(F.col("result_code").isNotNull())
        .select(F.col("root_id").alias("campaign_id"), F.col("result_code").alias("failure_code"), "device_id")
        .distinct()
        .join(open_codes.select("campaign_id", "failure_code", "retry_campaign_id", "update_id"),
              ["campaign_id", "failure_code"])
    )
    counts = devices.groupBy("campaign_id", "failure_code").agg(F.count(F.lit(1)).cast("bigint").alias("devices"))
    rows = open_codes.join(counts, ["campaign_id", "failure_code"]).select(
        "campaign_id", "failure_code", "retry_campaign_id", "devices")
    new_campaigns = open_codes.select(
        F.col("retry_campaign_id").alias("campaign_id"), "namespace", "name", "update_id",
        F.lit("launched").alias("status"), F.col("campaign_id").alias("main_campaign_id"), "failure_code",
        F.lit(True).alias("auto_accept"), when.alias("created_at"), when.alias("updated_at"))
    new_rows = devices.select(
        F.col("retry_campaign_id").alias("campaign_id"), "device_id", "update_id", F.lit("requested").alias("status"),
        F.lit(None).cast("string").alias("result_code"), F.lit(None).cast("string").alias("result_description"),
        when.alias("updated_at"))
    return rows, new_campaigns, new_rows
