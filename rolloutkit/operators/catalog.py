"""Lookups, searches and listings over campaigns, updates and devices.

Searches return one page per tenant together with the tenant's total, so a
single job answers the question for every tenant. Pages are cut with a
row_number filter that Spark plans as a per-partition group limit, so only
`offset + limit` rows per tenant survive the partial stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rolloutkit.functions.columns import DEVICE_STATUSES, name_contains, name_order, ordered_positions
from rolloutkit.sources.requests import CAMPAIGN_PATH, DEVICE_PATH, parse_requests
from rolloutkit.sources.tables import Tables

SORT_OPTIONS = ("name", "created_at")


# Pages that end behind this position are found by sorting over all tasks instead of one for each partition.
DEEP_PAGE = 100_000


def _check_page(offset: int, limit: int) -> None:
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")


def _sort_option(sort_by: str | None, default: str) -> str:
    option = (sort_by or default).lower()
    if option not in SORT_OPTIONS:
        raise ValueError(f"unknown sort option {sort_by!r}; use one of {SORT_OPTIONS}")
    return option


def paginate(candidates: DataFrame, partition: str, order: list, offset: int, limit: int) -> DataFrame:
    """Rows at 1-based positions offset+1 .. offset+limit per partition, with the partition's total."""
    _check_page(offset, limit)
    if offset + limit > DEEP_PAGE:
        numbered = ordered_positions(candidates, [partition], order).withColumn("position", F.col("position") + 1)
    else:  # Spark keeps only the first rows of each task then
        rank = F.row_number().over(Window.partitionBy(partition).orderBy(*order))
        numbered = candidates.withColumn("position", rank.cast("bigint")).where(F.col("position") <= offset + limit)
    totals = candidates.groupBy(partition).agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    return numbered.where((F.col("position") > offset) & (F.col("position") <= offset + limit)).join(totals, partition)


def campaign_search(t: Tables, status: str | None = None, name_text: str | None = None,
                    sort_by: str | None = None, offset: int = 0, limit: int = 50) -> DataFrame:
    """Main campaigns of each tenant by optional status and name text, one page and the total."""
    option = _sort_option(sort_by, "created_at")
    c = t.campaigns.where(F.col("main_campaign_id").isNull()).where(name_contains("name", name_text))
    if status is not None:
        c = c.where(F.col("status") == status)
    order = ([name_order("name").asc(), F.col("campaign_id").asc()] if option == "name"
             else [F.col("created_at").desc(), F.col("campaign_id").asc()])
    return paginate(c, "namespace", order, offset, limit).select(
        "namespace", "position", "campaign_id", "name", "status", "created_at", "total"
    )


def update_search(t: Tables, source_type: str | None = None, name_text: str | None = None,
                  sort_by: str | None = None, offset: int = 0, limit: int = 50) -> DataFrame:
    """Updates of each tenant by optional source type and name text, one page and the total."""
    option = _sort_option(sort_by, "name")
    u = t.updates.where(name_contains("name", name_text))
    if source_type is not None:
        u = u.where(F.col("source_type") == source_type)
    order = ([name_order("name").asc(), F.col("update_id").asc()] if option == "name"
             else [F.col("created_at").desc(), F.col("update_id").asc()])
    return paginate(u, "namespace", order, offset, limit).select(
        "namespace", "position", "update_id", "name", "source_type", "created_at", "total"
    )


def campaigns_with_errors(t: Tables, offset: int = 0, limit: int = 50, sort_by: str | None = None) -> DataFrame:
    """Campaigns (mains and retries) with a failed row, newest first or by name per tenant, paged."""
    option = _sort_option(sort_by, "created_at")
    failed = (
        t.device_updates.where(F.col("status") == "failed")
        .groupBy("campaign_id").agg(F.count(F.lit(1)).cast("bigint").alias("failed_rows"))
    )
    c = t.campaigns.select("campaign_id", "namespace", "name", "created_at").join(failed, "campaign_id")
    order = ([name_order("name").asc(), F.col("campaign_id").asc()] if option == "name"
             else [F.col("created_at").desc(), F.col("campaign_id").asc()])
    return paginate(c, "namespace", order, offset, limit).select(
        "namespace", "position", "campaign_id", "failed_rows", "total"
    )


def campaign_lookup(t: Tables) -> DataFrame:
    """Every (tenant, campaign id) named in a request path, resolved within the tenant."""
    lookups = (
        t.api_requests.where(F.col("path").rlike(CAMPAIGN_PATH))
        .select("namespace", F.regexp_extract("path", CAMPAIGN_PATH, 1).alias("campaign_id"))
        .distinct()
    )
    found = t.campaigns.select("namespace", "campaign_id", "name", "status", "main_campaign_id",
                               F.lit(True).alias("_found"))
    return lookups.join(found, ["namespace", "campaign_id"], "left").select(
        "namespace", "campaign_id", F.coalesce("_found", F.lit(False)).alias("found"), "name", "status",
        "main_campaign_id", F.when(F.col("_found").isNull(), "missing_campaign").alias("error"),
    )


def update_lookup(t: Tables) -> DataFrame:
    """Update references of campaign creation requests, by update id or, in the tenant, by external id."""
    p = parse_requests(t.api_requests).where((F.col("route") == "create_campaign") & F.col("parsed").isNotNull())
    refs = p.select("namespace", F.col("parsed")["update"].alias("ref")).where(F.col("ref").isNotNull()).distinct()
    by_id = t.updates.select(F.col("update_id").alias("ref"), F.lit(True).alias("_by_id")).distinct()
    by_ext = (
        t.updates.groupBy("namespace", F.col("external_id").alias("ref"))
        .agg(F.min("update_id").alias("_ext_id"))
    )
    j = refs.join(by_id, "ref", "left").join(by_ext, ["namespace", "ref"], "left")
    update_id = F.when(F.col("_by_id"), F.col("ref")).otherwise(F.col("_ext_id"))
    matched = F.when(F.col("_by_id"), "update_id").when(F.col("_ext_id").isNotNull(), "external_id")
    return j.select(
        "namespace", "ref", update_id.alias("update_id"), matched.alias("matched_by"),
        F.when(update_id.isNull(), "missing_update").alias("error"),
    )


def device_status_lookup(t: Tables) -> DataFrame:
    """Status of each (campaign, device) named by a device cancellation request, or null."""
    pairs = (
        t.api_requests.where((F.col("method") == "DELETE") & F.col("path").rlike(DEVICE_PATH))
        .select(F.regexp_extract("path", DEVICE_PATH, 1).alias("campaign_id"),
                F.regexp_extract("path", DEVICE_PATH, 2).alias("device_id"))
        .distinct()
    )
    return pairs.join(t.device_updates.select("campaign_id", "device_id", "status"),
                      ["campaign_id", "device_id"], "left")


def campaigns_by_update(t: Tables) -> DataFrame:
    return (
        t.campaigns.select("update_id", "campaign_id", "namespace", "status")
        .join(t.updates.select("update_id").distinct(), "update_id")
    )


def retry_campaigns(t: Tables) -> DataFrame:
    mains = t.campaigns.select(F.col("campaign_id").alias("main_campaign_id"))
    return (
        t.campaigns.where(F.col("main_campaign_id").isNotNull())
        .select("main_campaign_id", "campaign_id", "failure_code", "status")
        .join(mains, "main_campaign_id", "left_semi")
    )


def devices_by_status(t: Tables, statuses: list[str] | None = None) -> DataFrame:
    wanted = list(statuses) if statuses is not None else DEVICE_STATUSES
    return t.device_updates.where(F.col("status").isin(*wanted)).select(
        "campaign_id", "device_id", "status", "updated_at"
    )


def failed_by_code(t: Tables) -> DataFrame:
    return t.device_updates.where((F.col("status") == "failed") & F.col("result_code").isNotNull()).select(
        "campaign_id", "result_code", "device_id"
    )


def metadata_for_campaigns(t: Tables) -> DataFrame:
    return t.campaign_metadata.join(t.campaigns.select("campaign_id"), "campaign_id", "left_semi").select(
        "campaign_id", "type", "value"
    )


def metadata_lists(t: Tables) -> DataFrame:
    """(campaign_id, metadata): each campaign's (type, value) pairs sorted by type."""
    return t.campaign_metadata.groupBy("campaign_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("type"), F.col("value")))).alias("metadata")
    )


def device_campaigns(t: Tables, statuses: list[str] | None = None) -> DataFrame:
    """Per device row in the given statuses: its campaign, once per metadata entry of the campaign."""
    wanted = list(statuses) if statuses is not None else DEVICE_STATUSES
    rows = t.device_updates.where(F.col("status").isin(*wanted)).select(
        "device_id", "campaign_id", F.col("status").alias("device_status")
    )
    camps = t.campaigns.select("campaign_id", "name")
    meta = t.campaign_metadata.select("campaign_id", F.col("type").alias("metadata_type"),
                                      F.col("value").alias("metadata_value"))
    return rows.join(camps, "campaign_id").join(meta, "campaign_id", "left").select(
        "device_id", "campaign_id", "device_status", "name", "metadata_type", "metadata_value"
    )


def campaign_detail(t: Tables) -> DataFrame:
    """Each campaign with its sorted retry ids and sorted metadata list (empty lists when none)."""
    retries = (
        t.campaigns.where(F.col("main_campaign_id").isNotNull())
        .groupBy(F.col("main_campaign_id").alias("campaign_id"))
        .agg(F.array_sort(F.collect_list("campaign_id")).alias("retry_campaign_ids"))
    )
    empty_meta = F.array().cast("array<struct<type:string,value:string>>")
    return (
        t.campaigns.join(retries, "campaign_id", "left")
        .join(metadata_lists(t), "campaign_id", "left")
        .select(
            "campaign_id", "namespace", "name", "update_id", "status", "created_at", "updated_at",
            "main_campaign_id",
            F.coalesce("retry_campaign_ids", F.array().cast("array<string>")).alias("retry_campaign_ids"),
            F.coalesce("metadata", empty_meta).alias("metadata"),
            "auto_accept",
        )
    )


def latest_offers(t: Tables) -> DataFrame:
    """Per (tenant, device, external id) the size of the offer with the highest seq."""
    return t.device_offers.groupBy("namespace", "device_id", "external_id").agg(
        F.max_by("size", "seq").alias("size")
    )


def device_pending_approvals(t: Tables) -> DataFrame:
    """Per scheduled device row: its campaign, metadata and, where the resolver offers it, the size."""
    camps = t.campaigns.select("campaign_id", "namespace", "name", "update_id")
    ups = t.updates.select("update_id", "external_id", "source_type")
    resolvers = t.tenants.where(F.col("resolver_uri").isNotNull()).select("namespace").distinct()
    sized = (
        camps.join(ups, "update_id").where(F.col("source_type") == "external")
        .join(resolvers, "namespace", "left_semi")
        .select("campaign_id", "external_id")
    )
    rows = (
        t.device_updates.where(F.col("status") == "scheduled").select("device_id", "campaign_id")
        .join(camps, "campaign_id")
        .join(sized, "campaign_id", "left")
        .join(latest_offers(t), ["namespace", "device_id", "external_id"], "left")
    )
    empty_meta = F.array().cast("array<struct<type:string,value:string>>")
    return rows.join(metadata_lists(t), "campaign_id", "left").select(
        "device_id", "campaign_id", "namespace", "name", F.col("size").cast("bigint").alias("size"),
        F.coalesce("metadata", empty_meta).alias("metadata"),
    )


def group_available_updates(t: Tables) -> DataFrame:
    """Per device group: updates its tenant's resolver offers to a member, or every multi-target update."""
    groups = t.group_members.select("namespace", "group_id").distinct()
    resolvers = t.tenants.where(F.col("resolver_uri").isNotNull()).select("namespace").distinct()
    with_resolver = groups.join(resolvers, "namespace", "left_semi")
    without_resolver = groups.join(resolvers, "namespace", "left_anti")
    offered = (
        t.group_members.join(resolvers, "namespace", "left_semi")
        .select("namespace", "group_id", "device_id")
        .join(t.device_offers.select("namespace", "device_id", "external_id"), ["namespace", "device_id"])
        .select("namespace", "group_id", "external_id")
        .distinct()
        .join(t.updates.select("namespace", "external_id", "update_id", "name", "source_type"),
              ["namespace", "external_id"])
        .join(with_resolver, ["namespace", "group_id"], "left_semi")
        .select("namespace", "group_id", "update_id", "name", "source_type")
    )
    multi = (
        without_resolver.join(
            t.updates.where(F.col("source_type") == "multi_target").select("namespace", "update_id", "name",
                                                                          "source_type"),
            "namespace")
        .select("namespace", "group_id", "update_id", "name", "source_type")
    )
    return offered.unionByName(multi).distinct()
