"""The API request log as typed, validated requests.

Each logged request is routed by method and path, its JSON body is parsed
with an explicit schema, and it is validated in a fixed order so every
rejected request carries exactly one reason. A request logged twice (same
request_id and seq) counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rolloutkit.functions.columns import MAX_METADATA_BYTES, METADATA_TYPES, SOURCE_TYPES, col_in, is_json_object

S = T.StringType()

# One schema covering every request body; each route reads its own fields.
BODY_SCHEMA = T.StructType([
    T.StructField("updateSource", T.StructType([T.StructField("id", S), T.StructField("sourceType", S)])),
    T.StructField("name", S),
    T.StructField("description", S),
    T.StructField("update", S),
    T.StructField("groups", T.ArrayType(S)),
    T.StructField("metadata", T.ArrayType(T.StructType([T.StructField("type", S), T.StructField("value", S)]))),
    T.StructField("approvalNeeded", T.BooleanType()),
    T.StructField("failureCode", S),
])

# Routes: (route, method, path pattern); ids are captured from the path.
ROUTES = [
    ("create_update", "POST", r"^/api/v2/updates$"),
    ("create_campaign", "POST", r"^/api/v2/campaigns$"),
    ("edit_campaign", "PUT", r"^/api/v2/campaigns/([^/]+)$"),
    ("launch", "POST", r"^/api/v2/campaigns/([^/]+)/launch$"),
    ("cancel", "POST", r"^/api/v2/campaigns/([^/]+)/cancel$"),
    ("retry", "POST", r"^/api/v2/campaigns/([^/]+)/retry-failed$"),
    ("cancel_device", "DELETE", r"^/api/v2/campaigns/([^/]+)/devices/([^/]+)$"),
]
BODY_ROUTES = ["create_update", "create_campaign", "edit_campaign", "retry"]
CAMPAIGN_PATH = r"^/api/v2/campaigns/([^/]+)(/.*)?$"
DEVICE_PATH = r"^/api/v2/campaigns/([^/]+)/devices/([^/]+)$"


def _route() -> Column:
    expr = F.lit("unknown_route")
    for route, method, pattern in reversed(ROUTES):
        expr = F.when((F.col("method") == method) & F.col("path").rlike(pattern), F.lit(route)).otherwise(expr)
    return expr


def _missing(route: Column, b: Column) -> Column:
    def absent(c: Column) -> Column:
        return c.isNull()
    return (
        ((route == "create_update") & (absent(b["updateSource"]["id"]) | absent(b["updateSource"]["sourceType"])
                                       | absent(b["name"])))
        | ((route == "create_campaign") & (absent(b["name"]) | absent(b["update"]) | absent(b["groups"])))
        | ((route == "edit_campaign") & absent(b["name"]))
        | ((route == "retry") & absent(b["failureCode"]))
    )


def _metadata_bad_type(b: Column) -> Column:
    return F.coalesce(F.exists(b["metadata"], lambda m: ~F.coalesce(m["type"].isin(*METADATA_TYPES), F.lit(False))),
                      F.lit(False))


def _metadata_too_long(b: Column) -> Column:
    return F.coalesce(F.exists(b["metadata"], lambda m: F.octet_length(m["value"]) > MAX_METADATA_BYTES),
                      F.lit(False))


def parse_requests(api_requests: DataFrame) -> DataFrame:
    """All requests, routed, parsed and validated (one row per distinct (request_id, seq))."""
    reqs = api_requests.dropDuplicates(["request_id", "seq"])
    route = F.col("route")
    body = F.col("parsed")
    is_object = is_json_object(F.col("body"))
    metadata_routes = route.isin("create_campaign", "edit_campaign")
    reason = (
        F.when(route == "unknown_route", "unknown_route")
        .when(route.isin(*BODY_ROUTES) & ~F.col("_is_object"), "bad_json")
        .when(_missing(route, body), "missing_field")
        .when((route == "create_update") & ~col_in(body["updateSource"]["sourceType"], SOURCE_TYPES), "unknown_enum")
        .when(metadata_routes & _metadata_bad_type(body), "unknown_enum")
        .when((route == "create_campaign") & (F.size(body["groups"]) == 0), "empty_groups")
        .when(metadata_routes & _metadata_too_long(body), "metadata_too_long")
    )
    campaign_id = F.when(route.isin("edit_campaign", "launch", "cancel", "retry", "cancel_device"),
                         F.regexp_extract("path", CAMPAIGN_PATH, 1))
    device_id = F.when(route == "cancel_device", F.regexp_extract("path", DEVICE_PATH, 2))
    return (
        reqs.withColumn("route", _route())
        .withColumn("_is_object", is_object)
        .withColumn("parsed", F.when(F.col("_is_object") & route.isin(*BODY_ROUTES),
                                     F.from_json("body", BODY_SCHEMA)))
        .withColumn("reason", reason)
        .select(
            "seq", "request_id", "namespace", "route",
            campaign_id.alias("campaign_id"), device_id.alias("device_id"),
            F.col("reason").isNull().alias("valid"), "reason", "received_at", "method", "path", "body",
            "parsed",
        )
    )


def ingest_requests(api_requests: DataFrame) -> DataFrame:
    return parse_requests(api_requests).select(
        "seq", "request_id", "namespace", "route", "campaign_id", "device_id", "valid", "reason"
    )


def valid_requests(api_requests: DataFrame, route: str) -> DataFrame:
    """Valid requests of one route with their parsed body fields flattened."""
    p = parse_requests(api_requests).where((F.col("route") == route) & F.col("valid"))
    b = F.col("parsed")
    fields = {
        "create_update": [b["updateSource"]["id"].alias("external_id"),
                          b["updateSource"]["sourceType"].alias("source_type"),
                          b["name"].alias("name"), b["description"].alias("description")],
        "create_campaign": [b["name"].alias("name"), b["update"].alias("update_ref"), b["groups"].alias("groups"),
                            b["metadata"].alias("metadata"), b["approvalNeeded"].alias("approval_needed")],
        "edit_campaign": [b["name"].alias("name"), b["metadata"].alias("metadata")],
        "retry": [b["failureCode"].alias("failure_code")],
    }.get(route, [])
    return p.select("seq", "request_id", "namespace", "route", "campaign_id", "device_id", "received_at", *fields)
