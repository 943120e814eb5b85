"""Block membership from a change feed.

Each event upserts (``U``) or deletes (``D``) one membership key (group, entity,
type).  For each key the event with the greatest batch time wins whatever the
arrival order; a delete wins by hiding the key.  The state kept per key is the
winning event plus the earliest batch time ever seen (``created``), so it can be
merged with later events, late or replayed, by the same grouped ``max``/``min``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["group_id", "entity_id", "group_type"]
STATE_SCHEMA = (
    "group_id string, entity_id string, group_type string, identity_key string, data string, "
    "created timestamp, modified timestamp, op string"
)
PAYLOAD_SCHEMA = "apn string, merged boolean"


def event_state(events: DataFrame) -> DataFrame:
    """Per key: winner (batch_dt, op, identity_key, data) and created."""
    return merged_state(events.withColumns({"created": F.col("batch_dt"), "modified": F.col("batch_dt")}))


def merged_state(states: DataFrame) -> DataFrame:
    """One state per key from the states after several sets of events."""
    return states.groupBy(*KEY).agg(
        F.max(F.struct("modified", "op", "identity_key", "data")).alias("w"),
        F.min("created").alias("created"),
    ).select(
        *KEY,
        F.col("w.identity_key").alias("identity_key"),
        F.col("w.data").alias("data"),
        "created",
        F.col("w.modified").alias("modified"),
        F.col("w.op").alias("op"),
    )


def current_members(state: DataFrame) -> DataFrame:
    """Keys whose winning event is not a delete."""
    return state.where(F.col("op") != "D").drop("op")


def is_json_object(data: Column) -> Column:
    """True for a complete JSON object with nothing but white space around it (NULL data gives NULL).

    The parser stops at the end of the first value, so the text is also read inside an
    array, which must then have one element, and inside an object, which must still close."""
    alone = F.json_array_length(F.concat(F.lit("["), data, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"value":'), data, F.lit("}"))).isNotNull()
    return F.json_object_keys(data).isNotNull() & F.coalesce(alone, F.lit(False)) & closed


def payload(data: Column) -> Column:
    return F.from_json(data, PAYLOAD_SCHEMA)


def counters(members: DataFrame) -> DataFrame:
    """Per block: member rows, distinct parcels, distinct merged parcels."""
    valid = is_json_object(F.col("data"))
    p = payload(F.col("data"))
    apn = F.when(valid, p["apn"])
    merged_apn = F.when(valid & (p["merged"] == F.lit(True)), p["apn"])
    return members.groupBy("group_id", "group_type").agg(
        F.count(F.lit(1)).cast("int").alias("num_records"),
        F.count_distinct(apn).cast("int").alias("num_parcels"),
        F.count_distinct(merged_apn).cast("int").alias("num_merged_parcels"),
    )


def payload_problem(data: Column) -> Column:
    """'missing', 'invalid_json', 'no_apn' or NULL for a usable payload."""
    return (
        F.when(data.isNull(), "missing")
        .when(~F.coalesce(is_json_object(data), F.lit(False)), "invalid_json")
        .when(payload(data)["apn"].isNull(), "no_apn")
    )
