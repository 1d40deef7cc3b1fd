"""The store dimension, built from JSON configuration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    explode,
    from_json,
    lit,
    max_by,
    posexplode,
    sha2,
    struct,
)

from tallyhouse.functions.columns import with_pushdown_barrier, string_array
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.layouts import STORE_ATTRIBUTES

_ENVELOPE_SCHEMA = (
    "stores map<string, array<string>>, ended string, _corrupt_record string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def store_dimension(store_config: DataFrame) -> DataFrame:
    """Return one row per folder_id, deduplicated by keeping its last entry in the highest slot."""
    entries = _parse_store_config(store_config).select(
        "slot_no", posexplode("stores").alias("place", "folder_id", "attributes")
    )
    latest_attributes = max_by("attributes", struct("slot_no", "place")).alias(
        "attributes"
    )
    attribute_exprs = [
        f"get(attributes, {i}) AS {name}" for i, name in enumerate(STORE_ATTRIBUTES)
    ]
    return (
        entries.groupBy("folder_id")
        .agg(latest_attributes, F.max("slot_no").alias("slot_no"))
        .selectExpr("folder_id", *attribute_exprs, "slot_no")
    )


def find_invalid_slots(store_config: DataFrame) -> DataFrame:
    """Return the slots that do not contain a JSON object of arrays. Empty slots are valid."""
    invalid_slots = _parse_store_config(store_config).filter(
        "store_json != '' AND stores IS NULL"
    )
    return invalid_slots.select("slot_no", "store_json")


def with_store_attributes(
    df: DataFrame,
    stores: DataFrame,
    strict: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the five store attributes. An unknown store gets nulls, or fails the job if `strict`.

    The dimension may grow too large to broadcast, so this uses `lookup_join`. See that function
    for the meaning of `like`.
    """
    store_lookup = stores.select(
        "folder_id", *STORE_ATTRIBUTES, lit(True).alias("_known")
    )
    joined = lookup_join(df, store_lookup, ["folder_id"], "left", like)
    if strict:
        error_message = concat(lit("store is not configured: "), "folder_id")
        joined = joined.filter(assert_true("_known", error_message).isNull())
    return joined.drop("_known")


def explode_per_store(
    stores: DataFrame, column_name: str, values: Sequence[str]
) -> DataFrame:
    """Return one row per store and value, e.g. per report month or export kind."""
    return stores.select(
        "folder_id", *STORE_ATTRIBUTES, explode(string_array(values)).alias(column_name)
    )


def _parse_store_config(store_config: DataFrame) -> DataFrame:
    # Spark ignores trailing text after a JSON value. Inside an envelope object, such text causes a
    # parse error, adds a key or closes the envelope early. The real end marker holds the input's
    # SHA-256 digest, so the input cannot forge it.
    envelope_parts = (
        '{"stores":',
        col("store_json"),
        ',"ended":"',
        sha2("store_json", 256),
        '"}',
    )
    store_config = store_config.withColumn(
        "envelope", concat(*map(lit, envelope_parts))
    )
    is_valid_sql = (
        "document.ended = sha2(store_json, 256) AND document._corrupt_record IS NULL "
        "AND json_object_keys(envelope) = array('stores', 'ended') "
        "AND forall(map_values(document.stores), entry -> entry IS NOT NULL)"
    )
    return store_config.withColumn(
        "document",
        with_pushdown_barrier(
            from_json("envelope", _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    ).selectExpr(
        "slot_no", "store_json", f"if({is_valid_sql}, document.stores, NULL) AS stores"
    )
