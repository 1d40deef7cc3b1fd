"""Pseudonymizes personal data (PII) by replacing it with realistic surrogate values.

Each entity maps to one surrogate across the corpus, regardless of how it is written. Surrogates
are unique per entity and never collide with a real value in the corpus. Without the key, they
cannot be reversed by a dictionary attack.
"""

import hashlib
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from tallyhouse.functions.columns import with_pushdown_barrier
from tallyhouse.llm import entities
from tallyhouse.llm.documents import row_key
from tallyhouse.llm.names import extract_candidate_spans, extract_name_parts
from tallyhouse.llm.surrogate_forms import generate_surrogate, format_like_mention
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import stage, stage_result


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in each document with surrogates.

    Returns one row per input row: doc_id, the rewritten text, and `replacements`, an array of
    (kind, surrogate) in order of appearance.

    Detects email and IP addresses, phone, card, IBAN and social security numbers, and person names
    (see `names`). Parts of a detected name are also replaced elsewhere in the same document. A
    Chinese name is replaced only when adjacent to a context cue. Surrogates have valid check
    digits. A phone number without a country code resolves to the same number with one; if several
    match, the code that sorts first is used.

    Null and empty texts pass through unchanged, and long texts are never truncated. Duplicate rows
    and rows with a shared or null doc_id are each rewritten based on their own text. Other columns
    are ignored, and empty input gives empty output. Scratch tables containing real values are
    deleted before returning, but Spark query plans expose a digest of the key, so restrict access
    to the Spark logs.
    """
    texts = docs.select("doc_id", row_key("text"), "text")
    edits = stage_result(
        docs.sparkSession, "surrogates", lambda: _build_edits(texts, key)
    )
    join_condition = expr(
        "texts.doc_id <=> edits.doc_id AND texts.row_key = edits.row_key"
    )
    text, changes = col("text"), col("changes")
    # Most texts contain no PII. Rescanning them here keeps them out of the shuffle.
    may_contain_pii = coalesce(
        entities.contains_identifier_or_han_name(text) | _may_contain_name(text),
        lit(False),
    )
    rewritten = (
        texts.filter(may_contain_pii)
        .alias("texts")
        .join(edits.alias("edits"), join_condition, "left")
        .select(
            "texts.doc_id",
            when(changes.isNull(), text)
            .otherwise(_apply_edits(text, changes))
            .alias("text"),
            coalesce(changes["new"], array()).alias("replacements"),
        )
    )
    return rewritten.union(
        texts.filter(~may_contain_pii).select("doc_id", text, array())
    )


def assign_surrogates(entities_df: DataFrame, key: str) -> DataFrame:
    """Return (kind, value, surrogate) with a unique surrogate for each distinct (kind, value).

    Each round generates a candidate for every pending entity. A candidate is accepted unless it
    equals a real value, is already assigned, or was also generated for an entity that sorts
    earlier. Rejected entities are retried with a new seed. A space-separated prefix, such as a
    phone number's country code, distinguishes entities but is not replaced.
    """
    pending = stage(entities_df.select("kind", "value").distinct(), "entities")
    kind, value = col("kind"), col("value")
    unprefixed_value = substring_index(value, " ", -1)
    real_values = pending.select(unprefixed_value.alias("surrogate"))
    accepted_dfs = []
    for attempt in count():
        seeded = pending.withColumn(
            "seed", with_pushdown_barrier(_derive_seed(key, attempt))
        )
        surrogate = with_pushdown_barrier(
            generate_surrogate(kind, unprefixed_value, col("seed"), attempt)
        )
        candidates = seeded.select(kind, value, surrogate.alias("surrogate"))
        reserved = (
            union_by_name([real_values, *accepted_dfs])
            .select("surrogate", lit(True).alias("taken"))
            .distinct()
        )
        is_first = (
            row_number().over(Window.partitionBy("surrogate").orderBy(kind, value)) == 1
        )
        validated = candidates.join(reserved, "surrogate", "left").select(
            kind, value, "surrogate", (is_first & col("taken").isNull()).alias("stands")
        )
        validated = stage(validated, "proposals")
        accepted_dfs.append(validated.filter("stands").drop("stands"))
        pending = validated.filter("NOT stands").select(kind, value)
        if pending.isEmpty():
            return union_by_name(accepted_dfs)


def _derive_seed(key: str, attempt: int) -> Column:
    """Derive a seed from the entity and attempt number with a nested, keyed SHA-256."""
    inner, outer = (
        hashlib.sha256(f"{side} {key}".encode()).hexdigest() for side in "io"
    )
    message = concat_ws(" ", lit(f"{inner} {attempt}"), "kind", "value")
    return sha2(concat(lit(outer), sha2(message, 256)), 256)


def _may_contain_name(text: Column) -> Column:
    return size(extract_candidate_spans(text)) > 0


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract each distinct row's PII mentions. `place` indexes the MENTION_PATTERN matches."""
    text, mention = col("text"), col("mention")
    may_contain_pii = col("may_name") | entities.contains_identifier_or_han_name(text)
    matches = posexplode(
        when(
            may_contain_pii, regexp_extract_all(text, lit(entities.MENTION_PATTERN), 0)
        )
    )
    candidates = (
        texts.withColumn("may_name", with_pushdown_barrier(_may_contain_name(text)))
        .select("doc_id", "row_key", "may_name", matches.alias("place", "mention"))
        .withColumn("form", with_pushdown_barrier(entities.classify_mention(mention)))
        .filter("may_name OR form IS NOT NULL")
        .distinct()
    )
    join_condition = expr(
        "found.doc_id <=> names.doc_id AND found.row_key = names.row_key AND lower(mention) = value"
    )
    return (
        candidates.alias("found")
        .join(
            stage(extract_name_parts(texts), "name-parts").alias("names"),
            join_condition,
            "left",
        )
        .selectExpr(
            "found.doc_id",
            "found.row_key",
            "place",
            "mention",
            "nvl(form, kind) AS kind",
        )
        .filter("kind IS NOT NULL")
        .withColumn("value", entities.normalize_mention(mention, col("kind")))
        .withColumn("country", entities.extract_country_code(mention))
    )


def _build_edits(texts: DataFrame, key: str) -> DataFrame:
    """Build `changes`, a sorted array of (place, new), for each distinct row that contains PII."""
    mentions = stage(_extract_mentions(texts), "mentions")
    join_keys = ["kind", "value", "country"]
    explicit_country = nullif("country", lit(""))
    country = coalesce(
        explicit_country,
        F.min(explicit_country).over(Window.partitionBy("kind", "value")),
    )
    entity_map = mentions.select(join_keys).distinct()
    entity_map = entity_map.withColumn("entity", concat_ws(" ", country, "value"))
    assigned = assign_surrogates(entity_map.selectExpr("kind", "entity AS value"), key)
    surrogate_lookup = entity_map.join(
        assigned.withColumnRenamed("value", "entity"), ["kind", "entity"]
    )
    surrogate = format_like_mention(
        *map(col, ("mention", "kind", "value", "surrogate"))
    )
    change = struct("place", struct("kind", surrogate.alias("surrogate")).alias("new"))
    return (
        lookup_join(
            mentions, stage(surrogate_lookup.drop("entity"), "chosen"), join_keys
        )
        .groupBy("doc_id", "row_key")
        .agg(sort_array(collect_list(change)).alias("changes"))
    )


def _apply_edits(text: Column, changes: Column) -> Column:
    """Apply `changes` to the MENTION_PATTERN matches, in time linear in the text length."""

    def pad_with_nulls(change: Column, index: Column) -> Column:
        num_skipped = change["place"] - coalesce(
            get(changes, index - 1)["place"] + 1, lit(0)
        )
        padding = array_repeat(lit(None).cast("string"), num_skipped)
        return array_append(padding, change["new"]["surrogate"])

    matches = regexp_extract_all(text, lit(entities.MENTION_PATTERN), 0)
    surrogates = flatten(transform(changes, pad_with_nulls))
    updated_matches = zip_with(surrogates, matches, lambda new, old: coalesce(new, old))
    gaps = split(text, entities.MENTION_PATTERN)
    return array_join(
        zip_with(gaps, updated_matches, lambda gap, new: concat_ws("", gap, new)), ""
    )
