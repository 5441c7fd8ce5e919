"""Resolve short-form mentions to full entity names, and aggregate mention counts per entity."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import named

SHORT_FORM_LABELS = ("PERSON", "ORG")

_ACRONYM_PATTERN = r"^\p{Lu}{2,}$"


def _short_form_key(word: Column) -> Column:
    """Return the match key for a single-word mention: its label and word, or just the word if it is an acronym."""
    return F.when(word.rlike(_ACRONYM_PATTERN), word).otherwise(
        F.concat_ws(" ", "label", word)
    )


def resolve_full_names(
    mentions: DataFrame, key: str, labels: Collection[str] = SHORT_FORM_LABELS
) -> DataFrame:
    """Add each mention's resolved `name` and an `is_short` flag to the output of `EntityTagger.tag`.

    A single-word mention resolves to, and takes the label of, the nearest preceding multi-word mention in its text
    that either has those initials, or contains the word and has the same label from `labels`. Matching on label stops
    a town from resolving to the university named after it. All other mentions, and those with a null `key`, resolve
    to themselves with whitespace normalized.

    Mentions are shuffled once, by text. Multi-word mentions are exploded to one row per short form only after that
    shuffle, and no self-join is needed.
    """
    words = F.col("_words")
    is_multiword = F.size("_words") > 1
    capitalised = F.filter(words, lambda word: word.rlike(r"^\p{Lu}"))
    initials = F.array_join(
        F.transform(capitalised, lambda word: F.substring(word, 1, 1)), ""
    )
    word_keys = F.when(
        F.col("label").isin(list(labels)), F.transform(capitalised, _short_form_key)
    ).otherwise(F.array())
    candidate_keys = F.array_compact(
        F.array_append(word_keys, F.when(initials.rlike(_ACRONYM_PATTERN), initials))
    )
    match_keys = F.when(is_multiword, candidate_keys).otherwise(
        F.transform(words, _short_form_key)
    )

    null_key_salt = F.when(named(key).isNull(), F.xxhash64("mention_no", "entity"))
    partitioned = mentions.withColumn("_apart", null_key_salt).repartition(
        named(key), "_apart"
    )
    tokenized = partitioned.withColumn(
        "_words", F.regexp_extract_all("entity", F.lit(r"[^\s\p{Z}]+"), 0)
    )
    exploded = tokenized.select(
        "*", F.posexplode_outer(match_keys).alias("_copy", "_form")
    )
    window = Window.partitionBy(named(key), "_apart", "_form").orderBy(
        "mention_no", "entity", "label"
    )
    current_name = F.struct(F.array_join(words, " ").alias("name"), "label")
    latest_full_name = F.last(F.when(is_multiword, current_name), True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    resolved = exploded.withColumns(
        {
            "_full": F.coalesce(latest_full_name, current_name),
            "_short": latest_full_name.isNotNull() & ~is_multiword,
        }
    )
    output_columns = {
        "label": F.col("_full.label"),
        "name": F.col("_full.name"),
        "is_short": F.col("_short"),
    }
    deduplicated = resolved.where(F.zeroifnull("_copy") == 0)
    return deduplicated.withColumns(output_columns).drop(
        "_apart", "_words", "_copy", "_form", "_full", "_short"
    )


def build_entity_index(resolved: DataFrame, key: str) -> DataFrame:
    """Aggregate the output of `resolve_full_names` by `name` and `label`.

    Returns `mentions`, `short_mentions` and `texts` counts, and the minimum key as `first_text`. Rows with a null key
    count as mentions but not towards `texts`.
    """
    counts_by_text = resolved.groupBy("name", "label", named(key).alias("text")).agg(
        F.count("*").alias("mentions"), F.count_if("is_short").alias("short_mentions")
    )
    return counts_by_text.groupBy("name", "label").agg(
        F.sum("mentions").alias("mentions"),
        F.sum("short_mentions").alias("short_mentions"),
        F.count("text").alias("texts"),
        F.min("text").alias("first_text"),
    )
