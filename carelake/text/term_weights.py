"""Bag-of-words counts and TF-IDF as long-format (document, term) tables, which scale to any vocabulary size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import ColumnOrName, once
from carelake.operators.joins import broadcast_if_small, lookup_join
from carelake.operators.ordering import add_global_row_number
from carelake.operators.split_join import (
    HOT_KEYS_LIMIT_BYTES,
    count_key_frequencies,
    lookup_array_keys,
)
from carelake.runtime import materialize, materialize_with_metrics
from carelake.text.tokens import occurrences, terms


def _run_length_encode(ordered: Column) -> Column:
    """Return a (term, term_count) struct for each run of equal values in a sorted array."""
    end_markers = F.transform(
        ordered, lambda term, i: F.when(~term.eqNullSafe(F.get(ordered, i + 1)), i)
    )

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, run_index: Column) -> Column:
            previous_end = F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
            return F.struct(
                ordered[end].alias("term"),
                (end - previous_end).cast("bigint").alias("term_count"),
            )

        return F.transform(run_ends, encode_run)

    return once(F.array_compact(end_markers), encode_runs)


def build_term_bag(text: ColumnOrName) -> Column:
    """Return a text's distinct terms in code-point order, as structs of `term` and `term_count`."""
    return once(F.sort_array(terms(text)), _run_length_encode)


def count_terms(documents: DataFrame) -> DataFrame:
    """Return one row per document and term. Terms are counted within each document's row to avoid a shuffle."""
    return documents.select("doc_id", F.inline(build_term_bag("text")))


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return each distinct `term` with its `occurrences` and a zero-based `term_index` in code-point order."""
    term_counts = occurrences(documents, terms("text"), "term")
    return add_global_row_number(term_counts, ["term"], "term_index")


def count_indexed_terms(documents: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Return `count_terms` with each term's index in a `vocabulary` table. Out-of-vocabulary terms are dropped."""
    indexes = broadcast_if_small(vocabulary_df.select("term", "term_index"))
    indexed = lookup_join(count_terms(documents), indexes, ["term"], "inner")
    return indexed.select("doc_id", "term", "term_index", "term_count")


def compute_tf_idf_weights(
    documents: DataFrame, limit_bytes: int = HOT_KEYS_LIMIT_BYTES
) -> DataFrame:
    """Compute tf * (ln((1 + N) / (1 + df)) + 1) for each document and term, L2-normalised per document.

    Each text is tokenised once into a bag of words, which is weighted and normalised within its row. Bags are never
    shuffled: see `lookup_array_keys` for how document frequencies are looked up when they exceed `limit_bytes`.
    """

    def pack_bag(term_counts: Column) -> Column:
        counts = term_counts["term_count"].cast("array<int>")
        return F.struct(
            F.array_join(term_counts["term"], " ").alias("terms"), counts.alias("tf")
        )

    bag = once(build_term_bag("text"), pack_bag)
    bags, metrics = materialize_with_metrics(
        documents.select("doc_id", bag.alias("bag")), size=F.count("*")
    )
    bags = bags.where(F.col("bag.terms") != "").select(
        "doc_id", F.split("bag.terms", " ").alias("term"), "bag.tf"
    )
    doc_freqs = materialize(count_key_frequencies(bags, "term"))
    # About half of a vocabulary occurs in only one document, so omit those terms from the lookup and default df to 1.
    lookup = doc_freqs.where(F.col("count") > 1).withColumnRenamed("count", "value")
    enriched = lookup_array_keys(bags, "term", lookup, "df", limit_bytes, doc_freqs)

    def tf_idf(tf: Column, doc_freq: Column) -> Column:
        return tf * (
            F.log((1 + metrics["size"]) / (1 + F.coalesce(doc_freq, F.lit(1)))) + 1
        )

    squared_norm = F.aggregate(
        F.zip_with("tf", "df", tf_idf), F.lit(0.0), lambda acc, x: acc + x * x
    )
    with_norm = enriched.withColumn("norm", F.sqrt(squared_norm))
    exploded = with_norm.select(
        "doc_id", "norm", F.inline(F.arrays_zip("term", "tf", "df"))
    )
    weight = (tf_idf(F.col("tf"), F.col("df")) / F.col("norm")).alias("weight")
    return exploded.select(
        "doc_id",
        "term",
        F.col("tf").cast("bigint"),
        F.coalesce("df", F.lit(1)).alias("df"),
        weight,
    )
