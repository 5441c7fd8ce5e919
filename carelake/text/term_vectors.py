"""Sparse TF-IDF vectors over integer term ids, using a vocabulary that is fitted once and reused on any texts."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import named, once
from carelake.operators.ordering import add_global_row_number
from carelake.operators.split_join import HOT_KEYS_LIMIT_BYTES, lookup_array_keys
from carelake.sources.filesystem import Folder
from carelake.text.term_weights import build_term_bag
from carelake.text.tokens import occurrences, terms

_METADATA_FILE = "corpus.json"


def _to_parallel_arrays(bag: Column) -> Column:
    return F.struct(bag["term"].alias("terms"), bag["term_count"].alias("counts"))


def _to_unit_vector(cells: Column) -> Column:
    squared_norm = F.aggregate(
        cells["score"], F.lit(0.0), lambda acc, score: acc + score * score
    )
    weights = once(
        F.sqrt(squared_norm),
        lambda norm: F.transform(cells["score"], lambda score: score / norm),
    )
    return F.struct(cells["term_index"].alias("term_indexes"), weights.alias("weights"))


@dataclass(frozen=True)
class TermModel:
    """A fitted TF-IDF model.

    `documents` is the corpus size, and `vocabulary` is a distributed table of `term`, `df` and `term_index`.
    """

    documents: int
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        text_column: str = "text",
        min_documents: int = 1,
        max_share: float = 1.0,
    ) -> "TermModel":
        """Fit a vocabulary of terms found in at least `min_documents` texts and at most a `max_share` fraction of them.

        Terms are indexed from 0 in code-point order. Null, empty and duplicate texts all count as documents.
        """
        num_documents = texts.count()
        doc_freqs = occurrences(
            texts, F.array_distinct(terms(named(text_column))), "term"
        ).toDF("term", "df")
        filtered = doc_freqs.where(
            F.col("df").between(min_documents, max_share * num_documents)
        )
        return cls(
            num_documents, add_global_row_number(filtered, ["term"], "term_index")
        )

    def vectors(
        self,
        texts: DataFrame,
        key: str,
        text_column: str = "text",
        limit_bytes: int = HOT_KEYS_LIMIT_BYTES,
    ) -> DataFrame:
        """Return each row's `key` and its sparse vector, as ascending `term_indexes` and their `weights`.

        Weights follow `compute_tf_idf_weights`, using the document frequencies of the fitted corpus. Out-of-vocabulary
        terms are dropped before normalisation, so a null text or one with no known terms gets two empty arrays. Texts
        are never shuffled. If the vocabulary exceeds `limit_bytes`, only the rarer terms are joined.
        """

        def score_term(entry: Column, count: Column) -> Column:
            score = count * (F.log((1 + self.documents) / (1 + entry["df"])) + 1)
            return F.when(
                entry.isNotNull(),
                F.struct(entry["term_index"].alias("term_index"), score.alias("score")),
            )

        bag = F.transform(
            F.array(build_term_bag(named(text_column))), _to_parallel_arrays
        )
        bags = texts.select(named(key).alias("id"), F.inline(bag))
        lookup = self.vocabulary.select(
            F.col("term").alias("key"), F.struct("term_index", "df").alias("value")
        )
        enriched = lookup_array_keys(bags, "terms", lookup, "known", limit_bytes)
        cells = F.array_compact(F.zip_with("known", "counts", score_term))
        return enriched.select(
            F.col("id").alias(key),
            F.inline(F.transform(F.array(cells), _to_unit_vector)),
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder. Metadata is written last, so a partially saved model cannot be loaded."""
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        metadata = json.dumps({"documents": self.documents})
        Folder(self.vocabulary.sparkSession, folder).create_file(
            _METADATA_FILE, metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TermModel":
        """Load a model written by `save`."""
        num_documents = json.loads(Folder(spark, folder).read_file(_METADATA_FILE))[
            "documents"
        ]
        return cls(num_documents, spark.read.parquet(f"{folder}/vocabulary"))
