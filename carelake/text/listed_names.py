"""Distant supervision for the entity tagger: annotate unlabelled texts from a gazetteer.

A tagger only recognises the kinds of name in its training data. Annotating a new domain by hand is expensive, whereas
lists of places, companies or diseases are often available. Each gazetteer match in the new texts becomes an annotation,
and the tagger learns from the surrounding context to find names that are not in any list.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.hashing import deterministic_uniform
from carelake.operators.reshape import union_by_name
from carelake.operators.split_join import HOT_KEYS_LIMIT_BYTES, lookup_array_keys
from carelake.runtime import materialize
from carelake.text.entities import NO_MENTION, EntityTagger, clean_annotations
from carelake.text.entity_accuracy import score_mentions
from carelake.text.gazetteer import normalize_gazetteer
from carelake.text.perceptron import Perceptron
from carelake.text.tokens import tokenize_alphanumeric

_ALPHANUMERIC = r"[\p{L}\p{M}\p{N}]"
_CAPITALISED_WORD = rf"\p{{Lu}}{_ALPHANUMERIC}*+(?:(?!['’][sS](?!{_ALPHANUMERIC}))[-'’]{_ALPHANUMERIC}++)*+"
_CAPITALISED_SEQUENCE = (
    rf"(?<!{_ALPHANUMERIC}[-'’]?){_CAPITALISED_WORD}(?: {_CAPITALISED_WORD})*+"
)


def _cumulative_sums(values: Column) -> Column:
    """Return an array's cumulative sums. Spark's built-in array functions would take quadratic time."""

    @F.arrow_udf("array<int>")
    def cumsum_udf(arrays: pa.Array) -> pa.Array:
        lengths = arrays.value_lengths().to_numpy()
        offsets = np.append(0, np.cumsum(lengths))
        totals = np.append(0, np.cumsum(arrays.flatten().to_numpy()))
        sums = totals[1:] - np.repeat(totals[offsets[:-1]], lengths)
        return pa.ListArray.from_arrays(offsets, sums.astype(np.int32))

    return cumsum_udf.asNondeterministic()(values)


def annotate_with_gazetteer(
    texts: DataFrame,
    gazetteer: DataFrame,
    text_column: str = "text",
    limit_bytes: int = HOT_KEYS_LIMIT_BYTES,
) -> DataFrame:
    """Return each non-null `text` with `marks` for the names that match a gazetteer of `name` and `label`.

    Only a complete sequence of capitalised words can match, so a place inside an organisation's name is not annotated.
    Names with several labels are skipped too. A null label makes the name a negative example, such as a disease or
    product that should not be tagged. Texts are never shuffled, even when the gazetteer exceeds `limit_bytes`.
    """
    entries = normalize_gazetteer(
        gazetteer.withColumn("label", F.coalesce("label", F.lit(NO_MENTION)))
    )
    labels_by_name = entries.groupBy(F.col("entity").alias("key")).agg(
        F.min("label").alias("value"), F.count("*").alias("n")
    )
    valid_texts = texts.select(F.make_valid_utf8(text_column).alias("text")).dropna()
    with_candidates = valid_texts.withColumn(
        "runs", F.regexp_extract_all("text", F.lit(_CAPITALISED_SEQUENCE), 0)
    )
    with_lookup_keys = with_candidates.withColumn(
        "names",
        F.transform(
            "runs",
            lambda candidate: F.array_join(tokenize_alphanumeric(candidate), " "),
        ),
    )
    labelled = lookup_array_keys(
        with_lookup_keys,
        "names",
        labels_by_name.where(F.col("n") == 1).drop("n"),
        "labels",
        limit_bytes,
    )

    def build_annotation(label: Column, index: Column) -> Column:
        length = F.length(F.col("runs")[index])
        start = F.col("ends")[index] - length + 1
        return F.when(
            label.isNotNull(),
            F.struct(
                start.alias("start"), length.alias("length"), label.alias("label")
            ),
        )

    segment_lengths = F.zip_with(
        F.split("text", _CAPITALISED_SEQUENCE),
        "runs",
        lambda gap, candidate: F.length(F.concat_ws("", gap, candidate)),
    )
    with_offsets = labelled.withColumn("ends", _cumulative_sums(segment_lengths))
    return with_offsets.select(
        "text", F.array_compact(F.transform("labels", build_annotation)).alias("marks")
    )


def evaluate_unlisted_name_recall(
    annotated: DataFrame,
    texts: DataFrame,
    gazetteer: DataFrame,
    seed: int,
    text_column: str = "text",
    test_fraction: float = 0.25,
    learner: Perceptron = Perceptron(),
) -> DataFrame:
    """Compare recall per `label` on `texts` for taggers trained with (`taught`) and without gazetteer hints.

    Recall is measured on `test_fraction` of the names, which are held out of the hints. Names are split by their first
    token, so that a district cannot leak the hospital named after it. Precision cannot be measured, because the texts
    also contain mentions that are not in the gazetteer.
    """
    with_first_token = gazetteer.withColumn(
        "opening", F.get(tokenize_alphanumeric("name"), 0)
    )
    is_holdout = deterministic_uniform(seed, "unlisted", "opening") < test_fraction
    hints = materialize(
        annotate_with_gazetteer(texts, with_first_token.where(~is_holdout), text_column)
    )
    holdout = annotate_with_gazetteer(
        texts,
        with_first_token.where(is_holdout & F.col("label").isNotNull()),
        text_column,
    )
    holdout = materialize(holdout.where(F.size("marks") > 0))

    def evaluate(use_hints: bool) -> DataFrame:
        tagger = EntityTagger.train(
            annotated, learner=learner, hints=hints if use_hints else None
        ).adapted_to(hints)
        predictions = materialize(
            holdout.withColumn("found", tagger.mentions(F.col("text")))
        )
        scores = score_mentions(predictions, clean_annotations(annotated)).where(
            (F.col("names") == "all") & (F.col("marked") > 0)
        )
        return scores.select(
            "label", F.lit(use_hints).alias("taught"), "marked", "correct", "recall"
        )

    return union_by_name(map(evaluate, (False, True)))
