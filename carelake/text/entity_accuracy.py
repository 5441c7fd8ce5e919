"""Evaluate an entity tagger against human annotations, and audit the annotations against the tagger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import named
from carelake.functions.hashing import deterministic_uniform
from carelake.operators.joins import lookup_join
from carelake.operators.reshape import union_by_name
from carelake.runtime import materialize
from carelake.text.entities import EntityTagger, clean_annotations


def _to_spans(mentions_column: str) -> Column:
    def to_span(mention: Column) -> Column:
        return F.struct(
            *(mention[field].alias(field) for field in ("start", "length", "label"))
        )

    return F.transform(mentions_column, to_span)


def _name() -> Column:
    return F.lower(F.substr("text", "start", "length")).alias("name")


def score_mentions(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per `label` from texts with gold `marks` and predicted mentions in `found`.

    A mention is `correct` if its span and label exactly match an annotation. Each label has a row for 'all' `names`,
    and one for 'unseen' names, which are never annotated in `training` and so cannot have been memorised.
    """
    gold = _to_spans("marks")
    predicted = _to_spans("found")
    outcomes = {
        "correct": F.array_intersect(gold, predicted),
        "marked": gold,
        "found": predicted,
    }
    span_arrays = predictions.select(
        "text", *(spans.alias(name) for name, spans in outcomes.items())
    )
    spans = span_arrays.unpivot("text", list(outcomes), "outcome", "spans").select(
        "text", "outcome", F.inline("spans")
    )
    counts_by_name = spans.groupBy(_name(), "label").agg(
        *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes)
    )
    seen_names = (
        training.select("text", F.inline("marks"))
        .select(_name(), F.array(F.lit("all")).alias("groups"))
        .distinct()
    )
    groups = F.explode(F.coalesce("groups", F.lit(["all", "unseen"])))
    grouped = (
        lookup_join(counts_by_name, seen_names, ["name"])
        .withColumn("names", groups)
        .groupBy("label", "names")
    )
    totals = grouped.agg(
        *(F.sum(name).alias(name) for name in ("marked", "found", "correct"))
    )
    return totals.withColumns(
        {
            "precision": F.try_divide("correct", "found"),
            "recall": F.try_divide("correct", "marked"),
            "f1": 2 * F.col("correct") / (F.col("marked") + F.col("found")),
        }
    )


def evaluate_on_holdout(
    texts: DataFrame, seed: int, test_fraction: float = 0.25
) -> DataFrame:
    """Hold out the annotations of `test_fraction` of the texts, train on the rest, and score the holdout set.

    The split hashes the text content, so duplicates of a holdout text cannot leak into training.
    """
    is_holdout = deterministic_uniform(seed, "held out", "text") < test_fraction
    training = texts.withColumn("marks", F.when(~is_holdout, F.col("marks")))
    predicted = EntityTagger.train(training).mentions(F.col("text"))
    predictions = materialize(
        clean_annotations(texts.where(is_holdout)).withColumn("found", predicted)
    )
    return score_mentions(predictions, clean_annotations(training))


def find_disagreements(predictions: DataFrame) -> DataFrame:
    """Return one row per `key` and span where the gold `marks` and the predicted mentions in `found` differ.

    Each row has `start`, `length`, `entity`, `marked_label`, `found_label` and `finding`. A boundary mismatch gives
    two rows, one 'not found' and one 'not marked'. Results for a repeated text and key are deduplicated.
    """
    gold = _to_spans("marks")
    predicted = _to_spans("found")
    diffs = {
        "marked_label": F.array_except(gold, predicted),
        "found_label": F.array_except(predicted, gold),
    }
    unpivoted = predictions.withColumns(diffs).unpivot(
        ["key", "text"], list(diffs), "side", "spans"
    )
    spans = unpivoted.select("key", "text", "side", F.inline("spans"))
    by_span = spans.groupBy(
        "key", "start", "length", F.substr("text", "start", "length").alias("entity")
    )
    labelled = by_span.agg(
        *(
            F.min(F.when(F.col("side") == side, F.col("label"))).alias(side)
            for side in diffs
        )
    )
    finding = F.when(F.isnull("marked_label"), "not marked").when(
        F.isnull("found_label"), "not found"
    )
    return labelled.withColumn("finding", finding.otherwise("other label"))


def doubtful_marks(
    texts: DataFrame, key: str, seed: int, num_folds: int = 3
) -> DataFrame:
    """Flag annotations for review by running `find_disagreements` on out-of-fold predictions.

    Texts are hashed by content into `num_folds` folds. Each fold is tagged by a model trained on the other folds'
    annotations.
    """
    if num_folds < 2:
        raise ValueError("An audit needs at least two folds")
    fold = F.floor(num_folds * deterministic_uniform(seed, "audit", "text"))

    def predict_fold(fold_index: int) -> DataFrame:
        tagger = EntityTagger.train(
            texts.withColumn("marks", F.when(fold != fold_index, F.col("marks")))
        )
        holdout = clean_annotations(texts.where(fold == fold_index), key=named(key))
        return holdout.withColumn("found", tagger.mentions(F.col("text")))

    return find_disagreements(
        union_by_name(map(predict_fold, range(num_folds)))
    ).withColumnRenamed("key", key)
