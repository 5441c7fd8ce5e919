"""Named entity recognition (NER) for people, organisations, places, dates or any other annotated entity type.

Each token gets a BIO tag: outside any mention, or the beginning or inside of a labelled one. The tagger is a
perceptron over `token_features`. It trains on the annotated texts, and uses all texts to learn which words are usually
lower case. Inference needs no shuffle, and identical texts get identical tags.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.operators.joins import broadcast_if_small, lookup_join
from carelake.operators.reshape import union_by_name
from carelake.operators.validation import collect_at_most
from carelake.runtime import materialize, register_pickle_by_value, working_folder
from carelake.sources.filesystem import Folder
from carelake.text.gazetteer import normalize_gazetteer
from carelake.text.name_swaps import NAME_TEMPLATES, NameTemplates, swapped_copies
from carelake.text.perceptron import (
    UNKNOWN,
    Perceptron,
    SequenceModel,
    fit_sequence_model,
)
from carelake.text.token_features import FEATURE_BITS, Tokens, excerpt_features, pieces
from carelake.text.tokens import occurrences, tokenize_alphanumeric

MAX_LABELS = 30
COMMON_VOCAB_SIZE = 200_000
# Label for negative examples: spans that look like a name but are not an entity.
NO_MENTION = ""

_METADATA_FILE = "tagger.json"
# Bounds task memory: each token in a block takes about 700 bytes.
_TOKENS_AT_ONCE = 200_000
# Approximate training example length. Texts are split between mentions, so a long text yields many examples.
_TOKENS_PER_EXAMPLE = 24
_EXAMPLE_SCHEMA = (
    "features array<int>, attributes binary, borrowed binary, tags array<int>"
)
# A token takes about two bytes on disk but is expensive to process, so use small row groups to balance tasks.
_TOKEN_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 2**20}


def build_transition_mask(labels: int) -> np.ndarray:
    """Return the allowed BIO transitions: tag 0 is outside, 2k + 1 begins label k, and 2k + 2 may only continue it."""
    prev_tag, next_tag = np.indices((2 * labels + 1,) * 2)
    return (
        (next_tag == 0)
        | (next_tag % 2 == 1)
        | (prev_tag == next_tag)
        | (prev_tag == next_tag - 1)
    )


def clean_annotations(
    texts: DataFrame,
    text_column: str = "text",
    marks_column: str = "marks",
    **extra_columns: Column,
) -> DataFrame:
    """Return rows with non-null `text` and `marks`, dropping duplicate, incomplete and out-of-bounds annotations.

    Any `extra_columns` are appended to the output.
    """

    def is_valid(annotation: Column) -> Column:
        in_bounds = (annotation["start"] > 0) & (
            annotation["start"].cast("long") + annotation["length"] <= F.col("size") + 1
        )
        return in_bounds & (annotation["length"] > 0) & annotation["label"].isNotNull()

    annotated = texts.select(text_column, marks_column, *extra_columns.values()).toDF(
        "text", "marks", *extra_columns
    )
    with_length = annotated.dropna(subset=["text", "marks"]).select(
        "*", F.explode(F.array(F.length("text"))).alias("size")
    )
    return with_length.select(
        "text",
        F.array_distinct(F.filter("marks", is_valid)).alias("marks"),
        *extra_columns,
    )


def find_common_words(
    texts: DataFrame, text_column: str = "text", size: int = COMMON_VOCAB_SIZE
) -> pa.Array:
    """Return the top `size` words by lower-case frequency, among those that are lower case at least 10% of the time."""
    words = F.regexp_extract_all(
        text_column, F.lit(r"(?<!\p{L})\p{L}{1,40}+(?!\p{L})"), 0
    )
    lowercase_count = F.sum(
        F.when(F.col("spelling") == F.lower("spelling"), F.col("occurrences"))
    )
    word_counts = occurrences(texts, words, "spelling").groupBy(
        F.lower("spelling").alias("word")
    )
    word_counts = word_counts.agg(
        lowercase_count.alias("lower"), F.sum("occurrences").alias("all")
    )
    top_words = (
        word_counts.where(10 * F.col("lower") >= F.col("all"))
        .orderBy(F.desc("lower"), "word")
        .limit(size)
    )
    return materialize(top_words).toArrow()["word"].combine_chunks()


def _materialize_tokens(annotated: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Tokenize `text` into `pieces` and write to a new folder. Return the stored rows and their token count."""
    tokenized = annotated.withColumn("pieces", pieces(F.col("text"))).drop("text")
    observation = Observation()
    tokenized.observe(
        observation, F.sum(F.size("pieces")).alias("tokens")
    ).write.options(**_TOKEN_WRITE_OPTIONS).parquet(folder)
    return (
        annotated.sparkSession.read.schema(tokenized.schema).parquet(folder),
        observation.get["tokens"] or 0,
    )


def _iter_token_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """Yield rows and their tokens in blocks of bounded token count. A text is never split across blocks."""
    block_ids = np.cumsum(batch["pieces"].value_lengths().to_numpy()) // _TOKENS_AT_ONCE
    for offset, count in zip(
        *np.unique(block_ids, return_index=True, return_counts=True)[1:]
    ):
        rows = batch.slice(offset, count)
        yield rows, Tokens.of(rows["pieces"])


def _encode_bio_tags(
    tokens: Tokens,
    annotations: pa.Array,
    labels: Sequence[str],
    unknown_mask: np.ndarray,
) -> np.ndarray:
    """Convert annotations to one BIO tag per token. An annotation covers every token it overlaps.

    Among overlapping annotations the earliest wins, then the longest. Unannotated tokens are tagged as outside, or as
    `UNKNOWN` where `unknown_mask` is set.
    """
    (starts, ends, text_starts), flat_annotations = (
        tokens.bounds(),
        annotations.flatten(),
    )
    text_indices = pc.list_parent_indices(annotations).to_numpy()
    label_ids = pc.index_in(
        flat_annotations.field("label"), pa.array([*labels, NO_MENTION])
    )
    span_starts = (
        text_starts[text_indices] + flat_annotations.field("start").to_numpy() - 1
    )
    span_ends = np.minimum(
        span_starts + flat_annotations.field("length").to_numpy(),
        text_starts[text_indices + 1],
    )
    spans = zip(
        np.searchsorted(ends, span_starts, "right"),
        np.searchsorted(starts, span_ends),
        label_ids.to_numpy(),
    )
    tags = np.zeros(len(starts), np.int32)
    for start, stop, label_id in sorted(
        spans, key=lambda span: (span[0], -span[1], span[2])
    ):
        if start < stop and not tags[start]:
            tags[start], tags[start + 1 : stop] = 2 * label_id + 1, 2 * label_id + 2
    tags[unknown_mask & (tags == 0)] = UNKNOWN
    tags[tags > 2 * len(labels)] = 0
    return tags


def _build_training_examples(
    labels: Sequence[str], common: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, tokens in (
        block for batch in batches for block in _iter_token_blocks(batch)
    ):
        unknown_mask = (
            np.repeat(rows["is_hint"].to_numpy(zero_copy_only=False), tokens.lengths)
            & tokens.may_be_named()
        )
        tags = _encode_bio_tags(tokens, rows["marks"], labels, unknown_mask)
        positions = np.arange(len(tags)) - np.repeat(
            tokens.offsets[:-1], tokens.lengths
        )
        split_points = np.union1d(
            tokens.offsets,
            np.flatnonzero(
                (positions % _TOKENS_PER_EXAMPLE == 0) & (np.roll(tags, 1) == 0)
            ),
        )
        examples = pa.record_batch(
            {
                **tokens.excerpts(common, split_points),
                "tags": pa.ListArray.from_arrays(split_points, tags),
            }
        )
        # Deduplicate within the block so that a heavily repeated passage does not skew the task that gets its shard.
        key_columns = (
            examples[name].to_numpy(zero_copy_only=False)
            for name in ("attributes", "borrowed", "tags")
        )
        distinct_rows = {
            tuple(map(bytes, values)): row
            for row, values in enumerate(zip(*key_columns))
        }
        keep_mask = np.isin(np.arange(len(examples)), list(distinct_rows.values()))
        keep_ranges = np.flatnonzero(
            np.diff(keep_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        if distinct_rows:
            yield pa.concat_batches(
                [examples[start:stop] for start, stop in keep_ranges.tolist()]
            )


def _predict_mentions(
    labels: Sequence[str], common: pa.Array, model: SequenceModel, texts: pa.Array
) -> pa.Array:
    predictions = []
    for _, tokens in _iter_token_blocks(pa.record_batch({"pieces": texts})):
        tags, (starts, _, text_starts) = (
            model.decode(tokens.features(common), tokens.lengths),
            tokens.bounds(),
        )
        begin_indices = np.flatnonzero(tags % 2)
        names = tokens.spelled(tags > 0, tags % 2 == 1)
        offsets = np.searchsorted(begin_indices, tokens.offsets)
        fields = {
            "entity": names,
            "label": pa.array(labels, pa.string()).take(tags[begin_indices] // 2),
            "start": (
                starts[begin_indices]
                - np.repeat(text_starts[:-1], np.diff(offsets))
                + 1
            ).astype(np.int32),
            "length": pc.utf8_length(names),
        }
        predictions.append(
            pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())
        )
    return pa.concat_arrays(predictions)


@dataclass(frozen=True)
class EntityTagger:
    """A trained NER tagger: its labels, the common words that are not names even if capitalised, and its weights."""

    labels: Sequence[str]
    common_words: pa.Array
    model: SequenceModel

    @classmethod
    def train(
        cls,
        texts: DataFrame,
        text_column: str = "text",
        marks_column: str = "marks",
        learner: Perceptron = Perceptron(),
        hints: DataFrame | None = None,
        name_shapes: NameTemplates = NAME_TEMPLATES,
    ) -> "EntityTagger":
        """Train on every text with non-null annotations; an empty list means that the text has no mentions.

        An annotation has a `start` (1-based, in code points), a `length` and a `label`. Annotations that have a null
        field or are out of bounds are ignored, and more than `MAX_LABELS` labels is an error. A tagger trained without
        any annotations predicts no mentions.

        `hints` are additional, partially annotated rows of `text` and `marks`, as from `annotate_with_gazetteer`. Their
        unannotated capitalised words and numbers are treated as unknown.

        Labels in `name_shapes` also get augmented training data from `swapped_copies`. Pass `{}` to disable this.
        """
        annotated = clean_annotations(texts, text_column, marks_column)
        annotated = union_by_name(
            [annotated, swapped_copies(annotated, name_shapes, learner.seed)]
        ).withColumn("is_hint", F.lit(False))
        corpus = texts.select(F.col(text_column).alias("text"))
        if hints is not None:
            annotated = union_by_name(
                [
                    annotated,
                    clean_annotations(hints)
                    .where(F.size("marks") > 0)
                    .withColumn("is_hint", F.lit(True)),
                ]
            )
            corpus = union_by_name([corpus, hints.select("text")])
        with working_folder(texts.sparkSession, "marked-tokens") as folder:
            annotated, token_count = _materialize_tokens(annotated, folder)
            label_rows = collect_at_most(
                annotated.select(F.explode("marks.label")).distinct(),
                MAX_LABELS,
                "labels",
            )
            labels = sorted(label for (label,) in label_rows if label != NO_MENTION)
            common_words = find_common_words(corpus)
            examples = annotated.where(F.lit(bool(labels))).mapInArrow(
                partial(_build_training_examples, labels, common_words), _EXAMPLE_SCHEMA
            )
            transition_mask = build_transition_mask(len(labels))
            stored_columns = ("attributes", "borrowed")
            model = fit_sequence_model(
                examples,
                2**FEATURE_BITS,
                transition_mask,
                learner,
                token_count,
                stored_columns,
                excerpt_features,
            )
        return cls(labels, common_words, model)

    def adapted_to(self, texts: DataFrame, text_column: str = "text") -> "EntityTagger":
        """Return a copy with another corpus's common words added, so sentence-initial ones are not read as names."""
        combined_words = pa.concat_arrays(
            [self.common_words, find_common_words(texts, text_column)]
        )
        return replace(self, common_words=pc.unique(combined_words))

    def mentions(self, text: Column) -> Column:
        """Return a text's mentions in order: `entity` as written, `label`, `start` and `length`. Null text has none."""
        predict = partial(_predict_mentions, self.labels, self.common_words, self.model)

        @F.arrow_udf(
            "array<struct<entity: string, label: string, start: int, length: int>>"
        )
        def predict_udf(texts: pa.Array) -> pa.Array:
            return predict(texts)

        # Spark would inline a deterministic UDF into any filter on its output, and so evaluate it twice.
        return predict_udf.asNondeterministic()(pieces(text))

    def tag(self, texts: DataFrame, key: str, text_column: str = "text") -> DataFrame:
        """Return one row per mention: the text's `key`, a 1-based `mention_no`, and the fields of `mentions`."""
        predictions = texts.select(
            F.col(key).alias("key"), self.mentions(F.col(text_column)).alias("mentions")
        )
        exploded = predictions.select("key", F.posexplode("mentions"))
        return exploded.select(
            F.col("key").alias(key), (F.col("pos") + 1).alias("mention_no"), "col.*"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the tagger to a new folder. The metadata file is written last, so a partial save cannot be loaded."""
        features, tags = np.nonzero(self.model.weights)
        weights = pa.table(
            {
                "feature": features,
                "tag": tags,
                "weight": self.model.weights[features, tags],
            }
        )
        spark.createDataFrame(weights).write.parquet(f"{folder}/weights")
        spark.createDataFrame(pa.table({"word": self.common_words})).write.parquet(
            f"{folder}/common_words"
        )
        Folder(spark, folder).create_file(
            _METADATA_FILE, json.dumps({"labels": list(self.labels)})
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EntityTagger":
        """Load a tagger written by `save`."""
        labels = json.loads(Folder(spark, folder).read_file(_METADATA_FILE))["labels"]
        transition_mask = build_transition_mask(len(labels))
        sparse_weights = spark.read.parquet(f"{folder}/weights").toArrow()
        weights = np.zeros(
            (2**FEATURE_BITS + len(transition_mask), len(transition_mask)), np.float32
        )
        weights[
            sparse_weights["feature"].to_numpy(), sparse_weights["tag"].to_numpy()
        ] = sparse_weights["weight"].to_numpy()
        common_words = (
            spark.read.parquet(f"{folder}/common_words")
            .toArrow()["word"]
            .combine_chunks()
        )
        return cls(labels, common_words, SequenceModel(weights, transition_mask))


def apply_gazetteer_labels(mentions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Relabel mentions that match a gazetteer of `name` and `label`. A name with several labels gets the minimum."""
    entries = (
        normalize_gazetteer(gazetteer)
        .groupBy(F.col("entity").alias("_name"))
        .agg(F.min("label").alias("_listed"))
    )
    with_join_key = mentions.withColumn(
        "_name", F.array_join(tokenize_alphanumeric("entity"), " ")
    )
    joined = lookup_join(with_join_key, broadcast_if_small(entries), ["_name"])
    return joined.withColumn("label", F.coalesce("_listed", "label")).select(
        *mentions.columns
    )


register_pickle_by_value(__name__)
