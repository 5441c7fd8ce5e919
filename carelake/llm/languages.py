"""Word-level language identification, giving code-switched documents language spans as well as a primary language."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import (
    top_k_by_count,
    stored,
    sum_over_partitions,
    sanitize_text,
    deterministic_uniform,
    map_text_blocks,
)
from carelake.llm.word_crf import WordCrf, has_letters, extract_letter_words
from carelake.llm.words import (
    BLOCK_BYTES,
    COUNTING_BLOCK_BYTES,
    lengths_to_offsets,
    positions_in_segments,
    sum_segments,
    iter_text_blocks,
)
from carelake.operators.dedupe import keep_first_n
from carelake.runtime import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 250
_SHARD_BYTES_PER_LANGUAGE = 2**19
_SPANS_SCHEMA = "array<struct<lang: string, first_word: long, last_word: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: its languages, their priors (shares of the labelled documents) and the CRF that labels words."""

    languages: Sequence[str]
    shares: np.ndarray
    field: WordCrf | None

    def label(self, texts: pa.Array) -> list:
        """Return the primary language, its score and the language spans for each text."""
        all_words = extract_letter_words(texts)
        letter_mask = has_letters(all_words)
        words = all_words.where(letter_mask)
        positions = positions_in_segments(all_words.lengths)[letter_mask]
        posteriors, _ = self.field.marginals(words, self.shares)
        expected_counts = sum_segments(posteriors, words.offsets)
        language_names = pa.array([*self.languages, UNDETERMINED])
        predictions = language_names.take(
            np.where(words.lengths > 0, expected_counts.argmax(1), len(self.languages))
        )
        scores = expected_counts.max(1) / np.where(
            words.lengths > 0, expected_counts.sum(1), 1
        )

        labels = posteriors.argmax(1)
        is_span_start = (positions_in_segments(words.lengths) == 0) | (
            labels != np.roll(labels, 1)
        )
        columns = [
            language_names.take(labels[is_span_start]),
            positions[is_span_start],
            positions[np.roll(is_span_start, -1)],
        ]
        spans = pa.StructArray.from_arrays(columns, ["lang", "first_word", "last_word"])
        return [
            predictions,
            scores,
            pa.ListArray.from_arrays(
                lengths_to_offsets(sum_segments(is_span_start, words.offsets)), spans
            ),
        ]


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed from each document's full text only. Requires no shuffle.

    The forward-backward algorithm gives per-language probabilities for every word that contains a letter. `lang_pred`
    is the language with the highest expected word count, with ties broken alphabetically, and `score` is its fraction
    of the total. `spans` lists runs of consecutive words with the same most likely language, as 0-based indices into
    the whitespace-separated words. Null texts and texts without letters get 'und', a score of 0 and no spans, as do
    all texts if the model has no languages.
    """
    if not model.languages:
        default_columns = {
            "lang_pred": F.lit(UNDETERMINED),
            "score": F.lit(0.0),
            "spans": F.array().cast(_SPANS_SCHEMA),
        }
        return docs.withColumns(default_columns)
    # Memory usage is proportional to words * languages, so use smaller blocks when there are more languages.
    block_bytes = BLOCK_BYTES * 8 // max(4, len(model.languages))
    schema = f"lang_pred string, score double, spans {_SPANS_SCHEMA}"
    return map_text_blocks(docs, text_column, model.label, schema, block_bytes)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in pc.unique(batch["label"]):
            for texts in iter_text_blocks(
                batch["text"].filter(pc.equal(batch["label"], label)),
                COUNTING_BLOCK_BYTES,
            ):
                word_counts = extract_letter_words(texts).counted()
                yield word_counts.append_column(
                    "label", pa.repeat(label, len(word_counts))
                )


def _build_lexicons(
    labelled_df: DataFrame, num_languages: int, lexicon_size: int
) -> list[pa.Array]:
    """Return each language's most frequent words of up to 64 bytes, counted over all of its documents."""
    partial_counts_df = labelled_df.mapInArrow(
        _count_words, "word string, count long, label int"
    )
    short_words_df = partial_counts_df.where(F.octet_length("word").between(1, 64))
    word_counts_df = short_words_df.groupBy("label", "word").agg(
        F.sum("count").alias("count")
    )
    top_words = top_k_by_count(
        stored(word_counts_df, "word-counts"), "word", lexicon_size, "label"
    )
    return [
        top_words["word"].filter(pc.equal(top_words["label"], label)).combine_chunks()
        for label in range(num_languages)
    ]


def _sample_examples(
    labelled_df: DataFrame,
    doc_counts: np.ndarray,
    examples_per_language: int,
    seed: int,
) -> DataFrame:
    """Randomly sample up to `examples_per_language` distinct full texts per language."""
    # Downsample to about 4x the target first, so the final selection stays cheap regardless of corpus size.
    fraction = F.lit((4 * examples_per_language / doc_counts).tolist())[F.col("label")]
    sampled_df = labelled_df.withColumn(
        "draw", deterministic_uniform(F.col("text"), seed=seed)
    ).where(F.col("draw") < fraction)
    return keep_first_n(
        sampled_df.distinct(), ["label"], ["draw", "text"], examples_per_language
    )


def _fit_shards(
    field: WordCrf, steps: int, seed: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Train on all words of each shard and yield the parameters weighted by word count, with the count as a last row."""
    for batch in batches:
        words = extract_letter_words(batch["text"])
        words = words.where(has_letters(words))
        trained_crf = field.trained_on(
            words, batch["label"].to_numpy(), steps, np.random.default_rng(seed)
        )
        yield len(words.codes) * np.vstack(
            [trained_crf.parameters(), np.ones(len(field.lexicons))]
        )


def _fit_crf(
    examples_df: DataFrame, lexicons: list[pa.Array], passes: int, steps: int, seed: int
) -> WordCrf:
    """Fit the CRF by parameter averaging: each pass trains all shards from the same weights and averages the results."""
    crf = WordCrf.untrained(lexicons)
    total_bytes = examples_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = total_bytes // (_SHARD_BYTES_PER_LANGUAGE * len(lexicons)) + 1
    sharded_df = materialize(
        examples_df.repartition(num_shards, "draw").sortWithinPartitions(
            "draw", "label"
        )
    )
    shape = len(crf.parameters()) + 1, len(lexicons)
    for pass_idx in range(passes):
        weighted_sums = sum_over_partitions(
            sharded_df, partial(_fit_shards, crf, steps, [seed, pass_idx]), shape
        )
        crf = crf.with_parameters(weighted_sums[:-1] / np.maximum(weighted_sums[-1], 1))
    return crf


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    examples_per_language: int = 1000,
    lexicon_words: int = 1000,
    passes: int = 2,
    steps: int = 30,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the documents with a non-null language. Raises ValueError for more than `MAX_LANGUAGES` languages.

    Language priors and lexicons are computed over all labelled documents. The CRF weights are fitted on a bounded
    sample of at most `examples_per_language` full texts per language. Each of the `passes` covers every word in the
    sample, and repeats a small sample until it has run `steps` training steps.
    """
    language = F.col(language_column).cast("string")
    labelled_df = docs.where(language.isNotNull()).select(
        language.alias("language"), sanitize_text(text_column).alias("text")
    )
    counts_by_language = dict(
        sorted(
            labelled_df.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
        )
    )
    if len(counts_by_language) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} holds more than {MAX_LANGUAGES} languages")
    languages = list(counts_by_language)
    doc_counts = np.array(list(counts_by_language.values()))
    if not languages:
        return LanguageModel(languages, doc_counts, None)

    label = F.array_position(F.lit(languages), F.col("language")).cast("int") - 1
    labelled_df = labelled_df.select(label.alias("label"), "text")
    with scratch_scope(docs.sparkSession, "language-fit"):
        lexicons = _build_lexicons(labelled_df, len(languages), lexicon_words)
        examples_df = stored(
            _sample_examples(labelled_df, doc_counts, examples_per_language, seed),
            "examples",
        )
        crf = _fit_crf(examples_df, lexicons, passes, steps, seed)
    return LanguageModel(languages, doc_counts / doc_counts.sum(), crf)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents, unchanged, whose primary language accounts for at least `min_score` of the words.

    Texts without letters are dropped. If the model has no languages, nothing can be scored and all rows are kept.
    """
    if not model.languages:
        return docs
    scored_df = identify_languages(
        docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text")), model
    )
    return scored_df.where(
        (F.size("spans") > 0) & (F.col("score") >= min_score)
    ).select("row.*")
