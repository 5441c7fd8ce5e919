"""Select high-quality documents by importance resampling.

The target text and the raw corpus are each modelled as a bag of hashed n-grams. A document's importance weight is the
ratio of its probabilities under the two models. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to their weights (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023).
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import (
    stored,
    sum_over_partitions,
    sanitize_text,
    deterministic_uniform,
    temp_column_name,
    map_text_blocks,
)
from carelake.llm.words import (
    Words,
    strings_to_buffers,
    extend_hashes,
    hash_strings,
    lengths_to_offsets,
    split_words,
    strings_from_buffers,
    sum_segments,
    iter_text_blocks,
    hash_bucket_ids,
)
from carelake.operators.joins import broadcast_if_small, lookup_join
from carelake.operators.ordering import add_global_row_number

_LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(128, 256))
_BYTE_TO_SHAPE = bytes.maketrans(
    _LOWERCASE_BYTES + (string.ascii_uppercase + string.digits).encode(),
    b"a" * len(_LOWERCASE_BYTES) + b"A" * 26 + b"0" * 10,
)
_TEXT_START, _REPEATED_WORD = 0, 1


def _get_word_shapes(words: pa.Array) -> pa.Array:
    """Return each word's case and punctuation pattern with runs collapsed, e.g. "Hello!!" becomes "Aa!"."""
    data, offsets = strings_to_buffers(words)
    char_classes = np.frombuffer(_BYTE_TO_SHAPE, np.uint8)[data]
    is_run_start = char_classes != np.roll(char_classes, 1)
    is_run_start[offsets[offsets < len(data)]] = True
    return strings_from_buffers(
        char_classes[is_run_start],
        lengths_to_offsets(sum_segments(is_run_start, offsets)),
        pa.large_binary(),
    )


def _hash_ngrams(words: Words, bits: int) -> Iterator[np.ndarray]:
    """Yield four arrays with one bucket id per word occurrence: word unigrams and bigrams, then those of word shapes.

    A word that repeats the previous word gets a reserved shape. Unlike rare words, shapes stay informative no matter
    how many n-grams collide in a bucket.
    """
    shapes = _get_word_shapes(words.distinct).dictionary_encode()
    shape_hashes = (~hash_strings(shapes.dictionary))[shapes.indices.to_numpy()][
        words.codes
    ]
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    text_starts = words.offsets[words.offsets < len(words.codes)]

    def lag(hashes: np.ndarray) -> np.ndarray:
        shifted = np.roll(hashes, 1)
        shifted[text_starts] = _TEXT_START
        return shifted

    shape_hashes[word_hashes == lag(word_hashes)] = _REPEATED_WORD
    for hashes in (word_hashes, shape_hashes):
        yield hash_bucket_ids(hashes, bits)
        yield hash_bucket_ids(extend_hashes(lag(hashes), hashes), bits)


def count_ngrams(docs: DataFrame, text_column: str, bits: int) -> np.ndarray:
    """Count the n-grams in each of `2 ** bits` hash buckets, over the full text of every document."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for texts in (
            block for batch in batches for block in iter_text_blocks(batch[0])
        ):
            for buckets in _hash_ngrams(split_words(texts), bits):
                yield np.bincount(buckets, minlength=2**bits)[:, None]

    return sum_over_partitions(
        docs.select(sanitize_text(text_column).alias("text")),
        count_partition,
        (2**bits, 1),
    )[:, 0]


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    def weigh(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's count of words containing a letter or digit, and the sum of its n-gram log ratios."""
        words = split_words(texts)
        bits = len(self.log_ratios).bit_length() - 1
        word_log_ratios = sum(
            self.log_ratios.take(buckets) for buckets in _hash_ngrams(words, bits)
        )
        is_word = pc.match_substring_regex(words.distinct, r"[\pL\pN]").to_numpy(
            zero_copy_only=False
        )
        return [
            sum_segments(is_word[words.codes], words.offsets),
            sum_segments(word_log_ratios, words.offsets),
        ]


def fit_importance_model(
    target: DataFrame,
    raw: DataFrame,
    text_column: str = "text",
    bits: int = 16,
    pseudo_count: float = 10.0,
) -> ImportanceModel:
    """Fit the model on the full n-gram counts of both tables. If either has no words, every ratio is 1.

    Both distributions are smoothed with the same uniform mixture weight, equivalent to `pseudo_count` n-grams per
    bucket of the target. Rare n-grams therefore have little effect in either direction, regardless of table sizes.
    """
    target_counts, raw_counts = (
        count_ngrams(docs, text_column, bits) for docs in (target, raw)
    )
    if not raw_counts.any():
        return ImportanceModel(np.zeros(2**bits))
    expected_counts = raw_counts * target_counts.sum() / raw_counts.sum()
    return ImportanceModel(
        np.log((target_counts + pseudo_count) / (expected_counts + pseudo_count))
    )


def add_importance_weights(
    docs: DataFrame, model: ImportanceModel, text_column: str = "text"
) -> DataFrame:
    """Add `n_words`, the text's total `log_weight` and its per-word average `log_ratio`. All are 0 for an empty text."""
    weighted = map_text_blocks(
        docs, text_column, model.weigh, "n_words long, log_weight double"
    )
    return weighted.withColumn(
        "log_ratio", F.col("log_weight") / F.greatest("n_words", F.lit(1))
    )


def gumbel_top_k(
    df: DataFrame, log_weight: Column, row_key: Column, k: int, seed: int = 0
) -> DataFrame:
    """Add `sample_key`, the log weight plus Gumbel noise, and `selected`, which flags the top `k` keys.

    The noise is derived from a hash of `row_key`. Rows tied with the k-th, such as its duplicates, are also selected.
    Rows with a null weight are never selected. The k-th key is found by a distributed sort of only the keys, so `k` can
    be any fraction of the table.
    """
    key = F.col("sample_key")
    keyed = df.withColumn(
        "sample_key",
        log_weight - F.log(-F.log(deterministic_uniform(row_key, seed=seed))),
    )
    ranked = add_global_row_number(
        keyed.select(key).dropna(),
        [key.desc(), F.monotonically_increasing_id()],
        "rank",
    )
    cutoff = ranked.where(F.col("rank") < k).agg(F.min(key)).first()[0]
    return keyed.withColumn("selected", F.coalesce(key >= cutoff, F.lit(False)))


def find_ratio_threshold(ratios: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the midpoint of the thresholds that misclassify the fewest labelled rows, or -inf if a class is missing."""
    if is_positive.all() or not is_positive.any():
        return -np.inf
    values, inverse = np.unique(ratios, return_inverse=True)
    # Threshold i rejects the i lowest values. Each rejected positive adds an error; each rejected negative removes one.
    errors = lengths_to_offsets(
        np.bincount(inverse, np.where(is_positive, 1, -1)).astype(np.int64)
    )[:-1]
    best = np.flatnonzero(errors == errors.min())
    return float(values[best[0] - 1] + values[best[-1]]) / 2 if best[0] else -np.inf


def _identity(id_column: str, text_column: str) -> Column:
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def _resample(docs: DataFrame, labels: DataFrame, config: "Resampling") -> DataFrame:
    texts = docs.select(
        F.col(config.id_column).alias("id"), F.col(config.text_column).alias("text")
    )
    doc_labels = labels.select(
        F.col(config.id_column).alias("id"),
        (F.col(config.label_column) == 1).alias("good"),
    )
    doc_labels = doc_labels.dropna().groupBy("id").agg(F.bool_and("good").alias("good"))
    doc_labels = doc_labels.orderBy(
        deterministic_uniform(F.col("id"), seed=config.seed), "id"
    ).limit(config.max_labelled)
    doc_labels = F.broadcast(stored(doc_labels, "quality-labels"))

    model = fit_importance_model(texts.join(doc_labels, "id").where("good"), texts)
    weighted = add_importance_weights(
        texts.withColumn("identity", _identity("id", "text")), model
    )
    weighted = stored(weighted.drop("text"), "importance-weights")

    k = config.sample_size
    has_words = F.col("n_words") > 0
    log_weight = (
        F.col("log_weight")
        if config.passage_words is None
        else F.col("log_ratio") * config.passage_words
    )
    if k is None:
        examples = (
            weighted.where(has_words).join(doc_labels, "id").groupBy("id", "good")
        )
        examples = examples.agg(F.min("log_ratio").alias("ratio")).toArrow()
        threshold = find_ratio_threshold(
            examples["ratio"].to_numpy(), examples["good"].to_numpy()
        )
        k = weighted.where(has_words & (F.col("log_ratio") >= threshold)).count()
    return gumbel_top_k(
        weighted, F.when(has_words, log_weight), F.col("identity"), k, config.seed
    )


@dataclass(frozen=True)
class Resampling:
    """Resamples a corpus towards the distribution of its positively labelled documents.

    A document is positive if all of its labels are 1; null labels and ids are ignored. The target model is fitted on
    the positives in a random sample of at most `max_labelled` labelled ids, and the raw model on all documents.
    `sample_size` defaults to the number of documents whose per-word log ratio reaches the threshold that best separates
    the sampled positives from the negatives. A clean corpus is therefore retained in full, as is one that lacks
    positive or negative labels. Texts with no letters or digits (null, empty or only punctuation) are never selected.

    The weight is computed over the full text, so small samples favour long texts. Setting `passage_words` normalizes
    for length: each text's log weight becomes its per-word average multiplied by `passage_words`.
    """

    sample_size: int | None = None
    passage_words: int | None = None
    max_labelled: int = 200_000
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    label_column: str = "quality"

    def decide(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return one row per document with its id, `n_words`, `log_ratio`, `log_weight`, `sample_key` and `kept`."""
        decisions = _resample(docs, labels, self).drop("identity")
        return decisions.withColumnsRenamed({"id": self.id_column, "selected": "kept"})

    def keep(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Filter `docs` to the selected documents, leaving their columns unchanged."""
        join_key = temp_column_name()
        rejected = (
            _resample(docs, labels, self)
            .where(~F.col("selected"))
            .select(F.col("identity").alias(join_key))
        )
        keyed = docs.withColumn(join_key, _identity(self.id_column, self.text_column))
        return lookup_join(
            keyed, broadcast_if_small(rejected.distinct()), [join_key], "left_anti"
        ).drop(join_key)
