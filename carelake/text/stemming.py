"""Corpus stemming. Spark tokenises and counts, and the stemmer runs only on distinct words."""

from collections.abc import Collection

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.runtime import register_pickle_by_value
from carelake.sources.tables import write_table
from carelake.sources.text_files import write_text_lines
from carelake.text.pages import take_first_words
from carelake.text.porter import stem
from carelake.text.tokens import (
    STOP_WORDS,
    occurrences,
    explode_words,
    remove_stop_words,
    words,
)


def _stem_words(tokens: pa.Array) -> pa.Array:
    return pa.array(map(stem, tokens.to_pylist()), pa.string())


def _stem_words_deduplicated(tokens: pa.Array) -> pa.Array:
    """Stem a batch of tokens, calling the stemmer once per distinct token."""
    encoded = tokens.dictionary_encode()
    return _stem_words(encoded.dictionary).take(encoded.indices)


def _stem_texts(texts: pa.Array) -> pa.Array:
    """Stem the space-separated tokens in each text."""
    tokens = pc.split_pattern(texts, " ")
    stems = _stem_words_deduplicated(tokens.flatten())
    return pc.binary_join(pa.ListArray.from_arrays(tokens.offsets, stems), " ")


def build_stem_vocabulary(documents: DataFrame) -> DataFrame:
    """Return one row per distinct word with its stem, its count, and the total count of all words with that stem."""
    word_counts = occurrences(documents, words("text"), "word")
    stemmed = word_counts.select(
        "word", F.arrow_udf(_stem_words, "string")("word").alias("stem"), "occurrences"
    )
    # Words that share a stem differ only by the algorithm's fixed set of suffixes, so window partitions stay small.
    return stemmed.withColumn(
        "stem_occurrences", F.sum("occurrences").over(Window.partitionBy("stem"))
    )


def explode_words_with_stems(texts: DataFrame, key: str) -> DataFrame:
    """Return the output of `explode_words` with an added `stem` column. Requires no shuffle."""
    return explode_words(texts, key).withColumn(
        "stem", F.arrow_udf(_stem_words_deduplicated, "string")("word")
    )


def stemmed_texts(
    texts: DataFrame, key: str, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Remove stop words from each `text` and return its token count and its stems in order. Requires no shuffle."""
    filtered = texts.withColumn("tokens", remove_stop_words(words("text"), stop_words))
    joined = filtered.select(
        key,
        F.size("tokens").alias("n_tokens"),
        F.array_join("tokens", " ").alias("kept"),
    )
    return joined.select(
        key, "n_tokens", F.arrow_udf(_stem_texts, "string")("kept").alias("stemmed")
    )


def run_stemming(
    texts: DataFrame,
    key: str,
    output: str,
    word_limit: int | None = None,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Stem `texts`, e.g. from `extract_paragraph_texts` or `read_whole_texts`, and return the persisted result.

    Writes the `extracted_texts` and `stemmed_texts` tables to `output`, and also exports the latter as text files.
    """
    truncated = texts.select(
        key, F.array_join(take_first_words("text", word_limit), " ").alias("text")
    )
    stems = stemmed_texts(
        write_table(truncated, output, "extracted_texts"), key, stop_words
    )
    persisted = write_table(stems, output, "stemmed_texts")
    write_text_lines(
        persisted, key, "stemmed", f"{output}/stemmed_texts.txt", mode="overwrite"
    )
    return persisted


register_pickle_by_value(__name__)
