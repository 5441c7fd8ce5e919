"""Word shingle hashing, and prefix filtering on rare shingles to find near-duplicate candidates."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.frames import stored, map_text_blocks
from carelake.llm.words import (
    Words,
    extend_hashes,
    hash_strings,
    lengths_to_offsets,
    positions_in_segments,
    split_words,
)
from carelake.operators.joins import lookup_join
from carelake.operators.split_join import count_key_frequencies, lookup_array_keys


def shingle_words(words: Words, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word codes per shingle position, and the shingle count of each text.

    A non-empty text with fewer than `size` words yields one shingle, padded with the code `len(words.distinct)`.
    """
    counts = np.where(words.lengths > 0, np.maximum(words.lengths - size + 1, 1), 0)
    padded = np.insert(
        words.codes, np.repeat(words.offsets[1:], size - 1), len(words.distinct)
    )
    starts = np.repeat(
        words.offsets[:-1] + (size - 1) * np.arange(len(counts)), counts
    ) + positions_in_segments(counts)
    return [padded[position:].take(starts) for position in range(size)], counts


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every lowercased word shingle, and each text's shingle count, including duplicates."""
    words = split_words(pc.utf8_lower(texts))
    columns, counts = shingle_words(words, size)
    word_hashes = np.append(hash_strings(words.distinct), np.uint64(0))
    hashes = np.zeros(counts.sum(), np.uint64)
    for codes in columns:
        hashes = extend_hashes(hashes, word_hashes.take(codes))
    return hashes, counts


def group_by_rare_shingles(texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """Assign a shared `family` ID to each group of `node`s whose `text`s may reach the Jaccard `threshold`.

    Texts that similar share all but a few shingles, so with shingles sorted by ascending document frequency, their
    prefixes must overlap (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Families are the connected components
    formed by shared prefix shingles. Texts that only share a common passage get no family.
    """

    def hash_block(block: pa.Array) -> list[pa.Array]:
        hashes, counts = shingle_hashes(block, size)
        return [
            pa.ListArray.from_arrays(lengths_to_offsets(counts), hashes.view(np.int64))
        ]

    shingle_sets = map_text_blocks(
        texts.select("node", "text"), "text", hash_block, "shingles array<long>"
    )
    shingle_sets = stored(
        shingle_sets.select("node", F.array_distinct("shingles").alias("shingles")),
        "shingle-sets",
    )
    doc_frequencies = stored(
        count_key_frequencies(shingle_sets, "shingles"), "shingle-counts"
    )
    shared_shingles = doc_frequencies.where(F.col("count") > 1).withColumnRenamed(
        "count", "value"
    )
    with_frequencies = lookup_array_keys(
        shingle_sets, "shingles", shared_shingles, "holders", demand=doc_frequencies
    )

    prefix_length = (
        F.size("shingles") - F.floor(threshold * F.size("shingles")).cast("int") + 1
    )
    prefixes = with_frequencies.select(
        "node",
        F.inline(
            F.slice(F.sort_array(F.arrays_zip("holders", "shingles")), 1, prefix_length)
        ),
    )
    prefixes = stored(
        prefixes.dropna(subset="holders").select(
            "node", F.col("shingles").alias("shingle")
        ),
        "rare-shingles",
    )
    min_nodes = prefixes.groupBy("shingle").agg(F.min("node").alias("first"))
    components = connected_components(
        lookup_join(prefixes, min_nodes, ["shingle"], "inner"), "node", "first"
    )
    return components.withColumnRenamed("component", "family")
