"""Exact counts of a corpus's frequent words and phrases, level by level.

The corpus is tokenised once, into blocks of bounded size. Frequent words get ids in order of frequency, and pairs of
neighbouring ids are counted in tiles. The frequent pairs get such ids in turn. Two neighbouring pairs make a phrase of
three words, so the same counting gives the next level, and so on. A phrase is never more frequent than its parts, so
nothing frequent is lost.

No dictionary is collected or broadcast. A block counts its own items and deals them by hash to shards, one parcel
each. A shard adds up its parcels, ranks its frequent items, and answers each block with their ids. However hot an item
is, it takes one entry per block. Shards hold like mixes of items, so interleaving their ranks orders the ids by
frequency closely enough for the tiles, without a global sort.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import apply_per_group, stored
from carelake.llm.pair_tiles import count_pairs
from carelake.llm.words import (
    BLOCK_BYTES,
    strings_to_buffers,
    extend_hashes,
    hash_strings,
    lengths_to_offsets,
    positions_in_segments,
    strings_from_buffers,
    sum_segments,
    iter_text_blocks,
    hash_bucket_ids,
)

# The bytes that part words, and those that no phrase crosses.
_SPACES, _BREAKS = b" \t", b".,;:!?\n\v\f\r"
# Stands in a block for a break, and for an item that is too rare to be part of a frequent phrase.
_SEPARATOR_ID = -1
_WORD_BLOCKS_SCHEMA = "lang string, n_words long, words array<string>, numbers binary"
_ID_BLOCKS_SCHEMA = "block long, lang string, numbers binary"


def _compress_ids(numbers: np.ndarray) -> bytes:
    """A block's numbers, compressed byte plane by byte plane. Most are small, so they take about two bytes each."""
    return zstandard.compress(
        (numbers - _SEPARATOR_ID)
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)
        .T.tobytes(),
        1,
    )


def _decompress_ids(block: pa.Table) -> np.ndarray:
    planes = np.frombuffer(
        zstandard.decompress(block["numbers"][0].as_py()), np.uint8
    ).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel() + _SEPARATOR_ID


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words with A-Z in lower case, and the texts as codes of those, with a gap at each break."""
    data, offsets = strings_to_buffers(pc.ascii_lower(texts))
    in_word = ~np.isin(np.arange(256), list(_SPACES + _BREAKS))[data]
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[:-1] & in_word[1:]
    continues[offsets] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    lasts = np.flatnonzero(in_word & ~continues[1:])
    words = strings_from_buffers(
        data[in_word], lengths_to_offsets(lasts + 1 - starts)
    ).dictionary_encode()
    breaks = np.append(
        np.flatnonzero(np.isin(np.arange(256), list(_BREAKS))[data]), offsets
    )
    return words.dictionary, np.insert(
        words.indices.to_numpy(),
        np.unique(np.searchsorted(starts, breaks)),
        _SEPARATOR_ID,
    )


def _build_word_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """One row per block of whole texts in one language."""
    for batch in batches:
        by_language = batch.sort_by("lang")
        for start, stop in pairwise(
            [0, *pc.run_end_encode(by_language["lang"]).run_ends.to_pylist()]
        ):
            for texts in iter_text_blocks(by_language["text"][start:stop], block_bytes):
                words, codes = _tokenise(texts)
                columns = {
                    "lang": by_language["lang"].take([start]),
                    "n_words": [np.count_nonzero(codes != _SEPARATOR_ID)],
                    "words": pa.ListArray.from_arrays(
                        [0, len(words)], words.cast(pa.string())
                    ),
                    "numbers": [_compress_ids(codes)],
                }
                yield pa.record_batch(columns)


@dataclass(frozen=True)
class _Tally:
    """Distinct `items` with their counts, and the `codes` that say which of them each counted thing was, if any."""

    items: pa.RecordBatch
    codes: np.ndarray

    def dealt(self, hashes: np.ndarray, shards: int) -> tuple["_Tally", np.ndarray]:
        """The same tally with its items in order of their shard, and each one's shard."""
        homes = (hash_bucket_ids(hashes, 31) % shards).astype(
            np.min_scalar_type(shards)
        )
        order = np.argsort(homes, kind="stable")
        places = np.full(len(order) + 1, _SEPARATOR_ID)
        places[order] = np.arange(len(order))
        return _Tally(self.items.take(order), places[self.codes]), homes[order]


def _count_block_words(block: pa.Table, shards: int) -> tuple[_Tally, np.ndarray]:
    words = block["words"][0].values
    codes = _decompress_ids(block)
    items = pa.record_batch(
        {
            "word": words,
            "count": np.bincount(codes[codes != _SEPARATOR_ID], minlength=len(words)),
        }
    )
    return _Tally(items, codes).dealt(hash_strings(words), shards)


def _aggregate_pair_counts(
    lefts: np.ndarray, rights: np.ndarray, weights: np.ndarray
) -> _Tally:
    pairs = count_pairs(lefts, rights, weights)
    return _Tally(
        pa.record_batch(
            {"head": pairs.lefts, "tail": pairs.rights, "count": pairs.counts}
        ),
        pairs.codes,
    )


def _count_block_pairs(block: pa.Table, shards: int) -> tuple[_Tally, np.ndarray]:
    ids = _decompress_ids(block)
    starts = np.flatnonzero((ids[:-1] != _SEPARATOR_ID) & (ids[1:] != _SEPARATOR_ID))
    pairs = _aggregate_pair_counts(ids[starts], ids[starts + 1], np.ones(len(starts)))
    codes = np.full(len(ids), _SEPARATOR_ID)
    codes[starts] = pairs.codes
    heads, tails = (
        pairs.items[side].to_numpy().view(np.uint64) for side in ("head", "tail")
    )
    return _Tally(pairs.items, codes).dealt(extend_hashes(heads, tails), shards)


def _flatten_column(parcels: pa.Table, name: str) -> pa.Array:
    return parcels[name].combine_chunks().flatten()


def _merge_word_counts(parcels: pa.Table) -> _Tally:
    languages = parcels["lang"].combine_chunks().dictionary_encode()
    words = _flatten_column(parcels, "word").dictionary_encode()
    language_codes = np.repeat(
        languages.indices.to_numpy(), pc.list_value_length(parcels["count"]).to_numpy()
    )
    sums = count_pairs(
        language_codes,
        words.indices.to_numpy(),
        _flatten_column(parcels, "count").to_numpy(),
    )
    items = {
        "lang": languages.dictionary.take(sums.lefts),
        "word": words.dictionary.take(sums.rights),
    }
    return _Tally(pa.record_batch({**items, "count": sums.counts}), sums.codes)


def _merge_pair_counts(parcels: pa.Table) -> _Tally:
    return _aggregate_pair_counts(
        *(
            _flatten_column(parcels, name).to_numpy()
            for name in ("head", "tail", "count")
        )
    )


@dataclass(frozen=True)
class _CountSpec:
    """What a level counts: how a block tallies it and a shard sums it, and its columns in parcels and in results."""

    tally: Callable[[pa.Table, int], tuple[_Tally, np.ndarray]]
    total: Callable[[pa.Table], _Tally]
    sent: str
    summed: str


_WORD_COUNT_SPEC = _CountSpec(
    _count_block_words,
    _merge_word_counts,
    "word array<string>",
    "lang string, word string",
)
_PAIR_COUNT_SPEC = _CountSpec(
    _count_block_pairs,
    _merge_pair_counts,
    "head array<long>, tail array<long>",
    "head long, tail long",
)


@dataclass(frozen=True)
class _LevelCounter:
    """The tasks of one level. An item's slot is its place in its block's tally, which is the same whenever made."""

    items: _CountSpec
    shards: int
    min_count: int
    is_last: bool

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's parcels."""
        for block in (
            pa.table(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        ):
            tally, homes = self.items.tally(block, self.shards)
            shards, first_slots = np.unique(homes, return_index=True)
            offsets = np.append(first_slots, len(homes))
            sender = {
                name: pa.repeat(block[name][0], len(shards))
                for name in ("block", "lang")
            }
            lists = {
                name: pa.ListArray.from_arrays(offsets, tally.items[name])
                for name in tally.items.column_names
            }
            yield pa.record_batch(
                {
                    "shard": shards.astype(np.int64),
                    "first_slot": first_slots,
                    **sender,
                    **lists,
                }
            )

    def rank(self, parcels: pa.Table) -> pa.Table:
        """A row for each frequent item of a shard. If a level follows, also one that answers each parcel."""
        total = self.items.total(parcels)
        counts = total.items["count"].to_numpy()
        frequent = np.flatnonzero(counts >= self.min_count)
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")]
        ids = np.full(len(counts), _SEPARATOR_ID)
        ids[frequent] = (
            np.arange(len(frequent)) * self.shards + parcels["shard"][0].as_py()
        )
        ranked = pa.table(total.items.take(frequent)).append_column(
            "id", [ids[frequent]]
        )

        sizes = pc.list_value_length(parcels["count"]).to_numpy()
        sent_ids = ids[total.codes]
        slots = np.repeat(
            parcels["first_slot"].to_numpy(), sizes
        ) + positions_in_segments(sizes)
        known = sent_ids != _SEPARATOR_ID
        lists = partial(
            pa.ListArray.from_arrays,
            lengths_to_offsets(sum_segments(known, lengths_to_offsets(sizes))),
        )
        answers = pa.table(
            {
                "block": parcels["block"],
                "slots": lists(slots[known]),
                "ids": lists(sent_ids[known]),
            }
        )
        return pa.concat_tables(
            [ranked, answers[:0] if self.is_last else answers],
            promote_options="default",
        )

    def renumber(self, block: pa.Table, answers: pa.Table) -> pa.Table:
        """The block with each frequent item's id where the item starts, and one gap for each stretch without any."""
        tally, _ = self.items.tally(block, self.shards)
        ids = np.full(len(tally.items) + 1, _SEPARATOR_ID)
        if len(answers):
            ids[_flatten_column(answers, "slots").to_numpy()] = _flatten_column(
                answers, "ids"
            ).to_numpy()
        numbers = ids[tally.codes]
        needed = (numbers != _SEPARATOR_ID) | (np.roll(numbers, 1) != _SEPARATOR_ID)
        return block.select(["block", "lang"]).append_column(
            "numbers", [[_compress_ids(numbers[needed])]]
        )


def count_frequent_phrases(
    texts: DataFrame,
    max_words: int,
    min_count: int,
    folder: str,
    block_bytes: int = 2 * BLOCK_BYTES,
    shard_words: int = 2_000_000,
) -> tuple[DataFrame, list[DataFrame]]:
    """Count a table of `lang` and `text`, neither null, keeping all tables in `folder`.

    Returns each `lang` with its `n_words`, and for each length from 1 a table of the items that occur `min_count` times
    in one language, with their `id` and `count`. Words have their `lang` and `word`. A phrase has the ids of its `head`
    and `tail` in the table before: itself without its last word, and without its first.
    """
    blocks = texts.mapInArrow(
        partial(_build_word_blocks, block_bytes), _WORD_BLOCKS_SCHEMA
    )
    blocks = stored(
        blocks.withColumn("block", F.monotonically_increasing_id()), "blocks-1", folder
    )
    sizes = blocks.groupBy("lang").agg(F.sum("n_words").alias("n_words"))
    total_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        -(-total_words // shard_words),
    )

    tables = []
    for length in range(1, max_words + 1):
        level = _LevelCounter(
            _WORD_COUNT_SPEC if length == 1 else _PAIR_COUNT_SPEC,
            shards,
            min_count,
            length == max_words,
        )
        sent = f"shard long, first_slot long, block long, lang string, {level.items.sent}, count array<long>"
        results = f"{level.items.summed}, count long, id long, block long, slots array<long>, ids array<long>"
        ranked = apply_per_group(
            blocks.mapInArrow(level.send, sent), ["shard"], level.rank, results
        )
        ranked = stored(ranked, f"ranked-{length}", folder)
        tables.append(
            ranked.where(F.col("id").isNotNull()).drop("block", "slots", "ids")
        )
        if not level.is_last:
            answers = ranked.where(F.size("ids") > 0).select("block", "slots", "ids")
            answered = blocks.groupBy("block").cogroup(answers.groupBy("block"))
            renumbered = answered.applyInArrow(
                partial(_LevelCounter.renumber, level), _ID_BLOCKS_SCHEMA
            )
            blocks = stored(renumbered, f"blocks-{length + 1}", folder)
    return sizes, tables
