import hashlib
import random
import struct
import sys
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import merge_trees, queries
from carelake.llm.ranked_bytes import (
    SPLIT_PATTERN,
    RankedEncoder,
    RankedVocabulary,
    decode_to_bytes,
    encode_by_ranks,
    round_trip_by_ranks,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, tokenizer_path
from tests.support import assert_rows, data_folder

VOCABULARY = RankedVocabulary.load(tokenizer_path("byte_bpe_50k.tiktoken"))
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    *"aes'1.!é文🙂 \n\t\x00\x1c\x85\xa0 　࢏\U00010d4a",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    min_size=1,
    max_size=4,
)


def build_tiktoken_encoding(vocabulary: RankedVocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=dict(vocabulary.ranks),
        special_tokens={},
    )


ENCODER = RankedEncoder(VOCABULARY)
LIBRARY = build_tiktoken_encoding(VOCABULARY)


def assert_same_encoding(
    texts: list[str], encoder: RankedEncoder = ENCODER, reference=LIBRARY
) -> None:
    expected = list(map(reference.encode_ordinary, texts))
    assert encoder(pa.array(texts))[0].to_pylist() == expected
    assert encoder.counts(pa.array(texts)).tolist() == list(map(len, expected))


@pytest.fixture(params=[1, sys.maxsize], ids=["in step", "alone"])
def either_way(request, monkeypatch):
    """Run the test once per merge strategy, forcing all pieces to be merged in a batch or one at a time."""
    monkeypatch.setattr(merge_trees, "_FEWEST_IN_STEP", request.param)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_token_ids_match_tiktoken(texts):
    assert_same_encoding(texts)


def test_long_words_and_tied_pairs_merge_leftmost_first(either_way):
    rng = random.Random(3)
    long_words = [generate_text(rng, size).replace(" ", "") for size in (5, 40, 300)]
    assert_same_encoding(
        [
            generate_text(rng, 500),
            *long_words,
            *(char * size for char in "a=0 " for size in range(70)),
        ]
    )


def test_merges_follow_arbitrary_ranks(either_way):
    rng = random.Random(4)
    strings = [
        "".join(letters)
        for size in range(2, 8)
        for letters in product("ab", repeat=size)
    ]
    ranks = {
        token.encode(): rank
        for rank, token in enumerate(rng.sample(strings[:60], 30), 300)
    }
    vocabulary = RankedVocabulary(SINGLE_BYTES | ranks)
    assert_same_encoding(
        strings, RankedEncoder(vocabulary), build_tiktoken_encoding(vocabulary)
    )


def test_multilingual_vocabulary_matches_tiktoken_across_unicode_planes():
    vocabulary = RankedVocabulary.load(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    characters = [
        chr(code) for code in range(0, 0x40000, 11) if not 0xD800 <= code < 0xE000
    ]
    texts = [f"a{character}'s {character}1" for character in characters]
    assert_same_encoding(
        texts, RankedEncoder(vocabulary), build_tiktoken_encoding(vocabulary)
    )


def test_round_trips_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a" * 50_000)]
    result_df = decode_to_bytes(
        encode_by_ranks(documents(spark, rows), VOCABULARY), VOCABULARY
    )
    expected = [
        (doc_id, LIBRARY.encode_ordinary(text or ""), (text or "").encode(), "extra")
        for doc_id, text in rows
    ]
    assert (
        list(
            map(
                tuple,
                result_df.select("doc_id", "token_ids", "decoded", "key").collect(),
            )
        )
        == expected
    )
    assert (
        decode_to_bytes(
            encode_by_ranks(documents(spark, []), VOCABULARY), VOCABULARY
        ).collect()
        == []
    )


def test_decoding_skips_unknown_ids_and_keeps_partial_utf8_sequences(spark):
    partial_ids = LIBRARY.encode_ordinary("🙂")[:1]
    id_lists = [
        None,
        [],
        [None, -1, 10**6, *LIBRARY.encode_ordinary("ok")],
        partial_ids,
    ]
    df = documents(spark, [(ids,) for ids in id_lists], "token_ids array<int>")
    assert_rows(
        decode_to_bytes(df, VOCABULARY),
        "decoded",
        (b"",),
        (b"",),
        (b"ok",),
        (LIBRARY.decode_bytes(partial_ids),),
    )


def test_single_pass_round_trip_packs_ids_little_endian(spark):
    def build_expected_row(text: str) -> tuple:
        return (
            b"".join(
                token_id.to_bytes(4, "little")
                for token_id in LIBRARY.encode_ordinary(text)
            ),
            text.encode(),
        )

    result_df = round_trip_by_ranks(documents(spark, EDGE_CASE_ROWS), VOCABULARY)
    assert_rows(
        result_df,
        "packed_ids decoded",
        *(build_expected_row(text or "") for _, text in EDGE_CASE_ROWS),
    )


def test_rejects_vocabulary_with_missing_bytes_or_duplicate_ranks():
    with pytest.raises(ValueError, match="single byte"):
        RankedVocabulary({b"a": 0})
    with pytest.raises(ValueError, match="must differ"):
        RankedVocabulary(SINGLE_BYTES | {b"ab": 0})


def test_round_trip_query_digests_match_tiktoken(spark):
    def compute_digests(text: str) -> tuple:
        ids = LIBRARY.encode_ordinary(text)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    data_dir = data_folder("sf0.001")
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected = [(row["doc_id"], *compute_digests(row["text"] or "")) for row in rows]
    assert_rows(queries.ranked_byte_round_trip(spark, data_dir), "*", *expected)
