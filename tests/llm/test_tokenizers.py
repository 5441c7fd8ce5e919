import hashlib
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from carelake.llm import queries
from carelake.llm.byte_pairs import (
    BytePairEncoder,
    BytePairVocabulary,
    decode_tokens,
    encode_texts,
)
from carelake.llm.token_counts import UnigramCounter, UnigramVocabulary, count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, documents, tokenizer_path
from tests.support import assert_rows, data_folder

BPE_FILE = tokenizer_path("byte_bpe_50k.json")
PIECE_FILE = tokenizer_path("piece_bpe_32k.model")
BYTE_PAIRS = BytePairVocabulary.load(BPE_FILE)
PIECES = UnigramVocabulary.load(PIECE_FILE)
ENCODER = BytePairEncoder(BYTE_PAIRS)
COUNTER = UnigramCounter(PIECES)
LIBRARY = Tokenizer.from_file(BPE_FILE)
FRAGMENTS = [
    *"aes'1.!é文🙂▁ \n\t\x00\x1c\x85\xa0 　࢏\U00010d4a",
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


def library_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def build_unigram_model(vocabulary: UnigramVocabulary) -> Unigram:
    min_score = min(vocabulary.scores.values())
    byte_pieces = [
        (f"<0x{byte:02X}>", min_score)
        for byte in range(256)
        if vocabulary.byte_fallback
    ]
    return Unigram(
        [("<unk>", min_score), *vocabulary.scores.items(), *byte_pieces],
        0,
        vocabulary.byte_fallback,
    )


PIECE_MODEL = build_unigram_model(PIECES)


def library_count(text: str | None) -> int:
    return len(PIECE_MODEL.tokenize(PIECES.normalize(text or "")))


def load_sample_documents() -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_folder('sf0.001')}/documents.parquet")
    return [(row["doc_id"], row["text"]) for row in table.to_pylist()]


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_bpe_token_ids_match_huggingface(texts):
    assert ENCODER(pa.array(texts))[0].to_pylist() == list(map(library_ids, texts))


def test_round_trips_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a" * 100_000)]
    result_df = decode_tokens(
        encode_texts(documents(spark, rows), BYTE_PAIRS), BYTE_PAIRS
    )
    expected = [
        (doc_id, library_ids(text), text or "", "extra") for doc_id, text in rows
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


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_ids = library_ids("🙂")[:1]
    df = documents(
        spark,
        [(None,), ([],), ([None, -1, 10**6, *library_ids("ok")],), (partial_ids,)],
        "token_ids array<int>",
    )
    assert_rows(
        decode_tokens(df, BYTE_PAIRS),
        "decoded",
        ("",),
        ("",),
        ("ok",),
        (LIBRARY.decode(partial_ids),),
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairVocabulary.load(tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="one word into the next"):
        UnigramCounter(UnigramVocabulary({"a▁b": -1.0}))


def test_round_trip_query_digests_match_huggingface(spark):
    def compute_digests(text: str) -> tuple:
        ids = library_ids(text)
        strings = ",".join(map(str, ids)), LIBRARY.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(string.encode()).hexdigest() for string in strings
        )

    result_df = queries.byte_pair_round_trip(spark, data_folder("sf0.001"))
    assert_rows(
        result_df,
        "*",
        *((doc_id, *compute_digests(text)) for doc_id, text in load_sample_documents()),
    )


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_unigram_token_counts_match_huggingface(texts):
    assert COUNTER(pa.array(texts))[0].tolist() == list(map(library_count, texts))


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=12,
    ),
    st.booleans(),
    st.text("abéz ", max_size=14),
)
def test_tie_breaking_and_unknown_character_handling_match_huggingface(
    scores, byte_fallback, text
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert UnigramCounter(vocabulary)(pa.array([text]))[0][0] == len(
        build_unigram_model(vocabulary).tokenize(text)
    )


def test_breaks_ties_by_longest_last_piece_not_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "cd": -1.0, "abc": -2.0}
    assert UnigramCounter(UnigramVocabulary(scores))(pa.array(["abcd"]))[
        0
    ].tolist() == [3]


def test_token_counts_match_sentencepiece_for_unigram_model_file(tmp_path):
    # Append a protobuf message to override the file's model type: trainer_spec { model_type: UNIGRAM }.
    proto = (
        SentencePieceProcessor(model_file=PIECE_FILE).serialized_model_proto()
        + b"\x12\x02\x18\x01"
    )
    # Runs of spaces score -1e9 in this file. At that magnitude SentencePiece lacks the precision to rank close scores.
    proto = proto.replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
    (tmp_path / "unigram.model").write_bytes(proto)
    lines = [
        line
        for _, text in load_sample_documents()
        for line in text.splitlines()
        if len(line) < 300
    ]
    expected = SentencePieceProcessor(model_proto=proto).encode(lines, num_threads=1)
    counter = UnigramCounter(UnigramVocabulary.load(tmp_path / "unigram.model"))
    assert counter(pa.array(lines))[0].tolist() == list(map(len, expected))


def test_counts_all_tokens_in_edge_case_rows_and_sample_documents(spark):
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS), PIECES)
    assert_rows(
        counts_df,
        "doc_id n_tokens key",
        *((doc_id, library_count(text), "extra") for doc_id, text in EDGE_CASE_ROWS),
    )
    result_df = queries.unigram_token_counts(spark, data_folder("sf0.001"))
    assert_rows(
        result_df,
        "*",
        *((doc_id, library_count(text)) for doc_id, text in load_sample_documents()),
    )


def test_handles_empty_input(spark):
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), BYTE_PAIRS), BYTE_PAIRS
        ).collect()
        == []
    )
    assert count_tokens(documents(spark, []), PIECES).collect() == []
