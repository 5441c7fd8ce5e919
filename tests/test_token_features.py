"""Verify that the fast paths for plain words leave tokens and features unchanged. All texts are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from carelake.sources.tables import create_small_dataframe
from carelake.text import token_features
from carelake.text.token_features import Tokens, pieces


def test_word_shapes_match_regex_rules():
    words = [
        "".join(chars)
        for length in range(5)
        for chars in product("aZéÉ中1-.", repeat=length)
    ]
    spellings = expected = pa.array(words)
    for pattern, replacement in token_features._WORD_SHAPE_RULES.items():
        expected = pc.replace_substring_regex(expected, pattern, replacement)
    assert token_features._compute_word_shapes(spellings) == expected


def test_plain_words_skip_regex_replacement(monkeypatch):
    words = ["".join(letters) for letters in product("aeioklmnrs", repeat=3)]
    original_replace = pc.replace_substring_regex
    input_sizes = []
    monkeypatch.setattr(
        pc,
        "replace_substring_regex",
        lambda *args: input_sizes.append(len(args[0])) or original_replace(*args),
    )
    Tokens.of(pa.array([words, [word.title() for word in words]])).features(
        pa.array(words[:5])
    )
    assert max(input_sizes) == 2


def test_all_unicode_whitespace_is_treated_as_token_separator(spark):
    text = "".join(f"{chr(code_point)}a" for code_point in range(1, 0x3100))
    pieces_table = (
        create_small_dataframe(spark, [[text], [None]], "text string")
        .select(pieces(F.col("text")).alias("pieces"))
        .toArrow()
    )
    pieces_array = pieces_table["pieces"].combine_chunks()
    expected_gaps, expected_spellings = pc.extract_regex(
        pieces_array.flatten(), r"(?s)(?P<gap>[\v\s\p{Z}]*)(?P<token>.*)"
    ).flatten()
    tokens = Tokens.of(pieces_array)
    assert (
        tokens.gaps.take(tokens.codes) == expected_gaps
        and tokens.spellings.take(tokens.codes) == expected_spellings
    )
    assert (
        Tokens.of(pa.array([[]], pieces_array.type))
        .features(pa.array([], pa.string()))
        .shape[0]
        == 0
    )


def test_space_and_tab_separated_text_tokenize_identically(spark):
    text = "".join(random.Random(0).choices("aasZ1é  ,.-'", k=20_000))
    space_pieces, tab_pieces = (
        spark.range(1)
        .select(pieces(F.lit(text)), pieces(F.lit(text.replace(" ", "\t"))))
        .first()
    )
    assert [piece.replace(" ", "\t") for piece in space_pieces] == tab_pieces
