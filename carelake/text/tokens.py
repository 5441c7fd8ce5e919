"""Sentence, word and term tokenisation. Uses Unicode letter and digit classes, with no Unicode normalisation."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import ColumnOrName

STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with".split()
)

_ASCII_WHITE_SPACE = " \t\n\r\f\v"


def _extract_lowercase_matches(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def words(text: ColumnOrName) -> Column:
    """Tokenise text into lowercase runs of letters. Null input returns an empty array."""
    return _extract_lowercase_matches(text, r"\p{L}+")


def tokenize_alphanumeric(text: ColumnOrName) -> Column:
    """Tokenise text into lowercase runs of letters and digits."""
    return _extract_lowercase_matches(text, r"[\p{L}\p{N}]+")


def terms(text: ColumnOrName) -> Column:
    """Tokenise text into lowercase runs of two or more letters, digits and underscores."""
    # Listing a-z first skips the Unicode category lookup for most characters.
    return _extract_lowercase_matches(text, r"[a-z\p{L}\p{N}_]{2,}+")


def tokenize_whole_words(text: ColumnOrName) -> Column:
    """Tokenise text into lowercase words, dropping punctuation and digit-only tokens.

    Words are not split at a single hyphen, apostrophe, period or slash, or at a comma or colon between digits. A
    trailing contraction is a separate token: "can't re-test 12 CD4 kits (3.5%)" gives ca, n't, re-test, cd4, kits, 3.5.
    """
    pattern = r"(?:\p{Nd}[,:](?=\p{Nd})|[\p{L}\p{Nd}](?:[-'./](?=[\p{L}\p{Nd}]))?+)++"
    joined = F.array_join(
        _extract_lowercase_matches(F.replace(text, F.lit("’"), F.lit("'")), pattern),
        " ",
    )
    contractions_split = F.regexp_replace(
        joined, r"(?<=[^ ])(?:n't|'(?:s|re|ve|ll|d|m))(?![^ ])", " $0"
    )
    return F.regexp_extract_all(
        contractions_split, F.lit(r"(?<![^ ])\p{Nd}*+[^ ]++"), 0
    )


def remove_stop_words(tokens: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(
        tokens, lambda token: ~token.isin(sorted(word.lower() for word in stop_words))
    )


def occurrences(documents: DataFrame, tokens: Column, token_column: str) -> DataFrame:
    """Return one row per distinct token in the corpus, with the token in `token_column` and its `occurrences` count."""
    return (
        documents.select(F.explode(tokens).alias(token_column))
        .groupBy(token_column)
        .agg(F.count("*").alias("occurrences"))
    )


def extract_content_words(
    documents: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return each document's word count, along with its word count and text after stop word removal."""
    tokenized = documents.withColumn("tokens", words("text")).withColumn(
        "kept", remove_stop_words("tokens", stop_words)
    )
    return tokenized.select(
        "doc_id",
        F.size("tokens").alias("n_tokens"),
        F.size("kept").alias("n_kept"),
        F.array_join("kept", " ").alias("kept_text"),
    )


def _split_into_sentences(text: ColumnOrName) -> Column:
    return F.split(F.btrim(text, F.lit(_ASCII_WHITE_SPACE)), r"\s(?<=[.!?]\s)\s*")


def explode_words(texts: DataFrame, key: str) -> DataFrame:
    """Return one row per word from `tokenize_whole_words`, with its 1-based `word_no` and `sentence_no`."""

    def tokenize_sentence(sentence: Column, position: Column) -> Column:
        sentence_no = (position + 1).alias("sentence_no")
        return F.transform(
            tokenize_whole_words(sentence),
            lambda word: F.struct(sentence_no, word.alias("word")),
        )

    exploded = texts.select(
        key,
        F.posexplode(
            F.flatten(F.transform(_split_into_sentences("text"), tokenize_sentence))
        ),
    )
    return exploded.select(key, (F.col("pos") + 1).alias("word_no"), "col.*")


def sentences(documents: DataFrame) -> DataFrame:
    """Return one numbered row per sentence. A sentence ends at '.', '!' or '?' followed by whitespace."""
    exploded = documents.select(
        "doc_id",
        F.posexplode(_split_into_sentences("text")).alias("position", "sentence"),
    )
    numbered = exploded.select(
        "doc_id", (F.col("position") + 1).alias("sentence_no"), "sentence"
    )
    return numbered.where(F.col("sentence") != "")
