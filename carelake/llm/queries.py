"""Predefined corpus queries. Each takes a SparkSession and a data directory, and processes its entire input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.byte_pairs import BytePairVocabulary, decode_tokens, encode_texts
from carelake.llm.collocations import select_top_collocations, mine_collocations
from carelake.llm.embeddings import link_similar_vectors
from carelake.llm.exact_dedup import DedupStream
from carelake.llm.hidden_markov import fit_hidden_markov
from carelake.llm.importance import Resampling
from carelake.llm.jaccard_join import JaccardJoin
from carelake.llm.languages import fit_language_model, identify_languages
from carelake.llm.main_text import extract_main_text
from carelake.llm.packing import pack_by_tokens
from carelake.llm.ranked_bytes import RankedVocabulary, round_trip_by_ranks
from carelake.llm.token_counts import UnigramVocabulary, count_tokens
from carelake.llm.tokenizer_files import RANK_FILE, resolve_tokenizer_path
from carelake.runtime import new_scratch_path
from carelake.sources.tables import read_table, table_path


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` assigns a document to `fold`. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with cosine similarity >= 0.95 into connected components and flag the one to keep in each."""
    components = link_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )
    return components.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under hidden Markov and unigram models trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_in_fold(1, 5).alias("held_out")
    )
    model = fit_hidden_markov(docs.where(~F.col("held_out")))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scores = model.score(docs, keep=("doc_id", "held_out"))
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents with five-word shingle Jaccard similarity >= 0.8 into clusters and flag the ones to keep."""
    return JaccardJoin().classify(read_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document pieces to 2,048-token sequences, with no repeated source or duplicate text in a sequence."""
    vocabulary = RankedVocabulary.load(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    return pack_by_tokens(
        read_table(spark, data_dir, "documents", spread_by="doc_id"), vocabulary
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation under a SentencePiece vocabulary."""
    vocabulary = UnigramVocabulary.load(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents", spread_by="doc_id").select(
        "doc_id", "text"
    )
    return count_tokens(docs, vocabulary).drop("text")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template and other boilerplate."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_shared_lines",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's primary language and per-language spans with a model trained on a 75% split."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_in_fold(2, 4).alias("held_out"), "text", "lang"
    )
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and resampling decision, using documents labelled good as the target."""
    return Resampling().decide(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = BytePairVocabulary.load(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents", spread_by="doc_id").select(
        "doc_id", "text"
    )
    return decode_tokens(
        encode_texts(docs, vocabulary).drop("text"), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among those with identical text after whitespace normalisation."""
    stream = DedupStream(
        spark, table_path(data_dir, "documents"), new_scratch_path(spark, "exact-dedup")
    )
    return stream.catch_up().decisions().withColumnRenamed("digest", "text_sha256")


def ranked_byte_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count under a rank file and SHA-256 digests of its packed ids and decoded bytes."""
    vocabulary = RankedVocabulary.load(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents", spread_by="doc_id").select(
        "doc_id", "text"
    )
    return round_trip_by_ranks(docs, vocabulary).select(
        "doc_id",
        (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring bigram and trigram collocations per language.

    `a` is the phrase count, `l` and `r` are the counts of the left and right parts at its lowest-scoring split, and `n`
    is the language's total word count.
    """
    collocations = select_top_collocations(
        mine_collocations(read_table(spark, data_dir, "documents", spread_by="doc_id")),
        2000,
    )
    column_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "n_words": "n",
    }
    return collocations.withColumnsRenamed(column_aliases).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
