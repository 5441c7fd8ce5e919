"""Pipeline that turns raw documents into packed training sequences. Part of `carelake.llm`.

Each stage takes a session, the previous stage's output and the data directory. Every stage except the last returns a
subset of its input rows, unchanged. See the operators' docstrings for how null, empty and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from carelake.llm.exact_dedup import drop_exact_duplicates
from carelake.llm.frames import stored
from carelake.llm.importance import Resampling
from carelake.llm.jaccard_join import JaccardJoin
from carelake.llm.languages import fit_language_model, filter_by_language_score
from carelake.llm.packing import pack_by_tokens
from carelake.llm.ranked_bytes import RankedVocabulary
from carelake.llm.tokenizer_files import RANK_FILE, resolve_tokenizer_path
from carelake.runtime import new_scratch_path, scratch_scope
from carelake.sources.tables import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or in which no language accounts for at least half of the words."""
    return filter_by_language_score(docs, fit_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards documents marked as high quality in the `labels` table. Texts with no words are always dropped."""
    return Resampling().keep(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping one row with the smallest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Texts with no words are always kept.
    """
    return JaccardJoin().keep_one_per_class(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document chunk into a 2,048-token sequence. An empty text gets a row with no sequence assignment."""
    return pack_by_tokens(
        docs, RankedVocabulary.load(resolve_tokenizer_path(RANK_FILE))
    )


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    """Run the first `num_stages` stages. A stage's input and scratch tables are deleted once its output is persisted."""
    if not num_stages:
        return read_table(spark, sf_dir, "documents")
    name, stage = STAGES[num_stages - 1]
    output_path = new_scratch_path(spark, name)
    with scratch_scope(spark, "stage"):
        return stored(
            stage(spark, _run_stages(spark, sf_dir, num_stages - 1), sf_dir),
            "result",
            output_path,
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, persisting each stage's output as Parquet in the shared directory."""
    return _run_stages(spark, sf_dir, len(STAGES))
