"""Find known names in free text by joining its tokens to a gazetteer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.joins import lookup_join
from carelake.text.tokens import tokenize_alphanumeric

_REGISTRY_LABELS = {"facility": "ORG", "district": "GPE", "province": "GPE"}


def build_registry_gazetteer(facilities: DataFrame) -> DataFrame:
    """Build a gazetteer of `name` and `label` from the registry: facilities as ORG, districts and provinces as GPE."""
    entries = [
        F.struct(F.col(column).alias("name"), F.lit(label).alias("label"))
        for column, label in _REGISTRY_LABELS.items()
    ]
    return facilities.select(F.inline(F.array(*entries)))


def normalize_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Return the distinct (`entity`, `label`) pairs, where `entity` is the name's tokens joined by single spaces."""
    entity = F.array_join(tokenize_alphanumeric("name"), " ").alias("entity")
    return gazetteer.select(entity, "label").where(F.col("entity") != "").distinct()


def find_mentions(
    texts: DataFrame, key: str, text_column: str, gazetteer: DataFrame
) -> DataFrame:
    """Return one row per occurrence of a gazetteer entry's token sequence in a text, including nested matches.

    Each token is first joined to the distinct lengths of the entries that start with it. Only n-grams of those lengths
    are built and joined to the entries, so fan-out stays small however many entries share a first token.
    """
    entries = normalize_gazetteer(gazetteer)
    lengths_by_first_token = entries.select(
        F.substring_index("entity", " ", 1).alias("token"),
        F.size(F.split("entity", " ")).alias("length"),
    ).distinct()
    max_length = lengths_by_first_token.select(F.max("length")).scalar()

    tokenized = texts.where(F.col(text_column).isNotNull()).select(
        key, tokenize_alphanumeric(text_column).alias("tokens")
    )
    exploded = tokenized.select(
        "*", F.posexplode_outer("tokens").alias("position", "token")
    )
    token_no = F.col("position") + 1
    lookahead = F.slice("tokens", token_no, max_length)
    candidates = exploded.select(
        key, token_no.alias("token_no"), "token", lookahead.alias("ahead")
    )
    ngrams = lookup_join(candidates, lengths_by_first_token, ["token"], "inner").select(
        key, "token_no", "length", F.slice("ahead", 1, F.col("length")).alias("phrase")
    )
    complete_ngrams = ngrams.where(F.size("phrase") == F.col("length")).withColumn(
        "entity", F.array_join("phrase", " ")
    )
    return lookup_join(complete_ngrams, entries, ["entity"], "inner").select(
        key, "token_no", "entity", "label"
    )
