"""Lemmatize nouns using a plural-to-singular lookup table built from a lexicon."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.split_join import HOT_KEYS_LIMIT_BYTES, lookup_array_keys
from carelake.sources.tables import write_table
from carelake.sources.text_files import write_text_lines
from carelake.text.tokens import words

# English plural suffixes mapped to their singular forms.
PLURAL_SUFFIX_RULES = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}

# Every plural suffix ends in one of these, so no other word can change.
_PLURAL_SUFFIX_PATTERN = "s|men"


def build_corpus_lexicon(
    documents: DataFrame, language: str = "en", min_length: int = 3
) -> DataFrame:
    """Build a lexicon of each distinct `word` in one language of the corpus, for when no dictionary is available."""
    corpus_words = documents.where(F.col("lang") == language).select(
        F.explode(words("text")).alias("word")
    )
    return corpus_words.where(F.length("word") >= min_length).distinct()


def _drop_suffix(text: Column | str, length: Column | int) -> Column:
    return F.left(text, F.length(text) - length)


def build_lemma_lookup(lexicon: DataFrame) -> DataFrame:
    """Map each `word` to its `lemma` where they differ: the shortest form in the lexicon, ties broken by sort order.

    The suffix rules are applied in reverse to the lexicon, so no corpus scan is needed.
    """
    form = F.col("form")
    plurals = [
        F.when(
            form.endswith(singular),
            F.concat(_drop_suffix("form", len(singular)), F.lit(plural)),
        )
        for plural, singular in PLURAL_SUFFIX_RULES.items()
    ]
    forms = lexicon.select(F.col("word").alias("form"))
    candidates = forms.select("form", F.explode(F.array(form, *plurals)).alias("word"))
    candidates = candidates.where(F.col("word").rlike(f"(?:{_PLURAL_SUFFIX_PATTERN})$"))
    lemmas = candidates.groupBy("word").agg(
        F.min(F.struct(F.length("form"), "form"))["form"].alias("lemma")
    )
    return lemmas.where(F.col("lemma") != F.col("word"))


def lemmatize(
    documents: DataFrame, lexicon: DataFrame, limit_bytes: int = HOT_KEYS_LIMIT_BYTES
) -> DataFrame:
    """Return each document's lemmatized text and number of changed words. Out-of-vocabulary words are left unchanged.

    Each text is split after every candidate plural, and only those words are looked up. Texts are never shuffled; see
    `lookup_array_keys` for how that holds when the lookup table exceeds `limit_bytes`.
    """

    def get_last_word(segment: Column) -> Column:
        return F.substring_index(segment, " ", -1)

    def replace_last_word(segment: Column, lemma: Column) -> Column:
        prefix = _drop_suffix(segment, F.length(get_last_word(segment)))
        return F.when(lemma.isNull(), segment).otherwise(F.concat(prefix, lemma))

    segments = F.split(
        F.array_join(words("text"), " "), f" (?<=(?:{_PLURAL_SUFFIX_PATTERN}) )"
    ).alias("stretches")
    segmented = documents.select("doc_id", segments).withColumn(
        "plurals", F.transform("stretches", get_last_word)
    )
    lemma_lookup = build_lemma_lookup(lexicon).toDF("key", "value")
    return lookup_array_keys(
        segmented, "plurals", lemma_lookup, "lemmas", limit_bytes
    ).select(
        "doc_id",
        F.array_join(F.zip_with("stretches", "lemmas", replace_last_word), " ").alias(
            "lemmatized"
        ),
        F.size(F.array_compact("lemmas")).alias("n_changed"),
    )


def run_lemmatization(
    documents: DataFrame, lexicon: DataFrame, output_path: str
) -> DataFrame:
    """Write the lemmatized documents to `output_path` as a table and as text files. Return the stored table."""
    lemmatized = write_table(
        lemmatize(documents, lexicon), output_path, "lemmatized_texts"
    )
    write_text_lines(
        lemmatized,
        "doc_id",
        "lemmatized",
        f"{output_path}/lemmatized_texts.txt",
        mode="overwrite",
    )
    return lemmatized
