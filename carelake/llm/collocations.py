"""Per-language collocation mining: find phrases that occur far more often than the counts of their parts predict."""

from collections.abc import Iterator, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import stored, sanitize_text
from carelake.llm.phrase_counts import count_frequent_phrases
from carelake.operators.joins import lookup_join
from carelake.operators.ordering import add_running_totals
from carelake.operators.reshape import union_by_name
from carelake.runtime import working_folder

UNDETERMINED = "und"
SCORE_SCALE = 1_000_000


def cohesion_score(joint_count: Column, left: Column, right: Column) -> Column:
    """Return `SCORE_SCALE * joint_count ** 2 / (left * right)`, rounded down. Exact for counts below 10 ** 16."""
    joint_count, left, right = (
        count.cast("decimal(16, 0)") for count in (joint_count, left, right)
    )
    return F.call_function("div", SCORE_SCALE * joint_count * joint_count, left * right)


def _resolve_phrase_text(
    levels: Sequence[DataFrame], folder: str
) -> Iterator[DataFrame]:
    """Yield each n-gram level from bigrams up, with `id`, `lang`, `phrase` and its prefix and suffix counts.

    `openings` holds the prefix counts, shortest first, and `endings` the suffix counts, longest first. Both arrays
    include the count of the full phrase.
    """
    count_array = F.array("count")
    prev_level = levels[0].withColumns(
        {"phrase": F.col("word"), "openings": count_array, "endings": count_array}
    )
    for length, level in enumerate(levels[1:], 2):
        heads = prev_level.select(
            F.col("id").alias("head"), "lang", "phrase", "openings"
        )
        tails = prev_level.select(
            F.col("id").alias("tail"),
            F.substring_index("phrase", " ", -1).alias("last"),
            "endings",
        )
        resolved = lookup_join(
            lookup_join(level, heads, ["head"], "inner"), tails, ["tail"], "inner"
        ).select(
            "id",
            "lang",
            F.concat_ws(" ", "phrase", "last").alias("phrase"),
            "count",
            F.concat("openings", count_array).alias("openings"),
            F.concat(count_array, "endings").alias("endings"),
        )
        prev_level = stored(resolved, f"phrases-{length}", folder)
        yield prev_level


def _filter_subsumed_phrases(
    phrases: DataFrame, next_level: DataFrame | None, percent: int
) -> DataFrame:
    """Drop phrases contained in a longer phrase whose count is at least `percent` percent of theirs.

    Checking the next n-gram level is enough: any longer phrase contains one from that level and is no more frequent.
    """
    if next_level is None:
        return phrases
    subphrases = next_level.select(
        F.explode(F.array("head", "tail")).alias("id"), "count"
    )
    joined = lookup_join(
        phrases,
        subphrases.groupBy("id").agg(F.max("count").alias("longer_count")),
        ["id"],
    )
    return joined.where(
        F.col("longer_count").isNull()
        | (100 * F.col("longer_count") < percent * F.col("count"))
    )


def _min_cohesion_split() -> Column:
    def score_split(position: Column) -> Column:
        left = F.col("openings")[position - 1]
        right = F.col("endings")[position]
        score = cohesion_score(F.col("count"), left, right)
        return F.struct(
            score.alias("score"),
            position.alias("cut"),
            left.alias("left"),
            right.alias("right"),
        )

    return F.array_min(
        F.transform(F.sequence(F.lit(1), F.size("openings") - 1), score_split)
    )


def mine_collocations(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
) -> DataFrame:
    """Find and score all phrases of 2 to `max_words` words that occur at least `min_count` times in a language.

    A-Z are lowercased. Words are split on spaces and tabs, and phrases never span a line break or any of `.,;:!?`.
    Overlapping occurrences are all counted. A phrase is dropped if it is contained in a longer phrase that also
    reaches `min_count` and has at least `subsumption_percent` percent of its count.

    The result has `lang`, `phrase`, `count` and the language's `n_words`, plus the phrase's least cohesive two-way
    split: `cut` (the number of words before the split), the `left_count` and `right_count` of the two parts, and their
    `cohesion_score` as `score`. Ties go to the earliest split.

    A null language is treated as 'und' and a null text as empty. Duplicate rows are counted separately, texts are not
    truncated, other columns are not read, and an empty input produces an empty result.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2, and min_count at least 1")
    language = F.when(F.col(language_column).isNull(), UNDETERMINED).otherwise(
        sanitize_text(language_column)
    )
    texts = docs.select(
        language.alias("lang"), sanitize_text(text_column).alias("text")
    )
    with working_folder(docs.sparkSession, "phrase-counts") as folder:
        word_totals, levels = count_frequent_phrases(
            texts, max_words, min_count, folder
        )
        filtered = union_by_name(
            _filter_subsumed_phrases(phrases, next_level, subsumption_percent)
            for phrases, next_level in zip_longest(
                _resolve_phrase_text(levels, folder), levels[2:]
            )
        )
        scored = filtered.select(
            "lang", "phrase", "count", F.inline(F.array(_min_cohesion_split()))
        )
        scored = scored.withColumnsRenamed(
            {"left": "left_count", "right": "right_count"}
        )
        return stored(
            lookup_join(
                scored, stored(word_totals, "sizes", folder), ["lang"], "inner"
            ),
            "collocations",
        )


def select_top_collocations(collocations: DataFrame, per_language: int) -> DataFrame:
    """Return the top `per_language` collocations for each language, with a 1-based `rank`.

    Rows are ordered by score and count, both descending, then by phrase in byte order. The ranking is
    range-partitioned, so a skewed language that holds most phrases is still spread over many tasks.
    """
    order = [F.desc("score"), F.desc("count"), "phrase"]
    ranked = add_running_totals(
        collocations.withColumn("rows", F.lit(1)), ["lang"], order, ["rows"]
    )
    top_ranked = ranked.where(F.col("running_rows") <= per_language)
    return top_ranked.select(F.col("running_rows").alias("rank"), *collocations.columns)
