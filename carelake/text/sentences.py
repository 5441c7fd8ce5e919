"""Unsupervised sentence boundary detection with abbreviations learned from the corpus (after Kiss and Strunk, 2006).

Text is split only at a *candidate boundary*: whitespace after '.', '!' or '?' and any closing quotes or brackets. Two
word classes are learned from these using log-likelihood ratios (Dunning, 1993), without word lists or annotations.

- A *sentence starter*, such as "The", is a common word whose capitalised form occurs mostly after candidate boundaries.
- An *abbreviation* is followed by a period far more often than other words, and that period, unlike a sentence-final
  one, is rarely followed by a sentence starter. The second test distinguishes "Prof." from a word like "noon." that
  just tends to end sentences. It also detects titles that are written without a period half of the time.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import ColumnOrName
from carelake.functions.lists import exclusive_prefix_sums
from carelake.operators.joins import broadcast_if_small, lookup_join
from carelake.operators.split_join import lookup_array_keys
from carelake.runtime import materialize, materialize_with_metrics
from carelake.sources.tables import read_table, write_tables
from carelake.text.tokens import occurrences

# Critical value of the log-likelihood ratio at p = 0.001 (chi-squared, one degree of freedom).
SIGNIFICANCE_THRESHOLD = 10.83

_WHITE_SPACE = " \t\n\r\f\v"
_CLOSING_PUNCTUATION = r"""["'’”»›)\]}]"""
_SEGMENT_PATTERN = rf"(?s)(?=\S).*?(?:[.!?]{_CLOSING_PUNCTUATION}*+\s++|\z)"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:[-.'’][\p{L}\p{M}\p{N}]++)*+"
_INITIALS_PATTERN = r"\p{Lu}\p{M}*+(?:[-.]\p{Lu}\p{M}*+)*+\."
_NEXT_WORD_TYPES = ("starter", "lower_case", "other")


def _pieces(text: ColumnOrName) -> Column:
    """Split text into segments after each candidate boundary, skipping leading whitespace."""
    return F.regexp_extract_all(text, F.lit(_SEGMENT_PATTERN), 0)


def _extract_last_word(piece: Column) -> Column:
    """Return a segment's last word and period if the candidate boundary directly follows them, otherwise ''."""
    return F.regexp_extract(
        piece, rf"(?<![\p{{L}}\p{{M}}\p{{N}}][-.'’]?)({_WORD_PATTERN}\.)\s++\z", 1
    )


def _extract_first_word(piece: Column) -> Column:
    return F.regexp_extract(piece, _WORD_PATTERN, 0)


def _log_likelihood_ratio(*cells: tuple[Column, Column]) -> Column:
    """Compute the log-likelihood ratio (G-test statistic) from pairs of (observed, expected) counts."""
    terms = (
        F.when(observed > 0, observed * F.log(F.try_divide(observed, expected)))
        for observed, expected in cells
    )
    return 2 * sum(map(F.zeroifnull, terms))


def _association_score(hits: Column, trials: Column, base_rate: float) -> Column:
    """Return the log-likelihood ratio if the hit rate exceeds `base_rate`, otherwise 0."""
    ratio = _log_likelihood_ratio(
        (hits, trials * base_rate), (trials - hits, trials * (1 - base_rate))
    )
    return F.when(hits > trials * base_rate, ratio).otherwise(0.0)


def _count_candidate_boundaries(texts: DataFrame) -> DataFrame:
    """Return the `ending` before, `opening` after and `count` of candidate boundaries, per distinct segment pair."""
    segments = F.col("pieces")

    def build_boundary(next_segment: Column, index: Column) -> Column:
        fields = [
            _extract_last_word(segments[index]).alias("ending"),
            _extract_first_word(next_segment).alias("opening"),
        ]
        return F.struct(
            *fields, F.xxhash64(segments[index], next_segment).alias("context")
        )

    segmented = texts.select(_pieces("text").alias("pieces"))
    boundaries = segmented.select(
        F.inline(
            F.transform(F.slice(segments, 2, F.array_size(segments)), build_boundary)
        )
    )
    return boundaries.groupBy(*boundaries.columns).count().drop("context")


def _find_sentence_starters(
    words: DataFrame, boundaries: DataFrame, boundary_rate: float
) -> DataFrame:
    opening_counts = boundaries.groupBy(F.col("opening").alias("word")).agg(
        F.sum("count").alias("after_gap")
    )
    capitalised = opening_counts.join(words, "word").where(
        F.col("word") != F.lower("word")
    )
    candidates = capitalised.join(
        words.select(F.col("word").alias("plain")),
        F.lower("word") == F.col("plain"),
        "semi",
    )
    scored = candidates.withColumn(
        "gap_ratio",
        _association_score(F.col("after_gap"), F.col("occurrences"), boundary_rate),
    )
    return scored.where(
        (F.col("gap_ratio") >= SIGNIFICANCE_THRESHOLD)
        & (2 * F.col("after_gap") >= F.col("occurrences"))
    )


def _find_abbreviations(
    words: DataFrame, total_words: int, boundaries: DataFrame, starters: DataFrame
) -> DataFrame:
    """Detect abbreviations. Next words count once per context, so that duplicated sentences don't skew the scores."""
    starter_lookup = starters.select(
        F.col("word").alias("opening"), F.lit("starter").alias("follower")
    )
    case_type = F.when(F.col("opening").rlike(r"^\p{Ll}"), "lower_case").otherwise(
        "other"
    )
    joined = lookup_join(
        boundaries.where(F.col("ending") != ""),
        broadcast_if_small(starter_lookup),
        ["opening"],
    )
    type_columns = [f"before_{kind}" for kind in _NEXT_WORD_TYPES]
    endings = joined.groupBy("ending").agg(
        F.sum("count").alias("with_point"),
        *(
            F.count_if(F.coalesce("follower", case_type) == kind).alias(name)
            for kind, name in zip(_NEXT_WORD_TYPES, type_columns)
        ),
    )
    count_columns = ["with_point", *type_columns]
    endings, totals = materialize_with_metrics(
        endings, **{name: F.zeroifnull(F.sum(name)) for name in count_columns}
    )

    context_fraction = sum(map(F.col, type_columns)) / max(
        1, sum(map(totals.get, type_columns))
    )
    cells = [(F.col(name), context_fraction * totals[name]) for name in type_columns]
    period_score = _association_score(
        F.col("with_point"), F.col("occurrences"), totals["with_point"] / total_words
    )
    next_word_score, (observed_starters, expected_starters) = (
        _log_likelihood_ratio(*cells),
        cells[0],
    )
    candidates = endings.join(
        words.select(F.concat("word", F.lit(".")).alias("ending"), "occurrences"),
        "ending",
    )
    is_abbreviation = (
        F.least(period_score, next_word_score) >= SIGNIFICANCE_THRESHOLD
    ) & (4 * observed_starters <= expected_starters)
    return candidates.where(is_abbreviation).select(
        F.col("ending").alias("abbreviation"),
        "occurrences",
        *count_columns,
        period_score.alias("point_ratio"),
        next_word_score.alias("follower_ratio"),
    )


def _is_sentence_boundary(piece: Column, index: Column) -> Column:
    """Check whether the segment at `index` ends a sentence. `learned` flags all last words, then all first words."""
    next_segment = F.get("pieces", index + 1)
    learned = F.col("learned")
    precedes_starter = F.get(
        learned, F.size("pieces") + index + 1
    ).isNotNull() & ~next_segment.rlike(f"^{_INITIALS_PATTERN}")
    is_abbreviation = learned[index].isNotNull() | F.col("asked")[index].rlike(
        rf"^{_INITIALS_PATTERN}\z"
    )
    is_continuation = F.col("has_capitals") & next_segment.rlike(r"^\p{Ll}")
    return (
        next_segment.isNull() | precedes_starter | ~(is_abbreviation | is_continuation)
    )


@dataclass(frozen=True)
class SentenceSplitter:
    """Splits sentences using tables of abbreviations (column `abbreviation`, with periods) and starters (`word`)."""

    abbreviations: DataFrame
    starters: DataFrame

    @classmethod
    def learn(cls, texts: DataFrame, text_column: str = "text") -> "SentenceSplitter":
        """Fit on all texts in full, case-sensitively. Learning a title takes about ten distinct contexts."""
        texts = texts.select(F.col(text_column).alias("text"))
        words = occurrences(
            texts, F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0), "word"
        )
        words, word_metrics = materialize_with_metrics(
            words, count=F.sum("occurrences")
        )
        boundaries, boundary_metrics = materialize_with_metrics(
            _count_candidate_boundaries(texts), count=F.sum("count")
        )
        total_words = word_metrics["count"] or 1
        starters = materialize(
            _find_sentence_starters(
                words, boundaries, (boundary_metrics["count"] or 0) / total_words
            )
        )
        return cls(
            _find_abbreviations(words, total_words, boundaries, starters), starters
        )

    def save(self, path: str) -> None:
        """Write both tables with their supporting statistics, overwriting any previous output."""
        write_tables(
            {"abbreviations": self.abbreviations, "starters": self.starters}, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentenceSplitter":
        """Load a splitter written by `save`."""
        return cls(
            read_table(spark, path, "abbreviations"),
            read_table(spark, path, "starters"),
        )

    def split(self, texts: DataFrame, key: str, text_column: str = "text") -> DataFrame:
        """Return one row per trimmed `sentence`, with the text's `key` and the 1-based `sentence_no` and `start`.

        Split at every candidate boundary, except before lower case in a text that has capitals, or after an
        abbreviation or initial with no starter following. Null or blank texts produce no rows. No text is shuffled.
        """
        segments, ends = F.col("pieces"), F.col("ends")
        text = F.coalesce(text_column, F.lit(""))
        segmented = texts.select(
            F.col(key).alias("text_id"),
            _pieces(text).alias("pieces"),
            (F.length(text) - F.length(F.ltrim(text, F.lit(_WHITE_SPACE))) + 1).alias(
                "first_start"
            ),
            text.rlike(r"\p{Lu}").alias("has_capitals"),
        ).withColumn(
            "asked",
            F.concat(
                F.transform(segments, _extract_last_word),
                F.transform(segments, _extract_first_word),
            ),
        )
        lookup_keys = (
            self.abbreviations.select("abbreviation")
            .union(self.starters.select("word"))
            .distinct()
        )
        flagged = lookup_array_keys(
            segmented,
            "asked",
            lookup_keys.toDF("key").withColumn("value", F.lit(True)),
            "learned",
        )

        def build_sentence(end: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(ends, index - 1), F.lit(-1))
            return F.array_join(
                F.slice(segments, previous_end + 2, end - previous_end), ""
            )

        end_indices = F.array_compact(
            F.transform(
                segments,
                lambda segment, i: F.when(_is_sentence_boundary(segment, i), i),
            )
        )
        sentences = flagged.withColumn("ends", end_indices).select(
            "*", F.transform(ends, build_sentence).alias("sentence")
        )
        offsets = exclusive_prefix_sums(
            F.transform("sentence", lambda untrimmed: F.length(untrimmed))
        ).alias("offset")
        return sentences.select(
            "text_id", "first_start", F.posexplode(F.arrays_zip("sentence", offsets))
        ).select(
            F.col("text_id").alias(key),
            (F.col("pos") + 1).alias("sentence_no"),
            (F.col("first_start") + F.col("col.offset")).alias("start"),
            F.rtrim("col.sentence", F.lit(_WHITE_SPACE)).alias("sentence"),
        )
