"""Feature encoding and standardisation, shared by training and scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carelake.functions.columns import named
from carelake.functions.numbers import is_finite
from carelake.operators.reshape import unpivot_columns
from carelake.operators.validation import collect_at_most, require_columns


@dataclass(frozen=True)
class FeatureSet:
    """A table's features: the numeric columns in `numbers`, followed by the one-hot encoded `categories`.

    Category values are listed explicitly rather than learned, so the feature order does not depend on the data. An
    unlisted value is encoded as all zeros.
    """

    id_column: str
    label: str
    numbers: Sequence[str]
    categories: Mapping[str, Sequence[str]]

    @classmethod
    def discover(
        cls,
        df: DataFrame,
        id_column: str,
        label: str,
        predictors: Sequence[str],
        drop_first: bool = True,
        max_values: int = 1000,
    ) -> "FeatureSet":
        """Infer a feature set. String predictors are categorical, with their values taken from the labelled rows.

        `drop_first` omits each category's lowest value, which the others imply. Raises an error if there are more than
        `max_values` category values in total.
        """
        schema = require_columns(df, [id_column, label, *predictors]).schema
        strings = [
            name for name in predictors if isinstance(schema[name].dataType, StringType)
        ]
        features = cls(
            id_column,
            label,
            [name for name in predictors if name not in strings],
            dict.fromkeys(strings, ()),
        )
        if not strings:
            return features
        distinct_values = unpivot_columns(
            features.labelled_rows(df), strings, "predictor", "string"
        ).distinct()
        pairs = sorted(
            collect_at_most(distinct_values, max_values, "values of text predictors")
        )
        values = {
            name: [value for predictor, value in pairs if predictor == name][
                drop_first:
            ]
            for name in strings
        }
        return replace(features, categories=values)

    @property
    def predictors(self) -> list[str]:
        """The input column names."""
        return [*self.numbers, *self.categories]

    @property
    def names(self) -> list[str]:
        """The encoded feature names, in order."""
        return [
            *self.numbers,
            *(
                f"{column}_{value}"
                for column, values in self.categories.items()
                for value in values
            ),
        ]

    def without(self, *predictors: str) -> "FeatureSet":
        """Return a copy that excludes the given predictors."""
        numbers = [name for name in self.numbers if name not in predictors]
        categories = {
            name: values
            for name, values in self.categories.items()
            if name not in predictors
        }
        return replace(self, numbers=numbers, categories=categories)

    def indicators(self, column: str) -> dict[str, Column]:
        """Return a 0/1 indicator for each listed value of a categorical column."""
        return {
            value: named(column).eqNullSafe(value).cast("int")
            for value in self.categories[column]
        }

    def values(self) -> Column:
        """Return a row's features as an array of doubles."""
        indicators = [
            flag
            for column in self.categories
            for flag in self.indicators(column).values()
        ]
        return F.array(
            *(
                feature.cast("double")
                for feature in [*map(named, self.numbers), *indicators]
            )
        )

    def is_usable(self) -> Column:
        """Return a non-null condition that is true when no predictor is null, NaN or infinite."""
        usable = F.lit(True)
        for name in self.predictors:
            usable &= named(name).isNotNull()
        for name in self.numbers:
            usable &= is_finite(named(name))
        return usable

    def labelled_rows(self, df: DataFrame) -> DataFrame:
        """Filter to usable rows whose label is 0 or 1."""
        return require_columns(df, self.predictors).where(
            self.is_usable() & named(self.label).isin(0, 1)
        )

    def as_examples(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select `id`, `label`, `values` and any `extra_columns`."""
        id_and_label = [
            named(self.id_column).alias("id"),
            named(self.label).cast("int").alias("label"),
        ]
        return df.select(*id_and_label, self.values().alias("values"), *extra_columns)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Return the usable labelled rows as training examples."""
        return self.as_examples(self.labelled_rows(df))

    def usable(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Return all rows that can be scored, as examples without a label."""
        usable_df = require_columns(df, [self.id_column, *self.predictors]).where(
            self.is_usable()
        )
        return usable_df.select(
            named(self.id_column).alias("id"),
            self.values().alias("values"),
            *extra_columns,
        )

    def unlabelled(self, df: DataFrame) -> DataFrame:
        """Return the usable rows with a null label, as examples."""
        return self.usable(df.where(named(self.label).isNull()))


@dataclass(frozen=True)
class Scaling:
    """Means and population standard deviations for z-score scaling. Constant features use a deviation of 1."""

    count: int
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "Scaling":
        """Compute the scaling statistics in a single pass over the examples."""
        has_variance = F.min("value") < F.max("value")
        mean = F.when(has_variance, F.avg("value")).otherwise(F.min("value"))
        deviation = F.when(has_variance, F.stddev_pop("value")).otherwise(1.0)
        exploded = examples.select(F.posexplode("values").alias("feature", "value"))
        feature_stats = sorted(
            exploded.groupBy("feature").agg(F.count("*"), mean, deviation).collect()
        )
        if not feature_stats:
            return cls(0, (), ())
        _, counts, means, deviations = zip(*feature_stats)
        return cls(counts[0], means, deviations)

    def z_score(self, value: Column, index: int) -> Column:
        """Return the z-score of the feature at `index`, or null if the scaling was fitted on no rows."""
        return (
            (value - self.means[index]) / self.deviations[index]
            if self.count
            else F.lit(None).cast("double")
        )

    def z_scores(self) -> Column:
        """Return an example's `values` as an array of z-scores."""
        return F.expr(f"array({', '.join(self._z_score_texts())})")

    def weighted_sum(self, weights: Sequence[float]) -> Column:
        """Return the dot product of an example's z-scores and `weights`."""
        terms = (
            f"{z_score} * {weight!r}D"
            for z_score, weight in zip(self._z_score_texts(), weights, strict=True)
        )
        return F.expr(" + ".join(terms))

    def _z_score_texts(self) -> list[str]:
        """Build the z-scores as SQL, which takes one JVM call where Column operators need several per feature."""
        return [
            f"(`values`[{i}] - {mean!r}D) / {self.deviations[i]!r}D"
            for i, mean in enumerate(self.means)
        ]
