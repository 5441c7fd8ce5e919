"""Examples laid out for training, and the rows that one model learns from."""

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.hashing import deterministic_uniform
from carelake.ml.features import FeatureSet, Scaling
from carelake.operators.sampling import add_folds, add_train_test_split
from carelake.runtime import materialize

NUM_FOLDS = 5

# Learners make hundreds of passes, so a partition should be worth a task's overhead yet fit in an executor's cache.
_MIN_PARTITION_ROWS = 20_000
_MAX_PARTITION_ROWS = 500_000
# Partitions stay at their least size until there are this many.
_TARGET_PARTITIONS = 64


def partition_deterministically(
    examples: DataFrame,
    id_column: str = "id",
    ample_partitions: int = _TARGET_PARTITIONS,
) -> DataFrame:
    """Checkpoint examples in partitions fixed by their ids.

    MLlib seeds its sampling per partition, so this is what makes a fit repeatable on any file layout and cluster.
    """
    count = examples.count()
    partitions = max(
        2,
        min(count // _MIN_PARTITION_ROWS, ample_partitions),
        math.ceil(count / _MAX_PARTITION_ROWS),
    )
    return materialize(
        examples.repartition(partitions, id_column).sortWithinPartitions(id_column)
    )


def split_examples(
    examples: DataFrame, seed: int, test_share: float = 0.2
) -> DataFrame:
    """Laid-out examples with a `split` that holds out the same share of each class."""
    return partition_deterministically(
        add_train_test_split(examples, test_share, "id", seed, ["label"])
    )


def assign_cv_folds(examples: DataFrame, seed: int) -> DataFrame:
    """Laid-out examples with a `fold`, from 1 to `FOLDS`, that has the same share of each class."""
    return partition_deterministically(
        add_folds(examples, NUM_FOLDS, "id", seed, ["label"])
    )


def is_training_row() -> Column:
    """Whether a row of `split_examples` may be learned from."""
    return F.col("split") == "train"


def add_feature_vectors(examples: DataFrame, scaling: Scaling) -> DataFrame:
    """Add the `features` vector that MLlib reads. Declaring its size saves every learner a job to find it out."""
    size = {"ml_attr": {"num_attrs": len(scaling.means)}}
    return examples.select(
        "*", array_to_vector(scaling.z_scores()).alias("features", metadata=size)
    )


@dataclass(frozen=True)
class TrainingSet:
    """Examples with standardised `features`. The scaling is learned from these rows alone, so nothing leaks in."""

    rows: DataFrame
    features: FeatureSet
    scaling: Scaling
    whole: bool = False
    """Whether learners must take all rows, whatever their own bound."""

    @classmethod
    def of(cls, examples: DataFrame, features: FeatureSet) -> "TrainingSet":
        """Learn the scaling of labelled examples and apply it to them."""
        scaling = Scaling.fit(examples)
        if scaling.count == 0:
            raise ValueError("There are no labelled rows to learn from")
        return cls(add_feature_vectors(examples, scaling), features, scaling)

    @classmethod
    def unscaled(cls, examples: DataFrame, features: FeatureSet) -> "TrainingSet":
        """Labelled examples in their own units, for learners such as trees, to which scale makes no difference."""
        width = len(features.names)
        scaling = Scaling(cls.of(examples, features).size, [0.0] * width, [1.0] * width)
        return cls(add_feature_vectors(examples, scaling), features, scaling)

    @property
    def size(self) -> int:
        return self.scaling.count

    def size_within(self, max_rows: int | None) -> int:
        """About how many rows `sample` gives."""
        return self.size if max_rows is None or self.whole else min(self.size, max_rows)

    def sample(self, max_rows: int | None, seed: int) -> DataFrame:
        """All rows, or a repeatable random sample of about `max_rows` if there are more."""
        if self.size_within(max_rows) == self.size:
            return self.rows
        return self.rows.where(
            deterministic_uniform(seed, "fit", "id") < max_rows / self.size
        )
