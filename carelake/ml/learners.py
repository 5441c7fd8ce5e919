"""The kinds of classifier. A learner fits a `TrainingSet` and gives a transformer from `features` to `probability`.

Learners are plain values, so a grid of candidates is just a dictionary of them.
"""

import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.ml import mllib
from carelake.ml.cells import fit_on_cells
from carelake.ml.deep_trees import SplitRule, grow_deep_tree
from carelake.ml.forest_parts import ForestInParts
from carelake.ml.task_forests import TaskForest
from carelake.ml.training import TrainingSet
from carelake.operators.neighbours import nearest_neighbours

# The deepest tree that MLlib grows.
MAX_DEPTH = 30

# The most leaves that one process is asked to hold.
MAX_LEAVES = 20_000_000

# Beyond this depth it is cheaper to remember each row's node than to walk it down the tree for every level.
_WALKING_DEPTH = 10
# MLlib seeds a partition's bootstrap by adding its number, so the seeds of a forest's parts must lie far apart.
_SEEDS_PER_PART = 1_000_003
# The largest sample, in rows times features, on which a task grows trees by itself.
_TASK_VALUES = 10_000_000
# Up to this many rows, counting them into cells saves less than it costs.
_FEW_ROWS = 100_000


class Learner(Protocol):
    """Anything that can be fitted repeatably to a training set."""

    def fit(self, training: TrainingSet, seed: int) -> Transformer: ...


def _tree_params(depth: int, seed: int, rows: int) -> dict:
    # A tree that could outgrow a process by itself gets fuller leaves rather than fewer rows.
    fewest = math.ceil(rows / MAX_LEAVES) if 2**depth > MAX_LEAVES else 1
    return {
        "maxDepth": depth,
        "minInstancesPerNode": fewest,
        "cacheNodeIds": depth > _WALKING_DEPTH,
        "seed": seed,
    }


@dataclass(frozen=True)
class Logistic:
    """Minimises `cost` times the summed log loss plus half the squared coefficients."""

    cost: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-9

    def fit(self, training: TrainingSet, seed: int) -> Transformer:
        # MLlib averages the loss, so the penalty is divided by the number of rows.
        penalty = 1 / (self.cost * training.size)
        settings = {
            "maxIter": self.max_iterations,
            "tol": self.tolerance,
            "standardization": False,
        }
        return mllib.fit(
            LogisticRegression(family="binomial", regParam=penalty, **settings),
            training.rows,
        )


@dataclass(frozen=True)
class Tree:
    """One decision tree, split by 'gini' or 'entropy'. `max_rows` bounds the labelled rows as for `Forest`.

    A deep tree of many rows is grown branch by branch in tasks, and kept as a `TaskForest`.
    """

    impurity: str = "gini"
    depth: int = MAX_DEPTH
    max_rows: int | None = 10_000_000

    def fit(self, training: TrainingSet, seed: int) -> Transformer:
        rows = training.sample(self.max_rows, seed)
        count = training.size_within(self.max_rows)
        tree = DecisionTreeClassifier(
            impurity=self.impurity, **_tree_params(self.depth, seed, count)
        )
        impurity = self.impurity.lower()
        if (
            count > _FEW_ROWS
            and _WALKING_DEPTH < self.depth <= MAX_DEPTH
            and impurity in tree.supportedImpurities
        ):
            rule = SplitRule(impurity, self.depth, tree.getMinInstancesPerNode())
            return grow_deep_tree(rows, training.scaling, rule, seed)
        return mllib.fit(tree, rows)


@dataclass(frozen=True)
class Forest:
    """A random forest, whose rows may be weighted by a column of the training set.

    To save time it is fitted on a random sample of about `max_rows` labelled rows if there are more; None takes them
    all. Deep trees grow with their rows, so a forest that could have more than `part_leaves` leaves is grown and kept
    as a `ForestInParts`. Every tree still draws its bootstrap from all of the rows. Short of that size, the forest of
    an unweighted sample is a `TaskForest`.
    """

    trees: int = 100
    depth: int = MAX_DEPTH
    weight_column: str | None = None
    max_rows: int | None = 100_000
    part_leaves: int = MAX_LEAVES

    def grows_in_tasks(self, training: TrainingSet) -> bool:
        """Whether `fit` gives a `TaskForest`, which takes next to none of the driver's memory."""
        count = training.size_within(self.max_rows)
        is_small_sample = (
            count < training.size
            and count * len(training.features.names) <= _TASK_VALUES
        )
        return (
            is_small_sample
            and not self.weight_column
            and self.trees * min(count, 2**self.depth) <= self.part_leaves
        )

    def fit(self, training: TrainingSet, seed: int) -> Transformer:
        rows = training.sample(self.max_rows, seed)
        count = training.size_within(self.max_rows)
        if self.grows_in_tasks(training):
            sample = rows.select("label", training.scaling.z_scores().alias("vector"))
            return TaskForest.grow(
                sample, len(training.features.names), self.trees, self.depth, seed
            )

        def fit_part(number: int, trees: int) -> Transformer:
            settings = _tree_params(self.depth, seed + number * _SEEDS_PER_PART, count)
            forest = mllib.RandomForestClassifier(
                numTrees=trees, featureSubsetStrategy="sqrt", **settings
            )
            return mllib.fit(
                (
                    forest.setWeightCol(self.weight_column)
                    if self.weight_column
                    else forest
                ),
                rows,
            )

        per_part = max(1, self.part_leaves // min(count, 2**self.depth))
        if per_part >= self.trees:
            return fit_part(0, self.trees)
        sizes = [
            min(per_part, self.trees - first)
            for first in range(0, self.trees, per_part)
        ]
        return ForestInParts.grow(rows.sparkSession, sizes, fit_part)


# Its depth bounds its size, so it learns from every row.
SHALLOW_FOREST = Forest(depth=3, max_rows=None)


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient boosting of the log loss. Many rows are first counted into cells, which the stages then pass over."""

    stages: int = 100
    depth: int = 3
    learning_rate: float = 0.1

    def fit(self, training: TrainingSet, seed: int) -> Transformer:
        settings = _tree_params(self.depth, seed, training.size)
        booster = mllib.GBTClassifier(
            maxIter=self.stages, stepSize=self.learning_rate, **settings
        )
        if training.size > _FEW_ROWS:
            return fit_on_cells(booster, training.rows, training.scaling, seed)
        return mllib.fit(booster, training.rows)


@dataclass(frozen=True)
class GaussianNaiveBayes:
    """Takes the features to be independent and normal within each class."""

    def fit(self, training: TrainingSet, seed: int) -> Transformer:
        return mllib.fit(NaiveBayes(modelType="gaussian"), training.rows)


@dataclass(frozen=True)
class NearestNeighbours:
    """The vote of the `k` nearest training rows."""

    k: int = 5

    def fit(self, training: TrainingSet, seed: int) -> Transformer:
        return NearestNeighboursModel(training.rows, self.k)


class NearestNeighboursModel(Transformer):
    """Adds each row's nearest training `neighbours` and their vote. Being a join to those rows, it cannot be saved."""

    def __init__(self, training_rows: DataFrame, k: int):
        super().__init__()
        self._training_rows, self._k = training_rows, k

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector = vector_to_array("features").alias("vector")
        points = self._training_rows.select("id", "label", vector)
        found = nearest_neighbours(points, dataset.select("id", vector), self._k)
        votes = dataset.join(found, "id").withColumn(
            "positive_votes", F.size(F.array_remove("neighbours.label", 0))
        )
        share = F.col("positive_votes") / F.size("neighbours")
        return votes.withColumn(
            "probability", array_to_vector(F.array(1 - share, share))
        )
