"""A fitted model bundled with the preprocessing and metadata needed to save, load and score it."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import ColumnOrName, as_column
from carelake.functions.numbers import logistic, row_sum
from carelake.ml.features import FeatureSet, Scaling
from carelake.ml.learners import Learner
from carelake.ml.training import TrainingSet, add_feature_vectors
from carelake.operators.sampling import sample_rows
from carelake.runtime import run_concurrently
from carelake.sources.filesystem import Folder

BACKGROUND_SIZE = 100
_METADATA_FILE = "model.json"


def predicted_class(probability: ColumnOrName) -> Column:
    """Return 1 where the probability exceeds 0.5, else 0."""
    return (as_column(probability) > 0.5).cast("int")


def sample_background(
    examples: DataFrame, seed: int, size: int = BACKGROUND_SIZE
) -> list[list[float]]:
    """Collect the `values` of a small sample to use as the baseline for explaining predictions."""
    return [
        row["values"]
        for row in sample_rows(
            examples.select("id", "values"), size, "id", seed
        ).collect()
    ]


@dataclass(frozen=True)
class RiskModel:
    """A feature encoding, a scaling and an ensemble of one or more classifiers whose probabilities are averaged.

    A member is any MLlib transformer from the vector `features` to the vector `probability`.
    """

    name: str
    features: FeatureSet
    scaling: Scaling
    members: Sequence[Transformer]
    background: Sequence[Sequence[float]] = ()

    @classmethod
    def fit(
        cls, name: str, learner: Learner, training: TrainingSet, seed: int
    ) -> "RiskModel":
        """Fit a single classifier."""
        return cls(
            name, training.features, training.scaling, [learner.fit(training, seed)]
        )

    @classmethod
    def soft_vote(cls, name: str, models: Sequence["RiskModel"]) -> "RiskModel":
        """Build a soft-voting ensemble from single classifiers fitted to the same training set."""
        first = models[0]
        compatible = all(
            model.features == first.features and model.scaling == first.scaling
            for model in models
        )
        if not compatible or any(len(model.members) != 1 for model in models):
            raise ValueError(
                "A soft vote takes single classifiers with the same features and scaling"
            )
        return cls(
            name, first.features, first.scaling, [model.members[0] for model in models]
        )

    @property
    def is_linear(self) -> bool:
        """Whether this is a single logistic model."""
        return len(self.members) == 1 and isinstance(
            self.members[0], LogisticRegressionModel
        )

    def linear_terms(self) -> tuple[list[float], float]:
        """Return a single logistic model's coefficients, on the standardised scale, and its intercept."""
        if not self.is_linear:
            raise ValueError(f"The model {self.name!r} is not a single logistic model")
        return (
            self.members[0].coefficients.toArray().tolist(),
            self.members[0].intercept,
        )

    def log_odds(self) -> Column:
        """Return a single logistic model's log-odds for an example."""
        coefficients, intercept = self.linear_terms()
        return self.scaling.weighted_sum(coefficients) + intercept

    def score(
        self, examples: DataFrame, output_column: str = "probability"
    ) -> DataFrame:
        """Add each example's probability of class 1."""
        if self.is_linear:
            # Column arithmetic stays in whole-stage codegen, whereas MLlib would box every row into a vector and back.
            return examples.withColumn(output_column, logistic(self.log_odds()))
        # Nest the input columns in a struct to avoid name collisions with the members' columns.
        df = add_feature_vectors(
            examples.select(F.struct("*").alias("_example"), "id", "values"),
            self.scaling,
        )
        vote_columns = [f"_vote_{i}" for i in range(len(self.members))]
        for vote_column, member in zip(vote_columns, self.members):
            positive_probability = F.coalesce(
                F.get(vector_to_array("probability"), 1), F.lit(0.0)
            )
            df = member.transform(df).select(
                *df.columns, positive_probability.alias(vote_column)
            )
        return df.select(
            "_example.*",
            (row_sum(vote_columns) / len(vote_columns)).alias(output_column),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. The metadata file is written last, so a partial save cannot be loaded."""
        PipelineModel(list(self.members)).save(f"{folder}/members")
        metadata = {
            "name": self.name,
            "feature_names": self.features.names,
            "features": asdict(self.features),
            "scaling": asdict(self.scaling),
            "background": self.background,
        }
        Folder(spark, folder).create_file(_METADATA_FILE, json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RiskModel":
        """Load a model written by `save`."""
        metadata = json.loads(Folder(spark, folder).read_file(_METADATA_FILE))
        members = PipelineModel.load(f"{folder}/members").stages
        features = FeatureSet(**metadata["features"])
        scaling = Scaling(**metadata["scaling"])
        return cls(metadata["name"], features, scaling, members, metadata["background"])


def fit_all(
    learners: Mapping[str, Learner], training: TrainingSet, seed: int
) -> dict[str, RiskModel]:
    """Fit several learners concurrently on the same training set."""
    fit_jobs = {
        name: partial(RiskModel.fit, name, learner, training, seed)
        for name, learner in learners.items()
    }
    return run_concurrently(training.rows.sparkSession, fit_jobs)


def score_all(models: Mapping[str, RiskModel], examples: DataFrame) -> DataFrame:
    """Add a probability column `p_<name>` for every model."""
    for name, model in models.items():
        examples = model.score(examples, f"p_{name}")
    return examples


def probability_columns(model_names: Iterable[str]) -> dict[str, Column]:
    """Return the probability columns added by `score_all`, keyed by model name."""
    return {name: F.col(f"`p_{name}`") for name in model_names}


def prediction_columns(model_names: Iterable[str]) -> dict[str, Column]:
    """Return the predicted class for each column added by `score_all`, keyed by model name."""
    return {
        name: predicted_class(probability)
        for name, probability in probability_columns(model_names).items()
    }
