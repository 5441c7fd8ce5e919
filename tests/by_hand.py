"""Single-machine reference implementations of the screening data and logistic model, used to verify Spark results."""

from functools import cached_property

import numpy as np
import pandas as pd

from carelake.ml.screenings import DIABETES_FEATURES


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC from ranks, as the probability that a positive example scores higher than a negative one."""
    ranks = pd.Series(np.asarray(scores)).rank()
    is_positive = np.asarray(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


class ReferenceLogisticRegression:
    """L2-regularised logistic regression on standardised features, solved to machine precision by Newton's method."""

    def __init__(self, features: pd.DataFrame, labels: pd.Series):
        self.means = features.mean().to_numpy()
        self.deviations = features.std(ddof=0).replace(0, 1).to_numpy()
        design = np.c_[self.standardize(features), np.ones(len(features))]
        penalty = np.diag([1.0] * features.shape[1] + [0.0])
        weights = np.zeros(design.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-design @ weights))
            gradient = design.T @ (p - labels.to_numpy()) + penalty @ weights
            weights -= np.linalg.solve(
                (design.T * p * (1 - p)) @ design + penalty, gradient
            )
        self.coefficients = weights[:-1]
        self.intercept = weights[-1]

    def standardize(self, features) -> np.ndarray:
        return (np.asarray(features) - self.means) / self.deviations

    def probability(self, features) -> np.ndarray:
        return 1 / (
            1 + np.exp(-self.standardize(features) @ self.coefficients - self.intercept)
        )


class ScreeningData:
    """The screenings table of a data directory, loaded into pandas and indexed by `screening_id`."""

    def __init__(self, data_dir: str):
        self.folder = data_dir
        self.table = (
            pd.read_parquet(f"{data_dir}/diabetes_screenings.parquet")
            .set_index("screening_id")
            .sort_index()
        )
        valid = self.table.replace([np.inf, -np.inf], np.nan).dropna(
            subset=DIABETES_FEATURES.predictors
        )
        features = (
            pd.get_dummies(valid)
            .reindex(columns=DIABETES_FEATURES.names, fill_value=0)
            .astype(float)
        )
        self.labelled = features[valid["diabetes"].isin([0, 1])]
        self.new = features[valid["diabetes"].isna()]
        self.labels = valid.loc[self.labelled.index, "diabetes"].astype(int)

    @cached_property
    def logistic(self) -> ReferenceLogisticRegression:
        return ReferenceLogisticRegression(self.labelled, self.labels)

    def baseline_area(self, ids) -> float:
        """Return the baseline ROC AUC of HbA1c alone on the labelled rows with the given ids."""
        return roc_auc(self.labels[ids], self.labelled.loc[ids, "hba1c_level"])
