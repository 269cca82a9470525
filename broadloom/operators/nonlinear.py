"""Non-linear multi-target models: a fixed random hidden layer followed by a fitted linear output layer.

All targets share the hidden layer (Rahimi and Recht, 2008), so they also share passes over the data:
regression still takes one aggregation, and detection takes a few Newton steps for all targets together. Both
layers are tables of linear models, stored and applied like any other linear models.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from broadloom.kernels.batches import (
    build_labelled_batch,
    matrix_to_list_array,
    stacked,
)
from broadloom.kernels.eigen import ConvergenceError
from broadloom.kernels.entries import SparseEntries
from broadloom.matrix import Features, Matrix
from broadloom.operators.evaluation import fit_cross_validated
from broadloom.operators.models import build_output_schema
from broadloom.operators.moments import Pairs
from broadloom.operators.passes import passes_over
from broadloom.operators.prediction import predict
from broadloom.operators.regression import LinearModels, to_weight_matrix
from broadloom.operators.statistics import profile_features

# Probabilities are clipped to at least this distance from 0 and 1.
PROBABILITY_MARGIN = 1e-9
# Grid of ridge penalties for the hidden units, from near-total shrinkage to almost no regularisation.
HIDDEN_PENALTIES = np.logspace(2, -5, 15)


@dataclass(frozen=True)
class Network:
    """Linear ``output`` models over the input features concatenated with the ``hidden`` layer's tanh activations."""

    hidden: LinearModels
    output: LinearModels

    def predict(self, features: Features) -> DataFrame:
        """Return one row per feature row and target, with the output model's ``prediction``."""
        return predict(_append_hidden_features(features, self.hidden), self.output)

    def probabilities(self, features: Features) -> DataFrame:
        """Like ``predict``, but convert each prediction to a ``probability``. The outputs must be log odds."""
        clipped_sigmoid = f"greatest(least(1 / (1 + exp(-prediction)), 1 - {PROBABILITY_MARGIN}), {PROBABILITY_MARGIN})"
        return self.predict(features).selectExpr(
            "* EXCEPT (prediction)", f"{clipped_sigmoid} AS probability"
        )


def _init_hidden_layer(
    features: Features, units: int, seed: int
) -> tuple[LinearModels, int]:
    """Return random hidden units, scaled to be non-linear over the typical feature range, and the row count."""
    profile = profile_features(features).fillna(0).toArrow().sort_by("feature_index")
    if not len(profile):
        raise ValueError("there are no rows to fit on")
    n_rows = profile["n_rows"][0].as_py()
    stddevs = np.sqrt(profile["variance"].to_numpy())
    rng = np.random.default_rng(seed)
    slopes = rng.standard_normal((units, features.size)) / np.sqrt(features.size)
    slopes = np.divide(slopes, stddevs, out=np.zeros_like(slopes), where=stddevs > 0)
    weights = np.column_stack(
        [rng.uniform(-1, 1, units) - slopes @ profile["mean"].to_numpy(), slopes]
    )
    return (
        LinearModels.from_weights(
            features.rows.sparkSession, range(units), n_rows, weights
        ),
        n_rows,
    )


def _append_hidden_features(features: Features, hidden: LinearModels) -> Features:
    hidden.check_size(features.size)
    label_cols = features.label_columns
    weights = to_weight_matrix(hidden.table.toArrow().sort_by("target_index"))

    def append_activations(batches):
        for batch in filter(len, batches):
            inputs = stacked(batch["features"])
            activations = np.tanh(weights[:, 0] + inputs @ weights[:, 1:].T)
            yield build_labelled_batch(
                batch,
                label_cols,
                features=matrix_to_list_array(np.hstack([inputs, activations])),
            )

    df = features.rows.mapInArrow(
        append_activations,
        build_output_schema(features.rows, label_cols, "features array<double>"),
    )
    return Features(
        df,
        features.size + len(weights),
        features.origin and features.origin + (0.0,) * len(weights),
    )


def fit_regression_network(pairs: Pairs, units: int = 48, seed: int = 0) -> Network:
    """Fit a network that predicts the target values.

    Only the hidden units are penalised, with the penalty chosen per target by cross-validation. A target that
    does not benefit from them therefore stays close to its ordinary least-squares model.
    """
    hidden, _ = _init_hidden_layer(pairs.features, units, seed)
    penalties = np.outer(
        HIDDEN_PENALTIES, np.r_[np.zeros(pairs.features.size), np.ones(units)]
    )
    return Network(
        hidden,
        fit_cross_validated(
            replace(pairs, features=_append_hidden_features(pairs.features, hidden)),
            penalties,
        ),
    )


def _compute_logistic_sums(
    models: np.ndarray, targets: SparseEntries, features: np.ndarray
) -> np.ndarray:
    """Compute the log loss, gradient and Hessian for each row of ``models`` (a target index, then its weights)."""
    terms = np.column_stack([np.ones(len(features)), features])
    sums = []
    for model in models:
        detected = targets.row_sums(targets.columns == model[0])
        logits = terms @ model[1:]
        softplus = np.logaddexp(0, logits)
        probabilities = np.exp(logits - softplus)
        weighted_terms = terms * np.sqrt(probabilities * (1 - probabilities))[:, None]
        loss = softplus.sum() - detected @ logits
        gradient = (probabilities - detected) @ terms
        sums.append(np.r_[loss, gradient, (weighted_terms.T @ weighted_terms).ravel()])
    return np.array(sums)


def fit_detection_network(
    pairs: Pairs,
    units: int = 32,
    shrinkage: float = 1.0,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_passes: int = 50,
) -> Network:
    """Fit a network that predicts the log odds of each target being non-zero.

    Stops when a Newton step would reduce the log loss per row by at most ``tolerance``. The intercept is also
    lightly regularised, so a target with only one class gets finite log odds.
    """
    hidden, n_rows = _init_hidden_layer(pairs.features, units, seed)
    augmented_features = _append_hidden_features(pairs.features, hidden)
    n_terms = augmented_features.size + 1
    penalties = np.r_[0.01, np.full(augmented_features.size, shrinkage)]
    weights, steps = np.zeros((2, len(pairs.targets), n_terms))
    best_loss = np.full(len(pairs.targets), np.inf)
    with passes_over(
        Matrix(augmented_features.rows, pairs.targets[-1] + 1), "features"
    ) as aggregator:
        for _ in range(max_passes):
            trial_weights = weights - steps
            sums = aggregator.sum(
                _compute_logistic_sums,
                np.column_stack([pairs.targets, trial_weights]),
                1 + n_terms + n_terms**2,
            )
            loss = sums[:, 0] + trial_weights**2 @ penalties / 2
            gradient = sums[:, 1 : 1 + n_terms] + trial_weights * penalties
            hessian = sums[:, 1 + n_terms :].reshape(-1, n_terms, n_terms) + np.diag(
                penalties
            )
            newton_steps = np.linalg.solve(hessian, gradient[..., None])[..., 0]
            # Backtracking line search: if a target's loss increased, reject its step and retry with half of it.
            accepted = loss <= best_loss + 1e-9 * n_rows
            weights[accepted], best_loss[accepted] = (
                trial_weights[accepted],
                loss[accepted],
            )
            steps = np.where(accepted[:, None], newton_steps, steps / 2)
            if accepted.all() and np.all(
                (gradient * newton_steps).sum(axis=1) / 2 <= tolerance * n_rows
            ):
                spark = pairs.rows.sparkSession
                return Network(
                    hidden,
                    LinearModels.from_weights(
                        spark, pairs.targets, n_rows, weights - steps
                    ),
                )
    raise ConvergenceError(
        f"the detection models did not settle in {max_passes} passes"
    )
