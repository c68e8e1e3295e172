"""Reference implementation of the reservoir and its readout, processing one step and one model at a time."""

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass(frozen=True)
class EncodedModel:
    """A stored model, its subject's rows, and the reservoir state after each row."""

    model: dict
    rows: pd.DataFrame
    states: np.ndarray

    @property
    def readout(self) -> np.ndarray:
        return get_unit_values(self.model, "readout")

    @property
    def splits(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return the states and targets for each dataset split."""
        return {
            split: (self.states[rows.index], rows.target.to_numpy())
            for split, rows in self.rows.groupby("split")
        }


def finite_or_zero(value: float | None) -> float:
    return value if value is not None and np.isfinite(value) else 0.0


def get_unit_values(model: dict, field: str) -> np.ndarray:
    return np.array([finite_or_zero(unit and unit[field]) for unit in model["units"]])


def build_recurrent_matrix(model: dict) -> np.ndarray:
    unit_indices = range(len(model["units"]))
    matrix = np.zeros((len(unit_indices), len(unit_indices)))
    for link in model["links"] or []:
        if link and link["src"] in unit_indices and link["dst"] in unit_indices:
            matrix[link["src"], link["dst"]] += finite_or_zero(link["weight"])
    return matrix


def encode(model: dict, dataset: pd.DataFrame) -> EncodedModel:
    rows = dataset[dataset.subject_id == model["subject_id"]]
    rows = rows.sort_values(["session_id", "scenario_no", "step"], ignore_index=True)
    input_names = [field[2:] for field in model["units"][0] if field.startswith("w_")]
    input_weights = np.array(
        [get_unit_values(model, f"w_{name}") for name in input_names]
    )
    bias = get_unit_values(model, "bias")
    recurrent_weights = build_recurrent_matrix(model)
    leakage = model["leakage"]
    states = []
    for step, inputs in zip(
        rows.step, rows[[f"z_{name}" for name in input_names]].to_numpy(), strict=True
    ):
        prev_state = states[-1] if step else np.zeros(len(bias))
        states.append(
            (1 - leakage) * prev_state
            + leakage
            * np.tanh(inputs @ input_weights + bias + prev_state @ recurrent_weights)
        )
    target = (
        rows.stressed.astype(float)
        if model["task"] == "classification"
        else rows.slider
    )
    return EncodedModel(
        model, rows.assign(model_id=model["model_id"], target=target), np.array(states)
    )


def solve_ridge(states: np.ndarray, targets: np.ndarray, l2: float) -> np.ndarray:
    """Solve ridge regression by least squares on the state matrix, augmented with L2 penalty rows."""
    n_units = states.shape[1]
    return np.linalg.lstsq(
        np.vstack([states, np.sqrt(l2) * np.eye(n_units)]),
        np.r_[targets, np.zeros(n_units)],
    )[0]


def compute_metrics(predictions: np.ndarray, targets: np.ndarray) -> dict:
    predicted_positive = predictions > 0.5
    actual_positive = targets > 0.5
    true_positives = np.sum(predicted_positive & actual_positive)
    n_errors = np.sum(predicted_positive != actual_positive)
    return {
        "samples": len(targets),
        "accuracy": np.mean(predicted_positive == actual_positive),
        "mse": np.mean((predictions - targets) ** 2),
        "bce": np.mean(np.logaddexp(0, predictions) - predictions * targets),
        "f1": (
            2 * true_positives / (2 * true_positives + n_errors)
            if true_positives
            else 0.0
        ),
        "hits": true_positives,
        "misses": np.sum(actual_positive) - true_positives,
        "false_alarms": np.sum(predicted_positive) - true_positives,
    }
