"""Tests for leave-one-subject-out validation against reference readouts fitted directly on the rows."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from sensorframe.plans.validation import unseen_driver_validation
from sensorframe.study import PENALTIES
from tests.awkward_tables import write_table
from tests.compare import ALL_DATASETS, assert_same_rows, run_sql
from tests.plain_reservoir import encode, solve_ridge


@pytest.mark.queries(of=[unseen_driver_validation], on=ALL_DATASETS)
def test_leave_one_subject_out_matches_reference_fit(outcome):
    latest_model_sql = "SELECT * FROM model_checkpoints WHERE len(units) > 0 ORDER BY model_id DESC LIMIT 1"
    (model,), dataset = run_sql(
        latest_model_sql, outcome.data_dir
    ).to_pylist(), outcome.stated_frame("sequence_dataset")
    runs = [
        encode(model | {"subject_id": subject_id}, dataset)
        for subject_id in dataset.subject_id.unique()
    ]
    rows = pd.concat(run.rows for run in runs)
    states = np.concatenate([run.states for run in runs])

    def compute_mse(fit_mask: pd.Series, score_mask: pd.Series, l2: float) -> float:
        readout = solve_ridge(states[fit_mask], rows.slider[fit_mask], l2)
        return (
            np.mean((states[score_mask] @ readout - rows.slider[score_mask]) ** 2)
            if fit_mask.any()
            else np.nan
        )

    expected = []
    is_train, is_eval, is_test = (
        rows.split == split for split in ("train", "eval", "test")
    )
    for subject_id in rows.subject_id[is_test].unique():
        is_subject = rows.subject_id == subject_id
        for l2 in PENALTIES:
            errors = [
                compute_mse(is_train & ~is_subject, is_eval & ~is_subject, l2),
                compute_mse(is_train & ~is_subject, is_test & is_subject, l2),
            ]
            errors.append(compute_mse(is_train & is_subject, is_test & is_subject, l2))
            expected.append(
                (
                    subject_id,
                    l2,
                    model["model_id"],
                    (is_train & ~is_subject).sum(),
                    (is_test & is_subject).sum(),
                    *errors,
                )
            )
    actual = outcome.table.drop_columns("chosen")
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.column_names), tolerance=1e-7
    )

    result = outcome.frame("subject_id")
    assert (
        result.index[result.chosen].tolist()
        == result.groupby("subject_id").eval_mse.idxmin().tolist()
        != []
    )


@pytest.mark.parametrize(("subjects", "models"), [([1], [9]), ([1, 5], [4, 5])])
def test_validation_is_empty_without_other_subjects_or_valid_model(
    spark, folders, tmp_path, subjects, models
):
    for table_name, column, ids in (
        ("feature_samples", "subject_id", subjects),
        ("model_checkpoints", "model_id", models),
    ):
        table = pq.read_table(
            f"{folders['awkward']}/{table_name}.parquet", filters=[(column, "in", ids)]
        )
        write_table(tmp_path, table_name, table.to_pylist())
    assert unseen_driver_validation(spark, str(tmp_path)).collect() == []
