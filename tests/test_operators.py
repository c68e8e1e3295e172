"""Unit tests for the generic operators on small inputs, and for the limits that mitigate data skew."""

import itertools
import threading
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Column, DataFrameWriter, Window
from pyspark.sql import functions as F
from sensorframe.functions.columns import to_tick
from sensorframe.operators.series import (
    CHUNKS_PER_LIMIT,
    apply_across_chunks,
    apply_to_chunks,
    expand_series,
    split_series,
    with_neighbours,
    with_running_aggregate,
    with_series_aggregates,
)
from sensorframe.operators.skew import (
    BROADCAST_BYTES_CONF_KEY,
    CHUNK_ROWS_CONF_KEY,
    explode_range,
    skew_join,
)
from sensorframe.plans import recordings, traces, wearables
from sensorframe.sources.session_files import parse_integer
from sensorframe.storage import (
    REPAIR_MARKER,
    overwrite_report_partitions,
    create_scratch_folder,
    temporary_folder,
)
from tests.awkward_tables import write_table
from tests.compare import assert_same_rows


def evaluate_expression(
    spark, expression: Column, data_type: str, values: list
) -> list:
    return [
        row[0]
        for row in spark.createDataFrame([(v,) for v in values], f"v {data_type}")
        .select(expression)
        .collect()
    ]


def write_recordings(
    folder, times: list[list[float]], values: list[list[float]]
) -> str:
    sessions = enumerate(zip(times, values, strict=True))
    samples = (
        (session_id, t, v)
        for session_id, session in sessions
        for t, v in zip(*session, strict=True)
    )
    rows = [
        {"sample_id": n, "session_id": session_id, "time_s": t, "ecg": v}
        for n, (session_id, t, v) in enumerate(samples)
    ]
    write_table(folder, "sensor_samples", rows)
    return str(folder)


@pytest.mark.parametrize(
    ("chunk_rows", "adaptive"), [(2, True), (7, True), (1000, True), (40, False)]
)
def test_series_operators_are_independent_of_chunk_size(
    session_with, chunk_rows, adaptive
):
    rng = np.random.default_rng(1)
    rows = pd.DataFrame(
        {"key": np.repeat([1, 2, 3, 4], [1, 5, 8, 60]), "id": np.arange(74) ** 3}
    )
    rows["v"] = pd.Series(rng.integers(0, 9, 74), dtype=float).where(
        (rng.random(74) < 0.3) & (rows.key != 3)
    )

    def compute_expected(group):
        lagged = group.v.shift()
        return group.assign(
            pos=range(len(group)),
            length=len(group),
            back=group.v.shift(3),
            ahead=group.v.shift(-2),
            earlier=lagged.ffill(),
            later=group.v.shift(-1).bfill(),
            added=lagged.cumsum().ffill(),
            lowest=lagged.cummin().ffill(),
            highest=lagged.cummax().ffill(),
            mean=group.v.mean(),
        )

    session = session_with(
        {CHUNK_ROWS_CONF_KEY: chunk_rows, "spark.sql.adaptive.enabled": adaptive}
    )
    shuffled_df = session.createDataFrame(rows.sample(frac=1, random_state=1))
    v = F.col("v")
    chunk_window = Window.partitionBy("key", "chunk").orderBy("id")
    series = split_series(
        shuffled_df.replace(float("nan"), None), ["key"], ["id"], before=3, after=2
    )
    series = series.withColumns(
        {
            "back": F.lag(v, 3).over(chunk_window),
            "ahead": F.lead(v, 2).over(chunk_window),
        }
    )
    series = with_neighbours(
        series.where(F.col("own")),
        ["key"],
        previous={"earlier": v},
        following={"later": v},
    )
    for name, aggregate in (("added", F.sum), ("lowest", F.min), ("highest", F.max)):
        series = with_running_aggregate(series, ["key"], name, aggregate, v)
    series = with_series_aggregates(series, ["key"], {"mean": F.avg(v)})

    expected = pd.concat(compute_expected(group) for _, group in rows.groupby("key"))
    assert_same_rows(series.select(*expected.columns).toArrow(), expected)


@pytest.mark.parametrize("shares", [(0.4, 0.25), (0.3, 0.03)])
def test_chained_transforms_match_pandas_across_chunk_boundaries(session_with, shares):
    # With sparse anchor rows, the boundary rows of the longest series must themselves be split into chunks.
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"key": np.repeat([1, 2, 3], [30, 241, 600]), "id": range(871)})
    for name, non_null_fraction in zip("ab", shares):
        rows[name] = rows.id.where(rng.random(871) < non_null_fraction)

    def compute_expected(group):
        for name in "ab":
            gap = group[name] - group[name].shift().ffill()
            group = group.assign(
                **{
                    f"{name}_behind": gap.shift().ffill(),
                    f"{name}_ahead": gap.shift(-1).bfill(),
                }
            )
            group[f"{name}_behind"] = gap.fillna(group[f"{name}_behind"])
        return group

    def add_gap_columns(series):
        series = with_neighbours(
            series, ["key"], previous={f"last_{name}": F.col(name) for name in "ab"}
        )
        gaps = {name: F.col(name) - F.col(f"last_{name}") for name in "ab"}
        previous_gaps, next_gaps = (
            {f"{name}_{side}": gap for name, gap in gaps.items()}
            for side in ("behind", "ahead")
        )
        series = with_neighbours(series, ["key"], previous_gaps, next_gaps)
        return series.withColumns(
            {name: F.coalesce(gap, name) for name, gap in previous_gaps.items()}
        )

    df = (
        session_with({CHUNK_ROWS_CONF_KEY: 240})
        .createDataFrame(rows)
        .replace(float("nan"), None)
    )
    anchor_conditions = [F.col(name).isNotNull() for name in "ab"]
    result_df = apply_across_chunks(
        split_series(df, ["key"], ["id"]), ["key"], anchor_conditions, add_gap_columns
    )

    expected = pd.concat(compute_expected(group) for _, group in rows.groupby("key"))
    assert_same_rows(result_df.select(*expected.columns).toArrow(), expected)


def test_window_partitions_are_bounded_by_chunk_size_plus_overlap(session_with):
    session = session_with({CHUNK_ROWS_CONF_KEY: 100 * CHUNKS_PER_LIMIT})
    df = session.range(1000).select(F.lit(1).alias("key"), F.pow("id", 3).alias("id"))
    series = split_series(df, ["key"], ["id"], before=5, after=3)
    assert series.groupBy("key", "chunk").count().agg(F.max("count")).first()[0] == 108

    owned_df = series.where(F.col("own"))
    sizes_df = apply_to_chunks(
        owned_df,
        ["key"],
        lambda chunk: {"seen": [len(chunk)] * len(chunk)},
        "seen INT",
        reach=4,
    )
    assert tuple(sizes_df.agg(F.max("seen"), F.count("*")).first()) == (108, 1000)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    session_with, how
):
    session = session_with(
        {
            CHUNK_ROWS_CONF_KEY: 10,
            BROADCAST_BYTES_CONF_KEY: 99,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    join_key = F.when(F.col("id") < 800, 0).when(
        F.col("id") < 890, F.floor(F.col("id") / 20)
    )
    skewed_df = session.range(900).withColumns(
        {"key": join_key, "a.b": F.lit(1), "tags": F.create_map("id", "id")}
    )
    skewed_df = skewed_df.withColumns(
        {"_salt": F.lit("kept"), "_SALTS": F.lit("kept too")}
    )
    lookup_df = session.createDataFrame(
        [(0, "a"), (40, "b"), (40, "c"), (7, "d")], "key BIGINT, _salt_ STRING"
    )
    joined = (
        skew_join(skewed_df, lookup_df, ["key"], how)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert_same_rows(
        joined.drop_columns("task"), skewed_df.join(lookup_df, "key", how).toArrow()
    )
    assert joined.to_pandas().task.value_counts().max() < 500


def test_explode_range_spreads_long_range_across_partitions(session_with):
    exploded_df = explode_range(
        session_with({CHUNK_ROWS_CONF_KEY: 10}).range(1), "n", F.lit(-3), F.lit(500)
    )
    result = exploded_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result.n) == list(range(-3, 501)) and result.task.nunique() > 1


def test_cleaning_short_sessions_uses_single_shuffle(spark, folders, capsys):
    recordings.clean_recordings(
        spark.read.parquet(f"{folders['awkward']}/sensor_samples.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "error_count" not in plan


def test_validate_timestamps_supports_custom_sampling_rate(spark, tmp_path):
    times = [[0.0, 0.1, 0.2, 0.4, 0.5], [0.0, 0.1, 0.3, 0.4, 0.5]]
    data_dir = write_recordings(tmp_path, times, [[1, 2, 3, 4, 5], [6, 7, 8, 9, 10]])
    grid = (
        recordings.validate_timestamps(spark, data_dir, rate_hz=10)
        .orderBy("session_id", "pos")
        .toArrow()
    )
    assert grid["grid_time_s"].to_pylist() == [0.0, 0.1, 0.2, 0.3, 0.4, 0.5] * 2
    assert grid["ecg"].to_pylist() == [1, 2, 3, None, 4, 5, 6, 7, None, 8, 9, 10]


def test_sampling_rates_for_uniform_intervals(spark, tmp_path):
    times = [
        [n * step for n in range(count)]
        for step, count in ((0.1, 6), (0.01, 7), (0.2, 4))
    ]
    data_dir = write_recordings(tmp_path, times, times)
    rates = recordings.sampling_rates(spark, data_dir).orderBy("session_id").toPandas()
    np.testing.assert_allclose(rates.rate_hz, [10, 100, 5])
    assert rates.off_rate.tolist() == [True, False, True]
    with pytest.raises(ValueError, match="Column 'timestamp' not found"):
        recordings.sampling_rates(spark, data_dir, "timestamp")


def test_to_tick_rounds_half_to_even(spark):
    times = [0.005, 0.015, 0.025, -0.005, 0.126, float("nan"), 1e300, None]
    assert evaluate_expression(spark, to_tick("v"), "DOUBLE", times) == [
        0,
        2,
        2,
        0,
        13,
        None,
        None,
        None,
    ]


def test_parse_integer_handles_decimal_and_scientific_notation(spark):
    valid = {
        "3": 3,
        "-3.00": -3,
        "+3.": 3,
        ".3e1": 3,
        "1200e-2": 12,
        "-9223372036854775808": -(2**63),
        "0e99": 0,
    }
    invalid = [
        "2.5",
        "9223372036854775808",
        "1e19",
        "1e-40",
        "1e99999999999",
        "3f",
        "0x3",
        "",
        "3.00000000000000001",
    ]
    parsed = evaluate_expression(
        spark, parse_integer(F.col("v")), "STRING", [*valid, *invalid]
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_pad_ids_is_idempotent_and_matches_zfill(spark):
    ids = ["14", "-1", "+", "", "0014", "12345", " 7", "é😀"]
    padded_df = wearables.pad_ids(
        wearables.pad_ids(
            spark.createDataFrame([(text,) for text in ids], "prob_id STRING")
        )
    )
    assert [row.prob_id for row in padded_df.collect()] == [
        text.zfill(4) for text in ids
    ]


def test_invalid_inputs_raise_before_any_job_runs(spark):
    int_df = spark.createDataFrame([], "prob_id INT")
    string_df = spark.createDataFrame([], "prob_id STRING")
    with pytest.raises(TypeError, match="string in the readings but int in the runs"):
        wearables.match_readings_to_runs(string_df, int_df)
    with pytest.raises(TypeError, match="must be text"):
        wearables.pad_ids(int_df)
    with pytest.raises(ValueError, match="length policy"):
        traces.equalize_lengths(int_df, "mean")


def test_scratch_folders_are_created_in_checkpoint_dir(session_with, tmp_path):
    session = session_with({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    first = create_scratch_folder(session)
    second = create_scratch_folder(session)
    assert {first, second} == {
        str(folder) for folder in tmp_path.iterdir()
    } and first != second


def test_temporary_folder_deletes_only_scratch_folders_created_in_its_scope(spark):
    outer_dir = Path(create_scratch_folder(spark))
    with temporary_folder(spark):
        inner_dir = Path(create_scratch_folder(spark))
        spark.range(3).write.parquet(f"{inner_dir}/table")
    assert outer_dir.is_dir() and not inner_dir.exists()


@pytest.mark.parametrize(
    "ticks",
    [
        [tick for tick in range(300) if tick % 7 > 1],
        [*range(40), *range(5000, 5040), 9000],
        [3 * (number // 3) for number in range(150)],
        [*range(15), *[700] * 130, *range(702, 720)],
    ],
    ids=[
        "small gaps",
        "gaps that swell a chunk",
        "ties across seams",
        "one tick with most rows",
    ],
)
def test_expand_series_positions_match_global_sort(session_with, ticks):
    spark = session_with({CHUNK_ROWS_CONF_KEY: 40})
    # Within a tick, the sort order used for chunking differs from the one used for row numbering.
    ids = np.random.default_rng(0).permutation(len(ticks)).tolist()
    series = {1: list(zip(ticks, ids)), 2: [(4, 9), (4, 8), (7, 7)]}
    rows = [
        (key, tick, row_id, line)
        for key, pairs in series.items()
        for line, (tick, row_id) in enumerate(pairs)
    ]
    df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["key", "tick", "id", "line"])
    )
    prev_tick = F.lag("tick").over(Window.partitionBy("key", "chunk").orderBy("pos"))
    chunked_df = (
        split_series(df, ["key"], ["tick", "line"], before=1)
        .withColumn("previous", prev_tick)
        .where("own")
    )
    expanded = expand_series(
        chunked_df,
        ["key"],
        ["id"],
        F.least(F.col("previous") + 1, "tick"),
        F.col("tick"),
    ).collect()

    expected = []
    for key, pairs in series.items():
        missing_ticks = set(range(pairs[0][0], pairs[-1][0])) - {
            tick for tick, _ in pairs
        }
        gap_filled = sorted([*pairs, *((tick, None) for tick in missing_ticks)])
        expected += [
            (key, pos, len(gap_filled), *pair) for pos, pair in enumerate(gap_filled)
        ]
    actual = [
        (
            row.key,
            row.pos,
            row.length,
            row.slot,
            row.id if row.slot == row.tick else None,
        )
        for row in expanded
    ]
    assert sorted(actual) == expected
    expected_chunks = [
        (key, pos, pos // (40 // CHUNKS_PER_LIMIT) + 1 if key == 1 else 0)
        for key, pos, *_ in expected
    ]
    assert sorted((row.key, row.pos, row.chunk) for row in expanded) == expected_chunks


def test_report_overwrite_clears_repaired_subjects_and_keeps_unchecked_ones(
    spark, tmp_path
):
    def make_subjects(start: int, end: int):
        return spark.range(start, end).select(
            F.col("id").alias("subject_id"), F.lit("flat signal").alias("reason")
        )

    report_path = str(tmp_path / "report")
    assert overwrite_report_partitions(
        make_subjects(0, 40), make_subjects(0, 40), report_path
    )
    assert overwrite_report_partitions(
        make_subjects(5, 6), make_subjects(2, 45), report_path
    )
    assert sorted(pd.read_parquet(report_path).subject_id) == [0, 1, 5]
    assert not overwrite_report_partitions(
        make_subjects(0, 0), make_subjects(0, 45), report_path
    )
    assert pd.read_parquet(report_path).empty


@pytest.mark.usefixtures("alone")
def test_repaired_subjects_are_cleared_in_one_write_and_can_be_reported_again(
    spark, tmp_path, monkeypatch
):
    subjects_df = spark.range(60).select(
        F.nullif("id", F.lit(0)).alias("subject_id"), F.lit("no files").alias("reason")
    )
    report_path = tmp_path / "report"
    writer_calls = []
    original_init = DataFrameWriter.__init__
    overwrite_report_partitions(subjects_df, subjects_df, str(report_path))

    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda *args: writer_calls.append(original_init(*args)),
        )
        assert not overwrite_report_partitions(
            subjects_df.limit(0), subjects_df, str(report_path)
        )
    # One write each for the repair markers, the new findings and the empty table that preserves the schema.
    assert len(writer_calls) == 3 and len(list(report_path.rglob("*.parquet"))) == 1
    assert spark.read.parquet(str(report_path)).select("subject_id", "reason").isEmpty()

    overwrite_report_partitions(
        subjects_df.where(F.col("subject_id") == 7), subjects_df, str(report_path)
    )
    assert spark.read.parquet(str(report_path)).collect() == [("no files", 7)]
    assert len(list(report_path.glob(f"*/{REPAIR_MARKER}*"))) == 59
