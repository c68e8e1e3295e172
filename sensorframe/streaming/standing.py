"""A long-running stateful query that emits each hop in the micro-batch that contains its last record.

Each session's buffer, counters and reservoir state are held in Spark's keyed state, so a micro-batch needs one
shuffle of its own records and no table reads. The state is stored off-heap in RocksDB, and its changelog is written
to the query's checkpoint, from which it is restored after a restart or executor loss.

A session is initialized by a start message containing its seed state and its model. Messages for sessions already in
progress form the query's initial state. Messages for later sessions arrive on a separate stream, so new baselines
and models do not require a restart.

All of a session's records in a micro-batch are processed by a single task. This suits live drives; for a backlog,
where one session may be very long, use the tables in `incremental.py`.
"""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from sensorframe.functions.columns import to_tick
from sensorframe.operators.reservoir import run_recurrence, get_input_weights
from sensorframe.operators.skew import chunk_rows
from sensorframe.plans.recordings import SIGNALS
from sensorframe.plans.sequences import input_name
from sensorframe.streaming.buffers import (
    HOP_ROWS,
    LIVE_SIGNALS,
    extract_buffer_features,
)

# A session expires after being idle for this long while the query is running.
IDLE_SECONDS = 3600

VALUE_COLUMNS = ("time_s", *SIGNALS)
BUFFER_ROW_DTYPE = np.dtype(
    [("tick", "<i8"), *((name, "<f8") for name in VALUE_COLUMNS)]
)
COUNTER_FIELDS = (
    "shift",
    "last_id",
    "live_records",
    "highest_tick",
    "emitted_tick",
    "heard_at_ms",
)
SESSION_STATE_SCHEMA = ", ".join(
    [
        *(f"{name} BIGINT" for name in COUNTER_FIELDS),
        "is_over BOOLEAN, buffer BINARY, state BINARY",
    ]
)

# The query outputs two row types: ticks emitted by hops, and a journal entry per record with its outcome in `fate`.
# Journal entries from the batch that opens a session also include the session's model assignment.
TICK_COLUMN_TYPES = dict.fromkeys(
    ["session_id", "tick", "hop_no", "subject_id", "model_id"], "BIGINT"
)
TICK_COLUMN_TYPES |= dict.fromkeys(
    [*LIVE_SIGNALS, *map(input_name, LIVE_SIGNALS), "prediction"], "DOUBLE"
)
JOURNAL_COLUMN_TYPES = {
    "record_id": "BIGINT",
    "session_id": "BIGINT",
    "fate": "STRING",
    "opens_session": "BOOLEAN",
}
JOURNAL_COLUMN_TYPES |= {
    **dict.fromkeys(VALUE_COLUMNS, "DOUBLE"),
    "payload": "STRING",
    "subject_id": "BIGINT",
    "has_own_model": "BOOLEAN",
}
TICK_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in TICK_COLUMN_TYPES.items()
)

STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
QUERY_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Timers are evaluated whenever any record arrives, so an idle stream does not need to run empty batches.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_settings_lock = threading.Lock()


def build_start_message(*assignment_cols: str) -> Column:
    """Serialize a session's state row and its model assignment columns into a JSON column named `start`."""
    # The rows of the open hop are already buffered, but their ticks have not been emitted yet.
    open_hop_rows = (F.col("live_records") % HOP_ROWS).cast("int")
    emitted_tick = F.when(
        open_hop_rows > 0, F.element_at("buffer", -open_hop_rows).reached
    ).otherwise(F.col("highest_tick"))
    message = F.struct(
        *(
            "shift",
            "last_id",
            "live_records",
            "highest_tick",
            emitted_tick.alias("emitted_tick"),
        ),
        F.struct(
            *(F.col("buffer")[name].alias(name) for name in BUFFER_ROW_DTYPE.names)
        ).alias("buffer"),
        F.to_json(F.struct("session_id", *assignment_cols)).alias("assignment"),
    )
    return F.to_json(message).alias("start")


def start_stateful_query(
    records: DataFrame,
    start_messages: DataFrame,
    initial_state: DataFrame,
    write_batch: Callable[[DataFrame, DataFrame, int], None],
    checkpoint_dir: str,
    buffer_rows: int,
    rate_hz: int,
    idle_seconds: float = IDLE_SECONDS,
    num_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query over parsed records that passes each batch's ticks, journal and batch id to `write_batch`.

    The `start_messages` stream and the `initial_state` table both have a `session_id` and a `start` message; the
    stream also has a `version`. The highest version received by the time a session's first record is applied is
    used for the rest of that session.

    The state is split into `num_partitions` partitions, which cannot be changed later. The default is the number of
    shuffle partitions, capped at the default parallelism.
    """
    spark = records.sparkSession
    tick = to_tick("time_s", rate_hz)
    tick_outcome = F.when(tick.isNull(), "time_out_of_range").otherwise("applied")
    outcome = F.when(F.col("status") == "ok", tick_outcome).otherwise(F.col("status"))
    payload = F.when(F.col("status") != "ok", F.col("payload"))
    # Avoid nulls in integer columns, which pandas would otherwise convert to doubles.
    messages = (
        records.select(
            "session_id",
            "record_id",
            tick,
            *VALUE_COLUMNS,
            outcome.alias("fate"),
            payload.alias("payload"),
        )
        .unionByName(
            start_messages.select(
                "session_id", F.col("version").alias("record_id"), "start"
            ),
            True,
        )
        .withColumn("tick", F.coalesce("tick", F.lit(0)))
    )
    output_stream = messages.groupBy("session_id").transformWithStateInPandas(
        SessionProcessor(
            buffer_rows,
            rate_hz,
            chunk_rows(spark),
            round(1000 * idle_seconds),
            time.time_ns() // 10**6,
        ),
        ", ".join(
            f"{name} {sql_type}"
            for name, sql_type in (TICK_COLUMN_TYPES | JOURNAL_COLUMN_TYPES).items()
        ),
        "append",
        "processingTime",
        initial_state.groupBy("session_id"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_tick = F.col("fate").isNull()
        batch_df.persist()
        try:
            write_batch(
                batch_df.where(is_tick).select(*TICK_COLUMN_TYPES),
                batch_df.where(~is_tick).select(*JOURNAL_COLUMN_TYPES),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    # A query copies the Spark session's config on start, so the caller's settings can be restored immediately.
    num_partitions = num_partitions or min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    settings = QUERY_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            return (
                output_stream.writeStream.foreachBatch(process_batch)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@dataclass
class SessionState:
    """Keyed state for one session. An expired session retains only its counters."""

    shift: int = 0
    last_id: int | None = None
    live_records: int = 0
    highest_tick: int | None = None
    emitted_tick: int | None = None
    heard_at_ms: int | None = None
    is_over: bool = False
    buffer: np.ndarray = field(default_factory=lambda: np.empty(0, BUFFER_ROW_DTYPE))
    state: np.ndarray = field(default_factory=lambda: np.empty(0))

    @classmethod
    def from_row(cls, row: tuple | None) -> SessionState:
        """Deserialize a state store row, or return an empty state if there is none."""
        return (
            cls(
                *row[:-2],
                np.frombuffer(row[-2], BUFFER_ROW_DTYPE),
                np.frombuffer(row[-1]),
            )
            if row
            else cls()
        )

    def to_row(self) -> tuple:
        """Serialize to a state store row."""
        return (
            *(getattr(self, name) for name in COUNTER_FIELDS),
            self.is_over,
            self.buffer.tobytes(),
            self.state.tobytes(),
        )


@dataclass
class SessionProcessor(StatefulProcessor):
    """Applies a session's new records in id order and frees its state after the idle timeout."""

    buffer_rows: int
    rate_hz: int
    stride: int
    idle_ms: int
    started_at_ms: int

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.memory = handle.getValueState("memory", SESSION_STATE_SCHEMA)
        # Keep the model in a separate state variable so that it is written once rather than on every batch.
        self.assignment = handle.getValueState("assignment", "assignment STRING")

    def handleInitialState(
        self, key: tuple, initialState: pd.DataFrame, timerValues: TimerValues
    ) -> None:
        session = self._start(initialState["start"].iloc[0])
        self._hear(session, timerValues)
        self.memory.update(session.to_row())

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        messages = pd.concat(rows).sort_values("record_id", kind="stable")
        session = SessionState.from_row(self.memory.get())
        is_start = messages["start"].notna()
        if is_start.any() and not session.live_records:
            session = self._start(messages["start"][is_start].iloc[-1])

        records = messages[~is_start].drop_duplicates("record_id")
        record_ids = records["record_id"].to_numpy()
        outcomes = records["fate"].to_numpy(copy=True)
        if session.last_id is not None:
            outcomes[(outcomes == "applied") & (record_ids <= session.last_id)] = (
                "too_late"
            )
        if session.is_over:
            outcomes[outcomes == "applied"] = "session_over"
        is_applied = outcomes == "applied"
        opens_session = is_applied & (session.live_records + np.cumsum(is_applied) == 1)

        if is_applied.any():
            hops = self._close_hops(session, records[is_applied])
            for ticks in self._predict(session, _coalesce_batches(hops, self.stride)):
                yield _build_output_frame({"session_id": key[0], **ticks})
            session.last_id = int(record_ids[is_applied][-1])
            self._hear(session, timerValues)
        self.memory.update(session.to_row())
        if len(records):
            journal = {
                name: records[name].to_numpy()
                for name in ("record_id", "session_id", *VALUE_COLUMNS, "payload")
            }
            if opens_session.any():
                journal |= {
                    name: value
                    for name, value in self._assigned().items()
                    if name in JOURNAL_COLUMN_TYPES
                }
            yield _build_output_frame(
                journal | {"fate": outcomes, "opens_session": opens_session}
            )

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        # Query downtime does not count towards the idle timeout.
        session = SessionState.from_row(self.memory.get())
        deadline = max(session.heard_at_ms, self.started_at_ms) + self.idle_ms
        if deadline > timerValues.getCurrentProcessingTimeInMs():
            self.handle.registerTimer(deadline)
        else:
            self.memory.update(
                SessionState(
                    last_id=session.last_id,
                    live_records=session.live_records,
                    is_over=True,
                ).to_row()
            )
            self.assignment.clear()
        return iter(())

    def _start(self, message: str) -> SessionState:
        state_fields = json.loads(message)
        self.assignment.update((state_fields.pop("assignment"),))
        columns = state_fields.pop("buffer")
        buffer = np.empty(len(columns["tick"]), BUFFER_ROW_DTYPE)
        for name in BUFFER_ROW_DTYPE.names:
            buffer[name] = columns[name]
        return SessionState(
            **{
                name: value for name, value in state_fields.items() if value is not None
            },
            buffer=buffer,
        )

    def _assigned(self) -> dict[str, Any]:
        row = self.assignment.get()
        return json.loads(row[0]) if row else {}

    def _hear(self, session: SessionState, timer_values: TimerValues) -> None:
        """Record the last activity time. A session has one timer, rescheduled when it fires rather than per record."""
        if session.heard_at_ms is None:
            self.handle.registerTimer(
                timer_values.getCurrentProcessingTimeInMs() + self.idle_ms
            )
        session.heard_at_ms = timer_values.getCurrentProcessingTimeInMs()

    def _close_hops(
        self, session: SessionState, records: pd.DataFrame
    ) -> Iterator[dict[str, np.ndarray]]:
        """Append records to the buffer and yield the features of each completed hop, up to `stride` ticks at a time."""
        new_rows = np.empty(len(records), BUFFER_ROW_DTYPE)
        for name in BUFFER_ROW_DTYPE.names:
            new_rows[name] = records[name]
        new_rows["tick"] += session.shift
        new_rows["time_s"] += session.shift / self.rate_hz

        for chunk in np.split(
            new_rows,
            range(HOP_ROWS - session.live_records % HOP_ROWS, len(new_rows), HOP_ROWS),
        ):
            session.buffer = np.concatenate([session.buffer, chunk])[
                -self.buffer_rows :
            ]
            session.live_records += len(chunk)
            session.highest_tick = int(chunk["tick"].max(initial=session.highest_tick))
            if session.live_records % HOP_ROWS:
                return
            if session.emitted_tick is None:
                session.emitted_tick = int(session.buffer["tick"][-HOP_ROWS:].min()) - 1
            pending_ticks = range(session.emitted_tick + 1, session.highest_tick + 1)
            for offset in range(0, len(pending_ticks), self.stride):
                ticks = extract_buffer_features(
                    session.buffer,
                    pending_ticks[offset : offset + self.stride],
                    self.rate_hz,
                )
                yield ticks | {
                    "hop_no": np.full(
                        len(ticks["tick"]), session.live_records // HOP_ROWS
                    )
                }
            session.emitted_tick = session.highest_tick

    def _predict(
        self, session: SessionState, batches: Iterator[dict[str, np.ndarray]]
    ) -> Iterator[dict[str, Any]]:
        """Add the session's subject, standardised signals and model predictions to each batch, where available."""
        for ticks in batches:
            assignment = self._assigned()
            for name in LIVE_SIGNALS:
                mean, std = np.array(
                    [assignment.get(f"{name}_mean"), assignment.get(f"{name}_std")],
                    float,
                )
                ticks[input_name(name)] = (ticks[name] - mean) / std
            if weights := assignment.get("model"):
                model = {
                    name: np.array(values)
                    for name, values in weights.items()
                    if values is not None
                }
                model |= {
                    endpoint: model[endpoint].astype(int) for endpoint in ("src", "dst")
                }
                candidate_states = (
                    session.state,
                    assignment.get("state") or (),
                    np.zeros_like(model["bias"]),
                )
                session.state = next(
                    np.array(state)
                    for state in candidate_states
                    if len(state) == len(model["bias"])
                )

                inputs = np.column_stack(
                    [ticks[name] for name in get_input_weights(model)]
                )
                valid_idx = np.flatnonzero(np.isfinite(inputs).all(axis=1))
                ticks["prediction"] = np.full(len(inputs), np.nan)
                for block in run_recurrence(
                    model,
                    inputs[valid_idx],
                    np.array([len(valid_idx)]),
                    session.state[None],
                ):
                    ticks["prediction"][valid_idx[block.rows]] = (
                        block.states @ model["readout"]
                    )
                    session.state = block.states[-1, 0]
            yield ticks | {
                name: assignment.get(name) for name in ("subject_id", "model_id")
            }


def _coalesce_batches(
    batches: Iterator[dict[str, np.ndarray]], min_rows: int
) -> Iterator[dict[str, np.ndarray]]:
    """Concatenate consecutive batches until they reach `min_rows` rows. The last result may be smaller."""
    for batch in batches:
        pending, row_count = [batch], len(batch["tick"])
        while row_count < min_rows and (batch := next(batches, None)):
            pending.append(batch)
            row_count += len(batch["tick"])
        yield {
            name: np.concatenate([batch[name] for batch in pending])
            for name in pending[0]
        }


def _build_output_frame(columns: dict[str, Any]) -> pd.DataFrame:
    return pd.DataFrame(
        dict.fromkeys(TICK_COLUMN_TYPES | JOURNAL_COLUMN_TYPES) | columns
    )
