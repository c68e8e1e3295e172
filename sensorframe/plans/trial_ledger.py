"""An append-only ledger of completed trials, used to resume an interrupted hyperparameter search.

A search runs in batches, each holding the next trials of every subject, and writes each batch before starting the
next. An entry contains its trial's full result, so it is valid even if its batch was interrupted. Entries are looked
up by a fingerprint of everything the trial depends on. Adding trials to a search therefore runs only the new ones,
while a subject whose data or settings have changed is rerun from scratch.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorframe.storage import enable_checkpoints, read_if_present, temporary_folder

# Spark config key for the number of trials per subject in a batch. An interruption loses at most one batch of work.
TRIALS_PER_BATCH_KEY = "spark.sensorframe.waveTrials"
DEFAULT_TRIALS_PER_BATCH = 64

LEDGER_KEY_COLUMNS = ["subject_id", "model_id", "fingerprint"]


def run_trials_in_batches(
    trials: DataFrame,
    ledger_dir: str,
    train_fn: Callable[[DataFrame], DataFrame],
    result_schema: str,
) -> DataFrame:
    """Run the trials missing from the ledger, and return all `trials` joined with their `result_schema` columns.

    `trials` must have `subject_id`, `model_id`, `fingerprint` and a one-based `trial_no`. `train_fn` takes a batch of
    trials and returns them with their result columns.
    """
    spark = trials.sparkSession
    enable_checkpoints(spark)
    schema = StructType.fromDDL(
        ", ".join([*(f"{name} BIGINT" for name in LEDGER_KEY_COLUMNS), result_schema])
    )
    batch = F.floor(
        (F.col("trial_no") - 1)
        / int(spark.conf.get(TRIALS_PER_BATCH_KEY, str(DEFAULT_TRIALS_PER_BATCH)))
    )

    def read_ledger() -> DataFrame:
        return read_if_present(spark, ledger_dir, schema).select(*schema.names)

    pending = trials.join(read_ledger(), LEDGER_KEY_COLUMNS, "left_anti").checkpoint()
    for batch_no in sorted(pending.agg(F.collect_set(batch)).first()[0]):
        with temporary_folder(spark):
            results = train_fn(pending.filter(batch == batch_no)).select(*schema.names)
            results.write.parquet(f"{ledger_dir}/wave={batch_no}-{uuid.uuid4().hex}")
    return trials.join(
        read_ledger().dropDuplicates(LEDGER_KEY_COLUMNS).hint("merge"),
        LEDGER_KEY_COLUMNS,
    )
