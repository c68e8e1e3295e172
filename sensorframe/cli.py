"""Run the sensor-session jobs from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorframe import study as schemas
from sensorframe.plans import (
    analysis,
    catalogue,
    model_search,
    recordings,
    saved_models,
    sequences,
    signals,
    traces,
    trials,
    validation,
    wearables,
    whole_study,
)
from sensorframe.sources import csv_exchange, offline, session_files
from sensorframe.streaming import (
    buffers,
    live_signals,
    live_stress,
    live_tables,
    serving,
    standing,
)
from sensorframe.study import LIVE_RECORDS, RATE_HZ, SENSOR_SAMPLES

JOB_MODULES = [
    *(session_files, offline, csv_exchange),
    *(recordings, signals, analysis, wearables, traces),
    *(
        sequences,
        saved_models,
        catalogue,
        model_search,
        whole_study,
        validation,
        trials,
    ),
    *(live_signals, live_stress, serving, live_tables),
]
# Registry of the jobs that run on a folder of study tables, keyed by function name.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}

IMPORTABLE_TABLES = [
    "questionnaires",
    "merged_traces",
    "wearable_signals",
    "scenario_runs",
]

# Spark settings tuned for sensor-session workloads. They do not affect job results.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Fit a typical session in the in-memory window buffer, so window functions avoid the spillable sorter.
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
    # The feature job alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, input splits and memory pages are sized for small datasets.
LOCAL_SPARK_CONF = {
    "spark.driver.memory": "12g",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    "spark.buffer.pageSize": "4m",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command, creating a SparkSession if none is provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    if spark is None:
        builder = SparkSession.builder.appName("sensorframe").config(map=SPARK_CONF)
        if options.local:
            builder = builder.master(f"local[{options.local}]").config(
                "spark.sql.shuffle.partitions", options.local
            )
        spark = builder.config(
            map=LOCAL_SPARK_CONF if options.local else {}
        ).getOrCreate()
    options.run(spark, options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    output_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    df = query(spark, options.data, **output_kwargs, **options.arguments)
    df.write.mode("overwrite").parquet(f"{options.output}/results/{options.name}")


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    session_files.ingest(
        spark,
        session_files.parse_study(spark, options.study),
        options.input,
        options.output,
    )


def _run_preprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    study = session_files.parse_study(spark, options.study)
    processed = offline.preprocess(
        spark, study, options.input, options.output, options.subjects
    )
    if not (options.feature_samples or options.csv):
        return

    path = f"{options.output}/feature_samples.parquet"
    sessions = processed.withColumnRenamed("file_id", "session_id")
    signals.assign_sample_ids(
        signals.resample_to_common_rate(sessions, study.rates_hz)
    ).write.mode("overwrite").parquet(path)
    samples = spark.read.parquet(path)
    if options.csv == "family":
        samples_with_target = csv_exchange.with_family_target(samples, study.scenarios)
        csv_exchange.export_targets(samples_with_target, f"{options.output}/family_csv")
    elif options.csv == "scenario":
        csv_exchange.export_targets(
            csv_exchange.with_scenario_target(samples), f"{options.output}/scenario_csv"
        )


def _run_live_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    def build_job() -> live_signals.LiveJob:
        baselines = spark.read.schema(SENSOR_SAMPLES).parquet(options.baselines)
        job_args = (baselines, options.output, options.buffer_rows, options.rate_hz)
        if options.models:
            return options.deployment(
                *job_args,
                saved=catalogue.load_models(spark, options.models, options.task),
            )
        return live_signals.LiveJob(*job_args)

    job = build_job()
    reader = spark.readStream.schema(LIVE_RECORDS).option(
        "maxBytesPerTrigger", options.batch_bytes
    )
    if not job.is_following():
        job.catch_up(reader.load(options.backlog or options.records, options.format))
        if options.once and not options.backlog:
            return
    query = job.follow(
        reader.load(options.records, options.format), options.idle_seconds
    )
    try:
        if options.once:
            query.processAllAvailable()
        while not (options.once or query.awaitTermination(options.refresh_seconds)):
            build_job().admit()
    finally:
        query.stop()


def _run_first_study(spark: SparkSession, options: argparse.Namespace) -> None:
    df = csv_exchange.import_first_study(
        spark, options.traces, options.forms, options.output, options.drop
    )
    df.write.mode("overwrite").parquet(f"{options.output}/answered_traces")


def _run_import_table(spark: SparkSession, options: argparse.Namespace) -> None:
    df = csv_exchange.import_csv(
        spark, options.input, getattr(schemas, options.table.upper()), options.separator
    )
    df.write.mode("overwrite").parquet(f"{options.output}/{options.table}.parquet")


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    model_search.run_experiment(
        spark.read.parquet(options.features),
        options.output,
        options.subjects,
        options.method,
        options.task,
        options.phases,
        options.trials,
        options.repeats,
        options.scaling,
        options.inputs,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sensorframe", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "list", help="describe the jobs that run on a folder of study tables"
    )

    job_args = argparse.ArgumentParser(add_help=False)
    job_args.add_argument(
        "--output", required=True, help="folder for everything that the job writes"
    )
    job_args.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    file_args = argparse.ArgumentParser(add_help=False, parents=[job_args])
    file_args.add_argument(
        "--study", required=True, help="JSON file with the scenarios and their events"
    )
    file_args.add_argument(
        "--input", required=True, help="folder tree that holds the session files"
    )

    query = commands.add_parser(
        "query",
        parents=[job_args],
        help="run a listed job and store its rows in results/<name>",
    )
    query.set_defaults(run=_run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--data", required=True, help="folder that holds the study tables"
    )
    query.add_argument(
        "--arguments",
        type=json.loads,
        default={},
        help='further ones as JSON, like {"trials": 50}',
    )

    ingest = commands.add_parser(
        "ingest",
        parents=[file_args],
        help="load session files into one table of samples",
    )
    ingest.set_defaults(run=_run_ingest)

    preprocess = commands.add_parser(
        "preprocess", parents=[file_args], help="turn session files into features"
    )
    preprocess.set_defaults(run=_run_preprocess)
    preprocess.add_argument(
        "--subjects", type=int, nargs="+", help="process only these subjects"
    )
    preprocess.add_argument(
        "--feature-samples",
        action="store_true",
        help="also write the table for train and query",
    )
    preprocess.add_argument(
        "--csv",
        choices=["family", "scenario"],
        help="also export that table, grouped this way",
    )

    first_study = commands.add_parser(
        "first-study",
        parents=[job_args],
        help="load the first study's traces and forms",
    )
    first_study.set_defaults(run=_run_first_study)
    first_study.add_argument(
        "--traces", required=True, help="comma-separated traces: a file or a folder"
    )
    first_study.add_argument(
        "--forms", required=True, help="semicolon-separated questionnaires"
    )
    first_study.add_argument(
        "--drop",
        nargs="*",
        default=csv_exchange.DROPPED_FEATURES,
        help="features to leave out",
    )

    import_csv = commands.add_parser(
        "import-csv",
        parents=[job_args],
        help="turn CSV files without row ids into a study table",
    )
    import_csv.set_defaults(run=_run_import_table)
    import_csv.add_argument("table", choices=IMPORTABLE_TABLES)
    import_csv.add_argument(
        "--input",
        required=True,
        help="a file, or a folder of files that share one header",
    )
    import_csv.add_argument("--separator", default=",")

    stream_args = argparse.ArgumentParser(add_help=False, parents=[job_args])
    stream_args.add_argument(
        "--records",
        required=True,
        help="folder into which files of live records arrive",
    )
    stream_args.add_argument(
        "--backlog",
        help="folder of earlier records, if they are kept apart; they are then read once",
    )
    stream_args.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "json"],
        help="format of those files",
    )
    stream_args.add_argument(
        "--baselines",
        required=True,
        help="table of raw samples with the baseline recordings",
    )
    stream_args.add_argument(
        "--buffer-rows",
        type=int,
        default=buffers.BUFFER_ROWS,
        help="rows kept per session",
    )
    stream_args.add_argument(
        "--rate-hz",
        type=int,
        default=RATE_HZ,
        help="sampling rate of the messages and baselines",
    )
    stream_args.add_argument(
        "--batch-bytes",
        type=int,
        default=2**26,
        help="most input that is parsed at a time",
    )
    stream_args.add_argument(
        "--idle-seconds",
        type=float,
        default=standing.IDLE_SECONDS,
        help="silence that ends a drive",
    )
    stream_args.add_argument(
        "--refresh-seconds",
        type=int,
        default=300,
        help="how often to look for new baselines and models",
    )
    stream_args.add_argument(
        "--once",
        action="store_true",
        help="stop when everything that has arrived is handled",
    )
    stream_args.add_argument(
        "--task", choices=model_search.TASKS, help="use only the models for this task"
    )

    live = commands.add_parser(
        "live",
        parents=[stream_args],
        help="emit conductance and heart rate as messages arrive",
    )
    live.set_defaults(run=_run_live_stream, deployment=serving.StressMonitor)
    live.add_argument(
        "--models",
        help="saved models or their catalogue; predict every sample with them instead",
    )

    serve = commands.add_parser(
        "serve",
        parents=[stream_args],
        help="give each driver's stress level once a second",
    )
    serve.set_defaults(run=_run_live_stream, deployment=serving.StressService)
    serve.add_argument(
        "--models", required=True, help="the catalogue that train has written"
    )

    train = commands.add_parser(
        "train", parents=[job_args], help="select, retrain and test reservoir models"
    )
    train.set_defaults(run=_run_train)
    train.add_argument("--features", required=True, help="table of processed samples")
    train.add_argument(
        "--subjects", type=int, nargs="+", help="train only for these subjects"
    )
    train.add_argument("--method", default="ridge", choices=model_search.METHODS)
    train.add_argument("--task", default="regression", choices=model_search.TASKS)
    train.add_argument(
        "--phases", default=model_search.PHASES, choices=model_search.PHASES, nargs="+"
    )
    train.add_argument("--scaling", default="baseline", choices=model_search.SCALINGS)
    train.add_argument(
        "--inputs",
        nargs="+",
        default=sequences.SKIN_INPUTS,
        help="columns that the models take",
    )
    train.add_argument(
        "--trials",
        type=int,
        default=model_search.SELECTION_TRIALS,
        help="configurations per subject",
    )
    train.add_argument(
        "--repeats",
        type=int,
        default=model_search.RETRAINING_REPEATS,
        help="retrainings of the best",
    )
    return parser
