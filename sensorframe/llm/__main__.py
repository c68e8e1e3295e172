"""Run a corpus job on a folder of tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sensorframe.cli import SPARK_CONF
from sensorframe.llm.byte_bpe import byte_bpe_round_trip
from sensorframe.llm.clustering import embedding_clusters
from sensorframe.llm.decontamination import contamination_report
from sensorframe.llm.embeddings import embedding_components
from sensorframe.llm.language import language_predictions
from sensorframe.llm.manifest import corpus_audit, corpus_changes, corpus_manifest
from sensorframe.llm.mixing import mixed_corpus
from sensorframe.llm.quality import quality_scores
from sensorframe.llm.repeated_lines import line_deduplicated_documents
from sensorframe.llm.simhash import simhash_components
from sensorframe.llm.surrogates import pseudonymised_documents
from sensorframe.llm.token_files import token_file_round_trip
from sensorframe.llm.toxicity import toxicity_scores

JOBS = {
    "quality": quality_scores,
    "toxicity": toxicity_scores,
    "language": language_predictions,
    "surrogates": pseudonymised_documents,
    "repeated-lines": line_deduplicated_documents,
    "simhash": simhash_components,
    "embeddings": embedding_components,
    "decontamination": contamination_report,
    "byte-bpe": byte_bpe_round_trip,
    "token-files": token_file_round_trip,
    "manifest": corpus_manifest,
    "audit": corpus_audit,
    "changes": corpus_changes,
    "clusters": embedding_clusters,
    "mix": mixed_corpus,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m sensorframe.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder that holds the tables")
    parser.add_argument(
        "--output",
        required=True,
        help="folder for results/<job>, token files and the manifest",
    )
    options = parser.parse_args(argv)

    spark = SparkSession.builder.config(map=SPARK_CONF).getOrCreate()
    job = JOBS[options.job]
    output_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    job(spark, options.data, **output_kwargs).write.parquet(
        f"{options.output}/results/{options.job}"
    )


if __name__ == "__main__":
    main()
