"""Entry point for `python -m sensorframe` and `spark-submit`."""

from sensorframe.cli import main

main()
