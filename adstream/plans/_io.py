"""Output folders of the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from adstream.session import run_folder


def output_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    """``output_dir`` if given, else a fresh folder for one run of ``job``."""
    return output_dir.rstrip("/") if output_dir else run_folder(spark, job)
