"""Shared helpers for the named jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from atopica.session import run_dir, store

__all__ = ["output_dir", "store"]


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)
