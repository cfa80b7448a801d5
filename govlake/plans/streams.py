"""Streaming jobs run to completion over a landed-data folder.

The activity table of the folder is the stream source (in production each
landing adds a file to it); the job processes everything available, stops, and
returns its final output. Checkpoints and outputs go to a new run folder under
the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from govlake.session import prepare, run_folder
from govlake.streaming import activities as S

# As a pattern, the name stands for a table that is one file as well as for a folder of files.
ACTIVITY_FILES = "activity_events.parque[t]"


def load_activity_fact(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None) -> str:
    """Stream every landed activity file into a fact below ``root``; returns its folder."""
    path = f"{root}/fact_activities"
    S.start_activity_fact_stream(spark, f"{data_dir}/{ACTIVITY_FILES}", path, f"{root}/checkpoint", max_files_per_trigger).awaitTermination()
    return path


def incremental_activities(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Gold activity fact after streaming every landed activity file: each event once."""
    root = run_folder(prepare(spark), "activity-stream")
    return S.read_activity_fact(spark, load_activity_fact(spark, data_dir, root, max_files_per_trigger))


def report_views_hourly_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly view counts per tenant and report after streaming every landed activity file."""
    return S.hourly_view_counts(incremental_activities(spark, data_dir, max_files_per_trigger))
