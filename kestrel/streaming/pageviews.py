"""Live per-project hit totals while the dump's lines arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.pageviews import classify_lines, valid_records
from kestrel.schemas import PAGEVIEW_LINES
from kestrel.sources.messages import DEFAULT_MAX_FILES_PER_TRIGGER
from kestrel.session import stream_source, work_path
from kestrel.streaming import runner



def read_line_stream(spark: SparkSession, source: str, *, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAGEVIEW_LINES).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    reader = reader.option("maxFilesPerTrigger",
                           str(max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER))
    return reader.load(source)


def project_totals(lines: DataFrame) -> DataFrame:
    """Running hit total per project. A line id seen before (a chunk read
    twice) is dropped by the state store before it reaches the sums; partial
    sums are taken per task before the state update."""
    records = valid_records(lines).dropDuplicates(["line_id"])
    return records.groupBy("project_code").agg(F.sum("page_hits").alias("total_hits"))


def invalid_lines(lines: DataFrame) -> DataFrame:
    bad = classify_lines(lines).where(F.col("reason").isNotNull())
    return bad.select("line_id", "source_file", "line", "reason").dropDuplicates(["line_id"])


def start_project_totals(lines: DataFrame, output: str, checkpoint: str, *,
                         trigger: str | float | None = "available-now"):
    """Totals of the projects each trigger changed go to
    ``<output>/totals/epoch=<id>``; invalid lines to ``<output>/quarantine``."""
    totals = runner.emit_by_epoch(project_totals(lines), f"{output}/totals",
                                  f"{checkpoint}/totals", output_mode="update", trigger=trigger)
    side = runner.append_to_table(invalid_lines(lines), f"{output}/quarantine",
                                  f"{checkpoint}/quarantine", trigger=trigger)
    return totals, side


def current_totals(spark: SparkSession, output: str) -> DataFrame:
    """Each project's latest emitted total."""
    emitted = runner.read_epochs(spark, f"{output}/totals", "project_code string, total_hits bigint")
    return emitted.groupBy("project_code").agg(F.max_by("total_hits", "epoch").alias("total_hits"))


def stream_hits_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    output = work_path(spark, "project-totals")
    checkpoint = work_path(spark, "project-totals-checkpoint")
    source, pattern = stream_source(data_dir, "pageview_lines")
    lines = read_line_stream(spark, source, file_glob=pattern)
    runner.finish(*start_project_totals(lines, output, checkpoint))
    return current_totals(spark, output)
