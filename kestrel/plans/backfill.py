"""Scores for replayed matches that the prediction store lacks."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import matches as mt
from kestrel.operators import model as ml
from kestrel.operators.predictions import current_predictions, stringify_rows
from kestrel.plans.matches import match_messages, model_path
from kestrel.plans.predictions import log
from kestrel.session import work_path
from kestrel.sources.predictions import read_prediction_log

BACKFILLED = ["match_id", "blue_win", "win_probability", "reason"]


def fill_missing_scores(model: PipelineModel, parsed: DataFrame, store: str, report: str) -> DataFrame:
    """Score the matches of ``parsed`` whose current row in the write log at
    ``store`` is absent or has no score, and append them to the log.

    Each match counts as last sent. The new rows are first written to
    ``report``, which is returned, and later than the rows that they correct. A
    run that was cut off is repeated whole; after a finished one nothing is missing."""
    spark = parsed.sparkSession
    stored = read_prediction_log(spark, store)
    current = current_predictions(stored).select("match_id", F.col("win_probability").alias("score"), "written_at")
    missing = (mt.latest_per_match(parsed).join(current, "match_id", "left").where("score is null")
               .withColumn("reason", F.when(F.col("written_at").isNull(), "missing").otherwise("null_score")))
    scored = ml.score(model, mt.match_features(missing)).select("match_id", "blue_win", "win_probability")
    (scored.join(missing.select("match_id", "reason", "written_at"), "match_id")
     .write.mode("overwrite").parquet(report))

    rows = spark.read.parquet(report)
    last = stored.agg(F.coalesce(F.max("write_id"), F.lit(0))).first()[0]
    later = F.greatest(F.current_timestamp(), F.col("written_at") + F.expr("interval 1 second"))
    text = stringify_rows(rows.select("match_id", "blue_win", "win_probability"))
    times = rows.select(F.col("match_id").cast("string").alias("match_id"), later.alias("written_at"))
    writes = text.join(times, "match_id").withColumn("write_id", F.monotonically_increasing_id() + F.lit(last + 1))
    writes.select(*stored.columns).write.mode("append").parquet(store)
    return rows.select(*BACKFILLED)


def backfill_predictions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fill the store's gaps with the saved forest's scores. Without ``store``,
    a copy of the data folder's write log is filled and the folder stays as it is."""
    if store is None:
        store = work_path(spark, "filled-predictions")
        log(spark, data_dir).write.mode("overwrite").parquet(store)
    model = ml.load_model(model_path(spark, data_dir))
    return fill_missing_scores(model, mt.parse_matches(match_messages(spark, data_dir)), store, work_path(spark, "backfill-report"))
