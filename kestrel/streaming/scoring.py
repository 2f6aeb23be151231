"""The scoring stream: match messages in, predictions appended to the store.

The saved model is loaded once when the job starts; every micro-batch is
parsed with the batch rules, featurised with the training definition and
scored, then appended with its message id. The file sink and the checkpoint
make the append exactly-once across restarts, and readers take each match's
row from its highest message id, so a replayed match is stored once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import double_text
from kestrel.operators import matches as mt
from kestrel.operators import model as ml
from kestrel.plans.matches import model_path
from kestrel.session import stream_source, work_path
from kestrel.sources.messages import read_topic_stream
from kestrel.streaming import runner

TOPIC = "match_messages"
SCORED_OUTPUT = "msg_id bigint, match_id bigint, blue_win int, win_probability double"
STORE_OUTPUT = ("write_id bigint, match_id string, blue_win string, win_probability string, "
                "written_at timestamp")


def score_stream(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Valid messages as ``msg_id, match_id, blue_win, win_probability``.

    A redelivered message (same ``msg_id``) is dropped by the state store
    before scoring, so every message is written once."""
    snapshots = mt.match_snapshots_from_messages(messages).dropDuplicates(["msg_id"])
    scored = ml.score(model, mt.match_features(snapshots))
    return scored.select("msg_id", "match_id", "blue_win", "win_probability")


def quarantine_stream(messages: DataFrame) -> DataFrame:
    bad = mt.classify_match_messages(messages).where(F.col("reason").isNotNull())
    return (bad.select("msg_id", "msg_key", "payload", "reason", "bad_position")
            .dropDuplicates(["msg_id"]))


def as_store_rows(predictions: DataFrame) -> DataFrame:
    """Predictions in the store's text layout, one row per write."""
    return predictions.select(
        F.col("msg_id").alias("write_id"),
        F.col("match_id").cast("string").alias("match_id"),
        F.col("blue_win").cast("string").alias("blue_win"),
        double_text("win_probability").alias("win_probability"),
        F.current_timestamp().alias("written_at"))


def write_predictions(predictions: DataFrame, store: str, checkpoint: str, *,
                      fmt: str = "parquet", options: dict[str, str] | None = None,
                      trigger: str | float | None = "available-now"):
    """Append a stream of predictions to the store with a checkpoint.

    ``fmt="parquet"`` appends to a folder through the exactly-once file sink.
    Any other table format (for example a Cassandra connector, whose
    ``keyspace`` and ``table`` go in ``options``) is written per micro-batch;
    keyed by match id, a replayed batch overwrites the same rows."""
    if fmt == "parquet":
        return runner.append_to_table(predictions, store, checkpoint, trigger=trigger)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.format(fmt).options(**(options or {})).mode("append").save()

    writer = (predictions.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return runner.with_trigger(writer, trigger).start()


def start_scoring(messages: DataFrame, model_dir: str, store: str, quarantine: str,
                  checkpoint: str, *, trigger: str | float | None = "available-now",
                  as_text: bool = False):
    """Start the scoring job and its quarantine side job on a stream of
    match-topic records. The model is loaded once, here."""
    model = ml.load_model(model_dir)
    predictions = score_stream(messages, model)
    if as_text:
        predictions = as_store_rows(predictions)
    scoring = write_predictions(predictions, store, f"{checkpoint}/predictions", trigger=trigger)
    side = runner.append_to_table(quarantine_stream(messages), quarantine,
                                  f"{checkpoint}/quarantine", trigger=trigger)
    return scoring, side


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    source, pattern = stream_source(data_dir, TOPIC)
    return read_topic_stream(spark, source, file_glob=pattern)


def current_store(spark: SparkSession, store: str) -> DataFrame:
    """One row per match: the prediction of its highest message id."""
    written = runner.read_output(spark, store, SCORED_OUTPUT)
    return mt.latest_per_match(written).select("match_id", "blue_win", "win_probability")


def stream_score_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored match topic as a stream with the forest trained on the
    folder's export, and return the store's current rows."""
    out = work_path(spark, "scoring")
    checkpoint = work_path(spark, "scoring-checkpoint")
    runner.finish(*start_scoring(_topic(spark, data_dir), model_path(spark, data_dir),
                                 f"{out}/store", f"{out}/quarantine", checkpoint))
    return current_store(spark, f"{out}/store")


def stream_write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored match topic and append every prediction to the store
    in its text layout; return the rows written."""
    out = work_path(spark, "prediction-writes")
    checkpoint = work_path(spark, "prediction-writes-checkpoint")
    runner.finish(*start_scoring(_topic(spark, data_dir), model_path(spark, data_dir),
                                 f"{out}/store", f"{out}/quarantine", checkpoint, as_text=True))
    return runner.read_output(spark, f"{out}/store", STORE_OUTPUT)
