"""The prediction store: current rows, lookups, quality reports and upserts.

``log`` holds one row per write (:data:`kestrel.schemas.PREDICTION_LOG`, all
values as text). The current prediction of a match is its write with the
latest ``written_at``, ties going to the larger ``write_id``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions import double_text, strict_bigint, strict_signed_int
from kestrel.schemas import PREDICTION_COLUMNS


# A stored score: digits with an optional fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def current_predictions(log: DataFrame, keep_write_id: bool = False) -> DataFrame:
    """One typed row per match id.

    Ids that are not ASCII digits fitting bigint are ignored. The latest write
    is chosen with ``max_by`` in a partial-then-final aggregation, so a match
    written many times costs one partial row per task. Label and score are
    parsed after the choice: an unparseable latest score is null, not
    replaced by an older one."""
    keyed = log.select(strict_bigint("match_id", max_digits=None).alias("match_id"),
                       "blue_win", "win_probability", "written_at", "write_id")
    latest = (keyed.where(F.col("match_id").isNotNull())
              .groupBy("match_id")
              .agg(F.max_by(F.struct("blue_win", "win_probability", "written_at", "write_id"),
                            F.struct("written_at", "write_id")).alias("w")))
    out = latest.select(
        "match_id",
        strict_signed_int("w.blue_win").alias("blue_win"),
        F.when(F.col("w.win_probability").rlike(DECIMAL_TEXT),
               F.col("w.win_probability").try_cast("double")).alias("win_probability"),
        F.col("w.written_at").alias("written_at"),
        F.col("w.write_id").alias("write_id"),
    )
    return out if keep_write_id else out.drop("write_id")


def lookup_prediction(current: DataFrame, match_id: int) -> DataFrame:
    """The current row of one match, or no row. The filter is on the grouping
    key, so it runs before the aggregation."""
    return current.where(F.col("match_id") == F.lit(match_id).cast("bigint")).select(*PREDICTION_COLUMNS)


def prediction_exists(current: DataFrame, match_id: int) -> DataFrame:
    found = lookup_prediction(current, match_id).agg((F.count("*") > 0).alias("found"))
    return found.select(F.lit(match_id).cast("bigint").alias("match_id"), "found")


def random_prediction(current: DataFrame, seed: int) -> DataFrame:
    """One current row chosen by seed: rows are ordered by a 64-bit hash of
    (seed, match id) and the first is taken, a per-task top-1 merged on one
    task. Every row is equally likely over seeds; a seed always picks the
    same row."""
    order = F.xxhash64(F.lit(seed), F.col("match_id"))
    return current.orderBy(order, "match_id").limit(1).select(*PREDICTION_COLUMNS)


def scored_rows(current: DataFrame) -> DataFrame:
    """Rows with both a score and a label."""
    return current.where(F.col("win_probability").isNotNull() & F.col("blue_win").isNotNull())


def predicted_label(threshold: float = 0.5):
    """1 when the score is strictly above ``threshold`` (0.5 predicts a loss)."""
    return (F.col("win_probability") > threshold).cast("int")


def prediction_accuracy(current: DataFrame, threshold: float = 0.5) -> DataFrame:
    rows = scored_rows(current)
    stats = rows.agg(F.count("*").alias("scored"),
                     F.count_if(predicted_label(threshold) == F.col("blue_win")).alias("correct"))
    return stats.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("scored")))


def prediction_mae(current: DataFrame) -> DataFrame:
    rows = scored_rows(current)
    return rows.agg(F.count("*").alias("scored"),
                    F.avg(F.abs(F.col("win_probability") - F.col("blue_win"))).alias("mae"))


def prediction_confusion(current: DataFrame, threshold: float = 0.5) -> DataFrame:
    rows = scored_rows(current)
    return (rows.groupBy("blue_win", predicted_label(threshold).alias("predicted_win"))
            .agg(F.count("*").alias("matches")))


def prediction_calibration(current: DataFrame, bands: int = 10) -> DataFrame:
    """Mean score and observed win rate per score band; a score of exactly
    1.0 falls in the top band."""
    rows = scored_rows(current)
    band = F.least(F.floor(F.col("win_probability") * bands), F.lit(bands - 1)).cast("int")
    return rows.groupBy(band.alias("band")).agg(
        F.count("*").alias("matches"),
        F.avg("win_probability").alias("mean_score"),
        F.avg(F.col("blue_win").cast("double")).alias("win_rate"))


def duplicate_prediction_writes(log: DataFrame) -> DataFrame:
    """Matches (by stored text) written more than once, with how many
    distinct scores they were given."""
    per_match = log.groupBy("match_id").agg(
        F.count("*").alias("writes"),
        F.count_distinct("win_probability").alias("distinct_scores"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"))
    return per_match.where(F.col("writes") >= 2)


def stringify_rows(current: DataFrame) -> DataFrame:
    """Text rendering for a store of strings; scores print in the shortest
    form that parses back to the same double."""
    return current.select(F.col("match_id").cast("string").alias("match_id"),
                          F.col("blue_win").cast("string").alias("blue_win"),
                          double_text("win_probability").alias("win_probability"))


# --------------------------------------------------------------------------
# A table for lookups
# --------------------------------------------------------------------------

def write_lookup_store(current: DataFrame, store: str, rows_per_file: int = 10_000) -> DataFrame:
    """Write typed rows in order of match id, replacing any table at ``store``.

    Files hold separate ranges of ids and at most ``rows_per_file`` rows, so that
    a filter on one id reads only the file whose range holds it (see
    :func:`lookup_prediction`, which works on the returned table)."""
    files = max(1, -(-current.count() // rows_per_file))
    (current.select(*PREDICTION_COLUMNS).repartitionByRange(files, "match_id").sortWithinPartitions("match_id")
     .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(store))
    return read_lookup_store(current.sparkSession, store)


def read_lookup_store(spark: SparkSession, store: str) -> DataFrame:
    """The table's rows, each with the name of the file that holds it."""
    return spark.read.parquet(store).select(*PREDICTION_COLUMNS, F.col("_metadata.file_name").alias("store_file"))


# --------------------------------------------------------------------------
# Upserts into a current-state table
# --------------------------------------------------------------------------

STORE_COLUMNS = PREDICTION_COLUMNS + ["write_id"]


def _latest(rows: DataFrame) -> DataFrame:
    chosen = rows.groupBy("match_id").agg(
        F.max_by(F.struct(*STORE_COLUMNS[1:]), F.struct("written_at", "write_id")).alias("w"))
    return chosen.select("match_id", *[F.col(f"w.{c}").alias(c) for c in STORE_COLUMNS[1:]])


# Layout of the current-state table: one folder per version, and a table of
# the versions whose write ended, which readers of the folder skip by its name.
FINISHED = "_finished"
STORE_SCHEMA = ("match_id bigint, blue_win int, win_probability double, written_at timestamp, "
                "write_id bigint, version int")


def _versions(spark: SparkSession, store: str) -> DataFrame:
    """All versions of the table; no rows before the first merge."""
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(store)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], STORE_SCHEMA)
        raise


def _finished_version(spark: SparkSession, store: str) -> int:
    """The last version whose write ended; 0 before the first merge."""
    try:
        finished = spark.read.schema("version int").parquet(f"{store.rstrip('/')}/{FINISHED}")
        return finished.agg(F.max("version")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise


def _latest_version(spark: SparkSession, store: str) -> tuple[DataFrame, int]:
    last = _finished_version(spark, store)
    versions = _versions(spark, store)
    return versions.where(F.col("version") == last).select(*STORE_COLUMNS), last


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The latest version of a current-state table (no rows before the
    first merge)."""
    return _latest_version(spark, store)[0]


def merge_predictions(spark: SparkSession, batch: DataFrame, store: str) -> int:
    """Upsert a batch of raw writes into the table at ``store``.

    The batch is reduced to one current row per match, unioned with the
    table's latest version and reduced again, so the later write wins and
    applying a batch twice changes nothing. The result is written as the
    next ``version=<n>`` folder; earlier versions stay readable. A version
    counts once its write has ended, and the next merge replaces one that was
    cut off. Returns the new version number."""
    incoming = current_predictions(batch, keep_write_id=True).select(*STORE_COLUMNS)
    existing, last = _latest_version(spark, store)
    merged = existing.unionByName(incoming)
    version = last + 1
    _latest(merged).write.mode("overwrite").parquet(f"{store.rstrip('/')}/version={version}")
    done = spark.range(1, numPartitions=1).select(F.lit(version).alias("version"))
    done.write.mode("append").parquet(f"{store.rstrip('/')}/{FINISHED}")
    return version
