"""Match snapshots: binding, validation, features and the message format.

A snapshot has 18 fields (:data:`kestrel.schemas.MATCH_SNAPSHOT`). The
training export binds them by column name; messages on the match topic carry
them by position as one comma-separated line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions import (
    fail_if,
    piece,
    pieces,
    strict_bigint,
    strict_decimal,
    strict_signed_int,
)
from kestrel.schemas import FEATURE_COLUMNS, MATCH_SNAPSHOT, SNAPSHOT_COLUMNS, STATISTIC_COLUMNS

# Quarantine reasons for match messages, in the order they are tested.
MESSAGE_REASONS = ("null_payload", "too_few_fields", "bad_field")


def _parse_field(text: Column, field: T.StructField) -> Column:
    if isinstance(field.dataType, T.LongType):
        return strict_bigint(text, max_digits=None)
    if isinstance(field.dataType, T.DoubleType):
        return strict_decimal(text)
    return strict_signed_int(text)


def classify_match_messages(messages: DataFrame) -> DataFrame:
    """Every message with its 18 parsed fields, ``reason`` (null when valid)
    and ``bad_position``, the 1-based position of the first field that fails
    its type. Works unchanged on streams; copies are kept."""
    split = messages.select("msg_id", "msg_key", "payload",
                            pieces("payload", ",").alias("_p"))
    fields = [_parse_field(piece("_p", i), f).alias(f.name)
              for i, f in enumerate(MATCH_SNAPSHOT.fields)]
    typed = split.select("msg_id", "msg_key", "payload", F.size("_p").alias("_n"), *fields)
    first_bad = F.lit(None).cast("int")
    for position in range(len(SNAPSHOT_COLUMNS), 0, -1):
        first_bad = F.when(F.col(SNAPSHOT_COLUMNS[position - 1]).isNull(), F.lit(position)).otherwise(first_bad)
    reason = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(F.col("_n") < len(SNAPSHOT_COLUMNS), F.lit("too_few_fields"))
              .when(first_bad.isNotNull(), F.lit("bad_field")))
    return (typed.withColumn("reason", reason)
            .withColumn("bad_position", F.when(F.col("reason") == "bad_field", first_bad))
            .drop("_n"))


def match_snapshots_from_messages(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """Valid messages as ``msg_id`` plus the 18 typed fields, copies kept.
    ``on_error="fail"`` stops the job at the first invalid message."""
    classified = classify_match_messages(messages)
    valid = F.col("reason").isNull()
    if on_error == "fail":
        valid = fail_if(~valid, F.concat(F.lit("invalid match message: "),
                                         F.coalesce(F.col("payload"), F.lit("null"))))
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return classified.where(valid).select("msg_id", *SNAPSHOT_COLUMNS)


def parse_matches(messages: DataFrame) -> DataFrame:
    """Valid messages once each (redelivered copies are identical rows)."""
    return match_snapshots_from_messages(messages).distinct()


def match_message_quarantine(messages: DataFrame) -> DataFrame:
    bad = classify_match_messages(messages).where(F.col("reason").isNotNull())
    return bad.select("msg_id", "msg_key", "payload", "reason", "bad_position").distinct()


def latest_per_match(snapshots: DataFrame, order: str = "msg_id") -> DataFrame:
    """Per match id, its row with the highest ``order`` value (a replayed
    match counts once, as last sent)."""
    others = [c for c in snapshots.columns if c != "match_id"]
    latest = snapshots.groupBy("match_id").agg(
        F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return latest.select("match_id", *[F.col(f"_row.{c}").alias(c) for c in others])


# --------------------------------------------------------------------------
# The training export
# --------------------------------------------------------------------------

def conform_schema(table: DataFrame, schema: T.StructType = MATCH_SNAPSHOT) -> DataFrame:
    """Bind columns by name to ``schema``, in schema order, cast to the
    schema types; extra columns are dropped and a missing one is an error.
    Text that is not a number of the column's type becomes null."""
    present = set(table.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return table.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def snapshot_failure(snapshots: DataFrame) -> Column:
    """Name of the first column, in schema order, that makes a row invalid:
    null anywhere, a label other than 0 or 1, or a negative statistic."""
    failure = F.lit(None).cast("string")
    for name in reversed(SNAPSHOT_COLUMNS):
        c = F.col(name)
        if name == "blue_win":
            bad = c.isNull() | ~c.isin(0, 1)
        elif name == "match_id":
            bad = c.isNull()
        else:
            bad = c.isNull() | (c < 0)
        failure = F.when(bad, F.lit(name)).otherwise(failure)
    return failure


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Distinct valid rows. A match id with two different valid rows keeps
    both; exact repeats count once."""
    return snapshots.where(snapshot_failure(snapshots).isNull()).distinct()


def snapshot_quarantine(snapshots: DataFrame) -> DataFrame:
    """Invalid rows with ``failed_column``."""
    return (snapshots.withColumn("failed_column", snapshot_failure(snapshots))
            .where(F.col("failed_column").isNotNull()))


# --------------------------------------------------------------------------
# Features and labels
# --------------------------------------------------------------------------

def match_features(snapshots: DataFrame) -> DataFrame:
    """Blue-minus-red leads in level, gold, minions and jungle minions, plus
    each team's towers, heralds and dragons. Champion kills are not used.
    Leads of counts are 64-bit, which any two 32-bit counts fit."""
    def delta(stat: str) -> Column:
        kind = "double" if stat == "avg_level" else "bigint"
        return F.col(f"blue_{stat}").cast(kind) - F.col(f"red_{stat}").cast(kind)

    keep = [c for c in snapshots.columns if c in ("msg_id",)]
    derived = {
        "delta_average_level": delta("avg_level"),
        "delta_gold": delta("gold"),
        "delta_minions_killed": delta("minions_killed"),
        "delta_jungle_minions_killed": delta("jungle_minions_killed"),
    }
    columns = [F.col(c) for c in keep] + [F.col("match_id"), F.col("blue_win")]
    for name in FEATURE_COLUMNS:
        columns.append(derived[name].alias(name) if name in derived else F.col(name))
    return snapshots.select(*columns)


def feature_drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """Per feature, its mean in two sets of :func:`match_features` rows and the
    largest distance between their cumulative distributions: 0 for equal ones,
    1 for disjoint ones, null if a set is empty.

    Rows are counted by value before the running sums, which then see one row
    for each value that a difference of game statistics takes."""
    def counts(rows: DataFrame, in_training: int) -> DataFrame:
        values = F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS])
        return (rows.select(F.posexplode(values).alias("position", "value"))
                .groupBy("position", "value").agg(F.count("*").alias("n"))
                .select("position", "value", (F.col("n") * in_training).alias("training"),
                        (F.col("n") * (1 - in_training)).alias("live")))

    sets = ("training", "live")
    values = (counts(training, 1).unionByName(counts(live, 0))
              .groupBy("position", "value").agg(*[F.sum(s).alias(s) for s in sets]))
    whole = Window.partitionBy("position")
    shares = values.select("*", *[F.try_divide(F.sum(s).over(whole.orderBy("value")), F.sum(s).over(whole))
                                  .alias(f"{s}_share") for s in sets])
    found = shares.groupBy("position").agg(
        *[F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"{s}_mean") for s in sets],
        F.max(F.abs(F.col("training_share") - F.col("live_share"))).alias("distance"))
    names = F.posexplode(F.array(*[F.lit(c) for c in FEATURE_COLUMNS])).alias("position", "feature")
    return (training.sparkSession.range(1).select(names).join(found, "position", "left")
            .select("position", "feature", "training_mean", "live_mean", "distance"))


def blue_win_rate(snapshots: DataFrame) -> DataFrame:
    return snapshots.agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("blue_win") == 1).alias("blue_wins"),
    ).withColumn("win_rate", F.try_divide(F.col("blue_wins").cast("double"), F.col("matches")))


def win_rate_by_gold_lead(snapshots: DataFrame, step: int = 1000) -> DataFrame:
    """Win rate per gold-lead bucket of ``step`` (floor, so -1 is -``step``)."""
    bucket = (F.floor((F.col("blue_gold").cast("bigint") - F.col("red_gold")) / F.lit(step)) * step).try_cast("int")
    return (snapshots.groupBy(bucket.alias("gold_lead_bucket"))
            .agg(F.count("*").alias("matches"), F.count_if(F.col("blue_win") == 1).alias("blue_wins"))
            .withColumn("win_rate", F.col("blue_wins").cast("double") / F.col("matches")))


# --------------------------------------------------------------------------
# Messages for replay
# --------------------------------------------------------------------------

def snapshot_messages(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots as ``key`` (match id) and ``value`` (the 18 fields
    in topic order, comma-separated; levels print as ``7.0``; a null cell is
    an empty field)."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SNAPSHOT_COLUMNS]
    return (snapshots.select(*SNAPSHOT_COLUMNS).distinct()
            .select(F.col("match_id").cast("string").alias("key"),
                    F.concat_ws(",", *text).alias("value")))


__all__ = [
    "MESSAGE_REASONS",
    "STATISTIC_COLUMNS",
    "blue_win_rate",
    "classify_match_messages",
    "conform_schema",
    "feature_drift",
    "latest_per_match",
    "match_features",
    "match_message_quarantine",
    "match_snapshots_from_messages",
    "parse_matches",
    "snapshot_failure",
    "snapshot_messages",
    "snapshot_quarantine",
    "valid_snapshots",
    "win_rate_by_gold_lead",
]
