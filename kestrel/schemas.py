"""Fixed schemas of the raw tables and of the typed records derived from them."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw page-view dump: one row per line of the hourly file.
PAGEVIEW_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Typed page-view record.
PAGEVIEW_RECORD = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("project_code", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_hits", T.LongType()),
    T.StructField("page_size", T.LongType()),
])
RECORD_COLUMNS = [f.name for f in PAGEVIEW_RECORD.fields]

# Broker record of a topic, as stored or as read from the broker.
BROKER_MESSAGE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("broker_ts", T.TimestampType()),
])
MESSAGE_COLUMNS = [f.name for f in BROKER_MESSAGE.fields]

# The 18-field match snapshot, in the positional order of the match topic.
MATCH_SNAPSHOT = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("blue_win", T.IntegerType()),
    T.StructField("blue_gold", T.IntegerType()),
    T.StructField("blue_minions_killed", T.IntegerType()),
    T.StructField("blue_jungle_minions_killed", T.IntegerType()),
    T.StructField("blue_avg_level", T.DoubleType()),
    T.StructField("red_gold", T.IntegerType()),
    T.StructField("red_minions_killed", T.IntegerType()),
    T.StructField("red_jungle_minions_killed", T.IntegerType()),
    T.StructField("red_avg_level", T.DoubleType()),
    T.StructField("blue_champ_kills", T.IntegerType()),
    T.StructField("blue_herald_kills", T.IntegerType()),
    T.StructField("blue_dragon_kills", T.IntegerType()),
    T.StructField("blue_towers_destroyed", T.IntegerType()),
    T.StructField("red_champ_kills", T.IntegerType()),
    T.StructField("red_herald_kills", T.IntegerType()),
    T.StructField("red_dragon_kills", T.IntegerType()),
    T.StructField("red_towers_destroyed", T.IntegerType()),
])
SNAPSHOT_COLUMNS = [f.name for f in MATCH_SNAPSHOT.fields]
STATISTIC_COLUMNS = SNAPSHOT_COLUMNS[2:]

# The ten model features, in vector order.
FEATURE_COLUMNS = [
    "delta_average_level",
    "delta_gold",
    "delta_minions_killed",
    "delta_jungle_minions_killed",
    "blue_towers_destroyed",
    "red_towers_destroyed",
    "blue_herald_kills",
    "red_herald_kills",
    "blue_dragon_kills",
    "red_dragon_kills",
]

# Prediction store as written: every column text except the bookkeeping ones.
PREDICTION_LOG = T.StructType([
    T.StructField("write_id", T.LongType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("blue_win", T.StringType()),
    T.StructField("win_probability", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

# Current typed prediction per match.
PREDICTION = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("blue_win", T.IntegerType()),
    T.StructField("win_probability", T.DoubleType()),
    T.StructField("written_at", T.TimestampType()),
])
PREDICTION_COLUMNS = [f.name for f in PREDICTION.fields]
