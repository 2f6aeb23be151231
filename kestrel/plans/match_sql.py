"""Reference SQL (DuckDB dialect) for the match jobs."""

from kestrel.schemas import FEATURE_COLUMNS, MATCH_SNAPSHOT, SNAPSHOT_COLUMNS

_TYPES = {"bigint": ("[0-9]+", "BIGINT"), "int": ("-?[0-9]+", "INTEGER"),
          "double": (r"[0-9]+(\.[0-9]+)?", "DOUBLE")}


def _field(i: int, kind: str) -> str:
    pattern, sql_type = _TYPES[kind]
    return (f"CASE WHEN regexp_full_match(p[{i + 1}], '{pattern}') "
            f"THEN TRY_CAST(p[{i + 1}] AS {sql_type}) END")


_PARSED_FIELDS = ",\n         ".join(
    f"{_field(i, f.dataType.simpleString())} AS {f.name}" for i, f in enumerate(MATCH_SNAPSHOT.fields))
_FIRST_BAD = " ".join(f"WHEN {c} IS NULL THEN {i + 1}" for i, c in enumerate(SNAPSHOT_COLUMNS))
_ALL = ", ".join(SNAPSHOT_COLUMNS)

# Each match message once, split at commas, typed by position, classified.
MATCH_MESSAGES_CTE = f"""
WITH msgs AS (
  SELECT DISTINCT * FROM match_messages
), split AS (
  SELECT msg_id, msg_key, payload, string_split(payload, ',') AS p FROM msgs
), typed AS (
  SELECT msg_id, msg_key, payload, len(p) AS n,
         {_PARSED_FIELDS}
  FROM split
), judged AS (
  SELECT *, CASE WHEN payload IS NULL THEN 'null_payload'
                 WHEN n < 18 THEN 'too_few_fields'
                 WHEN (CASE {_FIRST_BAD} END) IS NOT NULL THEN 'bad_field' END AS reason,
            CAST(CASE {_FIRST_BAD} END AS INTEGER) AS first_bad
  FROM typed
)
"""

PARSE_MATCHES_SQL = MATCH_MESSAGES_CTE + f"""
SELECT msg_id, {_ALL} FROM judged WHERE reason IS NULL
"""

MATCH_MESSAGE_QUARANTINE_SQL = MATCH_MESSAGES_CTE + """
SELECT msg_id, msg_key, payload, reason,
       CASE WHEN reason = 'bad_field' THEN first_bad END AS bad_position
FROM judged WHERE reason IS NOT NULL
"""

_STATS = SNAPSHOT_COLUMNS[2:]
_VALID = " AND ".join(
    ["match_id IS NOT NULL", "blue_win IN (0, 1)"] + [f"{c} >= 0" for c in _STATS])

# Valid, distinct snapshots of the export.
TRAINING_ROWS_CTE = f"""
WITH training AS (
  SELECT DISTINCT {_ALL} FROM match_snapshots WHERE {_VALID}
)
"""

CONFORM_SCHEMA_SQL = f"""
SELECT {_ALL} FROM match_snapshots
"""

LOAD_MATCH_SNAPSHOTS_SQL = TRAINING_ROWS_CTE + f"""
SELECT {_ALL} FROM training
"""

MATCH_FEATURES_SQL = """
SELECT match_id, blue_win,
       blue_avg_level - red_avg_level AS delta_average_level,
       blue_gold - red_gold AS delta_gold,
       blue_minions_killed - red_minions_killed AS delta_minions_killed,
       blue_jungle_minions_killed - red_jungle_minions_killed AS delta_jungle_minions_killed,
       blue_towers_destroyed, red_towers_destroyed, blue_herald_kills, red_herald_kills,
       blue_dragon_kills, red_dragon_kills
FROM match_snapshots
"""

BLUE_WIN_RATE_SQL = TRAINING_ROWS_CTE + """
SELECT count(*) AS matches, count(*) FILTER (WHERE blue_win = 1) AS blue_wins,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE blue_win = 1) / count(*) END AS win_rate
FROM training
"""

WIN_RATE_BY_GOLD_LEAD_SQL = TRAINING_ROWS_CTE + """
SELECT CAST(floor((blue_gold - red_gold) / 1000) * 1000 AS INTEGER) AS gold_lead_bucket,
       count(*) AS matches, count(*) FILTER (WHERE blue_win = 1) AS blue_wins,
       count(*) FILTER (WHERE blue_win = 1) / count(*) AS win_rate
FROM training GROUP BY 1
"""

PUBLISH_MESSAGES_SQL = f"""
SELECT CAST(match_id AS VARCHAR) AS key,
       concat_ws(',', {", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in SNAPSHOT_COLUMNS)}) AS value
FROM (SELECT DISTINCT {_ALL} FROM match_snapshots)
"""

MATCH_LATE_MESSAGES_SQL = """
WITH msgs AS (
  SELECT DISTINCT kafka_partition, kafka_offset, broker_ts FROM match_messages
), prior AS (
  SELECT *, max(broker_ts) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM msgs
)
SELECT kafka_partition, count(*) AS messages,
       count(*) FILTER (WHERE prior_max > broker_ts) AS late_messages,
       coalesce(max(CASE WHEN prior_max > broker_ts
                         THEN epoch(prior_max) - epoch(broker_ts) END), 0.0) AS max_lag_seconds
FROM prior GROUP BY kafka_partition
"""

_LEADS = {"delta_average_level": "blue_avg_level - red_avg_level",
          "delta_gold": "CAST(blue_gold AS BIGINT) - red_gold",
          "delta_minions_killed": "CAST(blue_minions_killed AS BIGINT) - red_minions_killed",
          "delta_jungle_minions_killed": "CAST(blue_jungle_minions_killed AS BIGINT) - red_jungle_minions_killed"}
_VALUES = "\n  UNION ALL ".join(f"SELECT part, {i} AS position, CAST({_LEADS.get(c, c)} AS DOUBLE) AS value FROM sets"
                                for i, c in enumerate(FEATURE_COLUMNS))
_NAMES = ", ".join(f"({i}, '{c}')" for i, c in enumerate(FEATURE_COLUMNS))

# Shares at or below each value are counted row by row, not summed up.
FEATURE_DRIFT_SQL = MATCH_MESSAGES_CTE + f"""
, live AS (
  SELECT {_ALL} FROM judged WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY msg_id DESC) = 1
), sets AS (
  SELECT 'training' AS part, * FROM (SELECT DISTINCT {_ALL} FROM match_snapshots WHERE {_VALID})
  UNION ALL SELECT 'live', * FROM live
), vals AS (
  {_VALUES}
), means AS (
  SELECT position, avg(value) FILTER (WHERE part = 'training') AS training_mean,
         avg(value) FILTER (WHERE part = 'live') AS live_mean
  FROM vals GROUP BY position
), ranks AS (
  SELECT position,
         count(*) FILTER (WHERE part = 'training') OVER upto / nullif(count(*) FILTER (WHERE part = 'training') OVER whole, 0) AS t,
         count(*) FILTER (WHERE part = 'live') OVER upto / nullif(count(*) FILTER (WHERE part = 'live') OVER whole, 0) AS l
  FROM vals WINDOW whole AS (PARTITION BY position), upto AS (PARTITION BY position ORDER BY value)
), distances AS (
  SELECT position, max(abs(t - l)) AS distance FROM ranks GROUP BY position
)
SELECT CAST(position AS INTEGER) AS position, feature, training_mean, live_mean, distance
FROM (VALUES {_NAMES}) AS names(position, feature)
LEFT JOIN means USING (position) LEFT JOIN distances USING (position)
"""

# Every match job with an exact answer, by job name.
MATCH_SQL = {
    "parse_matches": PARSE_MATCHES_SQL,
    "match_message_quarantine": MATCH_MESSAGE_QUARANTINE_SQL,
    "conform_schema": CONFORM_SCHEMA_SQL,
    "load_match_snapshots": LOAD_MATCH_SNAPSHOTS_SQL,
    "match_features": MATCH_FEATURES_SQL,
    "blue_win_rate": BLUE_WIN_RATE_SQL,
    "win_rate_by_gold_lead": WIN_RATE_BY_GOLD_LEAD_SQL,
    "publish_messages": PUBLISH_MESSAGES_SQL,
    "feature_drift": FEATURE_DRIFT_SQL,
    "match_late_messages": MATCH_LATE_MESSAGES_SQL,
}
