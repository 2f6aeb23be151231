"""Reference SQL (DuckDB dialect) for the keyed value jobs and streams."""

# Each message once, split at every comma and classified.
KEYED_CLASSIFIED_CTE = r"""
WITH msgs AS (
  SELECT DISTINCT * FROM keyed_messages
), split AS (
  SELECT msg_id, payload, string_split(payload, ',') AS p FROM msgs
), typed AS (
  SELECT msg_id, payload, p[1] AS key,
         CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS value,
         len(p) AS n
  FROM split
), judged AS (
  SELECT *, CASE WHEN payload IS NULL THEN 'null_payload'
                 WHEN n < 2 THEN 'too_few_fields'
                 WHEN key = '' THEN 'empty_key'
                 WHEN value IS NULL THEN 'bad_value' END AS reason
  FROM typed
), vals AS (
  SELECT msg_id, key, value FROM judged WHERE reason IS NULL
)
"""

READ_MESSAGES_SQL = KEYED_CLASSIFIED_CTE + """
SELECT msg_id, kafka_partition, kafka_offset, msg_key, payload, broker_ts FROM msgs
"""

PARSED_KEYED_VALUES_SQL = KEYED_CLASSIFIED_CTE + """
SELECT msg_id, key, value FROM vals
"""

KEYED_QUARANTINE_SQL = KEYED_CLASSIFIED_CTE + """
SELECT msg_id, payload, reason FROM judged WHERE reason IS NOT NULL
"""

KEY_VALUE_STATS_SQL = KEYED_CLASSIFIED_CTE + """
SELECT key, count(*) AS messages, CAST(sum(value) AS BIGINT) AS total,
       min(value) AS min_value, max(value) AS max_value,
       CAST(sum(value) AS DOUBLE) / count(*) AS average
FROM vals GROUP BY key
"""

RUNNING_AVERAGE_SQL = KEYED_CLASSIFIED_CTE + """
SELECT msg_id, key,
       CAST(sum(CAST(value AS BIGINT)) OVER w AS DOUBLE) / count(*) OVER w AS average
FROM vals
WINDOW w AS (PARTITION BY key ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

KEY_AVERAGES_SQL = KEYED_CLASSIFIED_CTE + """
SELECT key, CAST(sum(value) AS DOUBLE) / count(*) AS average FROM vals GROUP BY key
"""

LATE_MESSAGES_SQL = """
WITH msgs AS (
  SELECT DISTINCT kafka_partition, kafka_offset, broker_ts FROM keyed_messages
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

# Both topics as delivered, told apart by topic, partition and offset.
RECORDS_CTE = """
WITH records AS (
  SELECT 'keyed_messages' AS topic, * FROM keyed_messages
  UNION ALL BY NAME SELECT 'match_messages' AS topic, * FROM match_messages
)
"""

LANDED_RECORDS_SQL = RECORDS_CTE + """
SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_key, payload, broker_ts FROM records
"""

RECEIVED_OFFSETS_SQL = RECORDS_CTE + """
, counted AS (
  SELECT topic, kafka_partition, kafka_offset, count(*) AS deliveries FROM records GROUP BY ALL
), runs AS (
  SELECT *, kafka_offset - row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS run
  FROM counted
)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       CAST(sum(deliveries) - count(*) AS BIGINT) AS redelivered
FROM runs GROUP BY topic, kafka_partition, run
"""

MINUTE_AVERAGES_SQL = KEYED_CLASSIFIED_CTE + """
SELECT date_trunc('minute', m.broker_ts) AS minute_start, v.key, count(*) AS messages, avg(v.value) AS average
FROM vals v JOIN msgs m USING (msg_id) GROUP BY ALL
"""

# Every keyed job with an exact answer, by job name.
KEYED_SQL = {
    "read_messages": READ_MESSAGES_SQL,
    "stream_dedupe_messages": READ_MESSAGES_SQL,
    "parse_keyed_values": PARSED_KEYED_VALUES_SQL,
    "keyed_message_quarantine": KEYED_QUARANTINE_SQL,
    "key_value_stats": KEY_VALUE_STATS_SQL,
    "running_average": RUNNING_AVERAGE_SQL,
    "late_messages": LATE_MESSAGES_SQL,
    "stream_late_message_report": LATE_MESSAGES_SQL,
    "land_topics": LANDED_RECORDS_SQL,
    "stream_received_offsets": RECEIVED_OFFSETS_SQL,
    "stream_minute_averages": MINUTE_AVERAGES_SQL,
}
