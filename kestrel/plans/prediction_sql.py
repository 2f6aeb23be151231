"""Reference SQL (DuckDB dialect) for the prediction store jobs."""

# Latest write per numeric match id, typed.
CURRENT_PREDICTIONS_CTE = r"""
WITH keyed AS (
  SELECT CASE WHEN regexp_full_match(match_id, '[0-9]+') THEN TRY_CAST(match_id AS BIGINT) END AS mid,
         blue_win, win_probability, written_at, write_id
  FROM prediction_log
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY written_at DESC, write_id DESC) AS rn
  FROM keyed WHERE mid IS NOT NULL
), current AS (
  SELECT mid AS match_id,
         CASE WHEN regexp_full_match(blue_win, '-?[0-9]+') THEN TRY_CAST(blue_win AS INTEGER) END AS blue_win,
         TRY_CAST(win_probability AS DOUBLE) AS win_probability,
         written_at
  FROM ranked WHERE rn = 1
), scored AS (
  SELECT * FROM current WHERE win_probability IS NOT NULL AND blue_win IS NOT NULL
)
"""

READ_PREDICTIONS_SQL = CURRENT_PREDICTIONS_CTE + """
SELECT match_id, blue_win, win_probability, written_at FROM current
"""

LOOKUP_PREDICTION_SQL = CURRENT_PREDICTIONS_CTE + """
SELECT match_id, blue_win, win_probability, written_at FROM current WHERE match_id = 2500000000024
"""

PREDICTION_EXISTS_SQL = CURRENT_PREDICTIONS_CTE + """
SELECT CAST(2500000000024 AS BIGINT) AS match_id,
       EXISTS (SELECT 1 FROM current WHERE match_id = 2500000000024) AS found
"""

PREDICTION_ACCURACY_SQL = CURRENT_PREDICTIONS_CTE + """
SELECT count(*) AS scored,
       count(*) FILTER (WHERE CAST(win_probability > 0.5 AS INTEGER) = blue_win) AS correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE CAST(win_probability > 0.5 AS INTEGER) = blue_win) / count(*) END
         AS accuracy
FROM scored
"""

PREDICTION_MAE_SQL = CURRENT_PREDICTIONS_CTE + """
SELECT count(*) AS scored, avg(abs(win_probability - blue_win)) AS mae FROM scored
"""

PREDICTION_CONFUSION_SQL = CURRENT_PREDICTIONS_CTE + """
SELECT blue_win, CAST(win_probability > 0.5 AS INTEGER) AS predicted_win, count(*) AS matches
FROM scored GROUP BY 1, 2
"""

PREDICTION_CALIBRATION_SQL = CURRENT_PREDICTIONS_CTE + """
SELECT CAST(least(floor(win_probability * 10), 9) AS INTEGER) AS band, count(*) AS matches,
       avg(win_probability) AS mean_score, avg(blue_win) AS win_rate
FROM scored GROUP BY 1
"""

DUPLICATE_PREDICTION_WRITES_SQL = """
SELECT match_id, count(*) AS writes, count(DISTINCT win_probability) AS distinct_scores,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM prediction_log GROUP BY match_id HAVING count(*) >= 2
"""

# Every prediction job with an exact answer, by job name.
PREDICTION_SQL = {
    "read_predictions": READ_PREDICTIONS_SQL,
    "merge_prediction_store": READ_PREDICTIONS_SQL,
    "lookup_prediction": LOOKUP_PREDICTION_SQL,
    "prediction_exists": PREDICTION_EXISTS_SQL,
    "prediction_accuracy": PREDICTION_ACCURACY_SQL,
    "prediction_mae": PREDICTION_MAE_SQL,
    "prediction_confusion": PREDICTION_CONFUSION_SQL,
    "prediction_calibration": PREDICTION_CALIBRATION_SQL,
    "duplicate_prediction_writes": DUPLICATE_PREDICTION_WRITES_SQL,
}
