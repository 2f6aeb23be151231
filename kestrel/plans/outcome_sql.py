"""Reference SQL (DuckDB dialect) for the jobs that hold scores against matches."""

from kestrel.plans.match_sql import MATCH_MESSAGES_CTE, TRAINING_ROWS_CTE
from kestrel.plans.prediction_sql import CURRENT_PREDICTIONS_CTE
from kestrel.schemas import FEATURE_COLUMNS

# Current predictions, and each replayed match as last sent.
_SCORES_AND_MATCHES_CTE = CURRENT_PREDICTIONS_CTE + "," + MATCH_MESSAGES_CTE.strip().removeprefix("WITH") + """
, replayed AS (
  SELECT * FROM judged WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY msg_id DESC) = 1
)
"""

_LEADS = {"delta_average_level": "avg_level", "delta_gold": "gold", "delta_minions_killed": "minions_killed",
          "delta_jungle_minions_killed": "jungle_minions_killed"}
_SLICES = " UNION ALL ".join(
    "SELECT '{}' AS feature, CAST({} AS INTEGER) AS slice, score, label FROM joined".format(
        name, f"(blue_{_LEADS[name]} > red_{_LEADS[name]})::INT - (blue_{_LEADS[name]} < red_{_LEADS[name]})::INT"
        if name in _LEADS else name)
    for name in FEATURE_COLUMNS)

PREDICTION_ERROR_SLICES_SQL = _SCORES_AND_MATCHES_CTE + f"""
, joined AS (
  SELECT replayed.*, scored.win_probability AS score, scored.blue_win AS label
  FROM scored JOIN replayed ON scored.match_id = replayed.match_id
)
SELECT feature, slice, count(*) AS matches, avg(CAST(CAST(score > 0.5 AS INTEGER) = label AS INTEGER)) AS accuracy,
       avg(score) AS mean_score, avg(CAST(label = 1 AS INTEGER)) AS win_rate
FROM ({_SLICES}) GROUP BY feature, slice
"""

COMPARABLE_MATCHES_SQL = _SCORES_AND_MATCHES_CTE + "," + TRAINING_ROWS_CTE.strip().removeprefix("WITH") + """
SELECT r.match_id, count(t.match_id) AS comparable, avg(t.blue_win) AS win_rate, any_value(c.win_probability) AS win_probability
FROM replayed r
LEFT JOIN training t
  ON abs((r.blue_gold::BIGINT - r.red_gold) - (t.blue_gold::BIGINT - t.red_gold)) <= 500
 AND r.blue_towers_destroyed = t.blue_towers_destroyed AND r.blue_herald_kills = t.blue_herald_kills AND r.blue_dragon_kills = t.blue_dragon_kills
 AND r.red_towers_destroyed = t.red_towers_destroyed AND r.red_herald_kills = t.red_herald_kills AND r.red_dragon_kills = t.red_dragon_kills
LEFT JOIN current c ON c.match_id = r.match_id
GROUP BY r.match_id
"""

OUTCOME_SQL = {
    "prediction_error_slices": PREDICTION_ERROR_SLICES_SQL,
    "comparable_matches": COMPARABLE_MATCHES_SQL,
}
