WITH scores AS (
    UNPIVOT (SELECT DISTINCT * FROM run_scores)
    ON COLUMNS(* EXCLUDE (study_id, model_key, candidate, run_no)) INTO NAME metric VALUE score
)
SELECT study_id, model_key, candidate, metric, count(*) AS n_runs, avg(score) AS mean_value,
       coalesce(stddev_samp(score), 0) AS std_value,
       replace(printf('%.2f ± %.2f', mean_value, std_value), '-0.00 ', '0.00 ') AS cell
FROM scores
WHERE isfinite(score)
GROUP BY study_id, model_key, candidate, metric
