-- uses: select_model, upsert_results
SELECT study_id, count(*)::INTEGER AS n_models, best_name, n_tied, chosen_name, chosen_by
FROM select_model JOIN upsert_results USING (study_id)
GROUP BY ALL
