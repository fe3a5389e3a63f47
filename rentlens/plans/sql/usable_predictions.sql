SELECT DISTINCT *, actual_rent - predicted_rent AS miss, abs(miss) / actual_rent AS relative_miss
FROM archived_predictions
WHERE actual_rent > 0 AND isfinite(predicted_rent) AND predicted_rent > 0
