WITH r AS (
  SELECT reading_id, "timestamp", machine_id, machine_name,
    CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
    CASE WHEN isnan(vibration_mms) THEN NULL ELSE vibration_mms END AS vibration_mms,
    CASE WHEN isnan(pressure_bar) THEN NULL ELSE pressure_bar END AS pressure_bar,
    CASE WHEN isnan(current_a) THEN NULL ELSE current_a END AS current_a,
    CASE WHEN isnan(cycle_time_s) THEN NULL ELSE cycle_time_s END AS cycle_time_s,
    CASE WHEN isnan(output_rate_uph) THEN NULL ELSE output_rate_uph END AS output_rate_uph,
    fault_code, fault_flag, ingested_at
  FROM sensor_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
s AS (
  SELECT reading_id, fault_probability AS p FROM prediction_log
  WHERE model_version = 'fm-2024.04' AND fault_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY scored_at) = 1
),
lab AS (SELECT s.p, r.* FROM s JOIN r ON s.reading_id = r.reading_id WHERE r.fault_flag IS NOT NULL),
cm AS (
  SELECT CAST(count(CASE WHEN fault_flag = 0 AND p < 0.5 THEN 1 END) AS BIGINT) AS tn,
         CAST(count(CASE WHEN fault_flag = 0 AND p >= 0.5 THEN 1 END) AS BIGINT) AS fp,
         CAST(count(CASE WHEN fault_flag = 1 AND p < 0.5 THEN 1 END) AS BIGINT) AS fn,
         CAST(count(CASE WHEN fault_flag = 1 AND p >= 0.5 THEN 1 END) AS BIGINT) AS tp
  FROM lab
),
k AS (
  SELECT tn, fp, fn, tp, tn + fp + fn + tp AS n,
    CASE WHEN (tn + fn) > 0 THEN CAST(tn AS DOUBLE) / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN (tn + fp) > 0 THEN CAST(tn AS DOUBLE) / (tn + fp) ELSE 0.0 END AS r0, CASE WHEN (2 * tn + fn + fp) > 0 THEN CAST(2 * tn AS DOUBLE) / (2 * tn + fn + fp) ELSE 0.0 END AS f0,
    CASE WHEN (tp + fp) > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN (tp + fn) > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 0.0 END AS r1, CASE WHEN (2 * tp + fp + fn) > 0 THEN CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) ELSE 0.0 END AS f1
  FROM cm
)
SELECT 'Normal' AS class, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM k
UNION ALL SELECT 'Fault', p1, r1, f1, tp + fn FROM k
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN (n) > 0 THEN CAST(tp + tn AS DOUBLE) / (n) ELSE 0.0 END, n FROM k
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM k
UNION ALL SELECT 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / n, (r0 * (tn + fp) + r1 * (tp + fn)) / n, (f0 * (tn + fp) + f1 * (tp + fn)) / n, n FROM k
