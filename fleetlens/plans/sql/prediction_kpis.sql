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
lab AS (SELECT s.p, r.*, (coalesce(temperature_c > 110, false) OR coalesce(vibration_mms > 4.5, false) OR coalesce(pressure_bar < 2, false) OR coalesce(current_a > 25, false) OR coalesce(output_rate_uph < 40, false)) AS rule FROM s JOIN r ON s.reading_id = r.reading_id WHERE r.fault_flag IS NOT NULL),
k AS (
  SELECT count(*) AS n,
    count(CASE WHEN fault_flag = 1 AND p >= 0.5 THEN 1 END) AS tp, count(CASE WHEN fault_flag = 0 AND p >= 0.5 THEN 1 END) AS fp,
    count(CASE WHEN fault_flag = 1 AND p < 0.5 THEN 1 END) AS fn,
    count(CASE WHEN fault_flag = 1 AND rule THEN 1 END) AS rtp, count(CASE WHEN fault_flag = 0 AND rule THEN 1 END) AS rfp,
    count(CASE WHEN fault_flag = 1 AND NOT rule THEN 1 END) AS rfn,
    count(CASE WHEN p > 0.7 THEN 1 END) AS high
  FROM lab
)
SELECT CAST(n AS BIGINT) AS n, CASE WHEN (2 * tp + fp + fn) > 0 THEN CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) ELSE 0.0 END AS model_f1, CASE WHEN (2 * rtp + rfp + rfn) > 0 THEN CAST(2 * rtp AS DOUBLE) / (2 * rtp + rfp + rfn) ELSE 0.0 END AS rule_f1,
  CAST(high AS BIGINT) AS high_risk_n, CAST(fn AS BIGINT) AS missed_faults
FROM k
