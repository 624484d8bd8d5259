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
)
SELECT tn, fp, fn, tp FROM cm
