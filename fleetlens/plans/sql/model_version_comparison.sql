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
pl AS (
  SELECT reading_id, model_version, fault_probability AS p FROM prediction_log
  WHERE model_version IN ('fm-2024.03', 'fm-2024.04') AND fault_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id, model_version ORDER BY scored_at) = 1
),
both_ AS (
  SELECT pl.reading_id, pl.model_version, pl.p, r.fault_flag FROM pl JOIN r ON pl.reading_id = r.reading_id
  WHERE r.fault_flag IS NOT NULL AND pl.reading_id IN (SELECT reading_id FROM pl GROUP BY reading_id HAVING count(DISTINCT model_version) = 2)
),
k AS (
  SELECT model_version, count(*) AS n,
    count(CASE WHEN fault_flag = 1 AND p >= 0.5 THEN 1 END) AS tp, count(CASE WHEN fault_flag = 0 AND p >= 0.5 THEN 1 END) AS fp,
    count(CASE WHEN fault_flag = 1 AND p < 0.5 THEN 1 END) AS fn, count(CASE WHEN p > 0.7 THEN 1 END) AS high
  FROM both_ GROUP BY model_version
),
a AS (
  SELECT model_version, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
    (sum(pos * below) + sum(pos * neg) / 2.0) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
  FROM (SELECT model_version, p, pos, neg, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
        FROM (SELECT model_version, p, count(CASE WHEN fault_flag = 1 THEN 1 END) AS pos, count(CASE WHEN fault_flag <> 1 THEN 1 END) AS neg FROM both_ GROUP BY model_version, p))
  GROUP BY model_version
)
SELECT k.model_version, CAST(n AS BIGINT) AS n, CASE WHEN (2 * tp + fp + fn) > 0 THEN CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) ELSE 0.0 END AS f1, a.auc, CAST(high AS BIGINT) AS high_risk_n
FROM k JOIN a ON k.model_version = a.model_version
