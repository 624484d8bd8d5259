WITH l AS (
  SELECT DISTINCT reading_id, model_version, fault_probability AS p FROM prediction_log
  WHERE fault_probability IS NOT NULL AND NOT isnan(fault_probability)
),
s AS (
  SELECT model_version, p, fault_flag FROM l JOIN (SELECT DISTINCT reading_id, fault_flag FROM sensor_readings) USING (reading_id)
  WHERE fault_flag IS NOT NULL
),
v AS (
  SELECT model_version, p, sum(count(*)) OVER w AS alarms, sum(count(*) FILTER (fault_flag = 1)) OVER w AS tp FROM s GROUP BY model_version, p
  WINDOW w AS (PARTITION BY model_version ORDER BY p DESC)
),
f AS (
  SELECT model_version, count(*) FILTER (fault_flag = 1) AS faults, count(*) FILTER (p >= 0.5) AS half,
    count(*) FILTER (p >= 0.5 AND fault_flag = 1) AS half_tp FROM s GROUP BY model_version
)
SELECT model_version, p AS threshold, CAST(alarms AS BIGINT) AS n_alarms, tp / alarms AS precision,
  CASE WHEN faults > 0 THEN tp / faults ELSE 0.0 END AS recall, 2 * tp / (alarms + faults) AS f1,
  CASE WHEN half + faults > 0 THEN 2 * half_tp / (half + faults) ELSE 0.0 END AS f1_at_half
FROM v JOIN f USING (model_version)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY 2 * tp / (alarms + faults) DESC, p DESC) = 1
