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
j AS (SELECT r.*, m.machine_type FROM r JOIN (SELECT DISTINCT machine_id, machine_type FROM machines) m ON r.machine_id = m.machine_id),
t AS (
  SELECT machine_type, count(DISTINCT machine_id) AS n_machines, count(fault_flag) AS total_records, sum(fault_flag) AS fault_count,
    CAST(sum(CAST(output_rate_uph AS DECIMAL(38,10))) * 10000000000 AS HUGEINT) AS o_s, count(output_rate_uph) AS o_n
  FROM j GROUP BY machine_type
)
SELECT machine_type, CAST(n_machines AS BIGINT) AS n_machines, CAST(total_records AS BIGINT) AS total_records,
  CAST(fault_count AS BIGINT) AS fault_count, CASE WHEN total_records > 0 THEN CAST((((CAST(fault_count AS HUGEINT) * 10000) // (CAST(total_records AS HUGEINT))) + CASE WHEN 2 * ((CAST(fault_count AS HUGEINT) * 10000) % (CAST(total_records AS HUGEINT))) > (CAST(total_records AS HUGEINT)) THEN 1 WHEN 2 * ((CAST(fault_count AS HUGEINT) * 10000) % (CAST(total_records AS HUGEINT))) = (CAST(total_records AS HUGEINT)) THEN ((CAST(fault_count AS HUGEINT) * 10000) // (CAST(total_records AS HUGEINT))) % 2 ELSE 0 END) AS DOUBLE) / 100.0 END AS fault_rate_pct,
  CASE WHEN o_n > 0 THEN CAST((((o_s) // (CAST(o_n AS HUGEINT) * 100000000)) + CASE WHEN 2 * ((o_s) % (CAST(o_n AS HUGEINT) * 100000000)) > (CAST(o_n AS HUGEINT) * 100000000) THEN 1 WHEN 2 * ((o_s) % (CAST(o_n AS HUGEINT) * 100000000)) = (CAST(o_n AS HUGEINT) * 100000000) THEN ((o_s) // (CAST(o_n AS HUGEINT) * 100000000)) % 2 ELSE 0 END) AS DOUBLE) / 100.0 END AS avg_output
FROM t
