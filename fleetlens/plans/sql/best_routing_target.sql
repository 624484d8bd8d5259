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
ms AS (
  SELECT machine_name, count(fault_flag) AS total_records, sum(fault_flag) AS fault_count,
    CAST(sum(CAST(temperature_c AS DECIMAL(38,10))) * 10000000000 AS HUGEINT) AS t_s, count(temperature_c) AS t_n,
    CAST(sum(CAST(vibration_mms AS DECIMAL(38,10))) * 10000000000 AS HUGEINT) AS v_s, count(vibration_mms) AS v_n,
    CAST(sum(CAST(output_rate_uph AS DECIMAL(38,10))) * 10000000000 AS HUGEINT) AS o_s, count(output_rate_uph) AS o_n
  FROM r WHERE machine_name IS NOT NULL GROUP BY machine_name
), summary AS (
  SELECT machine_name, CAST(total_records AS BIGINT) AS total_records, CAST(fault_count AS BIGINT) AS fault_count,
    CASE WHEN total_records > 0 THEN CAST((((CAST(fault_count AS HUGEINT) * 10000) // (CAST(total_records AS HUGEINT))) + CASE WHEN 2 * ((CAST(fault_count AS HUGEINT) * 10000) % (CAST(total_records AS HUGEINT))) > (CAST(total_records AS HUGEINT)) THEN 1 WHEN 2 * ((CAST(fault_count AS HUGEINT) * 10000) % (CAST(total_records AS HUGEINT))) = (CAST(total_records AS HUGEINT)) THEN ((CAST(fault_count AS HUGEINT) * 10000) // (CAST(total_records AS HUGEINT))) % 2 ELSE 0 END) AS DOUBLE) / 100.0 END AS fault_rate_pct,
    CASE WHEN t_n > 0 THEN CAST((((t_s) // (CAST(t_n AS HUGEINT) * 100000000)) + CASE WHEN 2 * ((t_s) % (CAST(t_n AS HUGEINT) * 100000000)) > (CAST(t_n AS HUGEINT) * 100000000) THEN 1 WHEN 2 * ((t_s) % (CAST(t_n AS HUGEINT) * 100000000)) = (CAST(t_n AS HUGEINT) * 100000000) THEN ((t_s) // (CAST(t_n AS HUGEINT) * 100000000)) % 2 ELSE 0 END) AS DOUBLE) / 100.0 END AS avg_temp,
    CASE WHEN v_n > 0 THEN CAST((((v_s) // (CAST(v_n AS HUGEINT) * 100000000)) + CASE WHEN 2 * ((v_s) % (CAST(v_n AS HUGEINT) * 100000000)) > (CAST(v_n AS HUGEINT) * 100000000) THEN 1 WHEN 2 * ((v_s) % (CAST(v_n AS HUGEINT) * 100000000)) = (CAST(v_n AS HUGEINT) * 100000000) THEN ((v_s) // (CAST(v_n AS HUGEINT) * 100000000)) % 2 ELSE 0 END) AS DOUBLE) / 100.0 END AS avg_vibration,
    CASE WHEN o_n > 0 THEN CAST((((o_s) // (CAST(o_n AS HUGEINT) * 100000000)) + CASE WHEN 2 * ((o_s) % (CAST(o_n AS HUGEINT) * 100000000)) > (CAST(o_n AS HUGEINT) * 100000000) THEN 1 WHEN 2 * ((o_s) % (CAST(o_n AS HUGEINT) * 100000000)) = (CAST(o_n AS HUGEINT) * 100000000) THEN ((o_s) // (CAST(o_n AS HUGEINT) * 100000000)) % 2 ELSE 0 END) AS DOUBLE) / 100.0 END AS avg_output
  FROM ms
),
fleet AS (SELECT avg(avg_output) AS fleet_mean, stddev_samp(avg_output) AS fleet_std FROM summary),
dev AS (
  SELECT summary.*, fleet_mean, fleet_std, (avg_output - fleet_mean) / (fleet_std + 0.000001) AS output_deviation
  FROM summary, fleet
), bn AS (
  SELECT dev.*, (coalesce(fault_rate_pct >= 15, false) OR coalesce(output_deviation < -1.5, false)) AS is_bottleneck FROM dev
),
br AS (
  SELECT machine_name AS machine, 'INFO' AS priority,
    ['Highest output (' || CAST(CAST(round_even(avg_output, 0) AS BIGINT) AS VARCHAR) || ' uph, fault rate ' || CAST(fault_rate_pct AS VARCHAR) || '%)'] AS reasons,
    ['Route priority orders through this machine'] AS actions
  FROM bn
  WHERE NOT is_bottleneck AND avg_output IS NOT NULL AND (SELECT count(*) FROM bn WHERE NOT is_bottleneck) >= 2
  ORDER BY avg_output DESC, machine_name LIMIT 1
)
SELECT * FROM br
