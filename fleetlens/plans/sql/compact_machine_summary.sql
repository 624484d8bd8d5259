WITH c AS (
  SELECT "timestamp", machine_id,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
    CASE WHEN isnan(operating_time) THEN NULL ELSE operating_time END AS operating_time,
    CASE WHEN isnan(output_rate) THEN NULL ELSE output_rate END AS output_rate,
    failure, fault_type
  FROM compact_readings
),
ms AS (
  SELECT machine_id, count(failure) AS total_records, sum(failure) AS fault_count,
    CAST(sum(CAST(temperature AS DECIMAL(38,10))) * 10000000000 AS HUGEINT) AS t_s, count(temperature) AS t_n, CAST(sum(CAST(output_rate AS DECIMAL(38,10))) * 10000000000 AS HUGEINT) AS o_s, count(output_rate) AS o_n
  FROM c GROUP BY machine_id
)
SELECT machine_id, CAST(total_records AS BIGINT) AS total_records, CAST(fault_count AS BIGINT) AS fault_count,
  CASE WHEN total_records > 0 THEN CAST((((CAST(fault_count AS HUGEINT) * 10000) // (CAST(total_records AS HUGEINT))) + CASE WHEN 2 * ((CAST(fault_count AS HUGEINT) * 10000) % (CAST(total_records AS HUGEINT))) > (CAST(total_records AS HUGEINT)) THEN 1 WHEN 2 * ((CAST(fault_count AS HUGEINT) * 10000) % (CAST(total_records AS HUGEINT))) = (CAST(total_records AS HUGEINT)) THEN ((CAST(fault_count AS HUGEINT) * 10000) // (CAST(total_records AS HUGEINT))) % 2 ELSE 0 END) AS DOUBLE) / 100.0 END AS fault_rate_pct,
  CASE WHEN t_n > 0 THEN CAST((((t_s) // (CAST(t_n AS HUGEINT) * 100000000)) + CASE WHEN 2 * ((t_s) % (CAST(t_n AS HUGEINT) * 100000000)) > (CAST(t_n AS HUGEINT) * 100000000) THEN 1 WHEN 2 * ((t_s) % (CAST(t_n AS HUGEINT) * 100000000)) = (CAST(t_n AS HUGEINT) * 100000000) THEN ((t_s) // (CAST(t_n AS HUGEINT) * 100000000)) % 2 ELSE 0 END) AS DOUBLE) / 100.0 END AS avg_temp,
  CASE WHEN o_n > 0 THEN CAST((((o_s) // (CAST(o_n AS HUGEINT) * 100000000)) + CASE WHEN 2 * ((o_s) % (CAST(o_n AS HUGEINT) * 100000000)) > (CAST(o_n AS HUGEINT) * 100000000) THEN 1 WHEN 2 * ((o_s) % (CAST(o_n AS HUGEINT) * 100000000)) = (CAST(o_n AS HUGEINT) * 100000000) THEN ((o_s) // (CAST(o_n AS HUGEINT) * 100000000)) % 2 ELSE 0 END) AS DOUBLE) / 100.0 END AS avg_output
FROM ms
