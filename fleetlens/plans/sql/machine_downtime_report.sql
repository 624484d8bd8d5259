WITH r AS (
  SELECT DISTINCT reading_id, "timestamp" AS t, machine_name, fault_flag FROM sensor_readings
  WHERE machine_name IS NOT NULL AND fault_flag IS NOT NULL
),
s AS (
  SELECT *, lag(fault_flag, 1, 0) OVER w AS was FROM r
  WINDOW w AS (PARTITION BY machine_name ORDER BY t, reading_id)
),
c AS (
  SELECT *, lead(t) OVER w AS next_t FROM s WHERE (fault_flag = 1) <> (was = 1)
  WINDOW w AS (PARTITION BY machine_name ORDER BY t, reading_id)
)
SELECT machine_name, count(c.t) FILTER (c.fault_flag = 1) AS n_breakdowns,
  avg(epoch_us(c.next_t) - epoch_us(c.t)) FILTER (c.fault_flag = 1) / 3.6e9 AS mean_down_hours,
  avg(epoch_us(c.next_t) - epoch_us(c.t)) FILTER (c.fault_flag <> 1) / 3.6e9 AS mean_up_hours,
  count(c.t) FILTER (c.fault_flag = 1 AND c.next_t IS NULL) > 0 AS is_down
FROM (SELECT DISTINCT machine_name FROM r) LEFT JOIN c USING (machine_name) GROUP BY machine_name
