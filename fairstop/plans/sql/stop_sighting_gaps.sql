-- Minutes between the slots in which each stop sees a bus.
-- uses: approaches
SELECT stop_id, count(*) AS slots_served, avg(gap) AS mean_gap_minutes, median(gap) AS median_gap_minutes,
       max(gap) AS max_gap_minutes
FROM (SELECT stop_id, date_diff('minute', lag(slot) OVER (PARTITION BY stop_id ORDER BY slot), slot) AS gap
      FROM (SELECT DISTINCT stop_id, slot FROM approaches))
GROUP BY ALL
