-- Each stop's frequency before and after the redesign.
-- uses: approaches, observations
WITH slots AS (
    SELECT count(DISTINCT slot) FILTER (collected_at < TIMESTAMP '2026-03-08 08:00:00') AS early_slots,
           count(DISTINCT slot) FILTER (collected_at >= TIMESTAMP '2026-03-08 08:00:00') AS late_slots
    FROM observations
), seen AS (
    SELECT stop_id, count(DISTINCT (vehicle_id, slot)) FILTER (collected_at < TIMESTAMP '2026-03-08 08:00:00') AS early,
           count(DISTINCT (vehicle_id, slot)) FILTER (collected_at >= TIMESTAMP '2026-03-08 08:00:00') AS late
    FROM approaches GROUP BY ALL
)
SELECT stop_id, if(early = 0, 0, early / early_slots) AS frequency_before,
       if(late = 0, 0, late / late_slots) AS frequency_after, frequency_after - frequency_before AS frequency_change,
       CASE WHEN early = 0 THEN 'added' WHEN late = 0 THEN 'removed'
            WHEN late * early_slots > early * late_slots THEN 'increased'
            WHEN late * early_slots < early * late_slots THEN 'decreased' ELSE 'unchanged' END AS verdict
FROM seen, slots
