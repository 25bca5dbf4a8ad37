-- Buses per route in every slot.
-- uses: observations, slot_calendar
SELECT route_id, slot AS collected_at, count(DISTINCT vehicle_id) AS vehicle_count,
       slot IN (SELECT slot FROM observations) AS polled
FROM (SELECT * FROM (SELECT DISTINCT route_id FROM observations), slot_calendar)
LEFT JOIN observations USING (route_id, slot)
GROUP BY route_id, slot
