-- The stored route list after upserting the feeds' edition.
-- uses: selected_routes
WITH edition AS (SELECT route_id, min(route_name) AS name FROM selected_routes GROUP BY ALL),
     earlier AS (SELECT route_id, min(route_name) AS name, coalesce(bool_or(active), false) AS was_active
                 FROM stored_routes GROUP BY ALL)
SELECT coalesce(n.route_id, o.route_id) AS route_id,
       CASE WHEN n.route_id IS NULL THEN o.name ELSE n.name END AS route_name,
       n.route_id IS NOT NULL AS active,
       CASE WHEN o.route_id IS NULL THEN 'inserted'
            WHEN n.route_id IS NULL THEN if(was_active, 'retired', 'unchanged')
            WHEN NOT was_active OR n.name IS DISTINCT FROM o.name THEN 'updated'
            ELSE 'unchanged' END AS action
FROM edition n FULL JOIN earlier o ON n.route_id = o.route_id
