-- The edges of the stop graph, once from either end.
-- uses: stop_graph
SELECT src, dst, weight FROM stop_graph UNION ALL SELECT dst, src, weight FROM stop_graph
