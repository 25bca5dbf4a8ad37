-- The edges of all polygons. Ring 1 of a piece is its shell.
-- uses: polygons
WITH pieces AS (SELECT layer, key, generate_subscripts(pieces, 1) AS piece, unnest(pieces) AS rings FROM polygons),
     rings AS (SELECT layer, key, piece, generate_subscripts(rings, 1) AS ring, unnest(rings) AS corners FROM pieces),
     ends AS (SELECT layer, key, piece, ring, unnest(corners[:-2]) AS a, unnest(corners[2:]) AS b FROM rings)
SELECT layer, key, piece, ring, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2 FROM ends
