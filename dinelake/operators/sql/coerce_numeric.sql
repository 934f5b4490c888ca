WITH p AS (SELECT line_no, string_split(line, ',') AS f FROM landing_lines WHERE source = 'merchant'),
v AS (SELECT line_no, TRY_CAST(trim(f[4]) AS DOUBLE) AS a, TRY_CAST(trim(f[5]) AS DOUBLE) AS s FROM p)
SELECT line_no, CASE WHEN a IS NULL OR isnan(a) THEN 0.0 ELSE a END AS avg_price,
       CASE WHEN s IS NULL OR isnan(s) THEN 0.0 ELSE s END AS score
FROM v
