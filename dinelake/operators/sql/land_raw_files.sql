SELECT 'merchant' AS source, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE len(f) < 8)::BIGINT AS short_lines,
       count(*) FILTER (WHERE len(f) > 8)::BIGINT AS long_lines,
       count(*) FILTER (WHERE (f[4] IS NOT NULL AND f[4] <> '\N' AND (CASE WHEN regexp_full_match(CASE WHEN f[4] <> '\N' THEN f[4] END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CASE WHEN f[4] <> '\N' THEN f[4] END AS DOUBLE) END) IS NULL) OR (f[5] IS NOT NULL AND f[5] <> '\N' AND (CASE WHEN regexp_full_match(CASE WHEN f[5] <> '\N' THEN f[5] END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CASE WHEN f[5] <> '\N' THEN f[5] END AS DOUBLE) END) IS NULL))::BIGINT AS null_numbers
FROM (SELECT string_split(line, ',') AS f FROM landing_lines WHERE source = 'merchant')
HAVING count(*) > 0
UNION ALL
SELECT 'users' AS source, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE len(f) < 9)::BIGINT AS short_lines,
       count(*) FILTER (WHERE len(f) > 9)::BIGINT AS long_lines,
       count(*) FILTER (WHERE (f[2] IS NOT NULL AND f[2] <> '\N' AND (CASE WHEN regexp_full_match(CASE WHEN f[2] <> '\N' THEN f[2] END, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(CASE WHEN f[2] <> '\N' THEN f[2] END, '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL))::BIGINT AS null_numbers
FROM (SELECT string_split(line, ',') AS f FROM landing_lines WHERE source = 'users')
HAVING count(*) > 0
UNION ALL
SELECT 'behavior' AS source, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE len(f) < 12)::BIGINT AS short_lines,
       count(*) FILTER (WHERE len(f) > 12)::BIGINT AS long_lines,
       count(*) FILTER (WHERE (f[5] IS NOT NULL AND f[5] <> '\N' AND (CASE WHEN regexp_full_match(CASE WHEN f[5] <> '\N' THEN f[5] END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CASE WHEN f[5] <> '\N' THEN f[5] END AS DOUBLE) END) IS NULL) OR (f[6] IS NOT NULL AND f[6] <> '\N' AND (CASE WHEN regexp_full_match(CASE WHEN f[6] <> '\N' THEN f[6] END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CASE WHEN f[6] <> '\N' THEN f[6] END AS DOUBLE) END) IS NULL) OR (f[10] IS NOT NULL AND f[10] <> '\N' AND (CASE WHEN regexp_full_match(CASE WHEN f[10] <> '\N' THEN f[10] END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CASE WHEN f[10] <> '\N' THEN f[10] END AS DOUBLE) END) IS NULL) OR (f[11] IS NOT NULL AND f[11] <> '\N' AND (CASE WHEN regexp_full_match(CASE WHEN f[11] <> '\N' THEN f[11] END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CASE WHEN f[11] <> '\N' THEN f[11] END AS DOUBLE) END) IS NULL))::BIGINT AS null_numbers
FROM (SELECT string_split(line, ',') AS f FROM landing_lines WHERE source = 'behavior')
HAVING count(*) > 0
