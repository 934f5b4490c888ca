WITH p AS (SELECT line_no, string_split(line, ',') AS f FROM landing_lines WHERE source = 'merchant')
SELECT line_no,
       CASE WHEN f[1] <> '\N' THEN f[1] END AS merchant_id,
       CASE WHEN f[2] <> '\N' THEN f[2] END AS merchant_name,
       CASE WHEN f[3] <> '\N' THEN f[3] END AS area,
       CASE WHEN regexp_full_match(CASE WHEN f[4] <> '\N' THEN f[4] END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CASE WHEN f[4] <> '\N' THEN f[4] END AS DOUBLE) END AS avg_price,
       CASE WHEN regexp_full_match(CASE WHEN f[5] <> '\N' THEN f[5] END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CASE WHEN f[5] <> '\N' THEN f[5] END AS DOUBLE) END AS score,
       CASE WHEN f[6] <> '\N' THEN f[6] END AS main_scene,
       CASE WHEN f[7] <> '\N' THEN f[7] END AS business_hours,
       CASE WHEN f[8] <> '\N' THEN f[8] END AS dish_feature
FROM p
