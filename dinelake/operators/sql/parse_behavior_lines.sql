WITH p AS (SELECT line_no, string_split(line, ',') AS f FROM landing_lines WHERE source = 'behavior')
SELECT line_no,
       CASE WHEN f[1] <> '\N' THEN f[1] END AS behavior_id,
       CASE WHEN f[2] <> '\N' THEN f[2] END AS user_id,
       CASE WHEN f[3] <> '\N' THEN f[3] END AS merchant_id,
       CASE WHEN f[4] <> '\N' THEN f[4] END AS merchant_area,
       CASE WHEN regexp_full_match(CASE WHEN f[5] <> '\N' THEN f[5] END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CASE WHEN f[5] <> '\N' THEN f[5] END AS DOUBLE) END AS merchant_avg_price,
       CASE WHEN regexp_full_match(CASE WHEN f[6] <> '\N' THEN f[6] END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CASE WHEN f[6] <> '\N' THEN f[6] END AS DOUBLE) END AS merchant_score,
       CASE WHEN f[7] <> '\N' THEN f[7] END AS merchant_scene,
       CASE WHEN f[8] <> '\N' THEN f[8] END AS behavior_type,
       CASE WHEN f[9] <> '\N' THEN f[9] END AS behavior_time,
       CASE WHEN regexp_full_match(CASE WHEN f[10] <> '\N' THEN f[10] END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CASE WHEN f[10] <> '\N' THEN f[10] END AS DOUBLE) END AS amount,
       CASE WHEN regexp_full_match(CASE WHEN f[11] <> '\N' THEN f[11] END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(CASE WHEN f[11] <> '\N' THEN f[11] END AS DOUBLE) END AS rating,
       CASE WHEN f[12] <> '\N' THEN f[12] END AS review_content
FROM p
