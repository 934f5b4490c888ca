WITH p AS (SELECT line_no, string_split(line, ',') AS f FROM landing_lines WHERE source = 'users')
SELECT line_no,
       CASE WHEN f[1] <> '\N' THEN f[1] END AS user_id,
       CASE WHEN regexp_full_match(CASE WHEN f[2] <> '\N' THEN f[2] END, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(CASE WHEN f[2] <> '\N' THEN f[2] END, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS age,
       CASE WHEN f[3] <> '\N' THEN f[3] END AS gender,
       CASE WHEN f[4] <> '\N' THEN f[4] END AS location,
       CASE WHEN f[5] <> '\N' THEN f[5] END AS occupation,
       CASE WHEN f[6] <> '\N' THEN f[6] END AS preference_cuisine,
       CASE WHEN f[7] <> '\N' THEN f[7] END AS preference_price_range,
       CASE WHEN f[8] <> '\N' THEN f[8] END AS preference_scene,
       CASE WHEN f[9] <> '\N' THEN f[9] END AS registration_date
FROM p
