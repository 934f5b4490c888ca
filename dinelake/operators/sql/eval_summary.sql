WITH scored AS (
SELECT case_id, category, case_no, intent_match AND tool_hit AND keyword_hit AS passed, intent_match, tool_hit,
       keyword_hit, errored, latency_ms, response_preview
FROM (SELECT c.case_id, c.category, c.case_no,
       r.error IS NULL AND (c.expected_intent = '' OR coalesce(r.intent = c.expected_intent, false)) AS intent_match,
       r.error IS NULL AND (len(c.expected_tools_any) = 0 OR coalesce(len(list_intersect(r.tools_used, c.expected_tools_any)) > 0, false)) AS tool_hit,
       r.error IS NULL AND (len(c.expected_keywords_any) = 0 OR coalesce(list_bool_or(list_transform(c.expected_keywords_any, lambda k: contains(r.response, k))), false)) AS keyword_hit,
       r.error IS NOT NULL AS errored, r.latency_ms, substr(r.response, 1, 150) AS response_preview
FROM eval_cases c JOIN (SELECT DISTINCT * FROM eval_results) r ON c.case_id = r.case_id)
),
ordered AS (SELECT latency_ms, row_number() OVER (ORDER BY latency_ms) AS pos, count(*) OVER () AS n FROM scored),
agg AS (SELECT count(*) AS total, count(*) FILTER (WHERE passed) AS passed,
               count(*) FILTER (WHERE intent_match) AS intents, count(*) FILTER (WHERE tool_hit) AS tools,
               count(*) FILTER (WHERE keyword_hit) AS keywords, sum(latency_ms::DECIMAL(38,10)) AS lat_sum
        FROM scored),
marks AS (SELECT sum(latency_ms::DECIMAL(38,10)) FILTER (WHERE pos = (n + 1) // 2 OR pos = n // 2 + 1) AS mid_sum,
                 count(*) FILTER (WHERE pos = (n + 1) // 2 OR pos = n // 2 + 1) AS mid_n,
                 max(latency_ms) FILTER (WHERE pos = floor(n * 0.95) + 1) AS p95
          FROM ordered)
SELECT total::BIGINT AS total, CASE WHEN total > 0 THEN passed END::BIGINT AS passed,
       CASE WHEN (total) <> 0 THEN ((CAST(passed AS HUGEINT) * 20000 + CAST(total AS HUGEINT)) // (CAST(total AS HUGEINT) * 2))::DOUBLE / 10000 END AS overall_accuracy, CASE WHEN (total) <> 0 THEN ((CAST(intents AS HUGEINT) * 20000 + CAST(total AS HUGEINT)) // (CAST(total AS HUGEINT) * 2))::DOUBLE / 10000 END AS intent_accuracy,
       CASE WHEN (total) <> 0 THEN ((CAST(tools AS HUGEINT) * 20000 + CAST(total AS HUGEINT)) // (CAST(total AS HUGEINT) * 2))::DOUBLE / 10000 END AS tool_coverage, CASE WHEN (total) <> 0 THEN ((CAST(keywords AS HUGEINT) * 20000 + CAST(total AS HUGEINT)) // (CAST(total AS HUGEINT) * 2))::DOUBLE / 10000 END AS keyword_coverage,
       CASE WHEN total > 0 THEN ((CAST((lat_sum) * 10000000000 AS HUGEINT) * 20 + CAST(total AS HUGEINT) * 10000000000) // (CAST(total AS HUGEINT) * 20000000000))::DOUBLE / 10 END AS avg_latency_ms,
       CASE WHEN total > 0 THEN ((CAST((mid_sum) * 10000000000 AS HUGEINT) * 20 + CAST(mid_n AS HUGEINT) * 10000000000) // (CAST(mid_n AS HUGEINT) * 20000000000))::DOUBLE / 10 END AS p50_latency_ms,
       CASE WHEN total > 0 THEN round((p95)::DECIMAL(38,10), 1)::DOUBLE END AS p95_latency_ms
FROM agg, marks
