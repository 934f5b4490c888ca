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
agg AS (SELECT category, count(*) AS total, count(*) FILTER (WHERE passed) AS passed FROM scored GROUP BY category)
SELECT category, total::BIGINT AS total, passed::BIGINT AS passed, CASE WHEN (total) <> 0 THEN ((CAST(passed AS HUGEINT) * 20000 + CAST(total AS HUGEINT)) // (CAST(total AS HUGEINT) * 2))::DOUBLE / 10000 END AS accuracy,
       CASE WHEN passed = total THEN 'PASS' WHEN passed = 0 THEN 'FAIL' ELSE 'PARTIAL' END AS status
FROM agg
