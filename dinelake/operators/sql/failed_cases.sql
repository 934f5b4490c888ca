WITH first AS (SELECT * FROM eval_cases WHERE category = 'recommendation_cuisine' ORDER BY case_no LIMIT 20),
s AS (SELECT c.case_id, c.category, c.case_no,
       r.error IS NULL AND (c.expected_intent = '' OR coalesce(r.intent = c.expected_intent, false)) AS intent_match,
       r.error IS NULL AND (len(c.expected_tools_any) = 0 OR coalesce(len(list_intersect(r.tools_used, c.expected_tools_any)) > 0, false)) AS tool_hit,
       r.error IS NULL AND (len(c.expected_keywords_any) = 0 OR coalesce(list_bool_or(list_transform(c.expected_keywords_any, lambda k: contains(r.response, k))), false)) AS keyword_hit,
       r.error IS NOT NULL AS errored, r.latency_ms, substr(r.response, 1, 150) AS response_preview
FROM first c JOIN (SELECT DISTINCT * FROM eval_results) r ON c.case_id = r.case_id)
SELECT case_id, case_no,
       CASE WHEN errored THEN ['error']
            ELSE list_filter([CASE WHEN NOT intent_match THEN 'intent' END, CASE WHEN NOT tool_hit THEN 'tool' END,
                              CASE WHEN NOT keyword_hit THEN 'keyword' END], lambda x: x IS NOT NULL) END AS missed,
       response_preview
FROM s WHERE NOT (intent_match AND tool_hit AND keyword_hit)
