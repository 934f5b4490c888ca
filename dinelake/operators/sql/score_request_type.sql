WITH user_turns AS (
SELECT thread_id, turn, coalesce(any_value(content), '') AS text
FROM chat_turns WHERE role = 'user' GROUP BY thread_id, turn
),
types AS (SELECT rule_key, rule_order, unnest(list_distinct(list_transform(entries, lambda e: lower(e)))) AS kw
          FROM rule_lists WHERE rule_set = 'request_type'),
hits AS (SELECT u.thread_id, u.turn, t.rule_key, t.rule_order,
                count(*) FILTER (WHERE contains(lower(u.text), t.kw)) AS hits
         FROM user_turns u CROSS JOIN types t GROUP BY u.thread_id, u.turn, t.rule_key, t.rule_order),
best AS (SELECT *, row_number() OVER (PARTITION BY thread_id, turn ORDER BY hits DESC, rule_order) AS rn FROM hits)
SELECT u.thread_id, u.turn, CASE WHEN b.hits > 0 THEN b.rule_key END AS request_type,
       coalesce(b.hits, 0)::INTEGER AS hits
FROM user_turns u LEFT JOIN best b ON u.thread_id = b.thread_id AND u.turn = b.turn AND b.rn = 1
