WITH firsts AS (SELECT request_id, tool_name, min(seq) AS s FROM agent_trace
                WHERE phase = 'tool_call' AND tool_name IS NOT NULL GROUP BY request_id, tool_name)
SELECT r.request_id, coalesce(l.tools, []::VARCHAR[]) AS tools
FROM (SELECT DISTINCT request_id FROM agent_trace) r
LEFT JOIN (SELECT request_id, list(tool_name ORDER BY s) AS tools FROM firsts GROUP BY request_id) l
  ON r.request_id = l.request_id
