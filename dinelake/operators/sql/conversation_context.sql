WITH rows AS (SELECT thread_id, turn, any_value(role) AS role, coalesce(any_value(content), '') AS text
              FROM chat_turns GROUP BY thread_id, turn),
framed AS (SELECT thread_id, turn, role, text,
                  list(CASE WHEN role = 'user' THEN '用户: ' ELSE '助手: ' END || substr(text, 1, 150))
                    OVER (PARTITION BY thread_id ORDER BY turn ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS lines
           FROM rows)
SELECT thread_id, turn,
       CASE WHEN lines IS NULL OR len(lines) = 0 THEN text
            ELSE '[对话历史]' || chr(10) || array_to_string(lines, chr(10)) || chr(10) || chr(10) || '[当前问题]' || chr(10) || text END AS context
FROM framed WHERE role = 'user'
