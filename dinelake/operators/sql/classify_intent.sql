WITH user_turns AS (
SELECT thread_id, turn, coalesce(any_value(content), '') AS text
FROM chat_turns WHERE role = 'user' GROUP BY thread_id, turn
),
flags AS (SELECT thread_id, turn, (contains(lower(text), '推荐') OR contains(lower(text), '川菜') OR contains(lower(text), '粤菜') OR contains(lower(text), '湘菜') OR contains(lower(text), '鲁菜') OR contains(lower(text), '火锅') OR contains(lower(text), '烧烤') OR contains(lower(text), '预算') OR contains(lower(text), '好吃的') OR contains(lower(text), '餐厅') OR contains(lower(text), '美食') OR contains(lower(text), 'user') OR contains(lower(text), '用户')) AS r, (contains(lower(text), '业务') OR contains(lower(text), '区域') OR contains(lower(text), '排行') OR contains(lower(text), '统计') OR contains(lower(text), '数据') OR contains(lower(text), '概览') OR contains(lower(text), '分析') OR contains(lower(text), '销售')) AS a, (contains(lower(text), '偏好') OR contains(lower(text), '喜欢什么') OR contains(lower(text), '画像') OR contains(lower(text), '分布') OR contains(lower(text), '用户偏好')) AS p FROM user_turns)
SELECT thread_id, turn,
       CASE WHEN r AND (a OR p) THEN 'complex' WHEN r THEN 'recommendation' WHEN a THEN 'analysis'
            WHEN p THEN 'profile' ELSE 'chat' END AS intent,
       CASE WHEN r AND (a OR p) THEN list_filter(['recommendation', CASE WHEN a THEN 'analysis' END,
                                                   CASE WHEN p THEN 'profile' END], lambda x: x IS NOT NULL)
            WHEN r THEN ['recommendation'] WHEN a THEN ['analysis'] WHEN p THEN ['profile']
            ELSE []::VARCHAR[] END AS route
FROM flags
