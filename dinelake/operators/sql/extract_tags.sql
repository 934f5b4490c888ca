WITH user_turns AS (
SELECT thread_id, turn, coalesce(any_value(content), '') AS text
FROM chat_turns WHERE role = 'user' GROUP BY thread_id, turn
),
found AS (SELECT thread_id, turn, CASE WHEN (contains(text, '湘菜') OR contains(text, '湖南')) THEN '湘菜' WHEN (contains(text, '川菜') OR contains(text, '四川') OR contains(text, '辣')) THEN '川菜' WHEN (contains(text, '粤菜') OR contains(text, '广东') OR contains(text, '茶餐厅')) THEN '粤菜' WHEN (contains(text, '鲁菜') OR contains(text, '山东')) THEN '鲁菜' WHEN (contains(text, '苏菜') OR contains(text, '江苏') OR contains(text, '淮扬')) THEN '苏菜' WHEN (contains(text, '火锅') OR contains(text, '麻辣')) THEN '火锅' WHEN (contains(text, '烧烤') OR contains(text, '烤肉') OR contains(text, '串')) THEN '烧烤' WHEN (contains(text, '西餐') OR contains(text, '牛排') OR contains(text, '法餐')) THEN '西餐' WHEN (contains(text, '日料') OR contains(text, '寿司') OR contains(text, '拉面') OR contains(text, '日本')) THEN '日料' WHEN (contains(text, '韩料') OR contains(text, '韩式') OR contains(text, '烤肉') OR contains(text, '泡菜')) THEN '韩料' END AS c, CASE WHEN (contains(text, '便宜') OR contains(text, '实惠') OR contains(text, '经济型') OR contains(text, '平价')) THEN '经济型' WHEN (contains(text, '适中') OR contains(text, '中档') OR contains(text, '中等')) THEN '中档' WHEN (contains(text, '贵') OR contains(text, '高档') OR contains(text, '豪华') OR contains(text, '高端')) THEN '高档' END AS p
          FROM user_turns)
SELECT thread_id, turn,
       CASE WHEN c IS NULL AND p IS NULL THEN '川菜' ELSE c END AS cuisine,
       CASE WHEN c IS NULL AND p IS NULL THEN '中档' ELSE p END AS price_range
FROM found
