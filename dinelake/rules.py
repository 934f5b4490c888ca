"""Vocabulary, thresholds and keyword lexicons.

These literals are data values the warehouse and the message rules must
reproduce exactly; each is an overridable default of the operator that uses it.
"""

from __future__ import annotations

# Behaviour types as stored in the log: order, view, favourite, review.
ORDER, VIEW, FAVOURITE, REVIEW = "下单", "浏览", "收藏", "评价"

# Listed price per head: below 20 is low, below 50 mid, else high.
PRICE_LEVELS = ((20, "低价"), (50, "中价"))
PRICE_LEVEL_ELSE = "高价"

# Merchant score: below 4.0 low, below 4.5 mid, else high.
SCORE_LEVELS = ((4.0, "低分"), (4.5, "中分"))
SCORE_LEVEL_ELSE = "高分"

# Age: below 25 young, below 40 middle-aged, else senior.
AGE_GROUPS = ((25, "青年"), (40, "中年"))
AGE_GROUP_ELSE = "老年"

# Occupation to user level; anything else is "other".
USER_LEVELS = (
    (("学生",), "学生用户"),
    (("上班族", "工程师"), "职场用户"),
    (("教师", "医生", "公务员"), "专业用户"),
)
USER_LEVEL_ELSE = "其他用户"

# Declared price preference paired with the listed-price level it matches.
PRICE_MATCH = (("经济型", "低价"), ("中档", "中价"), ("高档", "高价"))

# Detail-layer validity ranges.
AGE_RANGE = (18, 80)
SCORE_RANGE = (1.0, 5.0)
AMOUNT_LIMIT = 10000.0
RATING_RANGE = (1.0, 5.0)

# User-value mart: orders for high / mid activity, spend for high / mid value.
ACTIVITY_LEVELS = ((10, "高活跃"), (5, "中活跃"))
ACTIVITY_LEVEL_ELSE = "低活跃"
VALUE_LEVELS = ((1000, "高价值"), (500, "中价值"))
VALUE_LEVEL_ELSE = "低价值"

# Merchant ranking composite: orders x 0.6 + score x 20.
COMPOSITE_ORDER_WEIGHT, COMPOSITE_SCORE_WEIGHT = 0.6, 20.0

# Match score weights over (price_match, scene_match, interaction_count, total_orders),
# in tenths so the score is exact: 0.3, 0.3, 0.2, 0.2.
MATCH_SCORE_TENTHS = (3, 3, 2, 2)

# Tag recommender: cuisine tag -> keywords searched in merchant names (case-insensitive).
CUISINE_NAME_KEYWORDS = {
    "川菜": ["川", "辣", "麻辣", "蜀", "巴蜀", "天府"],
    "粤菜": ["粤", "广东", "茶餐厅", "港", "点心", "烧腊"],
    "湘菜": ["湘", "湖南"],
    "鲁菜": ["鲁", "山东", "齐鲁"],
    "苏菜": ["苏", "江苏", "淮扬", "金陵"],
    "火锅": ["火锅", "麻辣烫", "串串", "锅"],
    "烧烤": ["烧烤", "烤肉", "串", "烤"],
    "西餐": ["西餐", "牛排", "法餐", "意面", "西式"],
    "日料": ["日料", "寿司", "拉面", "日本", "居酒屋", "刺身"],
    "韩料": ["韩料", "韩式", "泡菜", "韩国"],
}

# Tag recommender price bands on average order amount: budget < 50, mid [50, 100), premium >= 100.
BUDGET, MID_RANGE, PREMIUM = "经济型", "中档", "高档"
PRICE_BAND_LOW, PRICE_BAND_HIGH = 50.0, 100.0

# Recommendation reasons shown to users, per strategy.
REASON_COLLABORATIVE = "基于与您口味相似的用户偏好推荐"
REASON_POPULAR = "该餐厅评分高、人气旺，是热门选择"
REASON_TAGS = "符合您对{cuisine}菜系、{price}价位的偏好"
REASON_SEARCH = "语义匹配查询「{query}」"

# Keyword router for chat messages (lowercased substring search).
INTENT_RECOMMEND_WORDS = ["推荐", "川菜", "粤菜", "湘菜", "鲁菜", "火锅", "烧烤", "预算",
                          "好吃的", "餐厅", "美食", "user", "用户"]
INTENT_ANALYSIS_WORDS = ["业务", "区域", "排行", "统计", "数据", "概览", "分析", "销售"]
INTENT_PROFILE_WORDS = ["偏好", "喜欢什么", "画像", "分布", "用户偏好"]

# Cuisine and price-range extraction from chat text, in declared order (case-sensitive).
TEXT_CUISINES = [
    ("湘菜", ["湘菜", "湖南"]),
    ("川菜", ["川菜", "四川", "辣"]),
    ("粤菜", ["粤菜", "广东", "茶餐厅"]),
    ("鲁菜", ["鲁菜", "山东"]),
    ("苏菜", ["苏菜", "江苏", "淮扬"]),
    ("火锅", ["火锅", "麻辣"]),
    ("烧烤", ["烧烤", "烤肉", "串"]),
    ("西餐", ["西餐", "牛排", "法餐"]),
    ("日料", ["日料", "寿司", "拉面", "日本"]),
    ("韩料", ["韩料", "韩式", "烤肉", "泡菜"]),
]
TEXT_PRICE_RANGES = [
    ("经济型", ["便宜", "实惠", "经济型", "平价"]),
    ("中档", ["适中", "中档", "中等"]),
    ("高档", ["贵", "高档", "豪华", "高端"]),
]
DEFAULT_CUISINE, DEFAULT_PRICE_RANGE = "川菜", "中档"

# User id mentioned in chat text: "<label><colon><id>" first, then "我是/我的<id>用户/账号".
USER_ID_PATTERNS = [
    r"(?:用户ID|user_id|ID|用户id)\s*[:：]\s*(\w+)",
    r"(?:我是|我的)(\w+)(?:用户|账号)",
]
DEFAULT_USER = "default_user"

# Conversation context labels and layout.
HISTORY_USER_LABEL, HISTORY_OTHER_LABEL = "用户", "助手"
HISTORY_HEADER, QUESTION_HEADER = "[对话历史]", "[当前问题]"

# Dish repair override applied before the keyword rule: a dish of exactly this text becomes
# the replacement in that category, and is redrawn in any other ruled category.
DISH_OVERRIDES = (("向东街", "新化菜", "向东街米粉"),)

# Evaluation: text preview length.
PREVIEW_CHARS = 150
