"""Small raw tables, worked out by hand for the warehouse tests."""

MERCHANTS = [  # id, name, area, price, score, scene, hours, dish
    ("m1", "河边小馆", "北城", 30.0, 4.6, "早餐", "06:00-12:00", "豆花"),
    ("m2", "山顶烤肉", "北城", 150.0, 3.1, "聚餐", "11:00-22:00", "羊排"),
    ("m3", "码头鱼庄", "南湾", 60.0, 4.0, "聚餐", "11:00-22:00", "烤鱼"),
    (None, "无号店", "南湾", 20.0, 5.0, "早餐", None, None),
]
USERS = [  # id, age, gender, location, occupation, cuisine, price range, scene, registered
    ("u1", 22, "女", "北城", "学生", "烤鱼", "经济型", "早餐", "2026-01-02"),
    ("u2", 47, "男", "南湾", "教师", "羊排", "高档", "聚餐", "2026-01-03"),
    ("u3", 33, "女", "南湾", "医生", None, None, None, "2026-01-04"),
]
EVENTS = [  # id, user, merchant, kind, time, amount, rating
    ("b1", "u1", "m1", "下单", "2026-02-01 08:00:00", 20.5, None),
    ("b2", "u1", "m1", "下单", "2026-02-02 08:00:00", 10.0, None),
    ("b3", "u1", "m1", "评价", "2026-02-02 09:00:00", None, 4.0),
    ("b4", "u2", "m1", "浏览", "2026/02/02 10:00", None, None),
    ("b5", "u2", "m2", "下单", "2026-02-03 19:00:00", 300.0, None),
    ("b6", "u2", "m2", "收藏", "", None, None),
    ("b7", "u9", "m9", "浏览", "2026-02-03 20:00:00", None, None),
    ("b8", "u1", "m2", "下单", "2026-02-03 20:00:00", 20000.0, None),
    ("b9", "u1", None, "下单", "2026-02-03 20:00:00", 5.0, None),
]


def write(spark, folder, events=EVENTS):
    """The tables as folders of several files, as a cluster writes them."""
    from dinelake.schemas import RAW_BEHAVIOR, RAW_MERCHANT, RAW_USER

    rows = [(i, u, m, None, None, None, None, kind, at, amount, rating, None) for i, u, m, kind, at, amount, rating in events]
    for name, data, schema in (("merchant_raw", MERCHANTS, RAW_MERCHANT), ("user_raw", USERS, RAW_USER), ("behavior_raw", rows, RAW_BEHAVIOR)):
        spark.createDataFrame(data, schema).repartition(3).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
