"""Rule details of the message operators on hand-built messages (all made up for the test)."""

from dinelake.operators import messages as M


def run(spark, fn, texts):
    df = spark.createDataFrame([("t1", i, t) for i, t in enumerate(texts)], "thread_id string, turn bigint, text string")
    return [tuple(r)[2:] for r in fn(df).orderBy("turn").collect()]


def test_extract_user_id(spark):
    texts = ["用户ID：u000000000123 给我推荐", "my USER_ID : Abc_9 please", "我是u000000000063用户，查一下",
             "我的张三账号", "id:x1 and 用户ID: y2", "nothing here", "我是用户", "ＩＤ：ｕ１"]
    assert run(spark, M.extract_user_id, texts) == [
        ("u000000000123",), ("Abc_9",), ("u000000000063",), ("张三",), ("x1",), ("default_user",),
        ("default_user",), ("default_user",)]


def test_extract_tags(spark):
    texts = ["麻辣的", "想吃湖南菜，便宜点", "高档西餐", "随便", "烤肉"]
    assert run(spark, M.extract_tags, texts) == [
        ("川菜", None), ("湘菜", "经济型"), ("西餐", "高档"), ("川菜", "中档"), ("烧烤", None)]


def test_classify_intent(spark):
    texts = ["推荐一家火锅", "区域销售排行", "我的偏好画像", "推荐 and 数据分析", "hello", "USER 偏好"]
    assert run(spark, M.classify_intent, texts) == [
        ("recommendation", ["recommendation"]), ("analysis", ["analysis"]), ("profile", ["profile"]),
        ("complex", ["recommendation", "analysis"]), ("chat", []), ("complex", ["recommendation", "profile"])]
