"""Routing by the raw replies of a language model."""

import pytest

from dinelake.operators import messages as M
from dinelake.plans import chat

# Made-up replies for the test, with the intent and route that they give; None where the keyword rules decide.
REPLIES = [
    ('{"intent": "analysis", "agents": ["analysis"]}', ("analysis", ["analysis"])),
    ('```json\n{"intent": "profile", "agents": ["profile"]}\n```', ("profile", ["profile"])),
    ('```JSON\n{"agents": ["profile", "analysis"], "intent": "complex"}', ("complex", ["profile", "analysis"])),
    ('好的：\n```\n{"intent": "chat", "agents": []}\n```\n如需调整请告诉我。', ("chat", [])),
    ('结果：{"intent": "analysis", "agents": ["analysis"], "reason": "提到{预算}\\n\\"和\\"}{"} 完', ("analysis", ["analysis"])),
    ('{预算} {"note": {}} {"intent": "profile", "agents": ["profile"]}', ("profile", ["profile"])),
    ('{"agents": ["analysis"]}', ("chat", ["analysis"])),
    ('{"intent": "profile"}', ("profile", [])),
    ('{"intent": "profile", "agents": null}', ("profile", [])),
    ('{"intent": "profile", "agents": "profile"}', None),
    ('{"intent": "profile", "agents": [1]}', None),
    ('{"intent": {"name": "profile"}, "agents": []}', None),
    ('{"intent": "booking", "agents": ["booking"]}', None),
    ("{'intent': 'profile', 'agents': ['profile']}", None),
    ('[{"intent": "profile", "agents": ["profile"]}]', None),
    ('{"intent": "profile", "agents": ["pro', None),
    ('{"result": {"answer": 1}}', None),
    ("用户想了解餐厅信息。", None), ("", None), (None, None),
]


def test_each_shape_of_reply(spark):
    messages = spark.createDataFrame([("t", i, "推荐火锅") for i in range(len(REPLIES) + 1)], "thread_id string, turn bigint, text string")
    replies = spark.createDataFrame([("t", i, reply) for i, (reply, _) in enumerate(REPLIES)] * 2 + [("u", 0, REPLIES[0][0])], "thread_id string, turn bigint, reply string")
    found = M.route_by_reply(messages, replies).collect()
    assert len(found) == len(REPLIES) + 1
    by_rules = ("recommendation", ["recommendation"], "keywords")
    for turn, *row in (r[1:] for r in found):
        told = REPLIES[turn][1] if turn < len(REPLIES) else None
        assert tuple(row) == ((*told, "reply") if told else by_rules), REPLIES[turn] if turn < len(REPLIES) else "no reply"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_user_turn_is_routed_once(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    rows = chat.classify_intent_model(spark, source)
    counts = {r["decided_by"]: r["count"] for r in rows.groupBy("decided_by").count().collect()}
    assert sum(counts.values()) == chat.classify_intent(spark, source).count()
    assert counts["reply"] > 4 * counts["keywords"] > 0
    assert rows.where("intent is null or route is null").count() == 0
