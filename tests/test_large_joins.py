"""Tables that grow with users and messages are joined by shuffling, even when their files are small."""

from dinelake.operators import recommend as R

INTERACTIONS = "select * from values ('u1', 'm1', 3L), ('u2', 'm1', 2L), ('u2', 'm2', 5L) as t(user_id, merchant_id, interaction_count)"
MERCHANTS = """select merchant_id, merchant_id as merchant_name, 'east' as area, 4.0D as score, 1L as total_orders, 60.0D as avg_order_amount
               from values ('m1'), ('m2') as t(merchant_id)"""


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_interactions_are_not_broadcast(spark, capsys):
    neighbours = spark.sql("select 'u1' as user_id, 'u2' as neighbour_id")
    found = R.cf_candidates(neighbours, spark.sql(INTERACTIONS))
    assert "BroadcastHashJoin" not in plan_of(found, capsys)
    assert [tuple(r) for r in found.collect()] == [("u1", "m2")]


def test_messages_are_not_broadcast(spark, capsys):
    # The messages are made up for this test.
    asked = spark.sql("""select 't' as thread_id, turn, request_type, user_id, cast(null as string) as cuisine, 'x' as price_range
                         from values (1L, 'collaborative', 'u1'), (2L, 'popular', 'u9'), (3L, 'by_tags', 'u1'), (4L, null, 'u1')
                         as t(turn, request_type, user_id)""")
    found = R.recommend_for_messages(asked, asked, asked, spark.sql(INTERACTIONS), spark.sql(MERCHANTS))
    joins = [line for line in plan_of(found, capsys).splitlines() if "BroadcastHashJoin" in line and ("thread_id" in line or "user_id" in line)]
    assert not joins
    assert sorted((r.turn, r["rank"], r.merchant_id) for r in found.collect()) == [
        (1, 1, "m2"), (2, 1, "m1"), (2, 2, "m2"), (3, 1, "m1"), (3, 2, "m2")]
