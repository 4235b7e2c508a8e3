import pytest

from patchrank.session import measured_broadcasts
from patchrank.sources.scratch import materialize
from tests.support.plans import get_query_plan
from tests.support.tables import settings_of

ESTIMATED = "spark.sql.autoBroadcastJoinThreshold"
MEASURED = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def test_broadcast_decision_uses_runtime_size_instead_of_file_size(spark):
    df = materialize(
        spark.range(1000, numPartitions=1).selectExpr(
            "uuid() AS tag", "sequence(1L, 300L) AS ids"
        )
    )
    exploded = df.selectExpr("tag", "explode(ids) AS id")
    ids = spark.range(200_000)
    with settings_of(spark, {ESTIMATED: "256k"}), measured_broadcasts(spark):
        large, small = (
            left.join(ids, "id").groupBy().count()
            for left in (exploded, exploded.select("id").distinct())
        )
        assert [large.collect(), small.collect()] == [[(300_000,)], [(300,)]]
    assert "BroadcastHashJoin" not in get_query_plan(large)
    assert "BroadcastHashJoin" in get_query_plan(small)


@pytest.mark.parametrize(
    ("own", "inside"),
    [
        ({}, ["163840", "10485760"]),
        ({ESTIMATED: "-1"}, ["-1", "-1"]),
        ({ESTIMATED: "64KB", MEASURED: "1m"}, ["1024", "1m"]),
    ],
)
def test_broadcast_thresholds_are_restored_when_last_overlapping_context_exits(
    spark, own, inside
):
    with settings_of(spark, own):
        first_context = measured_broadcasts(spark)
        first_context.__enter__()
        with pytest.raises(KeyError), measured_broadcasts(spark):
            first_context.__exit__(None, None, None)
            assert [spark.conf.get(key) for key in (ESTIMATED, MEASURED)] == inside
            raise KeyError
        assert [spark.conf.get(key, None) for key in (ESTIMATED, MEASURED)] == [
            own.get(ESTIMATED),
            own.get(MEASURED),
        ]
