from patchrank.queries.jobs import publish_site_documents
from tests.support.odd_inputs import generate_edge_case_inputs
from tests.support.plans import capture_write_plans
from tests.support.tables import settings_of


def test_publishing_does_not_shuffle_a_row_for_each_candidate_and_strategy(
    spark, inputs, monkeypatch
):
    plans = capture_write_plans(spark, monkeypatch, "_within")
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not publish_site_documents(
            spark, inputs(**generate_edge_case_inputs(1))
        ).isEmpty()
    assert plans and not any("hashpartitioning(_sought" in plan for plan in plans)


def test_publishing_does_not_write_unexploited_candidates_or_record_array_columns(
    spark, inputs, written
):
    assert not publish_site_documents(
        spark, inputs(**generate_edge_case_inputs(1))
    ).isEmpty()
    (facts_df,) = [df for df in written if "is_rejected" in df.columns]
    assert {"scores", "assessments", "weaknesses", "refs"}.isdisjoint(facts_df.columns)
    (candidates_df,) = [
        df for df in written if {"decision_date", "exploited"} <= set(df.columns)
    ]
    assert candidates_df.where("NOT exploited").isEmpty()
