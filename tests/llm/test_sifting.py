import pytest

from patchrank.llm.sifting import sift


@pytest.mark.parametrize(
    ("wanted", "filter_bytes", "most_others"),
    [(2000, 2**23, 400), (2000, 8, 18_002), (1, 2**23, 10), (0, 2**23, 0)],
)
def test_prefilter_has_no_false_negatives_or_lost_rows_even_when_saturated(
    spark, wanted, filter_bytes, most_others
):
    ids = [*range(20_000), 0, None, None]
    input_df = spark.createDataFrame(list(zip(ids)), "id BIGINT")
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in sift(input_df, spark.range(wanted), filter_bytes)
    )
    assert sorted(candidate_ids + unmatched_ids, key=str) == sorted(ids, key=str)
    assert not set(unmatched_ids) & set(range(wanted))
    assert (
        sum(row_id is None or row_id >= wanted for row_id in candidate_ids)
        <= most_others
    )


def test_prefilter_does_not_shuffle(spark):
    for split_df in sift(spark.range(1000), spark.range(10)):
        assert (
            "Exchange" not in split_df._jdf.queryExecution().executedPlan().toString()
        )
