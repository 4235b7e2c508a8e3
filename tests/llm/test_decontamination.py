from random import Random

import numpy as np
import pytest

from patchrank.llm import decontamination
from patchrank.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    greedy_string_tiling,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    extra_columns_preserved,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support.tables import settings_of, values

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_tiles(item: list, text: list, min_tile: int) -> list[tuple]:
    item, text, tiles = [*item, "end of item"], [*text, "end of text"], []

    def match_length(item_start: int, text_start: int) -> int:
        return next(
            length
            for length, pair in enumerate(zip(item[item_start:], text[text_start:]))
            if pair[0] != pair[1]
        )

    while True:
        starts = (
            (item_start, text_start)
            for item_start in range(len(item))
            for text_start in range(len(text))
        )
        item_start, text_start = max(starts, key=lambda pair: match_length(*pair))
        length = match_length(item_start, text_start)
        if length < min_tile:
            return sorted(tiles)
        tiles.append((item_start, text_start, length))
        (
            item[item_start : item_start + length],
            text[text_start : text_start + length],
        ) = ["end of item"] * length, ["end of text"] * length


def test_greedy_string_tiling_matches_brute_force():
    rng = Random(1)
    hashes = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(300):
        item, text = (
            rng.choices(hashes[: rng.randint(1, 3)], k=rng.randint(0, 25))
            for _ in range(2)
        )
        min_tile = rng.randint(1, 4)
        tiles = greedy_string_tiling(
            np.array(item, np.uint64), np.array(text, np.uint64), min_tile
        )
        assert tiles == brute_force_tiles(item, text, min_tile)


@pytest.mark.parametrize("filter_bytes", [8, 2**20])
def test_find_contamination_matches_brute_force_even_with_saturated_filter(
    spark, written, filter_bytes
):
    rng = Random(2)
    items, texts = (
        [rng.choices("abcd", k=rng.randint(4, size)) for _ in range(size)]
        for size in (12, 40)
    )
    benchmark_df = table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    result = by_id(
        find_contamination(
            make_documents(spark, map(" ".join, texts)),
            benchmark_df,
            0.5,
            3,
            filter_bytes,
        )
    )
    assert sum("in_text" in df.columns for df in written) == 1
    for doc_id, text in enumerate(texts):
        coverages = [
            sum(tile[2] for tile in brute_force_tiles(item, text, 3)) / len(item)
            for item in items
        ]
        expected = [
            (item_id, coverage)
            for item_id, coverage in enumerate(coverages)
            if coverage >= 0.5
        ]
        assert [
            (match["item_id"], match["coverage"]) for match in result[doc_id]["matches"]
        ] == expected
    assert {row["contaminated"] for row in result.values()} == {True, False}


def test_detects_reordered_and_reformatted_items_but_ignores_short_quotes(spark):
    rng = Random(3)
    sentences = [generate_text(rng, 6) for _ in range(6)]
    texts = [
        f" {generate_text(rng, 10)} ".join(reversed(sentences)),
        "“" + "”—“".join(sentences).upper().replace(" ", ",\n") + "”",
        f"{generate_text(rng, 200_000)} {' '.join(sentences[:3])}",
        f"{sentences[0]} {generate_text(rng, 50)} " * 9,
    ]
    result = by_id(
        find_contamination(
            make_documents(spark, texts),
            table(spark, ITEMS_SCHEMA, [(7, ". ".join(sentences))]),
        )
    )
    assert [
        [match["coverage"] for match in result[doc_id]["matches"]]
        for doc_id in range(4)
    ] == [[1], [1], [0.5], []]
    assert result[2]["matches"][0]["tiles"] == [
        {"item_word": 0, "text_word": 200_000, "words": 18}
    ]


def test_detects_short_unspaced_and_differently_punctuated_items(spark):
    items = [
        "Who wrote Hamlet?",
        "谁写了这本很长的小说？",
        "¿Quién escribió «Don Quijote» entonces?",
    ]
    texts = [
        "Quiz: who wrote HAMLET, and when?",
        "问题一：谁写了这本很长的小说。答案在下面",
        'Pregunta: Quién escribió "Don Quijote" entonces?',
        "Who wrote that? Hamlet wrote. 这本小说很长 Quién escribió",
    ]
    result = by_id(
        find_contamination(
            make_documents(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(items))
        )
    )
    actual = [
        [(match["item_id"], match["coverage"]) for match in result[doc_id]["matches"]]
        for doc_id in range(4)
    ]
    assert actual == [[(0, 1)], [(1, 1)], [(2, 1)], []]


def test_common_phrase_generates_no_candidate_pairs(spark, monkeypatch):
    joined_dfs = []
    original_look_up = decontamination.look_up
    monkeypatch.setattr(
        decontamination,
        "look_up",
        lambda *args: joined_dfs.append(original_look_up(*args)) or joined_dfs[-1],
    )
    rng = Random(4)
    phrase = "which of the following is true"
    items = [f"{phrase} {generate_text(rng, 8)}" for _ in range(100)]
    texts = [f"{generate_text(rng, 20)} {phrase}" for _ in range(100)] + [items[7]]
    result_df = find_contamination(
        make_documents(spark, texts), table(spark, ITEMS_SCHEMA, enumerate(items))
    )
    assert values(result_df.where("contaminated"), "doc_id", "matches.item_id") == [
        (100, [7])
    ]
    assert max(df.count() for df in joined_dfs) < 400


def test_handles_edge_cases_in_both_inputs_and_conflicting_columns(spark):
    items = [(1, None), (2, ""), (3, "?!"), (None, "la " * 50), (None, "la " * 50)]
    input_df = with_extra_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, "la " * 300_000]),
        "Matches",
        "contaminated",
        "found",
        "column_0",
    )
    result = by_id(
        find_contamination(
            input_df,
            with_extra_columns(table(spark, ITEMS_SCHEMA, items), "part", "bytes"),
        )
    )
    assert [row["contaminated"] for _, row in sorted(result.items())] == [False] * len(
        EDGE_CASE_TEXTS
    ) + [True]
    assert [
        (match["item_id"], match["coverage"])
        for match in result[len(EDGE_CASE_TEXTS)]["matches"]
    ] == [(None, 1)]
    assert extra_columns_preserved(result.values(), "found", "column_0")


def test_handles_empty_inputs_and_duplicate_rows(spark):
    duplicates_df = make_documents(spark, ["a b c d"] * 2, [None, None])
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, "a b c d")])
    assert values(find_contamination(duplicates_df, benchmark_df), "contaminated") == [
        (True,),
        (True,),
    ]
    for empty_items in ([], [(1, None)]):
        assert values(
            find_contamination(duplicates_df, table(spark, ITEMS_SCHEMA, empty_items)),
            "contaminated",
        ) == [(False,), (False,)]
    assert find_contamination(make_documents(spark, []), benchmark_df).collect() == []


def test_drop_contaminated_returns_clean_rows_and_prefilters_join_input(
    spark, monkeypatch
):
    rng = Random(5)
    split_dfs = []
    original_sift = decontamination.sift
    item = generate_text(rng, 30)
    texts = [
        f"{generate_text(rng, 20)} {item * (doc_id % 10 == 0)}" for doc_id in range(400)
    ]
    monkeypatch.setattr(
        decontamination,
        "sift",
        lambda *args: split_dfs.extend(original_sift(*args)) or split_dfs,
    )
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clean_df = drop_contaminated(
            make_documents(spark, [*texts, None, ""]),
            spark.createDataFrame([(1, item)], ITEMS_SCHEMA),
        )
        assert sorted(values(clean_df, "doc_id")) == [
            (doc_id,) for doc_id in range(402) if doc_id % 10 or doc_id == 400
        ]
    assert 40 <= split_dfs[0].count() < 60
