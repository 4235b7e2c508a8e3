from hashlib import sha256
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    by_id,
    mutate_text,
    extra_columns_preserved,
    lines,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support.plans import capture_write_plans
from tests.support.tables import collect_rows, settings_of

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
BENCHMARK_ITEM = generate_text(Random(0), 30)
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "removed",
    "removed_lines",
    "digest",
    "class_id",
    "matches",
    "contaminated",
    "ids",
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, "item_id BIGINT, text STRING", [(0, BENCHMARK_ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_content(spark, data_dir, model_path):
    rng = Random(1)
    clean_docs = [("\n".join(lines(rng, 12, lang)), lang) for lang in [*SYLLABLES] * 10]
    paragraph = generate_text(rng, 300)
    passage = lines(rng, 30)
    unique_lines = lines(rng, 5)
    clean_docs += [(paragraph, "aa"), ("\n".join(passage), "aa")]
    partial_duplicate = ("\n".join(unique_lines + passage), "aa")
    texts_to_drop = [
        None,
        "1234 5678",
        "совсем другой язык",
        clean_docs[0][0],
        paragraph,
        mutate_text(rng, paragraph, 2),
    ]
    texts_to_drop.append(f"{generate_text(rng, 40)} {BENCHMARK_ITEM}")
    input_docs = [
        *clean_docs,
        partial_duplicate,
        *((text, None) for text in texts_to_drop),
    ]
    rows = [
        (doc_id, text, lang, "made up", len(text or ""))
        for doc_id, (text, lang) in enumerate(input_docs)
    ]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")

    result = by_id(corpus_pipeline.run(spark, data_dir))
    tokenizer = SentencePieceProcessor(model_file=model_path)
    assert sorted(result) == list(range(len(clean_docs) + 1))
    for doc_id, (text, _) in enumerate(clean_docs):
        assert result[doc_id]["ids"] == tokenizer.encode(text)
        assert result[doc_id]["decoded_sha256"] == sha256(text.encode()).hexdigest()
    remaining_lines = tokenizer.decode(result[len(clean_docs)]["ids"]).split("\n")
    assert remaining_lines[:5] == unique_lines and len(remaining_lines) < 12


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 4, 5, 6, 8, 20, 20, 21]),
        ("line_dedup", [None, *range(9), 20, 20, 21]),
        ("near_duplicates", [None, *range(9), 20, 21]),
        ("decontamination", [None, *range(9), 20, 20, 21]),
        ("sentencepiece", [None, *range(9), 20, 20, 21]),
    ],
)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, data_dir, model_path, name, kept
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (doc_id, text, "odd", None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "kaki tana", None, None, None),
        *[(20, "mora\nsaki", "aa", "s", 9)] * 2,
    ]
    rows += [(21, generate_text(Random(2), 100_000), "aa", "s", 0)]
    input_df = with_extra_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), *CONFLICTING_COLUMNS
    )
    result_df = stage(spark, input_df, data_dir)
    result_rows = collect_rows(result_df)
    assert sorted((row["doc_id"] for row in result_rows), key=repr) == sorted(
        kept, key=repr
    )
    if name != "sentencepiece":
        assert result_df.dtypes == input_df.dtypes and extra_columns_preserved(
            result_rows, *CONFLICTING_COLUMNS
        )
    assert stage(spark, input_df.limit(0), data_dir).collect() == []


def test_language_filter_keeps_text_mixing_known_languages(spark, data_dir):
    rng = Random(4)
    texts = [(generate_text(rng, 300, lang), lang) for lang in SYLLABLES]
    texts += [
        (" ".join(generate_text(rng, 50, lang) for lang in SYLLABLES), None),
        ("совсем другой язык " * 9, None),
    ]
    input_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *row, None, None) for doc_id, row in enumerate(texts)],
    )
    assert sorted(
        by_id(corpus_pipeline.keep_known_languages(spark, input_df, data_dir))
    ) == [0, 1, 2, 3]


def test_unlabeled_corpus_warns_by_default_and_raises_if_labels_are_required(
    spark, data_dir, caplog
):
    input_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(["é", "12", None])
        ],
    )
    assert list(
        by_id(corpus_pipeline.keep_known_languages(spark, input_df, data_dir))
    ) == [0]
    assert "no text has a lang" in caplog.text
    with pytest.raises(ValueError, match="no language can be learned"):
        corpus_pipeline.keep_known_languages(
            spark, input_df, data_dir, require_labels=True
        )


def test_line_deduplication_updates_n_chars(spark, data_dir):
    passage = lines(Random(3), 20)
    rows = [
        (1, "\n".join(passage), "aa", "s", -1),
        (2, "\n".join(["é", *passage]), "aa", "s", -1),
    ]
    result = by_id(
        corpus_pipeline.remove_repeated_lines(
            spark, table(spark, DOCUMENTS_SCHEMA, rows), data_dir
        )
    )
    assert (result[1]["n_chars"], result[2]["n_chars"]) == (-1, len(result[2]["text"]))


def test_hot_bucket_shingles_are_not_broadcast_based_on_file_size(spark, monkeypatch):
    rng = Random(9)
    plans = capture_write_plans(spark, monkeypatch, "tells")
    template = generate_text(rng, 300)
    input_df = table(
        spark,
        "doc_id BIGINT, text STRING",
        [(doc_id, f"{template} {generate_text(rng, 20)}") for doc_id in range(300)],
    )
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        assert [
            row.doc_id
            for row in corpus_pipeline.keep_one_of_similar(
                spark, input_df, ""
            ).collect()
        ] == [0]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
