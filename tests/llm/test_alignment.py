from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from patchrank.llm.alignment import OUTPUTS, align_tokens, count_pairs, score_links
from patchrank.llm.queries import token_alignments
from patchrank.llm.word_cache import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    by_id,
    make_documents,
    extra_columns_preserved,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support.tables import collect_rows, values


@pytest.fixture(scope="module")
def tokens_of(tokenizer_path, model_path):
    """Return a function that tokenizes a text into ``(id, start, end)`` spans with both reference libraries."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    model = SentencePieceProcessor(model_file=model_path)
    tokenizer.encode_special_tokens = True

    def piece_to_bytes(piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def compute_spans(ids: list[int], tokens: list) -> list[tuple[int, int, int]]:
        return [
            (token_id, *span)
            for token_id, span in zip(
                ids, pairwise(accumulate(map(len, tokens), initial=0))
            )
        ]

    def tokenize(text: str | None) -> tuple[list, list]:
        piece_ids = model.encode(text or "")
        if b"".join(map(piece_to_bytes, piece_ids)) != f" {text}".encode():
            return [], []
        encoding = tokenizer.encode(f" {text}", add_special_tokens=False)
        return compute_spans(encoding.ids, encoding.tokens), compute_spans(
            piece_ids, list(map(piece_to_bytes, piece_ids))
        )

    return tokenize


def generate_mixed_texts(count: int) -> list[str | None]:
    rng = Random(1)
    fragments = [
        *"ab .,'\n\t1é漢😀",
        "  ",
        "ing",
        " the",
        "<|endoftext|>",
        "<s>",
        "<0x0A>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(generate_text(rng, 30, lang) for lang in SYLLABLES),
        random_texts[0],
        None,
    ]


def test_groups_and_overlaps_match_brute_force_comparison(
    spark, tokenizer_path, model_path, tokens_of
):
    texts = generate_mixed_texts(60)
    result = by_id(
        align_tokens(
            make_documents(spark, texts),
            tokenizer_path,
            model_path,
            outputs=list(OUTPUTS),
        )
    )
    for doc_id, (a, b) in enumerate(map(tokens_of, texts)):
        row, all_pairs = result[doc_id], [
            (i, j, a_token, b_token)
            for i, a_token in enumerate(a)
            for j, b_token in enumerate(b)
        ]
        links = [
            (i, j)
            for i, j, a_token, b_token in all_pairs
            if a_token[1] < b_token[2] and b_token[1] < a_token[2]
        ]
        groups = [
            (i + 1, j + 1, a_token[2])
            for i, j, a_token, b_token in all_pairs
            if a_token[2] == b_token[2]
        ]
        pairs = sorted(
            (*ids, count)
            for ids, count in Counter((a[i][0], b[j][0]) for i, j in links).items()
        )
        assert (row["a_ids"], row["b_ids"]) == (
            [token[0] for token in a],
            [token[0] for token in b],
        )
        assert [
            [tuple(entry.values()) for entry in row[name]]
            for name in ("groups", "links", "pairs")
        ] == [groups, links, pairs]
        assert list(row["sizes"].values()) == [len(a), len(b), len(groups), len(links)]


def test_token_alignments_match_reference_implementation(spark, tmp_path, tokens_of):
    texts = [
        *generate_mixed_texts(200),
        generate_text(Random(2), 40_000),
        "after the long text",
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    def split_at_boundaries(tokens: list, boundaries: set[int]) -> list[list[int]]:
        group_ends = [
            index + 1 for index, token in enumerate(tokens) if token[2] in boundaries
        ]
        return [
            [token[0] for token in tokens[start:end]]
            for start, end in pairwise([0, *group_ends])
        ]

    grouped = []
    for a, b in map(tokens_of, texts):
        boundaries = {token[2] for token in a} & {token[2] for token in b}
        grouped.append(
            (
                len(a),
                len(b),
                list(
                    zip(
                        split_at_boundaries(a, boundaries),
                        split_at_boundaries(b, boundaries),
                        strict=True,
                    )
                ),
            )
        )
    pair_counts = Counter(
        (a_ids[-1], b_ids[-1]) for *_, groups in grouped for a_ids, b_ids in groups
    )
    max_counts = {
        b_id: count for (_, b_id), count in reversed(pair_counts.most_common())
    }

    expected = []
    for doc_id, (n_a, n_b, groups) in enumerate(grouped):
        links = [
            (pair_counts[a_ids[-1], b_ids[-1]], max_counts[b_ids[-1]])
            for a_ids, b_ids in groups
        ]
        notation = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        scores = sum(count == max_count for count, max_count in links), sum(
            count for count, _ in links
        )
        digest = notation and sha256(notation.encode()).hexdigest()
        expected.append((doc_id, n_a, n_b, len(groups), len(links), *scores, digest))
    result = token_alignments(spark, str(tmp_path))
    assert sorted(map(tuple, result.collect())) == expected
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 7 + ["string"]


@pytest.mark.parametrize("broadcast_pairs", [0, 100])
def test_marks_tied_pairs_as_best_and_counts_duplicate_rows(spark, broadcast_pairs):
    rows = [
        (None, [(1, 9, 1)]),
        (None, [(1, 9, 1)]),
        (3, [(2, 9, 2), (3, 9, 1), (3, 8, 5)]),
        (4, []),
        (5, None),
    ]
    aligned = with_extra_columns(
        table(spark, f"doc_id BIGINT, pairs {OUTPUTS['pairs']}", rows),
        "row_no",
        "n_best",
        "total",
    )
    assert values(count_pairs(aligned)) == [
        (1, 9, 2, True),
        (2, 9, 2, True),
        (3, 8, 5, True),
        (3, 9, 1, False),
    ]
    scored = score_links(aligned, broadcast_pairs)
    expected = [(3, 7, 30), (4, 0, 0), (5, 0, 0), (None, 1, 2), (None, 1, 2)]
    assert values(scored, "doc_id", "n_best", "count_sum") == expected
    assert extra_columns_preserved(collect_rows(scored), "row_no", "total")


def test_handles_texts_without_tokens_column_collisions_and_empty_input(
    spark, tokenizer_path, model_path
):
    input_df = with_extra_columns(
        make_documents(spark, [None, "", "a▁b"]), "links", "a_id"
    )
    result = collect_rows(
        score_links(
            align_tokens(input_df, tokenizer_path, model_path, outputs=list(OUTPUTS))
        )
    )
    assert [
        (row["a_ids"], row["links"], row["notation"], row["count_sum"])
        for row in result
    ] == [([], [], "", 0)] * 3
    assert extra_columns_preserved(result, "a_id")
    assert score_links(
        align_tokens(make_documents(spark, []), tokenizer_path, model_path)
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark, model_path):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokens(
            make_documents(spark, []),
            resolve_tokenizer_path("word_bpe_49k.json"),
            model_path,
        )
