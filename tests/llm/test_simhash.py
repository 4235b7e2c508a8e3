import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from patchrank.llm.queries import fingerprint_components
from patchrank.llm.simhash import (
    build_covering_edges,
    build_covering_masks,
    drop_simhash_duplicates,
    find_simhash_components,
)
from patchrank.operators.graphs import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_text,
    extra_columns_preserved,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support.tables import collect_rows, values


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def components(fingerprints: list[int], radius: int) -> list[int]:
    """Label each fingerprint with the smallest index in its connected component."""
    labels = list(range(len(fingerprints)))
    for i, j in combinations(labels, 2):
        if (
            (fingerprints[i] ^ fingerprints[j]) % 2**64
        ).bit_count() <= radius and labels[i] != labels[j]:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_fingerprint_components_matches_brute_force(spark, tmp_path):
    rng = Random(1)
    base_texts = [generate_text(rng, 400) for _ in range(3)]
    texts = [
        mutate_text(rng, rng.choice(base_texts), rng.randint(0, 6)) for _ in range(90)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "Two\vWORDS",
        "two words",
        "É a\xa0b",
        "é a\xa0b",
        "a b c d",
        generate_text(rng, 70_000),
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = list(map(fingerprint, texts))
    labels = components(fingerprints, 3)
    assert len(set(labels)) < len(set(fingerprints)) - 10
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in enumerate(labels)
    ]
    assert (
        sorted(map(tuple, fingerprint_components(spark, str(tmp_path)).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("varying", "radius"), [(-1, 3), (-1, 0), (0x00F0_0F00_1234_0001, 4), (0b11110, 3)]
)
def test_masks_cover_hamming_radius_and_each_includes_a_varying_bit(
    spark, varying, radius
):
    masks = spark.sql(f"SELECT {build_covering_masks(f'{varying}L', radius)}").first()[
        0
    ]
    bits = [1 << position for position in range(64) if varying >> position & 1]
    assert len(masks) == 2 ** (radius + 1) - 1 and all(
        mask & varying and mask | varying == -1 for mask in masks
    )
    assert all(
        any(not mask & sum(flipped_bits) for mask in masks)
        for flipped_bits in combinations(bits, radius)
    )


@pytest.mark.parametrize(("radius", "bucket_size"), [(3, 1024), (3, 12), (1, 1)])
def test_hot_buckets_preserve_connectivity_without_emitting_all_pairs(
    spark, radius, bucket_size
):
    rng = Random(2)
    centre = rng.getrandbits(63)
    bits = [-(2**63), *(1 << position for position in rng.sample(range(63), 27))]
    fingerprints = sorted(
        {centre ^ sum(rng.sample(bits, rng.randint(0, 6))) for _ in range(900)}
    )
    edges_df = build_covering_edges(
        table(spark, "fingerprint BIGINT", zip(fingerprints)), radius, bucket_size
    )
    expected = {
        (node, fingerprints[label])
        for node, label in zip(fingerprints, components(fingerprints, radius))
        if node != fingerprints[label]
    }
    assert (
        set(values(connected_components(edges_df))) == expected
        and 0 < len(expected) < len(fingerprints) - 1
    )
    assert edges_df.count() < 5 * len(fingerprints)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a b", 4),
        (4, "A b", 4),
        (4, "A b", 4),
        (5, "a\tb", 4),
        (None, "c", None),
        (7, None, 6),
        (6, "", 6),
    ]
    input_df = with_extra_columns(
        make_documents(spark, [row[1] for row in rows], [row[0] for row in rows]),
        "fingerprint",
        "root",
    )
    expected = sorted(((doc_id, component) for doc_id, _, component in rows), key=repr)
    assert (
        values(find_simhash_components(input_df), "doc_id", "component_id") == expected
    )
    deduplicated_rows = collect_rows(drop_simhash_duplicates(input_df))
    assert sorted((row["doc_id"] for row in deduplicated_rows), key=repr) == [
        4,
        4,
        6,
        None,
        None,
    ]
    assert extra_columns_preserved(deduplicated_rows, "fingerprint", "root")


def test_handles_empty_input_and_rejects_excessive_radius(spark):
    assert find_simhash_components(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="radius"):
        build_covering_edges(table(spark, "fingerprint BIGINT", []), radius=20)
