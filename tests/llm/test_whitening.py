from math import inf, nan

import numpy as np
import pytest

from patchrank.llm.queries import whitened_embeddings
from patchrank.llm.spectra import Spectrum, rank_one_update
from patchrank.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.support import by_id, extra_columns_preserved, table, with_extra_columns

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def compute_principal_axes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return variances in descending order and their principal axes, each with its largest-magnitude entry positive."""
    variances, axes = np.linalg.eigh(np.cov(rows - rows[0], rowvar=False, bias=True))
    return (
        variances[::-1],
        (axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(len(axes))]))[:, ::-1],
    )


def test_rank_one_update_is_accurate_for_repeated_clustered_and_graded_eigenvalues():
    rng = np.random.default_rng(1)
    for _ in range(1500):
        size = rng.integers(1, 12)
        eigengaps = rng.choice([0, 1e-16, 1e-13, 1e-8, 1, 1e6], size) * rng.random(size)
        eigenvalues = np.cumsum(eigengaps)
        eigenvectors = np.linalg.qr(rng.normal(size=(size, size)))[0]
        update = eigenvectors @ (
            rng.choice([0, 1e-17, 1e-12, 1e-6, 1, 1e4], size) * rng.normal(size=size)
        )
        expected = eigenvectors * eigenvalues @ eigenvectors.T + np.outer(
            update, update
        )
        eigenvalues, eigenvectors = rank_one_update(eigenvalues, eigenvectors, update)
        assert (
            np.abs(eigenvectors * eigenvalues @ eigenvectors.T - expected).max()
            <= 1e-13 * np.abs(expected).max()
        )
        assert (
            np.abs(eigenvectors.T @ eigenvectors - np.eye(size)).max() < 1e-13
            and (np.diff(eigenvalues) >= 0).all()
        )


@pytest.mark.parametrize("block_rows", [1, 7, 150])
def test_merged_partial_spectra_match_full_spectrum(block_rows):
    rows = np.random.default_rng(2).normal(50, np.arange(1, 13), (300, 12))
    partials = Spectrum.empty(12), Spectrum.empty(12)
    for block_index, start in enumerate(range(0, len(rows), block_rows)):
        partials[block_index % 2].add_rows(rows[start : start + block_rows])
    partials[0].add_spectrum(partials[1])
    assert partials[0].count == 300 and partials[0].mean == pytest.approx(
        rows.mean(axis=0), rel=1e-13
    )
    assert partials[0].values[::-1] / 300 == pytest.approx(
        compute_principal_axes(rows)[0], rel=1e-11
    )


def test_tree_aggregation_matches_local_pca_for_heterogeneous_partitions_with_large_mean(
    spark,
):
    rng = np.random.default_rng(3)
    rows = (
        1e9
        + rng.normal(size=(420, 20)) @ rng.normal(size=(20, 20))
        + np.arange(420)[:, None] // 60
    )
    embeddings_df = table(
        spark, EMBEDDINGS_SCHEMA, enumerate(rows.tolist())
    ).repartitionByRange(7, "vec_id")
    model, (variances, axes) = fit_whitening(
        embeddings_df, 5, fan_in=2
    ), compute_principal_axes(rows)
    assert model.variances == pytest.approx(variances[:5], rel=1e-11)
    assert model.explained == pytest.approx(variances[:5] / variances.sum(), rel=1e-11)
    assert np.abs(model.components - axes[:, :5]).max() < 1e-7
    subset_error = np.abs(
        np.cov(model.apply(rows[:60]), rowvar=False, bias=True) - np.eye(5)
    ).max()
    assert identity_error(embeddings_df, model) < 1e-12
    assert identity_error(embeddings_df.where("vec_id < 60"), model) == pytest.approx(
        subset_error
    )


def test_whitened_embeddings_fits_on_distinct_vectors_and_returns_all_valid_rows(
    spark, tmp_path
):
    vectors = np.random.default_rng(4).normal(0, 0.2, (200, 24))
    vectors[150:] = vectors[0]
    invalid_vectors = [None, [nan] * 24, [0.0] * 23 + [None], [-inf] + [0.0] * 23]
    table(
        spark, EMBEDDINGS_SCHEMA, enumerate([*vectors.tolist(), *invalid_vectors])
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = whitened_embeddings(spark, str(tmp_path))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
    ]
    actual = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: actual[name].to_numpy().reshape(200, 16) for name in result_df.columns
    }

    quantized = np.floor(64 * vectors).astype(int) + 1_000_000
    scaled_deviations, (variances, axes) = 150 * quantized - quantized[:150].sum(
        axis=0
    ), compute_principal_axes(quantized[:150])
    assert (actual["vec_id"].T == range(200)).all() and (
        actual["component"] == range(1, 17)
    ).all()
    assert (actual["n"] == 150).all() and (
        actual["deviation"].T == np.square(scaled_deviations).sum(axis=1)
    ).all()
    assert (
        np.abs(
            actual["whitened"]
            - (scaled_deviations / 150 @ axes / np.sqrt(variances))[:, :16]
        ).max()
        < 1e-9
    )
    assert np.abs(actual["explained"] - variances[:16] / variances.sum()).max() < 1e-14
    assert actual["identity_error"].max() < 1e-13


def test_extreme_outlier_does_not_drop_or_distort_other_components(spark, tmp_path):
    vectors = np.random.default_rng(5).normal(0, 0.2, (300, 40))
    vectors[0, 0] = 1e9
    table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = sorted(
        whitened_embeddings(spark, str(tmp_path)).where("vec_id = 0").collect()
    )
    # In the limit, the first component captures the outlier and its dimension, leaving the others unaffected.
    quantized = np.floor(64 * vectors)
    remaining_variance_ratios = (
        compute_principal_axes(quantized[1:, 1:])[0][:15]
        * 299
        / 300
        / quantized.var(axis=0).sum()
    )
    assert [row.explained for row in actual] == pytest.approx(
        [1, *remaining_variance_ratios], rel=1e-6, abs=0
    )
    assert actual[0].identity_error < 1e-6 and actual[0].deviation is None


def test_whitens_equal_variance_components_and_drops_zero_variance_components(spark):
    vectors = [[1, 0, 0], [-1], [0, 1], [0, -1, 0], [], None, [1, None], [nan]]
    embeddings_df = with_extra_columns(
        table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors)),
        "whitened",
        "vector",
        "part",
    )
    model = fit_whitening(embeddings_df, 3)
    assert (model.count, model.variances) == (5, pytest.approx([0.4, 0.4]))
    assert identity_error(embeddings_df, model) < 1e-14
    result = by_id(whiten(embeddings_df, model), "vec_id")
    squared_norms = [
        row["whitened"] and np.square(row["whitened"]).sum().round(9)
        for _, row in sorted(result.items())
    ]
    assert squared_norms == [
        2.5,
        2.5,
        2.5,
        2.5,
        0,
        None,
        None,
        None,
    ] and extra_columns_preserved(result.values(), "vector", "part")


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.1, 0.7]] * 3])
def test_returns_no_components_for_fewer_than_two_distinct_vectors(
    spark, tmp_path, vectors
):
    embeddings_df = table(
        spark, EMBEDDINGS_SCHEMA, ((None, vector) for vector in vectors)
    )
    assert len(fit_whitening(embeddings_df, 2).variances) == 0
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
