"""PCA whitening of embeddings, so that the leading principal components are uncorrelated and have unit variance.

Each partition updates a ``Spectrum`` incrementally. The spectra are merged by tree reduction, a few per task, and only
the final result is collected to the driver. A second pass computes the covariance of all rows projected onto the
leading eigenvectors. Diagonalizing that small matrix (Rayleigh-Ritz) corrects the accumulated rounding error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from patchrank.llm.batches import (
    with_computed_columns,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    prepare_workers,
    iter_slices,
)
from patchrank.llm.spectra import Spectrum, diagonalize
from patchrank.sources.scratch import materialize

_SPECTRUM_SCHEMA = "part INT, count BIGINT, mean ARRAY<DOUBLE>, values ARRAY<DOUBLE>, vectors ARRAY<DOUBLE>"
# Oversample by this many components during refinement, in case rounding error has mixed up the trailing ones.
_EXTRA_COMPONENTS = 48
# A standard deviation below this fraction of the total is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` vectors, with ``components`` as columns by descending ``variances``.

    The mean is ``origin + offset``. The terms are stored separately to preserve precision for vectors far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    fill: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (
            (rows - self.origin - self.offset)
            @ self.components
            / np.sqrt(self.variances)
        )


def is_valid_vector(vector_col: str) -> str:
    """Return a SQL predicate checking that a vector is non-null and contains no null, NaN or infinite values."""
    return f"(forall({vector_col}, x -> abs(double(x)) < double('inf')) IS TRUE)"


def fit_whitening(
    embeddings: DataFrame,
    n_components: int,
    vector_col: str = "embedding",
    fill: float = 0.0,
    fan_in: int = 16,
) -> WhiteningModel:
    """Fit a whitening model with up to ``n_components`` components on ``vector_col``, using population covariance.

    Vectors that fail ``is_valid_vector`` are skipped; duplicates are counted. Short and empty vectors are padded with
    ``fill``. Zero-variance directions are dropped, so an empty table or a single vector yields no components. Each
    component's largest-magnitude entry is positive. Components with equal variance form an arbitrary orthogonal basis
    of their eigenspace.
    """
    if n_components < 1 or fan_in < 2:
        raise ValueError(
            "whitening needs at least one component, and a fan-in of at least two"
        )
    prepare_workers(embeddings.sparkSession)
    valid_df = _select_valid_vectors(embeddings, vector_col)
    dimensions = valid_df.selectExpr("coalesce(max(size(vector)), 0)").first()[0]
    if not dimensions:
        return WhiteningModel(
            valid_df.count(),
            np.zeros(0),
            np.zeros(0),
            np.zeros((0, 0)),
            np.zeros(0),
            0.0,
            fill,
        )
    spectrum = _tree_reduce_spectra(
        _compute_partition_spectra(valid_df, dimensions, fill), fan_in
    )
    origin = spectrum.mean
    basis = spectrum.vectors[:, ::-1][:, : n_components + _EXTRA_COMPONENTS].copy()

    def compute_moments(block: np.ndarray) -> list[np.ndarray]:
        centered = block - origin
        projected = centered @ basis
        return [
            centered.sum(axis=0),
            np.square(centered).sum(),
            projected.T @ projected,
        ]

    offset, mean_sq_norm, covariance = (
        total / spectrum.count
        for total in _sum_moments(valid_df, dimensions, fill, compute_moments)
    )
    variances, rotation = diagonalize(
        covariance - np.outer(offset @ basis, offset @ basis)
    )
    top_indices = np.flatnonzero(
        variances
        > _ROUNDING_TOLERANCE * (_ROUNDING_TOLERANCE * mean_sq_norm + offset @ offset)
    )[::-1][:n_components]
    components = basis @ rotation[:, top_indices]
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(top_indices))]
    )
    return WhiteningModel(
        spectrum.count,
        origin,
        offset,
        components,
        variances[top_indices],
        float(mean_sq_norm - offset @ offset),
        fill,
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` column: an array with one value per component, or null for an invalid vector.

    All rows are preserved. Short vectors are padded as during fitting, and extra dimensions are ignored.
    """
    broadcast_model = embeddings.sparkSession.sparkContext.broadcast(model)

    def whiten_batch(vectors: pa.ListArray) -> list[pa.Array]:
        whitened = broadcast_model.value.apply(
            _to_matrix(
                vectors, len(broadcast_model.value.origin), broadcast_model.value.fill
            )
        )
        offsets = pa.array(
            lengths_to_offsets(np.full(len(whitened), whitened.shape[1])), pa.int32()
        )
        return [
            pa.ListArray.from_arrays(offsets, whitened.ravel(), mask=vectors.is_null())
        ]

    input_expr = (
        f"IF({is_valid_vector(vector_col)}, CAST({vector_col} AS ARRAY<DOUBLE>), NULL)"
    )
    return with_computed_columns(
        embeddings, input_expr, "whitened ARRAY<DOUBLE>", whiten_batch
    )


def identity_error(
    embeddings: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    This measures rounding error on the training data and drift on other data. Returns 0 if there are no valid vectors
    or no components.
    """

    def compute_moments(block: np.ndarray) -> list[np.ndarray]:
        whitened = model.apply(block)
        return [np.float64(len(block)), whitened.sum(axis=0), whitened.T @ whitened]

    prepare_workers(embeddings.sparkSession)
    count, total, products = _sum_moments(
        _select_valid_vectors(embeddings, vector_col),
        len(model.origin),
        model.fill,
        compute_moments,
    )
    if not count:
        return 0.0
    return float(
        np.abs(
            products / count - np.outer(total, total) / count**2 - np.eye(len(total))
        ).max(initial=0)
    )


def _select_valid_vectors(embeddings: DataFrame, vector_col: str) -> DataFrame:
    return embeddings.where(is_valid_vector(vector_col)).selectExpr(
        f"CAST({vector_col} AS ARRAY<DOUBLE>) AS vector"
    )


def _compute_partition_spectra(
    df: DataFrame, dimensions: int, fill: float
) -> DataFrame:
    def compute_spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(dimensions)
        partition_id = None
        for batch in batches:
            for vectors in iter_slices(batch["vector"]):
                spectrum.add_rows(_to_matrix(vectors, dimensions, fill))
                partition_id = batch["part"][0].as_py()
        if spectrum.count:
            yield _serialize_spectrum(partition_id, spectrum)

    return df.withColumn("part", spark_partition_id()).mapInArrow(
        compute_spectrum, _SPECTRUM_SCHEMA
    )


def _tree_reduce_spectra(spectra: DataFrame, fan_in: int) -> Spectrum:
    """Merge spectra by tree reduction. Each level is materialized, so executor loss recomputes at most one level."""

    def merge_group(group: pa.Table) -> pa.Table:
        merged, *others = _deserialize_spectra(group)
        for other in others:
            merged.add_spectrum(other)
        return pa.table(_serialize_spectrum(group["parent"][0].as_py(), merged))

    spectra = materialize(spectra)
    while spectra.count() > 1:
        groups = spectra.withColumn("parent", expr(f"part div {fan_in}")).groupBy(
            "parent"
        )
        spectra = materialize(groups.applyInArrow(merge_group, _SPECTRUM_SCHEMA))
    return next(_deserialize_spectra(spectra.toArrow()))


def _serialize_spectrum(partition_id: int, spectrum: Spectrum) -> pa.RecordBatch:
    arrays = {
        "mean": spectrum.mean,
        "values": spectrum.values,
        "vectors": spectrum.vectors.ravel(),
    }
    list_arrays = {
        name: to_list_array(np.array([0, len(array)]), array)
        for name, array in arrays.items()
    }
    return pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "count": [spectrum.count],
            **list_arrays,
        }
    )


def _deserialize_spectra(table: pa.Table) -> Iterator[Spectrum]:
    for row in table.sort_by("part").to_struct_array():
        mean, values, vectors = (
            row[name].values.to_numpy() for name in ("mean", "values", "vectors")
        )
        yield Spectrum(
            row["count"].as_py(), mean, values, vectors.reshape(len(mean), -1)
        )


def _sum_moments(
    df: DataFrame,
    dimensions: int,
    fill: float,
    compute_moments: Callable[[np.ndarray], list[np.ndarray]],
) -> list[np.ndarray]:
    """Sum the results of ``compute_moments`` over all row blocks. Spark aggregates the partial sums element-wise."""
    zeros = compute_moments(np.zeros((0, dimensions)))
    end_offsets = np.cumsum([zero.size for zero in zeros])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(end_offsets[-1])
        for batch in batches:
            for vectors in iter_slices(batch["vector"]):
                total += np.concatenate(
                    compute_moments(_to_matrix(vectors, dimensions, fill)), axis=None
                )
        yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    cells = (
        df.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .agg(F.sum("value"))
        .toArrow()
    )
    sums = np.zeros(end_offsets[-1])
    sums[cells[0].to_numpy()] = cells[1].to_numpy()
    return [
        moment.reshape(zero.shape)
        for moment, zero in zip(np.split(sums, end_offsets[:-1]), zeros)
    ]


def _to_matrix(vectors: pa.ListArray, dimensions: int, fill: float) -> np.ndarray:
    offsets, values = unpack_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.full((len(lengths), max(dimensions, lengths.max())), float(fill))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]
