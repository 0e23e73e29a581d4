"""Distributed randomised singular value decomposition (SVD) of a sparse row matrix.

Based on Halko, Martinsson and Tropp, "Finding structure with randomness" (2011). Only matrices of
about ``width * rank`` values are broadcast and collected, regardless of the row count.
"""

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillwatch.llm.arrays import lengths_to_offsets, run_start_mask
from tillwatch.llm.tasks import Batches, map_batches, map_groups

SPARSE_ROW_SCHEMA = pa.schema(
    {"columns": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
)

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
# Number of dense matrix rows gathered per step, small enough to fit in the CPU cache.
_ENTRIES_PER_STEP = 1024
# Dense multiplication is faster for columns that are non-zero in more than this fraction of rows.
_DENSITY_THRESHOLD = 0.04
# Squared norms below this fraction of the largest are treated as float32 rounding error.
_NOISE_LEVEL = 1e-11
# Partial products are summed in blocks of _STRIP_ROWS rows, each from at most _MAX_TASKS tasks.
_STRIP_ROWS = 512
_MAX_TASKS = 512

_PRODUCT_BLOCK_SCHEMA = pa.schema({"first": pa.int32(), "sums": pa.binary()})


def right_singular_vectors(
    rows: DataFrame,
    width: int,
    rank: int,
    seed: int = 0,
    decode: Callable[[Batches], Batches] = iter,
) -> np.ndarray:
    """Return the top ``rank`` right singular vectors as the columns of a matrix.

    The input matrix has ``width`` columns and its rows follow ``SPARSE_ROW_SCHEMA``. Rows may be
    stored in a more compact format, which ``decode`` expands on the executors.
    """
    basis_size = min(rank + _OVERSAMPLING, width)
    basis = _orthonormalize(
        np.random.default_rng(seed).standard_normal((width, basis_size), np.float32)
    )
    for _ in range(_POWER_ITERATIONS):
        basis = _orthonormalize(_gram_product(rows, basis, decode))
    rotation = np.linalg.eigh(
        _gram_product(rows, basis, decode, in_basis=True)
    ).eigenvectors
    return basis @ rotation[:, ::-1][:, :rank]


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, padded with zero columns if rank-deficient.

    Using the small Gram matrix needs only one copy of the tall input, whereas QR needs several.
    """
    matrix_f64 = matrix.astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix_f64.T @ matrix_f64)
    is_significant = eigenvalues > eigenvalues[-1] * _NOISE_LEVEL
    scales = is_significant / np.sqrt(np.where(is_significant, eigenvalues, 1))
    return matrix @ (eigenvectors * scales).astype(np.float32)


def _gram_product(
    rows: DataFrame,
    basis: np.ndarray,
    decode: Callable[[Batches], Batches],
    in_basis: bool = False,
) -> np.ndarray:
    """Compute ``A.T @ A @ B`` for rows A and basis B, or ``B.T @ A.T @ A @ B`` if ``in_basis``."""
    sc = rows.sparkSession.sparkContext
    broadcast_basis = sc.broadcast(basis)
    # Each task emits a full-size partial product, so scale the task count with cores, not rows.
    rows = rows.coalesce(min(2 * sc.defaultParallelism, _MAX_TASKS))
    blocks = map_batches(
        rows,
        functools.partial(_compute_partial_products, broadcast_basis, decode, in_basis),
        _PRODUCT_BLOCK_SCHEMA,
    )
    product = _zero_product(basis, in_basis)
    for start, block_bytes in map_groups(
        blocks, "first", _sum_product_blocks, _PRODUCT_BLOCK_SCHEMA
    ).collect():
        block = np.frombuffer(block_bytes, np.float32).reshape(-1, basis.shape[1])
        product[start : start + len(block)] = block
    broadcast_basis.unpersist()
    return product


def _zero_product(basis: np.ndarray, in_basis: bool) -> np.ndarray:
    width, basis_size = basis.shape
    return np.zeros((basis_size if in_basis else width, basis_size), np.float32)


def _compute_partial_products(
    shared: Broadcast,
    decode: Callable[[Batches], Batches],
    in_basis: bool,
    batches: Batches,
) -> Batches:
    basis = shared.value
    product = _zero_product(basis, in_basis)
    for batch in decode(batches):
        dense_cols, dense, row_indices, col_indices, values = _split_dense_sparse(batch)
        latent = _sparse_product(
            np.bincount(row_indices, minlength=len(batch)), col_indices, values, basis
        )
        latent += dense @ basis[dense_cols]
        if in_basis:
            product += latent.T @ latent
            continue
        order = col_indices.argsort()
        counts = np.bincount(col_indices)
        sparse_cols = np.flatnonzero(counts)
        product[sparse_cols] += _sparse_product(
            counts[sparse_cols], row_indices[order], values[order], latent
        )
        product[dense_cols] += dense.T @ latent
    for start in range(0, len(product), _STRIP_ROWS):
        block = product[start : start + _STRIP_ROWS]
        yield pa.record_batch(
            [[start], [block.tobytes()]], schema=_PRODUCT_BLOCK_SCHEMA
        )


def _split_dense_sparse(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the dense columns' indices and matrix, then the remaining entries in COO format."""
    col_indices, values = (
        batch[name].flatten().to_numpy() for name in SPARSE_ROW_SCHEMA.names
    )
    row_indices = np.arange(len(batch)).repeat(
        batch["columns"].value_lengths().to_numpy()
    )
    is_dense = np.bincount(col_indices) > _DENSITY_THRESHOLD * len(batch)
    # Sparse entries map to placeholder column 0, which is dropped from the result.
    dense_positions = (is_dense.cumsum() * is_dense).take(col_indices)
    dense = np.zeros((len(batch), is_dense.sum() + 1), np.float32)
    dense.ravel()[row_indices * dense.shape[1] + dense_positions] = values
    sparse_idx = np.flatnonzero(dense_positions == 0)
    return (
        np.flatnonzero(is_dense),
        dense[:, 1:],
        row_indices[sparse_idx],
        col_indices[sparse_idx],
        values[sparse_idx],
    )


def _sparse_product(
    row_lengths: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
) -> np.ndarray:
    """Multiply flattened sparse rows by a dense matrix, batching rows of equal length."""
    product = np.zeros((len(row_lengths), 1, dense.shape[1]), np.float32)
    offsets = lengths_to_offsets(row_lengths)
    order = row_lengths.argsort()
    for rows in np.split(order, np.flatnonzero(run_start_mask(row_lengths[order])))[1:]:
        entry_indices = offsets[rows, None] + np.arange(row_lengths[rows[0]])
        weights = values[entry_indices][:, None]
        gather_indices = col_indices[entry_indices]
        chunk_size = _ENTRIES_PER_STEP // (entry_indices.shape[1] + 1) + 1
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            product[rows[chunk]] = weights[chunk] @ dense.take(
                gather_indices[chunk], axis=0
            )
    return product[:, 0]


def _sum_product_blocks(strips: pa.Table) -> pa.Table:
    blocks = (
        np.frombuffer(block_bytes.as_py(), np.float32).astype(float)
        for block_bytes in strips["sums"]
    )
    total = sum(blocks).astype(np.float32)
    return pa.table(
        [strips["first"][:1], [total.tobytes()]], schema=_PRODUCT_BLOCK_SCHEMA
    )
