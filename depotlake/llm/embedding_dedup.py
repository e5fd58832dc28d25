"""Exact near-duplicate detection for embeddings using tiled comparisons in PCA order.

Unit vectors are rotated so that the highest-energy dimensions come first. Dot products are accumulated a
few dimensions at a time. The contribution of the remaining dimensions is bounded by the product of the two
suffix norms, so a comparison terminates early once this upper bound falls below the threshold.

Vectors are sorted into tiles along the first principal axis, and tile pairs too far apart on that axis are
pruned. Without a dominant direction few pairs are pruned, and the cost is quadratic in the row count.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    zeroifnull,
)

from depotlake.llm.documents import store
from depotlake.operators.components import connected_components
from depotlake.operators.joins import lookup_join, prepare_lookup_table
from depotlake.operators.ordered import as_of_join, with_row_numbers
from depotlake.sources.tables import empty_dataframe

# Tiles are compared in square blocks of this size so that the dot products fit in the CPU cache.
SUBTILE_SIZE = 384
# Number of upper-bound checks made while accumulating a dot product.
BOUND_TESTS = 4
# Tolerance that stops rounding errors in the rotation from pruning a pair right at the threshold.
EPSILON = 1e-9

_LINKS_SCHEMA = "node long, links long, linked_to long"


def _to_scaled_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Return a float64 matrix, scaling each row by a power of two to prevent overflow without changing cosines."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix as columns, by descending eigenvalue."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"]))
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    partial_moments_df = vectors.select("embedding").mapInArrow(
        compute_moments, "cell long, moment double"
    )
    total_moments = (
        partial_moments_df.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    return np.linalg.eigh(total_moments["moment"].to_numpy().reshape(dim, dim))[1][
        :, ::-1
    ].copy()


class Rotated(NamedTuple):
    """PCA-rotated unit vectors split into ``bands`` of dimensions, with the suffix norms after each band."""

    bands: list[np.ndarray]
    suffix_norms: list[np.ndarray]

    @classmethod
    def of(cls, matrix: np.ndarray, axes: np.ndarray) -> "Rotated":
        rotated = _l2_normalize(matrix) @ axes
        band_size = math.ceil(len(axes) / BOUND_TESTS)
        starts = range(0, len(axes), band_size)
        bands = [rotated[:, start : start + band_size].copy() for start in starts]
        return cls(
            bands,
            [
                np.linalg.norm(rotated[:, start + band_size :], axis=1)
                for start in starts
            ],
        )

    def candidates(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that pass every bound check. A row is dropped once all its pairs are pruned."""
        dot_products = np.zeros((len(left), len(right)))
        for band, suffix_norm in zip(self.bands, self.suffix_norms):
            dot_products += band[left] @ band[right].T
            is_candidate = (
                dot_products + np.outer(suffix_norm[left], suffix_norm[right])
                >= threshold - EPSILON
            )
            rows = is_candidate.any(axis=1)
            columns = is_candidate.any(axis=0)
            left = left[rows]
            right = right[columns]
            dot_products = dot_products[rows][:, columns]
            if not len(left):
                break
        rows, columns = np.nonzero(dot_products >= threshold - EPSILON)
        return left[rows], right[columns]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of linked rows in place, using union-find with full path compression."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _compare_tiles(pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Count each vector's links within a tile pair, emitting only a spanning forest rather than every link."""
    matrix = _to_scaled_matrix(pair["embedding"].combine_chunks())
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    rotated = Rotated.of(matrix, axes)
    nodes, copies, tiles = (
        pair[name].to_numpy() for name in ("node", "copies", "tile")
    )
    side_indices = [
        np.flatnonzero(tiles == pair[side][0].as_py()) for side in ("left", "right")
    ]
    left_subtiles, right_subtiles = (
        np.split(idx, range(SUBTILE_SIZE, len(idx), SUBTILE_SIZE))
        for idx in side_indices
    )
    same_tile = tiles.min() == tiles.max()

    link_counts = np.zeros(len(pair), np.int64)
    roots = np.arange(len(pair))
    for i, left in enumerate(left_subtiles):
        for right in right_subtiles[i if same_tile else 0 :]:
            src, dst = rotated.candidates(left, right, threshold)
            if not len(src):
                continue
            (unique_src, row), (unique_dst, column) = np.unique(
                src, return_inverse=True
            ), np.unique(dst, return_inverse=True)
            cosines = (matrix[unique_src] @ matrix[unique_dst].T)[
                row, column
            ] / np.sqrt(squared_norms[src] * squared_norms[dst])
            is_linked = (cosines >= threshold) & ((src < dst) | ~same_tile)
            src, dst = src[is_linked], dst[is_linked]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            _union_components(roots, src, dst)
    return pa.table(
        {"node": nodes, "links": link_counts, "linked_to": nodes[roots]}
    ).filter(link_counts > 0)


def _find_candidate_tile_pairs(tiled_df: DataFrame, threshold: float) -> DataFrame:
    """Return (``left``, ``right``) tile pairs close enough on the first axis to match, one row per member ``tile``."""
    max_distance = math.sqrt(2 - 2 * threshold + EPSILON)
    bounds_df = store(
        tiled_df.groupBy("tile").agg(
            F.min("lead").alias("low"), F.max("lead").alias("high")
        )
    )
    limits_df = bounds_df.select(
        col("tile").alias("left"), (col("high") + max_distance).alias("lead")
    )
    starts_df = bounds_df.select(
        col("low").alias("lead"), col("tile").alias("farthest")
    )
    right_tiles = explode(sequence("left", "farthest")).alias("right")
    pairs_df = as_of_join(limits_df, starts_df, [], "lead").select("left", right_tiles)
    return pairs_df.withColumn("tile", explode(array_distinct(array("left", "right"))))


def _compare_all_tiles(
    vectors: DataFrame, dim: int, threshold: float, tile_size: int
) -> DataFrame:
    axes = _compute_principal_axes(vectors, dim)

    @arrow_udf("double")
    def project_first_axis(embeddings: pa.Array) -> pa.Array:
        return pa.array(_l2_normalize(_to_scaled_matrix(embeddings)) @ axes[:, 0])

    ranked_df = with_row_numbers(
        vectors.withColumn("lead", project_first_axis("embedding")),
        [],
        ["lead", "node"],
        "rank",
    )
    tiled_df = store(ranked_df.withColumn("tile", expr(f"(rank - 1) div {tile_size}")))
    paired_df = tiled_df.join(
        prepare_lookup_table(_find_candidate_tile_pairs(tiled_df, threshold)), "tile"
    ).drop("lead", "rank", "first_id")
    compare = partial(_compare_tiles, axes=axes, threshold=threshold)
    return paired_df.groupBy("left", "right").applyInArrow(
        lambda pair: compare(pair), _LINKS_SCHEMA
    )


def _is_finite_nonzero(embedding: Column) -> Column:
    is_finite = forall(
        embedding, lambda value: isnotnull(value) & (F.abs(value) < math.inf)
    )
    return is_finite & exists(embedding, lambda value: value != 0)


def group_similar_vectors(
    vectors: DataFrame, threshold: float = 0.9, tile_size: int = 8192
) -> DataFrame:
    """Link all rows whose ``embedding`` cosine similarity is at least ``threshold``, computed in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of directly linked rows) and ``component_id``
    (the smallest id in its connected component). Vectors that are null, empty, zero or contain a null or
    non-finite value have no links, and vectors of different dimensions never link. Identical vectors are compared
    once, but each duplicate row is preserved and counts as a link. Null ids are ignored when labeling components.
    Other columns are ignored; empty input produces empty output. A task holds two tiles of ``tile_size`` at a time.
    """
    if not -1 <= threshold <= 1 or tile_size < 1:
        raise ValueError("threshold must be from -1 to 1, and tile_size positive")
    embedding = col("embedding")
    flagged_df = vectors.select(
        "vec_id",
        "embedding",
        coalesce(_is_finite_nonzero(embedding), lit(False)).alias("usable"),
    )
    aggregations = count("*").alias("copies"), F.min("vec_id").alias("first_id")
    distinct_df = flagged_df.filter("usable").groupBy("embedding").agg(*aggregations)
    distinct_df = store(distinct_df.withColumn("node", monotonically_increasing_id()))

    dim_counts = (
        distinct_df.groupBy(size(embedding)).count().filter(col("count") > 1).collect()
    )
    link_dfs = [
        _compare_all_tiles(
            distinct_df.filter(size(embedding) == dim), dim, threshold, tile_size
        )
        for dim, _ in dim_counts
    ]
    links_df = store(
        reduce(
            DataFrame.union,
            link_dfs,
            empty_dataframe(vectors.sparkSession, _LINKS_SCHEMA),
        )
    )

    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    roots_df = connected_components(links_df.select("node", "linked_to"))
    nodes_df = distinct_df.join(link_counts_df, "node", "left").join(
        roots_df, "node", "left"
    )
    nodes_df = nodes_df.withColumn("root", coalesce("root", "node"))
    labeled_df = lookup_join(
        nodes_df,
        nodes_df.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
    valid_df = (
        flagged_df.filter("usable")
        .join(labeled_df, "embedding")
        .select("vec_id", n_links, col("component_id").cast("long"))
    )
    return valid_df.union(
        flagged_df.filter(~col("usable")).select("vec_id", lit(0), "vec_id")
    )
