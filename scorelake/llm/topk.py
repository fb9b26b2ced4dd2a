"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm.

The dimensions are split into slices, so a score is a sum over several lists of partial scores
(Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks", 2004):

1. Each list emits its top entries. Their full scores give a cutoff that every result must reach.
2. The cutoff is divided evenly into per-list thresholds. A row that reaches the cutoff must reach
   the threshold in at least one list, so the lists emit only those entries as candidates.
3. Full scores are computed for the candidates, and the top k are kept.

Each task processes a tile: one block of queries against one block of rows. Neither side is
collected or broadcast in full; each cutoff is joined to its query and shuffled with it to the tiles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm import arrays
from scorelake.llm.tasks import prepare
from scorelake.operators.dedupe import keep_first, top_per_key
from scorelake.sources.scratch import stage

_ENTRY_SCHEMA = "query_id bigint, vec_id bigint, list bigint, score bigint"
# Each tile is scored in chunks of about this many query-row pairs.
_PAIRS_PER_CHUNK = 1 << 20
_EXCLUDED = np.iinfo(np.int64).min


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any input is null, NaN or infinite."""

    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    quantised = F.transform(vector, lambda value: F.floor(value.cast("double") * scale))
    return F.when(F.forall(vector, is_finite), quantised)


@dataclass(frozen=True)
class TopKSearch:
    """Finds the top ``k`` rows by inner product for each query, breaking ties by smaller vec_id.

    Queries and corpus rows have a ``vec_id`` and an integer ``vector``. Other columns are ignored.
    The search fails if an inner product overflows 64 bits, as it could not be ranked or returned.
    With ``skip_own``, self-matches (rows with the same ID as the query) are excluded.

    Rows with a null ID, vector or component are dropped, short vectors are zero-padded, and rows
    are deduplicated by ID, keeping the vector that sorts first. A query returns all candidates if
    there are fewer than ``k``, and empty input produces no rows. Results do not depend on the number
    of ``lists`` or on the block sizes.
    """

    k: int
    skip_own: bool = True
    lists: int = 2
    queries_per_block: int = 2048
    rows_per_block: int = 8192

    def search(self, queries: DataFrame, corpus: DataFrame) -> DataFrame:
        """Return each query's top-k matches as query_id, rank (1-based), vec_id and score."""
        prepare(corpus.sparkSession)
        queries = stage(
            _clean_vectors(queries).withColumnRenamed("vec_id", "query_id"), "queries"
        )
        # Only the first k identical vectors can rank; keep one extra in case of a self-match.
        corpus = top_per_key(
            _clean_vectors(corpus), ["vector"], ["vec_id"], self.k + 1, "copy"
        )
        grid = _Grid.of(queries, stage(corpus.drop("copy"), "rows"), self)

        cutoffs = stage(self._cutoffs(grid, queries), "cutoffs")
        candidates = grid.over_lists(
            queries.join(cutoffs, "query_id"), self._above_threshold
        )
        top_k = self._best(grid.look_up(queries, candidates, self._exact_scores))
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _cutoffs(self, grid: "_Grid", queries: DataFrame) -> DataFrame:
        """Compute each query's per-list thresholds and the largest vec_id that can win a tie.

        Partial scores have no natural zero, so each list uses its own k-th score as a baseline.
        The same offset is added to every baseline so that the thresholds sum to at most the cutoff.
        """
        depth = 16 * self.k
        local_top_entries = partial(
            self._local_best, depth=max(self.k, -(-depth // grid.row_blocks))
        )
        top_entries = grid.over_lists(queries, local_top_entries)
        top_entries = stage(self._best(top_entries, "list", count=depth), "heads")
        baselines = (
            top_entries.filter(F.col("rank") <= self.k)
            .groupBy("query_id")
            .agg(F.array(*map(_min_score_in_list, range(self.lists))).alias("levels"))
        )
        cutoffs = self._best(
            grid.look_up(queries, top_entries, self._exact_scores)
        ).groupBy("query_id")
        cutoffs = cutoffs.agg(
            F.min("score").alias("cutoff"), F.max_by("vec_id", "rank").alias("last_id")
        )
        excess = F.col("cutoff") - sum(F.col("levels")[n] for n in range(self.lists))
        offset = F.call_function(
            "div", excess - F.pmod(excess, self.lists), F.lit(self.lists)
        )
        thresholds = F.transform("levels", lambda baseline: baseline + offset).alias(
            "thresholds"
        )
        return baselines.join(cutoffs, "query_id").select(
            "query_id", "last_id", thresholds
        )

    def _best(
        self, entries: DataFrame, *keys: str, count: int | None = None
    ) -> DataFrame:
        order_by = [F.desc("score"), F.asc("vec_id")]
        return top_per_key(
            entries, ["query_id", *keys], order_by, count or self.k, "rank"
        )

    def _local_best(
        self, queries: pa.Table, corpus: pa.Table, depth: int
    ) -> Iterator[tuple]:
        def build_mask(scores: np.ndarray, *_: object) -> np.ndarray:
            count = min(depth, scores.shape[1])
            mask = np.zeros(scores.shape, bool)
            top_indices = np.argpartition(scores, -count, axis=1)[:, -count:]
            np.put_along_axis(mask, top_indices, True, axis=1)
            # Also emit the first k + 1 rows so that a list of tied scores yields the lowest IDs.
            mask[:, : self.k + 1] = True
            return mask

        return self._entries(queries, corpus, build_mask)

    def _above_threshold(self, queries: pa.Table, corpus: pa.Table) -> Iterator[tuple]:
        def build_mask(
            scores: np.ndarray, chunk: pa.Table, vec_ids: np.ndarray
        ) -> np.ndarray:
            threshold = _to_padded_matrix(chunk["thresholds"], self.lists)[
                :, [chunk["list"][0].as_py()]
            ]
            can_win_tie = vec_ids <= chunk["last_id"].to_numpy()[:, np.newaxis]
            return (scores > threshold) | ((scores == threshold) & can_win_tie)

        return self._entries(queries, corpus, build_mask)

    def _entries(
        self, queries: pa.Table, corpus: pa.Table, build_mask: Callable[..., np.ndarray]
    ) -> Iterator[tuple]:
        """Score one tile of one list and yield the entries selected by ``build_mask``."""
        width = _max_vector_length(queries, corpus)
        vec_ids = corpus["vec_id"].to_numpy()
        vectors = _to_padded_matrix(corpus["vector"], width)
        chunk_size = max(1, _PAIRS_PER_CHUNK // len(corpus))
        for start in range(0, len(queries), chunk_size):
            chunk = queries.slice(start, chunk_size)
            query_ids = chunk["query_id"].to_numpy()
            self_match_mask = (query_ids[:, np.newaxis] == vec_ids) & self.skip_own
            scores = _exact_inner_products(
                _to_padded_matrix(chunk["vector"], width), vectors, self_match_mask
            )
            query_indices, row_indices = np.nonzero(
                build_mask(scores, chunk, vec_ids) & (scores != _EXCLUDED)
            )
            yield query_ids[query_indices], vec_ids[row_indices], chunk[
                "list"
            ].to_numpy()[query_indices], scores[query_indices, row_indices]

    def _exact_scores(self, queries: pa.Table, corpus: pa.Table) -> Iterator[tuple]:
        """Yield the top k full scores among each query's candidates (``wanted``) in this block."""
        width = _max_vector_length(queries, corpus)
        vec_ids = corpus["vec_id"].to_numpy()
        vectors = _to_padded_matrix(corpus["vector"], width)
        query_columns = (
            queries["query_id"].to_numpy(),
            _to_padded_matrix(queries["vector"], width),
            queries["wanted"],
        )
        for query_id, vector, candidate_ids in zip(*query_columns):
            row_indices = np.searchsorted(vec_ids, candidate_ids.values.to_numpy())
            (scores,) = _exact_inner_products(vector[np.newaxis], vectors[row_indices])
            top_indices = np.lexsort((row_indices, -scores))[: self.k]
            yield np.full(len(top_indices), query_id), vec_ids[
                row_indices[top_indices]
            ], np.zeros_like(top_indices), scores[top_indices]


@dataclass(frozen=True)
class _Grid:
    """The corpus rows and the block layout used to partition the search into tiles."""

    rows: DataFrame
    query_blocks: int
    row_blocks: int
    lists: int
    list_width: int

    @classmethod
    def of(cls, queries: DataFrame, corpus: DataFrame, search: TopKSearch) -> "_Grid":
        count, width = corpus.agg(F.count("*"), F.max(F.size("vector"))).first()
        return cls(
            corpus,
            query_blocks=1 + queries.count() // search.queries_per_block,
            row_blocks=1 + count // search.rows_per_block,
            lists=search.lists,
            list_width=-(-(width or 1) // search.lists),
        )

    def over_lists(self, queries: DataFrame, func: Callable) -> DataFrame:
        """Apply ``func`` to every tile of every list, slicing vectors to that list's dimensions."""

        def slice_vectors(df: DataFrame) -> DataFrame:
            start = F.col("list").cast("int") * self.list_width + 1
            subvector = F.slice("vector", start, self.list_width)
            return df.withColumn("list", _explode_range(self.lists)).withColumn(
                "vector", subvector
            )

        queries = slice_vectors(queries).withColumn(
            "row_block", _explode_range(self.row_blocks)
        )
        return self._over_tiles(queries, slice_vectors(self.rows), func, "list")

    def look_up(
        self, queries: DataFrame, entries: DataFrame, func: Callable
    ) -> DataFrame:
        """Apply ``func`` to the tiles holding each query's entries, with their IDs in ``wanted``."""
        row_block = _block_id("vec_id", self.row_blocks).alias("row_block")
        candidates = entries.groupBy("query_id", row_block).agg(
            F.collect_set("vec_id").alias("wanted")
        )
        return self._over_tiles(candidates.join(queries, "query_id"), self.rows, func)

    def _over_tiles(
        self, queries: DataFrame, corpus: DataFrame, func: Callable, *keys: str
    ) -> DataFrame:
        def process_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
            results = [[np.zeros(0, np.int64)] * 4]
            if len(tile_queries) and len(tile_rows):
                results += func(tile_queries, tile_rows.sort_by("vec_id"))
            columns = list(map(np.concatenate, zip(*results)))
            return pa.table(columns, ["query_id", "vec_id", "list", "score"])

        tile_keys = ["query_block", "row_block", *keys]
        queries = queries.withColumn(
            "query_block", _block_id("query_id", self.query_blocks)
        )
        corpus = corpus.withColumn("row_block", _block_id("vec_id", self.row_blocks))
        corpus = corpus.withColumn("query_block", _explode_range(self.query_blocks))
        return (
            queries.groupBy(*tile_keys)
            .cogroup(corpus.groupBy(*tile_keys))
            .applyInArrow(process_tile, _ENTRY_SCHEMA)
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda value: value.isNotNull()
    )
    return keep_first(df.filter(is_valid), ["vec_id"], ["vector"])


def _min_score_in_list(number: int) -> Column:
    return F.min(F.when(F.col("list") == number, F.col("score")))


def _block_id(id_column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(num_blocks))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))


def _max_vector_length(*tables: pa.Table) -> int:
    return max(
        pc.max(pc.list_value_length(table["vector"])).as_py() for table in tables
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with one row per list."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[arrays.parent_indices(lengths), arrays.concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _exact_inner_products(
    queries: np.ndarray, corpus: np.ndarray, exclude_mask: np.ndarray | bool = False
) -> np.ndarray:
    """Compute all pairwise inner products exactly.

    Uses doubles where possible, since they are much faster and exact while sums stay below 2 ** 53.
    """
    left = queries.astype(float)
    right = corpus.T.astype(float)
    float_scores = left @ right
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * len(right)
        < 2.0**53
    ):
        scores = float_scores.astype(np.int64)
    else:
        scores = queries @ corpus.T
        # Integer overflow wraps by multiples of 2 ** 64, far more than the floating-point error.
        if np.any(
            np.abs(float_scores - scores) > 2.0**63, where=np.logical_not(exclude_mask)
        ):
            raise OverflowError(
                "An inner product does not fit 64 bits; use a smaller scale."
            )
    np.copyto(scores, _EXCLUDED, where=exclude_mask)
    return scores
