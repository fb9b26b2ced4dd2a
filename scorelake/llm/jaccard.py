"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A single tree over the whole corpus would neither fit in a task nor prune well. A blocking step
therefore assigns documents to neighborhoods such that every similar pair shares at least one, and
neighborhoods are partitioned into cells of bounded size. In each cell, an R-tree generates
candidate pairs, which are verified against their shingle sets. Documents with identical sets are
deduplicated before the join, keeping the first.

A large neighborhood is either a cluster of near-duplicates or a group of documents that only share
boilerplate. The former is connected by a few randomly assigned cells, after which its remaining
pairs can be skipped. The latter is split by regrouping its members on their rarest shingles.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.names import exact_column
from scorelake.llm.arrays import parent_indices
from scorelake.llm.postings import filter_seen_in_other_docs, make_postings
from scorelake.llm.rtree import RTree, count_vectors
from scorelake.llm.shingles import ShingleSets
from scorelake.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_texts,
    slice_batches,
)
from scorelake.operators.components import connected_components
from scorelake.operators.dedupe import keep_first
from scorelake.operators.joins import lookup_join
from scorelake.sources.scratch import stage

# Minimum weight of a document, in shingles. This also bounds the number of rows per cell.
_MIN_WEIGHT = 256
# Replicating a neighborhood's texts to more cells than this would cost more than counting shingles.
_MAX_QUERY_PARTS = 16
_MIN_DIMENSIONS, _MAX_DIMENSIONS = 32, 1024
_LINKS_PER_BATCH = 10_000

# Bit flags for a document's role in a cell: query side, index side or both.
_SEARCHES, _IS_INDEXED = 1, 2


class _Member(NamedTuple):
    cell: tuple
    doc_id: int
    component: int
    role: int
    shingles: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Rows with null or blank text, or a null doc_id,
    never match. Rows that share a doc_id are treated as one document with the links of all its
    texts. Texts are never truncated, other columns are ignored, and empty input produces no rows.
    ``cell_shingles`` is the approximate number of shingles per tree; it does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    cell_shingles: int = 1 << 16

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles and component_id (the smallest connected doc_id) for each row.

        Pairs that are already connected are not compared, so the cost of a large cluster of
        near-duplicates is roughly linear in its size.
        """
        sets, neighbors, texts = self._prepare(docs)
        duplicates = sets.filter(F.col("doc_id") != F.col("first")).select(
            "first", "doc_id"
        )
        links = self._links(_sample_cells(neighbors), texts, spanning=True).union(
            duplicates
        )
        components = _find_connected_components(links)
        remaining = self._remaining_cells(neighbors, components, texts)
        result = _with_component(sets.select("doc_id", "n_shingles"), components)
        if not remaining.isEmpty():
            merged = _find_connected_components(
                self._links(remaining, texts, spanning=True)
            )
            merged = merged.toDF("component", "merged")
            result = lookup_join(result, merged, ["component"], spread_by=["doc_id"])
            result = result.withColumn("component", F.coalesce("merged", "component"))
        return result.select(
            "doc_id", "n_shingles", F.col("component").alias("component_id")
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links (doc_id, other_id) between distinct sets, and a document-to-set mapping.

        Each set is identified by its smallest doc_id, stored in the mapping's ``first`` column.
        """
        sets, neighbors, texts = self._prepare(docs)
        empty_components = sets.select(
            "doc_id", F.col("doc_id").alias("component")
        ).limit(0)
        unsplit_cells = _sample_cells(neighbors.filter(F.col("parts") == 1))
        cells = unsplit_cells.unionByName(
            self._remaining_cells(neighbors, empty_components, texts)
        )
        return self._links(cells, texts, spanning=False).distinct(), sets.select(
            "doc_id", "first"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the first row of each group, ordered by doc_id and then text, with all columns."""
        groups = self.groups(docs)
        duplicates = groups.filter(F.col("component_id") < F.col("doc_id")).select(
            "doc_id"
        )
        rows = docs.select(
            "doc_id", F.struct(*map(exact_column, docs.columns)).alias("row")
        )
        canonical = rows.filter(F.col("doc_id").isNotNull()).join(
            duplicates, "doc_id", "left_anti"
        )
        deduplicated = keep_first(canonical, ["doc_id"], ["row.text"]).select("row.*")
        return deduplicated.union(docs.filter(F.col("doc_id").isNull()))

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's shingle set summary, the neighborhood members, and their texts."""
        docs = docs.select(F.col("doc_id").cast("bigint"), "text")
        sets = self._sets(docs)
        neighbors = self._neighborhoods(docs, sets)
        texts = stage(
            docs.join(neighbors.select("doc_id"), "doc_id", "left_semi"), "texts"
        )
        return sets, neighbors, texts

    def _sets(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_shingles and ``first`` (smallest doc_id with the same non-empty set)."""

        def fingerprint(batch: pa.RecordBatch) -> Columns:
            sets = ShingleSets.of(batch["text"], self.shingle_words)
            return {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "set": sets.fingerprints(),
            }

        sets = map_texts(
            docs, fingerprint, "doc_id bigint, n_shingles bigint, set binary"
        )
        sets = stage(sets, "sets")
        by_set = sets.filter(F.col("n_shingles") > 0).groupBy("set")
        by_set = by_set.agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        )
        sets = lookup_join(
            sets, by_set.filter(F.col("copies") > 1), ["set"], spread_by=["doc_id"]
        )
        canonical_id = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")
        )
        return stage(
            sets.select("doc_id", "n_shingles", canonical_id.alias("first")), "sets"
        )

    def _neighborhoods(self, docs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return hub, doc_id, weight and ``parts`` (the neighborhood's partition count)."""

        def compute_signatures(batch: pa.RecordBatch) -> Columns:
            rows, keys = ShingleSets.of(batch["text"], self.shingle_words).signatures(
                self._ratio
            )
            return {
                "key": keys.view(np.int64),
                "doc_id": batch["doc_id"].to_numpy()[rows],
            }

        sorted_docs = docs.filter(F.col("doc_id").isNotNull()).sortWithinPartitions(
            "doc_id", "text"
        )
        postings = filter_seen_in_other_docs(
            make_postings(sorted_docs, compute_signatures, "key bigint, doc_id bigint")
        )
        canonical = sets.filter(F.col("doc_id") == F.col("first")).drop("first")
        members = _assign_hubs(
            postings.join(canonical, "doc_id").withColumn("leads", F.lit(True))
        )
        part_counts = members.groupBy("hub").agg(
            self._parts(F.sum("weight")).alias("parts")
        )
        return stage(
            lookup_join(members, part_counts, ["hub"], spread_by=["doc_id"]),
            "neighbors",
        )

    def _remaining_cells(
        self, neighbors: DataFrame, components: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """In each split neighborhood, pair members outside the main component with all members."""
        members = self._divided(
            neighbors.filter(F.col("parts") > 1).drop("parts"), components
        )
        is_oversized = F.col("query_parts") > _MAX_QUERY_PARTS
        if not (oversized := members.filter(is_oversized)).isEmpty():
            regrouped = _assign_hubs(
                self._rarest_shingles(texts.join(oversized, "doc_id", "semi"))
            )
            within_limit = members.filter(~is_oversized).select(*regrouped.columns)
            members = self._divided(
                within_limit.union(regrouped).distinct(), components
            )
        return _build_tiles(
            members.withColumn("searches", F.col("component") != F.col("main"))
        )

    def _divided(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return multi-component neighborhoods with the ``main`` component and partition counts."""
        members = _with_component(members, components)
        weights = members.groupBy("hub", "component").agg(
            F.sum("weight").alias("weight")
        )
        hub_stats = weights.groupBy("hub").agg(
            F.max(F.struct("weight", "component"))["component"].alias("main"),
            self._parts(F.sum("weight")).alias("parts"),
            self._parts(F.sum("weight") - F.max("weight")).alias("query_parts"),
        )
        hub_stats = stage(hub_stats.filter(F.col("query_parts") > 0), "mains")
        joined = lookup_join(
            members, hub_stats, ["hub"], spread_by=["doc_id"], how="inner"
        )
        return stage(joined, "divided")

    def _rarest_shingles(self, texts: DataFrame) -> DataFrame:
        """Return enough of each text's rarest shingles, as ``key``, that similar texts share one.

        This is prefix filtering: in order of rarity, only unshared shingles precede the first one
        that two sets share. The smaller set has fewer of those, so a shingle only counts if it
        falls within a shorter prefix (``leads``) of at least one set.
        """

        def explode_shingles(batch: pa.RecordBatch) -> Columns:
            sets = ShingleSets.of(batch["text"], self.shingle_words)
            rows = parent_indices(sets.sizes)
            id_cols = {
                "doc_id": batch["doc_id"].take(rows),
                "set": sets.fingerprints().take(rows),
            }
            return {
                **id_cols,
                "n_shingles": sets.sizes[rows],
                "key": sets.hashes.view(np.int64),
            }

        schema = "doc_id bigint, set binary, n_shingles bigint, key bigint"
        shingles = stage(map_texts(texts, explode_shingles, schema), "shingles")
        counts = shingles.groupBy("key").count()
        rarity_window = Window.partitionBy("doc_id", "set").orderBy("count", "key")
        ranked = lookup_join(shingles, counts, ["key"], spread_by=["doc_id"])
        ranked = ranked.withColumn(
            "rarer", F.dense_rank().over(rarity_window).cast("bigint") - 1
        )
        numerator, denominator = self._ratio.as_integer_ratio()
        slack = F.col("n_shingles") * (denominator - numerator)
        prefixes = ranked.filter(F.col("rarer") * denominator <= slack)
        return prefixes.withColumn(
            "leads", F.col("rarer") * (denominator + numerator) <= slack
        )

    def _parts(self, weight: Column) -> Column:
        return F.ceil(weight / self.cell_shingles)

    def _links(self, cells: DataFrame, texts: DataFrame, spanning: bool) -> DataFrame:
        """Return links between components in each cell; only a spanning forest if ``spanning``."""

        def find_links(batches: Batches) -> Iterator[Columns]:
            by_cell = groupby(self._members(batches), attrgetter("cell"))
            links = (
                pair
                for _, cell in by_cell
                for pair in self._join_cell(list(cell), spanning)
            )
            for link_batch in batched(links, _LINKS_PER_BATCH):
                yield dict(zip(("doc_id", "other_id"), zip(*link_batch)))

        members = cells.join(texts, "doc_id").repartition("cell")
        members = members.sortWithinPartitions("cell", "doc_id", "role", "text")
        return map_partitions(members, find_links, "doc_id bigint, other_id bigint")

    def _members(self, batches: Batches) -> Iterator[_Member]:
        for batch in slice_batches(batches):
            columns = [batch[name].to_pylist() for name in _Member._fields[:-1]]
            sets = ShingleSets.of(batch["text"], self.shingle_words)
            yield from map(_Member, *columns, sets.split())

    def _join_cell(
        self, members: Sequence[_Member], spanning: bool
    ) -> Iterator[list[int]]:
        ratio = self._ratio
        sets = [member.shingles for member in members]
        roles = np.array([member.role for member in members])
        labels = np.array([member.component for member in members])
        # Use several dimensions per shingle that may differ, so that few differences cancel out.
        dimensions = int(4 * (1 - self.threshold) * sum(map(len, sets)) / len(sets))
        points = count_vectors(
            sets, min(max(dimensions, _MIN_DIMENSIONS), _MAX_DIMENSIONS)
        )
        tree = RTree.of(points, np.flatnonzero(roles & _IS_INDEXED))
        for queries, candidates in tree.search(
            points, np.flatnonzero(roles & _SEARCHES), ratio
        ):
            is_reverse_pair = (roles[queries] == roles[candidates]) & (
                queries > candidates
            )
            needs_check = (labels[queries] != labels[candidates]) & ~is_reverse_pair
            for left, right in zip(
                queries[needs_check].tolist(), candidates[needs_check].tolist()
            ):
                if labels[left] != labels[right] and _are_similar(
                    sets[left], sets[right], ratio
                ):
                    yield sorted([members[left].component, members[right].component])
                    if spanning:
                        labels[labels == labels[right]] = labels[left]


def _are_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    intersection = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    union = len(left) + len(right) - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def _assign_hubs(postings: DataFrame) -> DataFrame:
    """Return hub, doc_id and weight, where a key's hub is its smallest doc_id with ``leads`` set.

    Near-duplicates share many keys but few hubs, which limits how often each text is replicated.
    """
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
    postings = stage(postings.select("key", "doc_id", "leads", weight), "holders")
    hub = F.min(F.when(F.col("leads"), F.col("doc_id"))).alias("hub")
    hubs = postings.groupBy("key").agg(hub, F.count("*").alias("held"))
    hubs = hubs.filter(F.isnotnull("hub") & (F.col("held") > 1))
    members = lookup_join(postings, hubs, ["key"], spread_by=["doc_id"], how="inner")
    return stage(members.select("hub", "doc_id", "weight").distinct(), "neighbors")


def _hash_bucket(count_col: str, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "hub", *salt_cols), count_col)


def _sample_cells(neighbors: DataFrame) -> DataFrame:
    """Use one cell per small neighborhood; hash-partition large ones twice so cells overlap."""
    salt = F.explode(F.sequence(F.lit(1), F.least("parts", F.lit(2))))
    return neighbors.withColumn("deal", salt).select(
        F.array("hub", "deal", _hash_bucket("parts", "deal")).alias("cell"),
        "doc_id",
        F.col("doc_id").alias("component"),
        F.lit(_SEARCHES | _IS_INDEXED).alias("role"),
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Build one cell per (query partition, index partition) pair. All members are indexed."""

    def assign_cell(role: int, query_part: Column, part: Column) -> Column:
        return F.struct(
            F.array("hub", query_part, part).alias("cell"), F.lit(role).alias("role")
        )

    def part_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    query_bucket = _hash_bucket("query_parts")
    index_bucket = _hash_bucket("parts")
    index_cells = F.transform(
        part_ids("query_parts"), lambda i: assign_cell(_IS_INDEXED, i, index_bucket)
    )
    query_cells = F.transform(
        part_ids("parts"), lambda i: assign_cell(_SEARCHES, query_bucket, i)
    )
    cells = F.when(F.col("searches"), F.concat(index_cells, query_cells)).otherwise(
        index_cells
    )
    return members.select("doc_id", "component", F.inline(cells))


def _find_connected_components(links: DataFrame) -> DataFrame:
    components = connected_components(links, "doc_id", "other_id")
    return stage(
        components.select(F.col("node").alias("doc_id"), "component"), "components"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))
