"""Near-duplicate clustering: find edges between texts from their signatures and compute each cluster's ``root``.

Each distinct text is a *node*. Nodes whose signatures match on a full band share an LSH *bucket*. Texts are verified in
bounded-size *candidate groups* (the ``trial`` column), which emit only the edges that merge clusters. Candidate pairs
are never materialized.

1. Assign each node to one candidate group, along with the smallest node it shares a bucket with. This takes linear
   time and merges almost all members of a large set of near duplicates.
2. Split buckets that still contain multiple clusters into tiles, which cover every pair except those within the
   bucket's largest cluster. Signatures determine which members of a tile go on to a second round of verification.
3. Handle *oversized buckets* separately: they have too many clusters to tile, for example when texts share a passage.
   Shingle counts rule out members with too much unique text to have an edge. Only the rest repeat steps 1 and 2.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.kernels.arrays import iter_groups
from aislewise.llm.kernels.probminhash import (
    CHECK_TYPE,
    find_spanning_edges,
    find_candidate_members,
    explode_shingle_weights,
)
from aislewise.operators.joins import lookup_join
from aislewise.operators.neighbourhoods import connected_components
from aislewise.sources.scratch import (
    SizedDataFrame,
    materialize,
    materialize_with_size,
    write_scratch_table,
)

_SCREENING_STD_ERRORS = 5
_BOUND_TOLERANCE = 1e-6
_MEMBER_COLUMNS = ("bucket", "band", "node", "load")


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity and partitioning settings for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    """Minimum probability Jaccard similarity for an edge between two texts, with shingles weighted by count."""
    bands: int = 32
    band_size: int = 6
    """With the defaults, a pair at the threshold shares a band with probability 0.99994."""
    block_bytes: int = 2 << 20
    """Approximate maximum bytes of text per block of a candidate group or tile."""
    block_members: int = 256
    """Approximate maximum number of nodes per block."""
    crowd_blocks: int = 8
    """A bucket with more blocks than this outside its largest cluster is oversized. Affects performance, not results."""

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.bands,
            self.band_size,
            self.block_bytes,
            self.block_members,
        )
        if min(sizes) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def signature_size(self) -> int:
        return self.bands * self.band_size

    @property
    def min_agreement(self) -> float:
        """Minimum signature agreement for two texts to be compared: five standard errors below the threshold."""
        return self.threshold - _SCREENING_STD_ERRORS * sqrt(
            self.threshold * (1 - self.threshold) / self.signature_size
        )


def find_roots(
    nodes: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> SizedDataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its cluster. Roots have no row of their own.

    ``nodes`` must have ``signature``, ``checks`` and ``load`` (the fraction of a block the node occupies). ``texts``
    provides each node's ``text`` and is scanned once: only texts that share a bucket are stored for verification.
    """
    members = write_scratch_table(_find_candidate_buckets(nodes, config))
    texts = _get_member_texts(members, texts)
    roots = _compute_component_roots(
        _verify_candidates(
            _group_candidates_by_anchor(members).withColumn("root", F.col("node")),
            texts,
            config,
        )
    )

    unresolved = write_scratch_table(_find_multi_cluster_buckets(members, roots))
    is_oversized = F.col("other_blocks") > config.crowd_blocks
    oversized_buckets = unresolved.filter(is_oversized)
    deferred = materialize_with_size(
        oversized_buckets.groupBy("node").agg(
            F.collect_list("band").alias("deferred_bands")
        )
    )
    regular_buckets = lookup_join(
        unresolved.filter(~is_oversized), deferred, "node", "left", is_even=True
    )
    roots = _merged(
        roots, _group_candidates_by_tile(regular_buckets, nodes, config), texts, config
    )
    if not deferred.row_count:
        return roots

    texts = _get_member_texts(oversized_buckets, texts)
    linkable = write_scratch_table(
        _filter_linkable_members(
            oversized_buckets,
            _compute_cross_cluster_overlap(_with_roots(texts, roots), config),
            config,
        )
    )
    roots = _merged(roots, _group_candidates_by_anchor(linkable), texts, config)
    remaining = _find_multi_cluster_buckets(linkable, roots).withColumn(
        "deferred_bands", F.lit(None).cast("array<int>")
    )
    return _merged(
        roots, _group_candidates_by_tile(remaining, nodes, config), texts, config
    )


def _find_candidate_buckets(nodes: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return the members of buckets with more than one node, with each bucket's smallest node as ``anchor``."""
    node_bands = nodes.withColumn("band", F.explode(F.lit(list(range(config.bands)))))
    widths = {"signature": config.band_size, "checks": CHECK_TYPE.itemsize}
    band_slices = (
        F.substring(name, F.col("band") * width + 1, F.lit(width))
        for name, width in widths.items()
    )
    members = node_bands.withColumn("bucket", F.xxhash64("band", *band_slices)).select(
        *_MEMBER_COLUMNS
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.count("*").alias("size")
    )
    return lookup_join(
        members, buckets.filter("size > 1").drop("size"), "bucket", salt_by="node"
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return write_scratch_table(
        lookup_join(
            texts, members.select("node").distinct(), "node", "left_semi", is_even=True
        )
    )


def _group_candidates_by_anchor(members: DataFrame) -> DataFrame:
    """Partition nodes with the same smallest anchor into candidate groups, and add the anchor to each group."""
    candidates = (
        members.filter("anchor != node")
        .groupBy("node", "load")
        .agg(F.min("anchor").alias("anchor"))
    )
    candidates = materialize(candidates)
    block_counts = candidates.groupBy("anchor").agg(
        F.ceil(F.sum("load")).alias("blocks")
    )
    group_id = F.xxhash64("anchor", F.pmod("node", "blocks")).alias("trial")
    assignments = lookup_join(
        candidates, block_counts, "anchor", salt_by="node"
    ).select(group_id, F.explode(F.array("node", "anchor")))
    return assignments.toDF("trial", "node").distinct()


def _find_multi_cluster_buckets(members: DataFrame, roots: SizedDataFrame) -> DataFrame:
    """Return the members of multi-cluster buckets, with block counts for the largest cluster (by load) and the rest."""
    clustered_members = _with_roots(members.select(*_MEMBER_COLUMNS), roots)
    clusters = clustered_members.groupBy("bucket", "root").agg(
        F.sum("load").alias("load")
    )
    largest_cluster = F.max(F.struct("load", "root"))
    buckets = clusters.groupBy("bucket").agg(
        F.count("*").alias("classes"),
        largest_cluster.root.alias("main_root"),
        F.ceil(largest_cluster.load).alias("main_blocks"),
        F.ceil(F.sum("load") - largest_cluster.load).alias("other_blocks"),
    )
    return lookup_join(
        clustered_members,
        buckets.filter("classes > 1").drop("classes"),
        "bucket",
        salt_by="node",
    )


def _assign_tiles(bucket_members: DataFrame) -> DataFrame:
    """Replicate each member to every tile (``row``, ``column``) that includes its block.

    The bucket's largest cluster occupies the last blocks, which are never paired with each other.
    """
    block_expr = "if(root = main_root, other_blocks + pmod(node, main_blocks), pmod(node, other_blocks))"
    partners_expr = (
        "sequence(0, other_blocks - 1 + if(root = main_root, 0, main_blocks))"
    )
    block_pairs = bucket_members.selectExpr(
        "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
    )
    tile_coords = {
        "row": F.least("block", "partner"),
        "column": F.greatest("block", "partner"),
    }
    return block_pairs.filter("block != partner").withColumns(tile_coords)


def _group_candidates_by_tile(
    bucket_members: DataFrame, nodes: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Build one candidate group per tile from the members whose signatures suggest an edge to another cluster."""
    band_size = config.band_size
    min_agreement = config.min_agreement

    def filter_by_signature(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = [
                find_candidate_members(tile, members, band_size, min_agreement)
                for tile, members in iter_groups(batch)
            ]
            yield pa.record_batch(
                {
                    "trial": batch["trial"],
                    "nodes": pa.array(candidates, pa.list_(pa.int64())),
                }
            )

    tile_keys = ("bucket", "band", "row", "column")
    member = F.struct("node", "root", "block", "signature", "checks", "deferred_bands")
    member_signatures = bucket_members.join(
        nodes.select("node", "signature", "checks").hint("merge"), "node"
    )
    tiles = (
        _assign_tiles(member_signatures)
        .groupBy(*tile_keys)
        .agg(F.collect_list(member).alias("members"))
    )
    groups = tiles.withColumn("trial", F.xxhash64(*tile_keys)).mapInArrow(
        filter_by_signature, "trial bigint, nodes array<bigint>"
    )
    return groups.select("trial", F.explode("nodes").alias("node"))


def _compute_cross_cluster_overlap(
    texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return each node's ``root`` and ``share``, the fraction of its weight on shingles also found in another cluster."""
    shingle_words = config.shingle_words
    schema = "node bigint, root bigint, shingle bigint, share double"
    node_texts = texts.select("node", "root", "text")
    shingles = write_scratch_table(
        node_texts.mapInArrow(
            lambda batches: explode_shingle_weights(batches, shingle_words), schema
        )
    )
    overlap_flags = shingles.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("is_open")
    )
    shared_shingles = lookup_join(
        shingles,
        overlap_flags.filter("is_open").select("shingle"),
        "shingle",
        "left_semi",
        salt_by="node",
    )
    return shared_shingles.groupBy("node", "root").agg(F.sum("share").alias("share"))


def _filter_linkable_members(
    oversized_buckets: DataFrame, overlaps: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Keep members that can still gain an edge. The one with the most overlap is the ``anchor`` for other clusters.

    If two texts share fractions a and b of their weight, their similarity is at most ``1 / (1/a + 1/b - 1)``.
    """
    min_similarity = config.threshold - _BOUND_TOLERANCE
    members = lookup_join(
        oversized_buckets.select(*_MEMBER_COLUMNS),
        overlaps.filter(F.col("share") >= min_similarity),
        "node",
        is_even=True,
    )
    anchors = members.groupBy("bucket").agg(
        F.max(F.struct("share", "node", "root")).alias("top")
    )
    anchors = anchors.selectExpr(
        "bucket",
        "top.share AS top_share",
        "top.node AS top_node",
        "top.root AS top_root",
    )
    members_with_anchor = lookup_join(members, anchors, "bucket", salt_by="node")
    linkable = members_with_anchor.filter(
        F.expr("1 / (1 / share + 1 / least(top_share, 1) - 1)") >= min_similarity
    )
    return linkable.select(
        *_MEMBER_COLUMNS, F.expr("if(root = top_root, node, top_node) AS anchor")
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Compute exact similarities within each candidate group and return the confirmed edges between clusters."""
    shingle_words = config.shingle_words
    threshold = config.threshold

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_type = pa.struct({"node": pa.int64(), "root": pa.int64()})
        for batch in batches:
            edges = [
                edge
                for _, members in iter_groups(batch)
                for edge in find_spanning_edges(members, shingle_words, threshold)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(edges, edge_type))

    candidate_texts = lookup_join(texts, assignments, "node", is_even=True)
    groups = candidate_texts.groupBy("trial").agg(
        F.collect_set(F.struct("root", "text")).alias("members")
    )
    return groups.mapInArrow(verify, "node bigint, root bigint")


def _merged(
    roots: SizedDataFrame,
    assignments: DataFrame,
    texts: DataFrame,
    config: NearDedupConfig,
) -> SizedDataFrame:
    """Verify additional candidate groups, merge the clusters they connect, and return the updated roots."""
    edges = materialize_with_size(
        _verify_candidates(_with_roots(assignments, roots), texts, config)
    )
    return (
        _compute_component_roots(roots.rows.union(edges.rows))
        if edges.row_count
        else roots
    )


def _compute_component_roots(edges: DataFrame) -> SizedDataFrame:
    return materialize_with_size(connected_components(edges).toDF("node", "root"))


def _with_roots(df: DataFrame, roots: SizedDataFrame) -> DataFrame:
    return lookup_join(df, roots, "node", "left", is_even=True).withColumn(
        "root", F.coalesce("root", "node")
    )
