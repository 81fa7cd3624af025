"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Identical texts are first deduplicated into one node, so a group of exact duplicates costs no more than one document.
``near_links`` then groups the nodes into clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.frames import with_kernel_columns, left_join_lookup
from aislewise.llm.kernels.probminhash import compute_signatures
from aislewise.llm.near_links import NearDedupConfig, find_roots
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import write_scratch_table

DEFAULT_CONFIG = NearDedupConfig()


def find_duplicate_clusters(
    docs: DataFrame, config: NearDedupConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Assign each input row to a duplicate cluster, returning ``doc_id``, ``class_id`` and ``class_size``.

    A cluster is a connected component of the similarity graph, identified by its smallest ``doc_id``. Words are split
    on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size is treated as a single shingle, so
    all null, empty and blank texts form one cluster. Texts are never truncated, and exact duplicates are detected by a
    64-bit hash.

    Repeated rows count as duplicates, a row with a null id is assigned to its text's cluster, and other columns are
    ignored. Empty input returns no rows.
    """
    clustered = _with_clusters(docs.select("doc_id", "text"), config)
    cluster_id = F.coalesce("class_id", "row.doc_id")
    cluster_size = F.coalesce("class_size", F.lit(1))
    return clustered.select(
        "row.doc_id", cluster_id.alias("class_id"), cluster_size.alias("class_size")
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep the full row with the smallest id per ``find_duplicate_clusters`` cluster, breaking ties arbitrarily."""
    is_singleton = F.isnull("root")
    deduped = _with_clusters(docs, config).filter(
        is_singleton | F.col("class_id").eqNullSafe(F.col("row.doc_id"))
    )
    # Breaking ties requires a second scan of the texts, and ties only occur with duplicate ids.
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        deduped = deduped.filter(is_singleton).union(
            deduped.filter(~is_singleton).dropDuplicates(["root"])
        )
    return deduped.select("row.*")


def _with_clusters(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return each document as ``row``, with its cluster's ``root``, ``class_id`` and ``class_size`` (null for singletons)."""
    nodes = write_scratch_table(_build_nodes(docs, config))
    roots = find_roots(
        nodes,
        docs.select(F.xxhash64("doc_id", F.xxhash64("text")).alias("node"), "text"),
        config,
    )
    clustered_nodes = lookup_join(
        nodes.select("node", "text_key", "first_id", "copies"),
        roots,
        "node",
        "left",
        is_even=True,
    )
    clustered_nodes = clustered_nodes.withColumn("root", F.coalesce("root", "node"))

    clusters = clustered_nodes.groupBy("root").agg(
        F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    duplicates = lookup_join(
        clustered_nodes, clusters.filter("class_size > 1"), "root", salt_by="node"
    )
    duplicates = duplicates.select("text_key", "root", "class_id", "class_size")
    return left_join_lookup(
        docs, duplicates, {"text_key": F.xxhash64("text")}, salt=F.col("doc_id")
    )


def _build_nodes(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return one row per distinct text. ``node`` identifies its first document; ``load`` is its fraction of a block."""
    texts = docs.select("doc_id", "text")
    signature_params = (config.shingle_words, config.bands, config.band_size)
    signatures = with_kernel_columns(
        texts,
        "signature binary, checks binary",
        lambda column: compute_signatures(column, *signature_params),
        "text",
    )
    load = F.least(
        F.greatest(
            F.octet_length("text") / config.block_bytes, F.lit(1 / config.block_members)
        ),
        F.lit(1),
    )
    grouped_by_text = signatures.groupBy(
        F.xxhash64("text").alias("text_key"), load.alias("load"), "signature", "checks"
    )
    nodes = grouped_by_text.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    return nodes.withColumn("node", F.xxhash64("first_id", "text_key"))
