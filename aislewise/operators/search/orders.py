"""Approximate top-k dot-product search over sparse vectors, given as postings (``id``, ``key``, ``weight``).

Each *ordering* assigns keys random priorities that favour higher weights, as in weighted MinHash, and sorts the vectors
by their signature: their keys in priority order. Similar vectors tend to be adjacent, regardless of key frequency. Each
ordering is split into blocks that are searched exactly, so the cost is linear in the number of vectors. Orderings are
added until recall, measured against an exact search on a sample of the vectors, reaches the target.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import SEED
from aislewise.functions.scores import ranking_order
from aislewise.kernels.selection import TIE_MARGIN, SelectionCriteria
from aislewise.kernels.sparse import pack_by_key, score_sparse_tile
from aislewise.limits import Limits, num_partitions_for
from aislewise.operators.joins import lookup_join, union_by_name
from aislewise.operators.ranking import rank_per_group, top_per_group
from aislewise.operators.search.sparse import search_sparse
from aislewise.operators.search.tiles import explode_entries
from aislewise.sources.scratch import SizedDataFrame, materialize, materialize_with_size

TARGET_RECALL = 0.94
BLOCK_VECTORS = 256

# Large enough to estimate recall to within about 0.01.
_SAMPLED_VECTORS = 512
_INITIAL_ORDERINGS = 8
# Easy matches are found first, so extrapolating from the current miss rate underestimates the orderings needed.
_SAFETY_FACTOR = 1.25


def search_by_orderings(
    postings: SizedDataFrame, limit: int, target_recall: float = TARGET_RECALL
) -> DataFrame | None:
    """Return each vector's top neighbours (``id``, ``product_id``, exact ``score``, ``pos``) at ``target_recall``.

    Recall is measured on a sample. Return None if reaching it would compare as many pairs as an exact search.
    """
    vectors = materialize_with_size(
        postings.rows.groupBy("id").agg(
            F.collect_list(F.struct("key", "weight")).alias("terms")
        )
    )
    selection = SelectionCriteria(limit, skip_own_id=True)
    num_completed = 0
    num_planned = _INITIAL_ORDERINGS
    ground_truth, results = None, []
    while target_recall < 1 and num_planned * BLOCK_VECTORS < vectors.row_count:
        ground_truth = ground_truth or _sample_ground_truth(
            vectors.rows, postings, selection
        )
        entries = union_by_name(
            [
                *results,
                _search_within_blocks(
                    vectors, range(num_completed, num_planned), selection
                ),
            ]
        )
        pairs = entries.groupBy("id", "product_id").agg(F.max("score").alias("score"))
        results = [
            materialize(top_per_group(pairs, "id", ranking_order("product_id"), limit))
        ]
        miss_rate = _miss_rate(results[0], ground_truth)
        if miss_rate <= 1 - target_recall:
            return results[0]
        num_completed = num_planned
        num_planned = ceil(
            _SAFETY_FACTOR
            * num_planned
            * log(1 - target_recall)
            / log(min(miss_rate, 0.99))
        )
    return None


def _search_within_blocks(
    vectors: SizedDataFrame, orderings: range, selection: SelectionCriteria
) -> DataFrame:
    uniform_expr = f"(shiftrightunsigned(xxhash64({SEED}, ordering, term.key), 12) + 0.5D) / {1 << 52}"
    signature_expr = f"sort_array(transform(terms, term -> (-ln({uniform_expr}) / pow(term.weight, 2), term.key AS key))).key"
    signatures = vectors.rows.withColumn(
        "ordering", F.explode(F.lit(list(orderings)))
    ).withColumn("finish", F.expr(signature_expr))
    ranked = rank_per_group(signatures, "ordering", ["finish", "id"], vectors.row_count)
    blocks = ranked.selectExpr(
        "ordering", f"(pos - 1) div {BLOCK_VECTORS} AS shard", "id", "terms"
    )
    limits = Limits.of(blocks.sparkSession)
    num_tasks = max(
        limits.parallelism,
        num_partitions_for(
            len(orderings) * vectors.row_count, limits.products_per_shard
        ),
    )
    postings = blocks.repartition(
        limits.tasks_for(num_tasks), "ordering", "shard"
    ).selectExpr("*", "inline(terms)")

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(list(batches))
        yield from score_sparse_tile(selection, block, pack_by_key(block))

    return explode_entries(
        postings.drop("terms")
        .groupBy("ordering", "shard")
        .applyInArrow(search_block, selection.schema)
    )


def _sample_ground_truth(
    vectors: DataFrame, postings: SizedDataFrame, selection: SelectionCriteria
) -> SizedDataFrame:
    """Run an exact search on a sample of vectors and return each list's ``length`` and minimum score (``floor``)."""
    sample_ids = (
        vectors.select("id")
        .orderBy(F.xxhash64(F.lit(SEED), "id"))
        .limit(_SAMPLED_VECTORS)
    )
    queries = materialize_with_size(
        lookup_join(postings.rows, sample_ids, "id", "left_semi")
    )
    entries_by_query = explode_entries(
        search_sparse(queries, postings, selection)
    ).groupBy("id")
    return materialize_with_size(
        entries_by_query.agg(
            F.count("*").alias("length"), F.min("score").alias("floor")
        )
    )


def _miss_rate(entries: DataFrame, ground_truth: SizedDataFrame) -> float:
    hit_count = (
        lookup_join(entries, ground_truth, "id")
        .filter(F.col("score") >= F.col("floor") - TIE_MARGIN)
        .count()
    )
    expected_count = ground_truth.rows.agg(F.sum("length")).first()[0]
    return 1 - hit_count / expected_count if expected_count else 0.0
