"""Latent factor model inference: predictions, user recommendations and product similarity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.defaults import DEFAULT_TOP_K, SEED, SIMILARITY_THRESHOLD
from aislewise.functions.scores import round_score
from aislewise.functions.vectors import dot, is_nonzero, is_valid_vector, l2_normalise
from aislewise.kernels.dense import ring_products
from aislewise.kernels.selection import TIE_MARGIN, SelectionCriteria
from aislewise.limits import num_partitions_for
from aislewise.operators.catalogue import distinct_product_ids
from aislewise.operators.joins import lookup_join
from aislewise.operators.ratings import rated_pairs
from aislewise.operators.search.dense import search_dense
from aislewise.operators.search.shortlists import TARGET_RECALL, search_approximate
from aislewise.operators.search.tiles import hash_bucket
from aislewise.sources.scratch import SizedDataFrame, materialize_with_size

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
# Floating-point error in L2 normalisation can leave the cosine of orthogonal vectors this far from zero.
COSINE_TOLERANCE = 1e-15
# With this many sampled pairs, the rank of an estimated quantile has a standard error of 0.0005.
_SAMPLED_PAIRS = 1_000_000
_RING_SIZE = 1_024
# Each batch of this many pairs is followed by its reversed pairs, close enough for compression to deduplicate scores.
_MIRRORED_PAIRS = 32


@dataclass(frozen=True)
class FactorModel:
    """``features`` of length ``rank`` per ``user_id`` and ``product_id``. Their dot product is the predicted score."""

    users: DataFrame
    products: DataFrame
    rank: int

    @classmethod
    def of_stored(cls, users: DataFrame, products: DataFrame, rank: int) -> FactorModel:
        """Build a model from stored vectors, dropping any that don't consist of exactly ``rank`` finite values."""
        return cls(
            filter_valid_vectors(users, rank),
            filter_valid_vectors(products, rank),
            rank,
        )

    def with_vectors(
        self, df: DataFrame, keep_unknown: bool = False, are_distinct: bool = False
    ) -> DataFrame:
        """Add ``user_features`` and ``product_features``. Unknown ids are dropped, or get null if ``keep_unknown``.

        Set ``are_distinct`` only if there is one row per user and product. The ids can then salt skewed join keys,
        which spreads a popular product's rows across tasks without materialising them with copies of the user vectors.
        """
        how = "left" if keep_unknown else "inner"
        users, products = self._lookup_tables
        with_users = lookup_join(
            df, users, "user_id", how, salt_by="product_id" if are_distinct else None
        )
        return lookup_join(
            with_users,
            products,
            "product_id",
            how,
            salt_by="user_id" if are_distinct else None,
        )

    def predict(self, df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add an unclipped ``prediction``. Unknown users and products are dropped, or get null if ``keep_unknown``."""
        prediction = dot("user_features", "product_features", self.rank)
        return self.with_vectors(df, keep_unknown).select(
            *df.columns, prediction.alias("prediction")
        )

    def recommend(
        self,
        limit: int = DEFAULT_TOP_K,
        rated: DataFrame | None = None,
        catalogue: DataFrame | None = None,
    ) -> DataFrame:
        """Return each user's top ``limit`` products with a positive predicted score.

        Products in the user's ``rated`` rows or missing from ``catalogue`` are excluded before the limit is applied.
        """
        products = self.products
        if catalogue is not None:
            products = products.join(
                distinct_product_ids(catalogue), "product_id", "left_semi"
            )
        excluded = (
            None
            if rated is None
            else rated_pairs(rated).withColumnRenamed("user_id", "id")
        )
        queries = _select_nonzero_vectors(self.users, "user_id")
        corpus = _select_nonzero_vectors(products, "product_id")
        return search_dense(
            queries, corpus, SelectionCriteria(limit), excluded
        ).withColumnRenamed("id", "user_id")

    def recommend_approximately(
        self, limit: int = DEFAULT_TOP_K, recall: float = TARGET_RECALL
    ) -> DataFrame:
        """Approximate ``recommend`` at the target ``recall``, scoring each user against a candidate shortlist only."""
        queries = _select_nonzero_vectors(self.users, "user_id")
        corpus = _select_nonzero_vectors(self.products, "product_id")
        return search_approximate(
            queries, corpus, SelectionCriteria(limit), recall
        ).withColumnRenamed("id", "user_id")

    @cached_property
    def _lookup_tables(self) -> tuple[SizedDataFrame, SizedDataFrame]:
        """User and product lookups, materialised and sized once because streaming reuses the model in every batch."""
        users = materialize_with_size(
            self.users.selectExpr("user_id", "features AS user_features")
        )
        return users, materialize_with_size(
            self.products.selectExpr("product_id", "features AS product_features")
        )


def filter_valid_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Keep the rows whose ``features`` consist of exactly ``rank`` finite values."""
    return vectors.filter(is_valid_vector(F.col("features"), rank))


def normalize_vectors(products: DataFrame) -> DataFrame:
    """Return L2-normalised product vectors as ``id`` and ``features``, dropping zero vectors."""
    return _select_nonzero_vectors(products, "product_id").withColumn(
        "features", l2_normalise(F.col("features"))
    )


def similarity_lists(products: DataFrame, limit: int | None = None) -> DataFrame:
    """For each product, list the other products with positive cosine similarity: the top ``limit``, or all if None."""
    unit_vectors = materialize_with_size(normalize_vectors(products))
    neighbours = search_dense(
        unit_vectors,
        unit_vectors,
        SelectionCriteria(limit, COSINE_TOLERANCE, skip_own_id=True),
    )
    return neighbours.withColumnRenamed("id", "product_id")


def approximate_similarity_lists(
    products: DataFrame, limit: int = DEFAULT_TOP_K, recall: float = TARGET_RECALL
) -> DataFrame:
    """Approximate ``similarity_lists`` at the target ``recall``, without comparing all pairs."""
    unit_vectors = materialize_with_size(normalize_vectors(products))
    neighbours = search_approximate(
        unit_vectors,
        unit_vectors,
        SelectionCriteria(limit, COSINE_TOLERANCE, skip_own_id=True),
        recall,
    )
    return neighbours.withColumnRenamed("id", "product_id")


def find_similar_pairs(
    products: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all ordered pairs (``product_id``, ``similar_id``, ``score``) with a cosine strictly above ``threshold``.

    Each pair is selected once and emitted in both directions, so both rows have exactly the same score.
    """
    unit_vectors = materialize_with_size(normalize_vectors(products))
    lower_bound = threshold - TIE_MARGIN
    criteria = SelectionCriteria(
        above=lower_bound,
        greater_ids_only=True,
        ordered=False,
        page_length=_MIRRORED_PAIRS,
    )
    pages = search_dense(unit_vectors, unit_vectors, criteria).selectExpr(
        "id", "recs", "explode(array(false, true)) AS is_reverse"
    )
    pairs = pages.select("id", "is_reverse", F.inline("recs")).filter(
        round_score("score") > threshold
    )
    return pairs.selectExpr(
        "if(is_reverse, product_id, id) AS product_id",
        "if(is_reverse, id, product_id) AS similar_id",
        "score",
    )


def cosine_quantiles(
    products: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Estimate cosine similarity quantiles over all ``pair_count`` unordered pairs of products.

    Products are hash-partitioned into rings, and each is compared with the next few in its ring. Every pair is equally
    likely to be sampled, every product is used equally often, and the cost is linear in the catalogue size.
    """
    unit_vectors = materialize_with_size(normalize_vectors(products))
    product_count = unit_vectors.row_count
    rings = unit_vectors.rows.select(
        hash_bucket("id", num_partitions_for(product_count, _RING_SIZE), "ring").alias(
            "ring"
        ),
        F.xxhash64(F.lit(SEED), "id").alias("seat"),
        "features",
    )
    score_ring = partial(
        ring_products, num_partitions_for(_SAMPLED_PAIRS, max(product_count, 1))
    )
    cosines = rings.groupBy("ring").applyInArrow(
        lambda ring: score_ring(ring), "score double"
    )
    estimates = cosines.agg(
        F.percentile_approx("score", list(quantiles)).alias("scores")
    )
    return estimates.select(F.posexplode("scores").alias("index", "score")).select(
        F.get(F.lit(list(quantiles)), F.col("index")).alias("quantile"),
        "score",
        F.lit(product_count * (product_count - 1) // 2)
        .cast("bigint")
        .alias("pair_count"),
    )


def explode_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    """Explode vectors into one row per component: the id, one-based ``dim``, ``weight`` and ``rating_count``."""
    components = vectors.select(
        id_column, F.posexplode("features").alias("dim", "weight"), "rating_count"
    )
    return components.withColumn("dim", F.col("dim") + 1)


def _select_nonzero_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    return vectors.filter(is_nonzero(F.col("features"))).select(
        F.col(id_column).alias("id"), "features"
    )
