"""Definitions of every table the recommender reads or writes. Schemas are explicit and never inferred from files."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto


class MergeStrategy(Enum):
    """How a new batch is merged with a collection's existing rows."""

    APPEND = auto()
    """Append the incoming rows."""
    REPLACE = auto()
    """Upsert: an incoming row replaces the existing row with the same key."""
    SUM = auto()
    """Add the incoming values to those of the existing row with the same key."""


@dataclass(frozen=True)
class Collection:
    """A named table with its schema and storage layout."""

    name: str
    schema: str
    merge: MergeStrategy = MergeStrategy.APPEND
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    """Partition column, with one directory per value."""
    sort_by: str | None = None
    """Column that files are sorted by, so that selective filters on it skip most Parquet pages."""
    fetched_by: str | None = None
    """Lookup key that rows are bucketed and sorted by, so that ``Store.fetch`` skips most non-matching rows."""
    completed_by: str | None = None
    """Collection that is always written immediately after this one. Both writes then become visible atomically."""
    has_full_lists: bool = False
    """Whether ``recs`` can cover much of the catalogue, which makes stronger compression worthwhile."""


RECS = "array<struct<product_id: bigint, score: double>>"
_RATING = "user_id bigint, product_id bigint, score double, rated_at bigint"
_PRODUCT = "product_id bigint, product_name string, image_url string, categories string, tags string"
_LINE = "line_no bigint, line_text string"
_MESSAGE = "message_id bigint, arrived_at timestamp, payload string"
_USER_LIST = f"user_id bigint, recs {RECS}"
# Long lists are split across multiple rows; first_pos is the list position of each row's first entry.
_PRODUCT_LIST = f"product_id bigint, first_pos int, recs {RECS}"

# Inputs
PRODUCT_LINES = Collection("product_lines", _LINE)
RATING_LINES = Collection("rating_lines", _LINE)
RATING_MESSAGES = Collection("rating_messages", _MESSAGE)
USER_LISTS = Collection("user_lists", _USER_LIST)
USER_LIST_UPDATES = Collection("user_list_updates", f"update_id bigint, {_USER_LIST}")

# Catalogue and ratings. A product's action is set by a merge, and a rating's message_id by the stream.
PRODUCTS = Collection("products", f"{_PRODUCT}, action string")
RATINGS = Collection("ratings", f"{_RATING}, message_id bigint", fetched_by="user_id")
LATEST_RATINGS = Collection("latest_ratings", f"{_RATING}, origin string")
MONTHLY_RATINGS = Collection(
    "monthly_ratings", f"{_RATING}, yearmonth string", partition_by="yearmonth"
)
DISTINCT_RATINGS = Collection("distinct_ratings", f"message_id bigint, {_RATING}")
RECENT_RATINGS = Collection(
    "recent_ratings",
    "user_id bigint, recent array<struct<rated_at: bigint, product_id: bigint, score: double>>",
    MergeStrategy.REPLACE,
    key=("user_id",),
    fetched_by="user_id",
)
HISTORY_LOOKUPS = Collection(
    "history_lookups",
    "message_id bigint, user_id bigint, product_id bigint, "
    "rating_count bigint, product_count bigint, times_rated bigint, avg_score double",
)

# Quarantine
REJECTED_PRODUCT_LINES = Collection(
    "quarantine/product_lines", f"{_LINE}, reason string"
)
REJECTED_RATING_LINES = Collection("quarantine/rating_lines", f"{_LINE}, reason string")
REJECTED_MESSAGES = Collection(
    "quarantine/rating_messages", f"{_MESSAGE}, reason string"
)

# Popularity
HOT = Collection("hot", "product_id bigint, rating_count bigint, pos int")
RECENT_HOT = Collection(
    "recent_hot", "yearmonth string, product_id bigint, rating_count bigint, pos int"
)
HIGH_SCORE = Collection("high_score", "product_id bigint, avg_score double, pos int")
POPULARITY_FIGURES = Collection(
    "popularity_figures",
    "yearmonth string, product_id bigint, rating_count bigint, score_count bigint, score_sum double",
    MergeStrategy.REPLACE,
    key=("product_id", "yearmonth"),
    fetched_by="product_id",
)
WINDOW_COUNTS = Collection(
    "window_counts",
    "window_start bigint, product_id bigint, rating_count bigint",
    MergeStrategy.SUM,
    key=("window_start", "product_id"),
    sort_by="window_start",
)
HOT_ESTIMATES = Collection(
    "hot_estimates",
    "total_count bigint, estimates array<struct<item: bigint, count: bigint>>",
    MergeStrategy.REPLACE,
)

# Co-occurrence counts
BASKET_COUNTS = Collection(
    "basket_counts",
    "user_id bigint, product_id bigint, rating_count bigint",
    MergeStrategy.SUM,
    key=("user_id", "product_id"),
    fetched_by="user_id",
)
PRODUCT_COUNTS = Collection(
    "product_counts",
    "product_id bigint, rating_count bigint",
    MergeStrategy.SUM,
    key=("product_id",),
)
PAIR_COUNTS = Collection(
    "pair_counts",
    "product_id bigint, similar_id bigint, together bigint",
    MergeStrategy.SUM,
    key=("product_id", "similar_id"),
)
COUNTED_DELIVERIES = Collection(
    "counted_deliveries",
    "batch bigint, delivery string",
    MergeStrategy.REPLACE,
    key=("batch",),
)

# Factor model. Product vectors are stored with the hyperparameters used to fit them.
PRODUCT_FACTORS = Collection(
    "product_factors",
    "product_id bigint, features array<double>, rating_count bigint, factor_rank int, reg double",
    fetched_by="product_id",
)
USER_FACTORS = Collection(
    "user_factors",
    "user_id bigint, features array<double>, rating_count bigint",
    MergeStrategy.REPLACE,
    key=("user_id",),
    fetched_by="user_id",
    completed_by=PRODUCT_FACTORS.name,
)
TUNING_REPORT = Collection(
    "tuning_report",
    "factor_rank int, reg double, train_rows bigint, test_rows bigint, scored_rows bigint, rmse double, pos int",
)
HOURLY_ERRORS = Collection(
    "hourly_errors",
    "hour_start bigint, malformed_count bigint, unknown_count bigint, scored_count bigint, squared_error double",
    MergeStrategy.SUM,
    key=("hour_start",),
)

# Product similarity lists
SIMILARITY_LISTS = Collection("similarity_lists", _PRODUCT_LIST)
PRUNED_LISTS = Collection("pruned_lists", _PRODUCT_LIST)
ITEM_RECS = Collection("item_recs", _PRODUCT_LIST, has_full_lists=True)
CONTENT_RECS = Collection("content_recs", _PRODUCT_LIST, has_full_lists=True)
PRODUCT_RECS = Collection("product_recs", _PRODUCT_LIST, has_full_lists=True)
NEAREST_PRODUCTS = Collection("nearest_products", _PRODUCT_LIST)
PUBLISHED_NEIGHBOURS = Collection("published_neighbours", _PRODUCT_LIST)
PUBLISHED_VECTORS = Collection(
    "published_vectors",
    "product_id bigint, features array<double>, neighbours int",
    completed_by=PUBLISHED_NEIGHBOURS.name,
)

# User recommendation lists
USER_RECS = Collection("user_recs", _USER_LIST)
# Each online list records its source: a message, a backfill trigger or an update. Cleanup records previous positions.
ONLINE_LISTS = Collection(
    "online_lists",
    f"{_USER_LIST}, message_id bigint, model string, "
    "trigger_product_id bigint, update_id bigint, old_places array<int>",
    MergeStrategy.REPLACE,
    key=("user_id",),
)
