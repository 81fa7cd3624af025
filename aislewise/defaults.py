"""Default recommender parameters. Each can be overridden by an argument to the operators that use it."""

# Length of a served recommendation list, and number of candidates scored per incoming rating.
DEFAULT_TOP_K = 20
# Number of ratings in a user's recent history.
RECENT_RATINGS = 21
# Number of ratings per page when serving a user's history.
HISTORY_PAGE_SIZE = 100
# Online scoring treats two products as related when their similarity is strictly above this threshold.
SIMILARITY_THRESHOLD = 0.3
# A score strictly above this threshold means that the user liked the product.
HIGH_SCORE_THRESHOLD = 3.0
# Number of hash buckets (dimensions) in the tag vectors.
TAG_BUCKETS = 500
# Trigger interval between streaming micro-batches.
BATCH_INTERVAL = "5 seconds"
# Seed for all pseudo-random operations, so that runs are reproducible.
SEED = 42
