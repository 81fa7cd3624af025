"""DataFrame transformations for the recommender. None of them reads from or writes to the store."""
