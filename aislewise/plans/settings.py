"""Default plan parameters that describe the dataset in a data directory."""

from datetime import datetime, timezone

# Rank of the stored factor model.
STORED_RANK = 20
# Train/test split: evaluations train on ratings before this timestamp and test on the rest.
HOLDOUT_CUTOFF = int(datetime(2024, 10, 1, tzinfo=timezone.utc).timestamp())
# End of the stored ratings, used as the reference time for trailing windows.
AS_OF = int(datetime(2025, 1, 1, tzinfo=timezone.utc).timestamp())
# Cutover time at which stream scoring switches to the stored factor model.
MODEL_SWAP = int(datetime(2025, 1, 4, tzinfo=timezone.utc).timestamp())
