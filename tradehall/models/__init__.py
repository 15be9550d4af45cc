"""Models that train on marketplace data before a cutoff and make predictions for the period after it."""

from datetime import datetime

DEFAULT_CUTOFF = datetime(2025, 1, 1)
