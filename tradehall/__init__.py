"""Tradehall: a PySpark data platform for a multi-currency marketplace."""

import sys

from pyspark import cloudpickle

from tradehall.marketplace import Changes, Marketplace
from tradehall.settings import build_session
from tradehall.sources.snapshots import SnapshotStore
from tradehall.sources.tables import open_marketplace, open_snapshot

__all__ = [
    "Changes",
    "Marketplace",
    "SnapshotStore",
    "build_session",
    "open_marketplace",
    "open_snapshot",
]

# Pickle the functions used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
