"""Batch jobs that transform one marketplace state into the next.

Each job reads `source`, an export or a snapshot store, and publishes one snapshot to `output`, by
default a new folder under `spark.checkpoint.dir`. Requests come from `feed`, by default the feed
next to the export. In addition to the marketplace tables, the snapshot contains the job's `outcome`,
which is also returned, and its `quarantine` of rejected requests.
"""
