"""Replay a whole feed, across all operations and tables, in global arrival order.

Instead of processing requests one by one, the replay computes each table's *history*: every version
of every row, with the `seq` range in which it was current. Parent tables are processed first, so a
request is validated by joining it to its parents' histories as of its own `seq`.
"""
