"""Read-only reports. Each takes a session and a source, and returns a DataFrame.

The source is a folder or an open `Marketplace`. Reports assume only that stored rows have unique
keys: joins use match keys, and orphaned rows are dropped unless a report says otherwise.
Sorts end in a high-cardinality column, so that a skewed value is spread across several tasks.
"""
