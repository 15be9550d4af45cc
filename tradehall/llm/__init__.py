"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with at least `doc_id` (an integer) and `text`. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A *word* is a run of characters other than the space and control characters U+0009 to U+000D.
- Row-wise operators return one row per input row, regardless of its `doc_id`.
- Cross-document operators apply `corpus.deduplicate_by_id`: rows with a null `doc_id` are dropped,
  and rows with the same `doc_id` are treated as a single document.
- Ties are broken by the smallest `doc_id`.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Any that share an output column's name are overwritten.
"""
