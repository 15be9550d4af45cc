"""Exact deduplication by deterministic block naming (after Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted so that two blocks get the same integer
ID (the `name` column) if and only if they are equal. Adjacent IDs are then paired and assigned IDs
in the same way, level by level, until each text has a single ID. Contents are always compared in
full, so a hash collision cannot merge two texts, and no shuffled row is larger than a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace

from tradehall.llm.corpus import prepare_texts, filter_by_ids
from tradehall.operators.joins import aggregate, with_columns, lookup, union
from tradehall.sources.scratch import scratch_table

BLOCK_BYTES = 4096


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space, treating null as an empty string."""
    # Skip single spaces: they are by far the most common run and need no replacement.
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<! ))", " "
    )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group exact duplicates and return `doc_id`, `keep_id`, `group_size` and `kept` for each document.

    Texts are duplicates if they are identical after `normalize_whitespace`; each group keeps its
    smallest `doc_id`. Null and empty texts form one group, and very long texts only add levels.
    Repeated rows count once, rows with a null `doc_id` are dropped, and other columns are ignored.
    Empty input produces an empty result.
    """
    text_ids = _compute_text_ids(prepare_texts(docs), block_bytes)
    groups = aggregate(
        text_ids, ["level", "name"], keep_id="min(doc_id)", group_size="count(*)"
    )
    grouped = lookup(
        text_ids, groups, ["level", "name"], keep_id="keep_id", group_size="group_size"
    )
    return grouped.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id as kept"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by `find_exact_duplicates`, with all their columns."""
    return filter_by_ids(docs, find_exact_duplicates(docs).where("kept"))


def _compute_text_ids(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Reduce each text to a single ID and return its `doc_id`, final `level` and `name`."""
    binary_texts = texts.select(
        "doc_id", normalize_whitespace(col("text")).cast("binary").alias("data")
    )
    starts_expr = f"sequence(1, greatest(length(data), 1), {block_bytes})"
    blocks = with_columns(
        binary_texts,
        blocks=f"transform({starts_expr}, start -> substring(data, start, {block_bytes}))",
    )
    nodes = _assign_content_ids(
        blocks.selectExpr(
            "doc_id",
            "size(blocks) as width",
            "posexplode_outer(blocks) as (place, content)",
        )
    )

    levels = [nodes]
    max_width = nodes.agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        pairs = aggregate(
            levels[-1].where("width > 1"),
            ["doc_id", "int((width + 1) div 2) as width", "int(place div 2) as place"],
            first="max(if(place % 2 = 0, name, null))",
            second="max(if(place % 2 = 1, name, null))",
        )
        levels.append(
            _assign_content_ids(
                with_columns(pairs, content="binary(concat_ws(' ', first, second))")
            )
        )
    return scratch_table(
        union(
            nodes.where("width = 1").selectExpr("doc_id", f"{level} as level", "name")
            for level, nodes in enumerate(levels)
        )
    )


def _assign_content_ids(nodes: DataFrame) -> DataFrame:
    """Replace each `content` with an ID (`name`): the sorted position of its first occurrence.

    The digest only keeps the sort keys short. Partitioning also uses `doc_id` to avoid skew by
    spreading the copies of frequent content across many tasks.
    """
    hashed_nodes = nodes.selectExpr(
        "doc_id", "width", "place", "content", "xxhash64(content) as digest"
    )
    sorted_nodes = hashed_nodes.repartitionByRange(
        "digest", "doc_id"
    ).sortWithinPartitions("digest", "content")
    ranked = scratch_table(
        with_columns(sorted_nodes, position="monotonically_increasing_id()").mapInArrow(
            _assign_run_ids,
            "doc_id bigint, width int, place int, name bigint, border binary",
        )
    )
    boundary_runs = ranked.where("border is not null")
    canonical_ids = aggregate(boundary_runs, "border", first="min(name)")
    id_mapping = lookup(
        boundary_runs, canonical_ids, "border", "inner", first="first"
    ).where("name != first")
    return lookup(ranked, id_mapping, "name", first="first").selectExpr(
        "doc_id", "width", "place", "coalesce(first, name) as name"
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an ID to each run of equal content. Runs that may span batches emit their content once in `border`."""
    for batch in batches:
        content = batch["content"]
        digest = batch["digest"].to_numpy()
        is_run_start = np.ones(len(batch), bool)
        is_run_start[1:] = pc.not_equal(content[1:], content[:-1])
        run_ids = batch["position"].to_numpy()[is_run_start][
            np.cumsum(is_run_start) - 1
        ]
        is_boundary = is_run_start & ((digest == digest[0]) | (digest == digest[-1]))
        boundary_content = content.take(
            pa.array(np.arange(len(batch)), mask=~is_boundary)
        )
        nodes = batch.select(["doc_id", "width", "place"])
        yield nodes.append_column("name", pa.array(run_ids)).append_column(
            "border", boundary_content
        )
