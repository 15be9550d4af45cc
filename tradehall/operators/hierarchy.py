"""Category hierarchy traversal using self-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradehall.operators.joins import with_columns, lookup
from tradehall.sources.scratch import scratch_table

# Path length grows by this factor per iteration, so a depth of d takes log(d) iterations.
_GROWTH = 8

_UNFINISHED = "beyond is not null and not array_contains(trail, beyond)"


def ancestor_paths(categories: DataFrame) -> DataFrame:
    """Return each `category_key` with `trail`, the path of distinct names from that category upwards.

    `beyond` is the parent of the last name in the path. It is null at a root (a category whose
    parent is null or unknown), or a name already in the path if there is a cycle.
    """
    edges = lookup(
        categories, categories, {"parent_key": "category_key"}, parent="name"
    )
    paths = edges.selectExpr(
        "category_key",
        "array(name) as trail",
        "array(parent) as parents",
        "parent as beyond",
    )
    while True:
        known_paths = paths
        for _ in range(_GROWTH - 1):
            paths = _extend_paths(paths, known_paths)
        paths = scratch_table(paths)
        if paths.where(_UNFINISHED).isEmpty():
            return paths.drop("parents")


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path of its next ancestor, stopping at the first repeated name."""
    extensions = known_paths.selectExpr(
        "trail[0] as beyond", "trail as onward", "parents as onward_parents"
    )
    extended = paths.join(extensions, "beyond", "left").selectExpr(
        "category_key",
        "array_distinct(concat(trail, coalesce(onward, array()))) as trail",
        "concat(parents, coalesce(onward_parents, array())) as parents",
    )
    return with_columns(
        extended,
        parents="slice(parents, 1, size(trail))",
        beyond="element_at(parents, size(trail))",
    )
