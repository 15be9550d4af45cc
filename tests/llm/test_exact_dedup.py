from __future__ import annotations

import itertools
import re
from collections import defaultdict

import duckdb
import pyarrow as pa

from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, documents, texts_by_id
from tradehall.llm import queries
from tradehall.llm.exact_dedup import _assign_run_ids, find_exact_duplicates


def brute_force_duplicates(rows: list[tuple]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, content in texts_by_id(rows).items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", content)].append(doc_id)
    return {
        doc_id: (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    }


def test_shared_blocks_cause_no_false_duplicates_across_batches_and_partitions(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    texts = [
        "".join(letters)
        for size in range(8)
        for letters in itertools.product("ab", repeat=size)
    ]
    texts += [
        *texts[::3],
        *["abababa"] * 200,
        "a b",
        "a\tb",
        "a \r\n b",
        " a b",
        "a b ",
        "a b",
        "éé",
        "éè",
    ]
    rows = list(enumerate(texts))
    assert collect_by_id(
        find_exact_duplicates(documents(spark, rows), block_bytes=2)
    ) == brute_force_duplicates(rows)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = texts_by_id(EDGE_CASE_ROWS)[9006]
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text.replace(" ", " \n")),
        (2, long_text + "."),
        (3, " "),
    ]
    docs = documents(spark, rows, "kept", "keep_id", "name", "doc", "rank", "count")
    assert collect_by_id(
        find_exact_duplicates(docs, block_bytes=70_000)
    ) == brute_force_duplicates(rows)


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_hash_collisions_get_distinct_run_ids_and_are_marked_as_boundaries():
    columns = {
        "doc_id": [1, 2, 3, 4],
        "width": [1] * 4,
        "place": [0] * 4,
        "position": [10, 11, 12, 13],
    }
    [result] = _assign_run_ids(
        [
            pa.record_batch(
                columns | {"digest": [7] * 4, "content": [b"a", b"b", b"b", b"c"]}
            )
        ]
    )
    assert result["name"].to_pylist() == [10, 11, 11, 13]
    assert result["border"].to_pylist() == [b"a", b"b", None, b"c"]


def test_corpus_duplicate_groups_match_reference_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.execute(
        f"create view documents as from '{data_dir}/sf0.001/documents.parquet'"
    )
    expected = {
        row[0]: row
        for row in conn.execute(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    }
    assert (
        collect_by_id(queries.exact_duplicate_groups(spark, str(data_dir / "sf0.001")))
        == expected
    )
