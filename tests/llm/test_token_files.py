from __future__ import annotations

import io
import math
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    text,
    texts_by_id,
)
from tradehall.llm import queries, token_files
from tradehall.llm.elias_fano import EliasFano
from tradehall.llm.pieces import tokenizer_path
from tradehall.llm.token_files import Shard, read_token_files, write_token_files


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return tokenizer_path(queries.BYTE_VOCABULARY)


def expected_rows(
    texts: dict[int, str], vocabulary: str, suffix_ids: list[int]
) -> dict[int, tuple]:
    tokenizer = Tokenizer.from_file(vocabulary)
    offset = 0
    rows = {}
    for doc_id, content in sorted(texts.items()):
        token_ids = tokenizer.encode(content, add_special_tokens=False).ids + suffix_ids
        rows[doc_id] = (doc_id, offset, len(token_ids), token_ids)
        offset += len(token_ids)
    return rows


def stored(values: np.ndarray) -> io.BytesIO:
    EliasFano.encode(values).write(buffer := io.BytesIO())
    return io.BytesIO(buffer.getvalue())


@given(
    st.sampled_from([1, 300, 2**20, 2**64 - 1]).flatmap(
        lambda bound: st.lists(st.integers(0, bound), min_size=1)
    )
)
@settings(deadline=None, database=None)
def test_elias_fano_round_trips_with_random_access(values):
    encoded = EliasFano.read(stored(np.array(sorted(values), np.uint64)))
    assert encoded.at(np.arange(len(values))[::-1]).tolist() == sorted(
        values, reverse=True
    )
    with pytest.raises(IndexError):
        encoded.at([len(values)])


def test_elias_fano_bits_per_offset_stay_near_log2_of_mean_length():
    offsets = np.cumsum(
        np.random.default_rng(0).lognormal(6, 1.5, 50_000).astype(np.uint64)
    )
    buffer = stored(offsets)
    assert 8 * len(buffer.getvalue()) / len(offsets) < 2.3 + math.log2(
        offsets[-1] / len(offsets)
    )
    assert (EliasFano.read(buffer).at(np.arange(len(offsets))) == offsets).all()


def test_elias_fano_rejects_descending_sequence():
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))


def test_token_files_contain_all_documents_in_order(spark, tmp_path, vocabulary):
    rows = [
        (doc_id * 37 % 400, text(doc_id, doc_id % 40)) for doc_id in range(400)
    ] + EDGE_CASE_ROWS
    output_dir = tmp_path / "a folder"
    manifest_df = write_token_files(
        documents(spark, rows, "shard", "start"),
        str(output_dir),
        vocabulary,
        0,
        shards=3,
    )

    expected = expected_rows(texts_by_id(rows), vocabulary, [0])
    assert collect_by_id(read_token_files(spark, str(output_dir))) == expected
    all_token_ids = np.concatenate(
        [np.fromfile(path, "<u2") for path in sorted(output_dir.glob("*.bin"))]
    )
    assert all_token_ids.tolist() == [
        token_id for row in expected.values() for token_id in row[3]
    ]

    shard = Shard(str(output_dir), manifest_df.orderBy("shard").collect()[1].shard)
    assert shard.token_ids(7, 8)[0].tolist() == expected[shard.doc_ids(7, 8)[0]][3]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), vocabulary, 0)


def test_shards_and_read_partitions_scale_with_corpus_size(
    spark, output, vocabulary, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(token_files, "SHARD_DOCUMENTS", 50)
    manifest_df = write_token_files(
        documents(spark, [(n, "word") for n in range(200)]), output, vocabulary, 0
    )
    assert [row.documents for row in manifest_df.collect()] == [50] * 4
    counts_df = (
        read_token_files(spark, output)
        .selectExpr("spark_partition_id() as task")
        .groupBy("task")
        .count()
    )
    assert [row["count"] for row in counts_df.collect()] == [50] * 4


@pytest.mark.parametrize("end_id", [None, 70_000])
def test_end_id_can_be_none_or_exceed_uint16(spark, output, vocabulary, end_id):
    rows = [(-(2**63), None), (2, "two words"), (2**63 - 1, "")]
    write_token_files(documents(spark, rows), output, vocabulary, end_id, shards=1)
    expected = expected_rows(texts_by_id(rows), vocabulary, [end_id] if end_id else [])
    assert collect_by_id(read_token_files(spark, output)) == expected


def test_empty_input_writes_dataset_without_shards(spark, output, vocabulary):
    assert (
        write_token_files(documents(spark, []), output, vocabulary, 0).collect() == []
    )
    assert read_token_files(spark, output).collect() == []


def test_corpus_checksums_match_reference_tokenizer(spark, data_dir, vocabulary):
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet")
    rows = expected_rows(
        dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())),
        vocabulary,
        [0],
    )
    expected = {
        doc_id: (*row[:3], zlib.crc32(np.array(row[3], "<u4")))
        for doc_id, row in rows.items()
    }
    assert (
        collect_by_id(queries.token_file_contents(spark, str(data_dir / "sf0.001")))
        == expected
    )
