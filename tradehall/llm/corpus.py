"""Helpers for reading a corpus and passing its texts to NumPy in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tradehall.llm.ragged import chunk_ranges

# Small enough for a chunk's temporary arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep one row per ID, choosing the one whose text sorts last.

    IDs are usually unique, so that column is checked on its own first to avoid shuffling the text.
    """
    docs = docs.where("doc_id is not null")
    if (
        docs.groupBy("doc_id").count().where("count > 1").agg(count("*")).first()[0]
        == 0
    ):
        return docs
    rank_expr = "row_number() over (partition by doc.doc_id order by doc.text desc, to_json(doc))"
    ranked = docs.selectExpr("struct(*) as doc").selectExpr(
        "doc", f"{rank_expr} as rank"
    )
    return ranked.where("rank = 1").select("doc.*")


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return a unique bigint `doc_id` and a non-null `text` for each document."""
    return deduplicate_by_id(docs).selectExpr(
        "bigint(doc_id) as doc_id", "coalesce(text, '') as text"
    )


def filter_by_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `doc_ids`, deduplicated by ID and with all columns."""
    return (
        deduplicate_by_id(docs)
        .join(doc_ids.selectExpr("doc_id"), "doc_id", "left_semi")
        .select(docs.columns)
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about `limit` bytes or items in `column`."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for start, end in chunk_ranges(
            length_func(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)


def map_column(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    column: str = "text",
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to `column` and replace it with the result columns declared in `output_ddl`."""
    output_schema = StructType.fromDDL(output_ddl)
    df = df.drop(*(name for name in output_schema.names if name != column))
    passthrough_fields = [field for field in df.schema if field.name != column]
    column_names = [field.name for field in passthrough_fields] + output_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column, limit):
            yield pa.record_batch(
                [*batch.drop_columns(column).columns, *func(batch[column])],
                column_names,
            )

    return df.mapInArrow(
        map_batches, StructType(passthrough_fields + output_schema.fields)
    )
