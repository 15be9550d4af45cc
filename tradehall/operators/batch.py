"""Use a request batch of known size to prefilter large tables and avoid shuffling them in full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tradehall.marketplace import Marketplace
from tradehall.operators.sieves import bloom_filter, bloom_filter_bits
from tradehall.rules import TABLE_DEPENDENCIES
from tradehall.schema import LOOKUP_KINDS, Table, foreign_keys_of
from tradehall.settings import broadcast_bytes
from tradehall.sources.scratch import scratch_table

_HASH_BYTES = 8


def is_large(market: Marketplace, table_name: str) -> bool:
    """Return whether a table's files exceed the session's broadcast threshold. False for reference tables."""
    if table_name in (*LOOKUP_KINDS, "fx_rates"):
        return False
    relation = (
        market.rows(table_name)._jdf.queryExecution().analyzed().collectLeaves().head()
    )
    return int(str(relation.stats().sizeInBytes())) > broadcast_bytes(market.spark)


class MaterializedBatch:
    """A materialized DataFrame and its row count."""

    def __init__(self, rows: DataFrame):
        self.rows = scratch_table(rows)
        self.size = self.rows.count()

    def narrow(
        self, df: DataFrame, key: str, via: DataFrame | None = None
    ) -> DataFrame:
        """Prefilter `df` to a superset of the rows whose `key` occurs in the batch, or in `via` if given.

        `via` must be no larger than the batch. If the key hashes fit the session's broadcast threshold,
        a broadcast semi join drops unmatched rows as they are read. Larger batches drop most of them with
        a Bloom filter. If the batch would saturate it, `df` is returned as is for the next join to filter.
        """
        spark = self.rows.sparkSession
        keys_df = self.rows if via is None else via
        if key not in df.columns:
            return df
        if self.size * _HASH_BYTES > broadcast_bytes(spark):
            return (
                bloom_filter(df, keys_df, key)
                if self.size < bloom_filter_bits(spark)
                else df
            )
        key_hashes_df = keys_df.selectExpr(f"xxhash64({key}) as wanted_hash")
        return df.join(
            broadcast(key_hashes_df),
            expr(f"xxhash64({key}) = wanted_hash"),
            "left_semi",
        )

    def narrow_tables(
        self,
        market: Marketplace,
        key: str,
        *table_names: str,
        via: DataFrame | None = None,
    ) -> Marketplace:
        """Return a view of `market` with the given tables prefiltered on `key`."""
        return market.narrowed(lambda rows: self.narrow(rows, key, via), *table_names)

    def narrow_ancestors(self, market: Marketplace, table: Table) -> Marketplace:
        """Prefilter the large tables that new rows of `table` reference, directly or transitively.

        Each row has one parent per foreign key, so no step matches more rows than the batch contains.
        """
        queue = [(table, self.rows)]
        for child, child_df in queue:
            for parent in (fk.parent for fk in foreign_keys_of(child)):
                if parent.name in TABLE_DEPENDENCIES[table.name] and is_large(
                    market, parent.name
                ):
                    market = self.narrow_tables(
                        market, parent.match_keys[0], parent.name, via=child_df
                    )
                    queue.append((parent, market[parent.name]))
        return market
