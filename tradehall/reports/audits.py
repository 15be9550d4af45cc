"""Data quality audits for stored rows and dry-run validation of feed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tradehall.functions.json_text import parse_json_array
from tradehall.functions.text import full_match, match_key
from tradehall.operators import related
from tradehall.operators.components import connected_components
from tradehall.operators.deletes import judge_deletes
from tradehall.operators.joins import aggregate, with_columns, lookup, union
from tradehall.operators.keys import ADDRESS, KEYED_TABLES, address, row_label
from tradehall.operators.requests import (
    field_errors_sql,
    is_readable_sql,
    deduplicate_requests,
    with_fields,
)
from tradehall.operators.sieves import bloom_filter
from tradehall.rules import AUDIT_RULES, Limits, all_violations
from tradehall.schema import REVIEW_PAIR, TABLES, Table, foreign_keys_of
from tradehall.sources.feed import feed_path, read_feed, select_requests
from tradehall.sources.scratch import checkpoint, scratch_table
from tradehall.sources.tables import Source, open_marketplace

# Nearly all keys are distinct, so an aggregation task holds its entire input in memory.
_KEYS_PER_TASK = 200_000


def audit_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned records, returning one row per stored row and foreign key with no matching parent."""
    market = open_marketplace(spark, source)

    def find_orphans(table: Table) -> DataFrame:
        foreign_keys = foreign_keys_of(table)
        stack_args = ", ".join(
            f"'{fk.column}', if(orphan_{fk.column}, {fk.column}, null)"
            for fk in foreign_keys
        )
        orphans = related.with_parents(
            related.Facts(market), market[table.name], foreign_keys
        ).where("orphan")
        return orphans.selectExpr(
            *row_label(table),
            f"stack({len(foreign_keys)}, {stack_args}) as (column_name, missing_value)",
        )

    return (
        union(
            find_orphans(table) for table in TABLES.values() if foreign_keys_of(table)
        )
        .where("missing_value is not null")
        .select("table_name", "column_name", "row_key", "row_key2", "missing_value")
    )


def audit_stored_rules(
    spark: SparkSession, source: Source, limits: Limits = Limits()
) -> DataFrame:
    """Return one row per stored row and business rule it violates.

    Most rules run only on insert, so later updates and legacy rows can violate them undetected.
    """
    facts = related.Facts(open_marketplace(spark, source), limits=limits)
    checked = union(
        facts.with_limits(_with_audit_facts(facts, name))
        .withColumn("reasons", all_violations(rules))
        .selectExpr(*row_label(TABLES[name]), "reasons")
        for name, rules in AUDIT_RULES.items()
    )
    return (
        checked.withColumn("reason", explode("reasons"))
        .drop("reasons")
        .dropna(subset="reason")
    )


def _with_audit_facts(facts: related.Facts, table: str) -> DataFrame:
    df = facts[table]
    match table:
        case "shoppers":
            return related.with_phones(df)
        case "shop_orders":
            return related.with_buyer(facts, df)
        case "shipments":
            return related.with_order(facts, df)
        case "order_items":
            variants = related.with_product_and_seller(facts, facts["product_variants"])
            date_columns = {name: name for name in ("listed_at", "registration_date")}
            return lookup(
                related.with_order(facts, df), variants, "variant_key", **date_columns
            )
        case "reviews":
            pairs = aggregate(
                df, REVIEW_PAIR, first="min(review_id)", reviews="count(*)"
            )
            df = related.with_purchases(facts, df)
            df = lookup(df, pairs.where("reviews > 1"), REVIEW_PAIR, first_id="first")
            return with_columns(df, taken="first_id < review_id")
    return df


def linked_accounts(
    spark: SparkSession, source: Source, limits: Limits = Limits()
) -> DataFrame:
    """Find groups of accounts linked directly or transitively by shared phone numbers.

    One person with multiple accounts could review a product more than once. Each group is identified
    by its smallest `user_id`; unlinked accounts are excluded.
    """
    shoppers = open_marketplace(spark, source).rows("shoppers")
    phone_numbers = checkpoint(
        shoppers.selectExpr(
            "user_id", f"explode({parse_json_array('tel_no')}) as number"
        ).where(full_match("number", f"[0-9]{{1,{limits.max_phone_digits}}}"))
    )
    # Link each account to the first account with the same number: one edge per account, not per pair.
    shared_numbers = aggregate(
        phone_numbers, "number", first="min(user_id)", last="max(user_id)"
    ).where("first < last")
    edges = lookup(
        phone_numbers, shared_numbers, "number", "inner", a="first"
    ).selectExpr("a", "user_id as b")
    members = connected_components(edges.where("a != b"))
    groups = aggregate(
        members, "component", group_id="min(node)", group_size="count(*)"
    )
    return lookup(
        members,
        groups,
        "component",
        "inner",
        group_id="group_id",
        group_size="group_size",
    ).selectExpr("node as user_id", "group_id", "group_size")


def feed_field_violations(
    spark: SparkSession, source: str, feed: str | None = None
) -> DataFrame:
    """Report every missing or wrongly typed field in the feed's inserts, so senders can fix them all at once.

    The `problem` is UNFIT, REQUIRED_NULL, or MALFORMED (the payload is not a JSON object).
    """
    inserts = select_requests(
        read_feed(spark, feed_path(source, feed)), "insert", TABLES
    )
    return (
        with_fields(inserts)
        .selectExpr("seq", "target_table", f"inline({field_errors_sql(list(TABLES))})")
        .select("seq", "column_name", "target_table", "problem")
        .distinct()
    )


def feed_key_conflicts(
    spark: SparkSession, source: str, feed: str | None = None
) -> DataFrame:
    """Find parseable inserts with a unique key that is already `stored` or was requested earlier, at `first_seq`."""
    market = open_marketplace(spark, source)
    inserts = select_requests(
        read_feed(spark, feed_path(source, feed)), "insert", KEYED_TABLES
    )
    unique_keys = {
        name: {"key": TABLES[name].key}
        | {column: (column,) for column in TABLES[name].also_unique}
        for name in KEYED_TABLES
    }

    def key_struct_sql(key_name: str, columns: tuple[str, ...]) -> str:
        key, key2, *_ = (*(f"fields['{column}']" for column in columns), "''")
        return f"struct('{key_name}' as key_name, {key} as key, {key2} as key2)"

    when_clauses = " ".join(
        f"when '{name}' then array({', '.join(key_struct_sql(*key) for key in keys.items())})"
        for name, keys in unique_keys.items()
    )
    unique_values_sql = f"if({is_readable_sql(KEYED_TABLES)}, case target_table {when_clauses} end, null)"
    parsed = with_fields(inserts).selectExpr(
        "seq", "target_table", f"{unique_values_sql} as unique_values"
    )
    num_partitions = _task_count(inserts)
    requested_keys = (
        deduplicate_requests(parsed.repartition(num_partitions, "seq"))
        .selectExpr("seq", "target_table", "inline(unique_values)")
        .dropna()
    )
    requested_keys = scratch_table(
        with_columns(requested_keys, key=match_key("key"), key2=match_key("key2"))
    )

    stored_keys = union(
        market[name].selectExpr(
            *address(name, *(TABLES[name][column].key for column in columns)),
            f"'{key_name}' as key_name",
            "bigint(null) as seq",
        )
        for name, keys in unique_keys.items()
        for key_name, columns in keys.items()
    )
    join_keys = [*ADDRESS, "key_name"]
    stored_candidates = scratch_table(
        bloom_filter(stored_keys, requested_keys, join_keys, num_partitions)
    )
    conflicts = scratch_table(
        _conflicting_values(requested_keys.unionByName(stored_candidates), join_keys)
    )
    return (
        lookup(
            bloom_filter(requested_keys, conflicts, join_keys),
            conflicts,
            join_keys,
            "inner",
            stored="stored",
            first_seq="first_seq",
        )
        .where("stored or first_seq < seq")
        .select("seq", "key_name", "target_table", "stored", "first_seq")
    )


def _task_count(keys: DataFrame) -> int:
    return keys.count() // _KEYS_PER_TASK + 1


def _conflicting_values(holders: DataFrame, value: list[str]) -> DataFrame:
    """Return key values that a request shares with another request or a stored row. Stored rows have a null `seq`.

    Rows are repartitioned before each aggregation, and the first stage is salted to spread hot keys.
    """
    num_partitions = _task_count(holders)
    salted = with_columns(
        holders, share=f"pmod(xxhash64(seq), {num_partitions})"
    ).repartition(num_partitions, *value, "share")
    partials = aggregate(
        salted,
        [*value, "share"],
        stored="bool_or(seq is null)",
        seq="min(seq)",
        holders="count(*)",
    )
    final_aggs = {
        "stored": "bool_or(stored)",
        "first_seq": "min(seq)",
        "holders": "sum(holders)",
    }
    return aggregate(
        partials.repartition(num_partitions, *value), value, **final_aggs
    ).where("holders > 1 and first_seq is not null")


def blocked_deletes(
    spark: SparkSession, source: str, feed: str | None = None
) -> DataFrame:
    """Dry-run the feed's deletes, classifying each as FREE, NOT_FOUND, or BLOCKED with a count of blocking rows."""
    deletes = select_requests(read_feed(spark, feed_path(source, feed)), "delete")
    statuses = judge_deletes(open_marketplace(spark, source), deletes)
    return statuses.select("seq", "target_table", "status", "blockers")
