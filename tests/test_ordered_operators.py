"""Test that order-dependent operators match a sequential reference, with one block or many."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows
from tests.support.exports import write_export
from tests.support.row_by_row import ReferenceModel
from tradehall.operators import blocks
from tradehall.operators.baskets import allocate_baskets
from tradehall.operators.claims import grant_claims
from tradehall.operators.components import connected_components
from tradehall.operators.joins import repeat_rows
from tradehall.operators.pairs import Baskets
from tradehall.operators.stock import allocate_stock
from tradehall.plans.update import update_payments
from tradehall.reports.categories import category_paths
from tradehall.settings import BLOCK_ROWS_SETTING

LINES_SCHEMA = "seq long, variant_key string, order_key string, quantity int, stock_number int, eligible boolean"


def allocate_stock_sequentially(lines: list[tuple]) -> list[tuple]:
    stock, allocated, results = {}, set(), []
    for seq, variant, order, quantity, initial_stock, eligible in lines:
        if initial_stock is None:
            results.append((seq, None, None, None))
            continue
        available = stock.setdefault(variant, initial_stock)
        exceeds_stock = quantity is not None and available < quantity
        is_duplicate = (variant, order) in allocated
        if eligible and not exceeds_stock and not is_duplicate:
            stock[variant] -= quantity
            allocated.add((variant, order))
        results.append((seq, exceeds_stock, is_duplicate, stock[variant]))
    return results


def test_rejected_line_does_not_consume_stock(spark):
    lines = [
        (seq, "v", f"o{seq}", quantity, 10, True)
        for seq, quantity in enumerate([6, 5, 4])
    ]
    result_df = allocate_stock(spark.createDataFrame(lines, LINES_SCHEMA))
    expected = [(0, False, 4), (1, True, 4), (2, False, 0)]
    assert_same_rows(result_df.select("seq", "short", "stock_left"), expected)


def test_allocate_stock_handles_hot_keys_returns_and_retries(spark, any_block_size):
    rng = random.Random(3)
    initial_stock = {
        "sells out": 300,
        "ample": 10**6,
        "in debt": -2,
        "rare": 5,
        None: None,
    }
    lines = []
    for seq in range(1500):
        [variant] = rng.choices(list(initial_stock), [40, 25, 15, 2, 10])
        quantity = rng.choice([1, 1, 2, 2, 4, 7, 0, -3, 10**5, None])
        eligible = quantity is not None and rng.random() < 0.9
        lines.append(
            (
                seq,
                variant,
                f"o{rng.randrange(500)}",
                quantity,
                initial_stock[variant],
                eligible,
            )
        )

    result_df = allocate_stock(spark.createDataFrame(lines, LINES_SCHEMA))

    assert_same_rows(
        result_df.select("seq", "short", "repeated", "stock_left"),
        allocate_stock_sequentially(lines),
    )


def test_hot_key_converges_in_far_fewer_passes_than_blocks(
    spark, configure, monkeypatch
):
    configure({BLOCK_ROWS_SETTING: 500})
    rng = random.Random(4)
    quantities = rng.choices([1, 2, 3, 5, -2], [60, 20, 10, 5, 1], k=20_000)
    lines = [
        (seq, "v", f"o{seq}", quantity, 15_000, True)
        for seq, quantity in enumerate(quantities)
    ]
    checkpoints = []
    original_checkpoint = blocks.checkpoint
    monkeypatch.setattr(
        blocks,
        "checkpoint",
        lambda df: checkpoints.append(df) or original_checkpoint(df),
    )

    result_df = allocate_stock(spark.createDataFrame(lines, LINES_SCHEMA))

    assert_same_rows(
        result_df.select("seq", "short", "repeated", "stock_left"),
        allocate_stock_sequentially(lines),
    )
    passes = [df for df in checkpoints if "stock_left" in df.columns]
    assert 1 < len(passes) <= 4
    assert passes[0].groupBy("block").count().selectExpr("max(count)").first()[0] < 1000


def test_grant_claims_handles_long_chains(spark, any_block_size):
    rng = random.Random(5)
    conflict_chain = [([f"a{n // 2}", f"b{(n + 1) // 2}"], None) for n in range(90)]
    dependency_chain = [
        ([f"c{n}"], f"c{n - 1}" if n else None) for n in range(90) if n != 70
    ]
    random_requests = [
        ([f"d{rng.randrange(40)}"], rng.choice([None, f"d{rng.randrange(40)}"]))
        for _ in range(90)
    ]
    interleaved = [
        request
        for group in zip(conflict_chain, dependency_chain, random_requests)
        for request in group
    ]
    claimed_keys, expected = set(), []
    for seq, (claims, required_key) in enumerate(interleaved):
        if claimed_keys.isdisjoint(claims) and (
            required_key is None or required_key in claimed_keys
        ):
            claimed_keys.update(claims)
            expected.append((seq,))

    requests_df = spark.createDataFrame(
        [(seq, *request) for seq, request in enumerate(interleaved)],
        "seq long, claims array<string>, needs string",
    )

    assert_same_rows(grant_claims(requests_df).select("seq"), expected)


def test_allocate_baskets_handles_baskets_larger_than_block_size(spark, any_block_size):
    rng = random.Random(6)
    initial_stock = {f"v{n}": rng.choice([4, 6, 9, 30]) for n in range(100)} | {
        "hot": 70,
        "none": -1,
    }
    stock, lines, expected = dict(initial_stock), [], []
    for basket in range(150):
        variants = {
            *rng.sample(sorted(initial_stock), rng.randint(1, 3)),
            *["hot"] * (basket % 2),
        }
        requested = {variant: rng.randint(1, 4) for variant in sorted(variants)}
        if basket in (2, 120):
            requested = {
                f"v{n}": 1 for n in range(100) if basket == 120 or stock[f"v{n}"]
            }
        lines += [
            (basket, variant, units, initial_stock[variant])
            for variant, units in requested.items()
        ]
        accepted = all(stock[variant] >= units for variant, units in requested.items())
        stock |= {
            variant: stock[variant] - units
            for variant, units in requested.items()
            if accepted
        }
        expected.append((basket, accepted))

    schema = "basket long, variant_key string, quantity long, stock int"
    result_df, allocated_df = allocate_baskets(spark.createDataFrame(lines, schema))

    assert expected[2] == (2, True) and expected[120] == (120, False)
    assert_same_rows(result_df, expected)
    assert_same_rows(
        allocated_df,
        (
            (v, initial_stock[v] - stock[v])
            for v in stock
            if stock[v] != initial_stock[v]
        ),
    )


def test_dependent_updates_to_one_row_apply_in_order(spark, any_block_size, tmp_path):
    rng = random.Random(7)
    updates = [
        {column: rng.choice(["0", "5", "9"])}
        for column in ("amount", "refund_amount") * 200
    ]
    rng.shuffle(updates)
    export = write_export(
        tmp_path,
        payments=[
            made_up.row("payments", order_code="O-1", amount="5", refund_amount="9")
        ],
        change_feed=made_up.feed(
            *(
                made_up.request("update", "payments", "o-1", **update)
                for update in updates
            )
        ),
    )
    model = ReferenceModel(export)
    applied_count = sum(map(model.update, model.feed))
    [payment] = model.rows("payments")

    expected = [
        (
            1,
            payment["amount"],
            payment["refund_amount"],
            applied_count,
            400 - applied_count,
        )
    ]
    assert_same_rows(update_payments(spark, export), expected)


def test_running_totals(spark, any_block_size):
    rng = random.Random(8)
    rows = [
        (rng.choice("aaaabc"), seq, rng.choice([None, *range(-5, 9)]))
        for seq in range(300)
    ]
    values_by_group, expected = defaultdict(list), []
    for group, seq, value in rows:
        preceding = values_by_group[group]
        expected.append(
            (
                group,
                seq,
                value,
                *((sum(preceding), max(preceding)) if preceding else (None, None)),
            )
        )
        preceding += [] if value is None else [value]

    df = spark.createDataFrame(rows, "key string, seq long, value long")
    totals_df = blocks.with_preceding_totals(
        df, ["key"], ["seq"], total=("sum", "value"), peak=("max", "value")
    )

    assert_same_rows(totals_df, expected)


def test_connected_components_of_chains_stars_and_pairs(spark, any_block_size):
    chain = random.Random(9).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(300, 400)),
        (600, 601),
        (601, 600),
    ]

    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))

    components = defaultdict(set)
    for node, component in labels_df.collect():
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(200)),
        {*range(300, 400), 500},
        {600, 601},
    ]


@pytest.mark.parametrize(("small_basket", "min_baskets"), [(256, 3), (5, 3), (5, 1)])
def test_frequent_pairs(spark, small_basket, min_baskets):
    rng = random.Random(10)
    item_lists = [
        rng.choices(range(60), k=size)
        for size in (1, 2, 3, 4, 5) * 30 + (8, 12, 20, 40, 90)
    ]
    pair_counts = Counter(
        pair for items in item_lists for pair in combinations(sorted(set(items)), 2)
    )
    rows = [
        (str(basket), item) for basket, items in enumerate(item_lists) for item in items
    ]
    items_df = spark.createDataFrame(rows, "basket string, item long")

    baskets = Baskets(items_df, items_df, small_basket)

    assert baskets.count() == len(item_lists)
    assert_same_rows(
        baskets.popularity(),
        Counter(i for items in item_lists for i in set(items)).items(),
    )
    expected = (
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )
    assert_same_rows(baskets.frequent_pairs(min_baskets), expected)


def test_large_baskets_are_counted_without_enumerating_all_pairs(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "string(id % 2) as basket", "id div 2 as item"
    )
    items_df = large_baskets_df.unionByName(
        spark.sql("select 'small' as basket, explode(array(7L, 8L)) as item")
    )
    assert_same_rows(Baskets(items_df, items_df).frequent_pairs(3), [(7, 8, 3)])


def test_repeated_rows_are_numbered_across_chunks(spark):
    df = spark.sql("select explode(array(1L, 3L, 7L)) as times")
    expected = [
        (times, number) for times in (1, 3, 7) for number in range(1, times + 1)
    ]
    assert_same_rows(repeat_rows(df, "times", "number", chunk=3), expected)


def test_category_paths_handle_deep_trees_and_cycles(spark, tmp_path):
    parents = {f"n{n}": f"N{n - 1} " for n in range(100)} | {
        "a": "b",
        "b": "a",
        "c": "a",
        "s": "S",
    }
    categories = [
        made_up.row("categories", name=name, parent_name=p)
        for name, p in parents.items()
    ]
    export = write_export(tmp_path, categories=categories)

    paths = {row[0]: row[1:] for row in category_paths(spark, export).collect()}

    assert paths["n99"] == (99, "n0", False, " > ".join(f"n{n}" for n in range(100)))
    assert paths["a"] == (1, None, True, "b > a")
    assert paths["c"] == (2, None, False, "b > a > c")
    assert paths["s"] == (0, None, True, "s")
