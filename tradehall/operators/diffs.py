"""Row-level diffs between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tradehall.functions.text import match_key
from tradehall.operators.joins import aggregate, with_columns, union
from tradehall.schema import Table


def changed_columns_sql(
    columns: Iterable[str], old_template: str, new_template: str
) -> str:
    """Build SQL for a sorted, comma-separated list of changed columns, using exact null-safe comparison.

    `old_template` and `new_template` are format strings that map a column name to the SQL
    expressions for its old and new values.
    """
    name_exprs = (
        f"if({old_template.format(name)} <=> {new_template.format(name)}, null, '{name}')"
        for name in sorted(columns)
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def changed_rows(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return added, removed and changed rows, with their `old_values` and `new_values` as JSON.

    Rows are matched by id, or by match key if the table has no id. Rows with a null id or key are
    ignored. Duplicates are resolved by keeping the row with the highest `export_id`.
    """
    label_templates = (
        [f"string({{0}}.{table.id})"]
        if table.id
        else [f"{{0}}.{column}" for column in table.key]
    )
    key_exprs = [table.id] if table.id else list(map(match_key, table.key))
    key_aliases = [f"slot_{i}" for i in range(len(key_exprs))]

    def prepare_snapshot(df: DataFrame, name: str) -> DataFrame:
        return df.dropna(subset=table.id or list(table.key)).selectExpr(
            *map("{} as {}".format, key_exprs, key_aliases),
            f"struct({', '.join(table.columns)}) as content",
            f"{'export_id' if 'export_id' in df.columns else '0L'} as {name}_rank",
        )

    combined = union([prepare_snapshot(old_df, "old"), prepare_snapshot(new_df, "new")])
    pairs = aggregate(
        combined,
        key_aliases,
        old="max_by(content, old_rank)",
        new="max_by(content, new_rank)",
    )
    pairs = with_columns(pairs.where("not old <=> new"), latest="coalesce(new, old)")
    row_key, row_key2, *_ = (
        *(template.format("latest") for template in label_templates),
        "''",
    )
    return pairs.selectExpr(
        f"'{table.name}' as table_name",
        f"{row_key} as row_key",
        f"{row_key2} as row_key2",
        "case when old is null then 'added' when new is null then 'removed' else 'changed' end as change",
        f"if(change = 'changed', {changed_columns_sql(table.columns, 'old.{}', 'new.{}')}, null) as changed_columns",
        *(
            f"to_json({name}, map('ignoreNullFields', 'false')) as {name}_values"
            for name in ("old", "new")
        ),
    )
