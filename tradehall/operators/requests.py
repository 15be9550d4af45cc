"""Parse raw requests into typed rows and quarantine rejected requests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tradehall.functions.json_text import parse_json_object
from tradehall.functions.text import match_key
from tradehall.functions.values import parse_as_type
from tradehall.rules import IMMUTABLE_COLUMNS
from tradehall.schema import TABLES, Field, Table


def with_fields(requests: DataFrame) -> DataFrame:
    """Parse the payload into the `fields` map, which is null unless the payload is a JSON object."""
    return requests.selectExpr("*", f"{parse_json_object('payload')} as fields")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests by `seq`.

    Deduplicating after parsing also keeps Spark from pushing later filters down to the scan, where
    each would parse the payload again.
    """
    return requests.dropDuplicates(["seq"])


def _has_field_sql(field: Field) -> str:
    return f"map_contains_key(fields, '{field.name}')"


def _parse_requests(requests: DataFrame, table: Table) -> DataFrame:
    values = (
        f"{parse_as_type(f'fields[{field.name!r}]', field.type, field.length)} as {field.name}"
        for field in table.fields
    )
    type_checks = (
        f"(fields['{field.name}'] is null or {field.name} is not null)"
        for field in table.fields
    )
    return (
        with_fields(requests)
        .selectExpr("*", *values)
        .selectExpr(
            "*", f"fields is not null and {' and '.join(type_checks)} as readable"
        )
    )


def parse_inserts(requests: DataFrame, table: Table) -> DataFrame:
    """Return one row per insert or upsert: `seq`, `sent_at`, `readable`, typed columns and match keys.

    Defaults apply only to omitted fields, never to explicit nulls.
    """
    values = (
        (
            f"if({_has_field_sql(field)}, {field.name}, cast({field.default} as {field.type})) as {field.name}"
            if field.default
            else field.name
        )
        for field in table.fields
    )
    rows = _parse_requests(requests, table).selectExpr(
        "seq", "sent_at", "readable", *values
    )
    keys = (
        f"{match_key(field.name)} as {field.key}" for field in table.fields if field.key
    )
    return deduplicate_requests(rows).selectExpr("*", *keys)


def target_keys(table: Table) -> list[str]:
    """Return SQL expressions for the match keys of a request's target row."""
    return [
        f"{match_key(column)} as {key}"
        for column, key in zip(("row_key", "row_key2"), table.row_keys)
    ]


def parse_updates(
    requests: DataFrame, table: Table, columns: Iterable[str]
) -> DataFrame:
    """Return one row per update: `seq`, `sent_at`, `readable`, the target row's keys and the new values.

    For `columns`, the immutable columns and their match keys, `new_<column>` is null if the field
    was omitted. Otherwise it is a single-element array whose value may itself be null.
    """
    values = []
    for column in dict.fromkeys([*columns, *IMMUTABLE_COLUMNS.get(table.name, ())]):
        field = table[column]
        values.append(
            f"if({_has_field_sql(field)}, array({field.name}), null) as new_{field.name}"
        )
        if field.key:
            values.append(
                f"if({_has_field_sql(field)}, array({match_key(field.name)}), null) as new_{field.key}"
            )
    parsed = _parse_requests(requests, table)
    return deduplicate_requests(
        parsed.selectExpr("seq", "sent_at", "readable", *target_keys(table), *values)
    )


def field_errors_sql(tables: Sequence[str]) -> str:
    """Build SQL for the array of (`column_name`, `problem`) errors in an insert into any of `tables`.

    It reads `fields` and `target_table`, so requests for many tables are validated in one pass.
    """
    field_specs = ", ".join(
        f"'{name}', array({', '.join(map(_field_spec_sql, TABLES[name].fields))})"
        for name in tables
    )
    types = sorted({field.type for name in tables for field in TABLES[name].fields})
    type_error_cases = " ".join(
        f"when '{type_}' then {parse_as_type('fields[c.name]', type_, 'c.length')} is null"
        for type_ in types
    )
    error_code = f"""
        case when fields[c.name] is not null then if(case c.type {type_error_cases} end, 'UNFIT', null)
             when c.required and (map_contains_key(fields, c.name) or not c.has_default)
                 then 'REQUIRED_NULL'
        end"""
    field_results = f"""
        transform(map({field_specs})[target_table],
                  c -> named_struct('column_name', c.name, 'problem', {error_code}))"""
    malformed = "array(named_struct('column_name', '', 'problem', 'MALFORMED'))"
    return f"if(fields is null, {malformed}, filter({field_results}, c -> c.problem is not null))"


def is_readable_sql(tables: Sequence[str]) -> str:
    """Build SQL that checks the payload is a JSON object whose values match their column types and lengths."""
    return f"forall({field_errors_sql(tables)}, c -> c.problem = 'REQUIRED_NULL')"


def _field_spec_sql(field: Field) -> str:
    required = not (field.nullable or field.derived)
    return (
        f"struct('{field.name}' as name, '{field.type}' as type, "
        f"int({field.length or 'null'}) as length, {required} as required, "
        f"{field.default is not None} as has_default)"
    )


def quarantine(requests: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the raw rejected requests, deduplicated, with their rejection `reason`."""
    rejected = verdicts.where("reason is not null").select("seq", "reason")
    return deduplicate_requests(requests.join(rejected, "seq"))
