"""Pseudonymize personal data with keyed, format-preserving surrogates.

Each entity in the corpus maps to one surrogate, so its mentions stay consistent across documents
and spellings. Digits are replaced with digits, and letters with letters of the same script and
phonetic class. Card numbers and IBANs get valid check digits, given names keep their gender,
surnames keep their gendered ending, and each mention keeps its own grouping and capitalization.

Surrogates are checked for collisions across the whole corpus. A surrogate that belongs to another
entity, or is itself a real value, is regenerated, so distinct entities stay distinct. Everything
runs as DataFrame operations.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    expr,
    isnull,
    least,
    left,
    length,
    lit,
    lpad,
    pmod,
    posexplode,
    regexp_extract_all,
    repeat,
    reverse,
    right,
    sha2,
    split,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tradehall.llm import entities
from tradehall.llm.entities import GIVEN_NAMES, ENTITY_TYPES, SEPARATORS
from tradehall.operators.joins import aggregate, lookup, union
from tradehall.sources.scratch import scratch_table

# After this many collisions a format is considered exhausted, and each retry relaxes it further.
_EXACT_FORMAT_ATTEMPTS = 4
_MAX_ATTEMPTS = 100


def _code_points(first: int, count: int) -> str:
    return "".join(map(chr, range(first, first + count)))


# Maps each character class to its replacement alphabet. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-üı]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδκλμνπρστφχ",
    r"\p{IsHebrew}": _code_points(0x05D0, 27),
    r"\p{IsArabic}": _code_points(0x0627, 20),
    r"\p{IsDevanagari}": _code_points(0x0915, 20),
    r"\p{IsHiragana}": _code_points(0x304B, 40),
    r"\p{IsKatakana}": _code_points(0x30AB, 40),
    r"\p{IsHangul}": _code_points(0xAC00, 200),
    r"\p{IsHan}": _code_points(0x4E00, 200),
    r"\p{L}": "bcdfghjklmnprstvwz",
}


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Replace the entities in `text` with surrogates, adding `n_entities` and the sorted `entity_kinds`.

    Surrogates are deterministic for a given `key` and corpus. Keep the key secret, along with the query
    plan and the shared folder, which expose its digest and the original values during the session.

    Each input row produces one output row, including duplicates and rows with nulls. Text without
    entities, including null or empty text, is unchanged, and very long text is scanned in full. When
    entities collide on a surrogate, the smallest value keeps it. Other columns are passed through
    unless their name clashes with an output column. Empty input produces an empty result.
    """
    join_keys = ["row_id", "text_hash"]
    keyed_docs = docs.drop("n_entities", "entity_kinds").selectExpr(
        "xxhash64(doc_id) as row_id", "xxhash64(text) as text_hash", "struct(*) as doc"
    )
    mentions = scratch_table(
        _extract_mentions(keyed_docs.select(*join_keys, "doc.text"))
    )
    surrogates = _assign_surrogates(mentions.select("kind", "value").distinct(), key)

    formatted = lookup(
        mentions, surrogates, ["kind", "value"], "inner", surrogate="surrogate"
    ).withColumn(
        "written", _match_format(col("mention"), col("kind"), col("surrogate"))
    )
    edits = aggregate(
        formatted,
        join_keys,
        names="first(names, true)",
        replacements="sort_array(collect_set(struct(place, written))).written",
        kinds="sort_array(collect_set(kind))",
    )
    fragments = split(col("doc.text"), entities.mention_pattern(col("names")))
    rewritten = array_join(
        zip_with(
            fragments,
            "replacements",
            lambda fragment, replacement: concat_ws("", fragment, replacement),
        ),
        "",
    )
    text = when(isnull("replacements"), col("doc.text")).otherwise(rewritten)
    edited = keyed_docs.join(edits, join_keys, "left").withColumn(
        "doc", col("doc").withField("text", text)
    )
    return edited.selectExpr(
        "doc.*",
        "bigint(coalesce(array_size(replacements), 0)) as n_entities",
        "coalesce(kinds, array()) as entity_kinds",
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per `mention` with its index (`place`), `kind` and `value`. Only a text's first row has `names`."""
    with_names = texts.withColumn("names", entities.extract_person_names(col("text")))
    matches = regexp_extract_all("text", entities.mention_pattern(col("names")), 0)
    mentions = with_names.select(
        "*", posexplode(matches).alias("place", "mention")
    ).drop("text")
    mentions = mentions.withColumn(
        "kind", entities.classify_mention(col("mention"), col("names"))
    )
    return mentions.withColumns(
        {
            "value": entities.normalize_mention(col("mention"), col("kind")),
            "names": expr("if(place = 0, names, null)"),
        }
    )


def _assign_surrogates(entity_values: DataFrame, key: str) -> DataFrame:
    """Assign each `kind` and `value` a `surrogate` that is unique within its kind."""
    given_names = entity_values.where("kind = 'given name'")
    assigned = [
        given_names.withColumn(
            "surrogate", _literal_map(_given_name_cycle(key))[col("value")]
        )
    ]

    pending = entity_values.where("kind != 'given name'")
    real_values = pending.selectExpr("kind", "value as surrogate")
    for attempt in range(_MAX_ATTEMPTS):
        candidates = scratch_table(_generate_surrogates(pending, key, attempt))
        reserved = [real_values, *(df.drop("value") for df in assigned[1:])]
        owner_expr = "if(any(value is null), null, min(value))"
        owners = aggregate(
            union([candidates, *reserved]), ["kind", "surrogate"], owner=owner_expr
        )
        with_owners = scratch_table(
            lookup(candidates, owners, ["kind", "surrogate"], owner="owner")
        )
        assigned.append(with_owners.where("value = owner").drop("owner"))
        pending = with_owners.where("not value <=> owner").select("kind", "value")
        if pending.isEmpty():
            return union(assigned)
    raise RuntimeError(
        "the corpus uses up nearly all values of some kind, so no free surrogates are left"
    )


def _given_name_cycle(key: str) -> dict[str, str]:
    """Map each given name to the next one in a keyed cyclic order of its list, so no two collide."""
    cycle = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        cycle.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return cycle


def _literal_map(entries: Mapping[str, str]) -> Column:
    return create_map(*map(lit, chain.from_iterable(entries.items())))


def _generate_surrogates(entity_values: DataFrame, key: str, attempt: int) -> DataFrame:
    """Add a `surrogate` that depends only on the key, the attempt and the entity."""
    kind = col("kind")
    body = col("body")
    seed = col("luck")
    pattern = _literal_map(
        {
            name: f"^({entity_type.head})?(.+?)({entity_type.tail})?$"
            for name, entity_type in ENTITY_TYPES.items()
        }
    )[kind]
    groups = {"head": 1, "body": 2, "tail": 3}
    parts = entity_values.withColumns(
        {name: regexp_extract_all("value", pattern, n)[0] for name, n in groups.items()}
    )
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())
    parts = parts.withColumns(
        {
            "luck": sha2(
                concat(
                    key_digest,
                    sha2(concat_ws("\n", lit(str(attempt)), kind, body), 256),
                ),
                256,
            ),
            "is_hex": kind.isin("secret", "ipv6") & body.rlike("^[0-9a-f:-]+$"),
        }
    )

    extra_chars = max(attempt - _EXACT_FORMAT_ATTEMPTS + 1, 0)
    template = concat(body, repeat(right(body, lit(1)), extra_chars))
    new_body = _map_characters(
        template,
        lambda old, i: _surrogate_character(old, xxhash64(seed, i), col("is_hex")),
    )
    parts = parts.withColumn("plain", concat("head", new_body, "tail"))
    surrogate = (
        when(
            kind == "ipv4",
            _surrogate_ip_address(col("value"), seed, any_digits=extra_chars > 0),
        )
        .when(kind == "card", _with_luhn_digit(col("plain")))
        .when(kind == "iban", _with_iban_digits(col("plain")))
        .otherwise(col("plain"))
    )
    return parts.select("kind", "value", surrogate.alias("surrogate"))


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _surrogate_character(old: Column, luck: Column, is_hex: Column) -> Column:
    def sample_from(alphabet: str) -> Column:
        return substr(lit(alphabet), pmod(luck, lit(len(alphabet))) + 1, lit(1))

    new = when(is_hex & old.rlike("[a-f]"), sample_from("abcdef"))
    for char_class, alphabet in _ALPHABETS.items():
        new = new.when(old.rlike(char_class), sample_from(alphabet))
    return new.otherwise(old)


def _surrogate_ip_address(address: Column, luck: Column, any_digits: bool) -> Column:
    def replace_octet(old: Column, index: Column) -> Column:
        bounds = array(*map(lit, (0, 10, 100, 256)))
        low, high = (
            (lit(0), lit(256))
            if any_digits
            else (bounds[length(old) - 1], bounds[length(old)])
        )
        return (low + pmod(xxhash64(luck, index), high - low)).cast("string")

    return array_join(transform(split(address, r"\."), replace_octet), ".")


def _with_luhn_digit(number: Column) -> Column:
    payload = left(number, length(number) - 1)
    weighted = transform(
        split(reverse(payload), ""),
        lambda digit, i: when(
            i % 2 == 0, translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    total = F.aggregate(weighted, lit(0), lambda acc, digit: acc + digit.cast("int"))
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_digits(iban: Column) -> Column:
    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    digits = _map_characters(
        concat(account, country, lit("00")), lambda char, _: conv(char, 36, 10)
    )
    remainder = F.aggregate(
        split(digits, ""),
        lit(0),
        lambda acc, digit: (acc * 10 + digit.cast("int")) % 97,
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _match_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the mention's separators and capitalization to the surrogate."""

    def count_non_separators(text: Column) -> Column:
        return length(translate(text, SEPARATORS, ""))

    def replace_non_separator(old: Column, i: Column) -> Column:
        new = substr(surrogate, count_non_separators(left(mention, i + 1)), lit(1))
        return when(count_non_separators(old) == 0, old).otherwise(new)

    def match_case(new: Column, i: Column) -> Column:
        old = substr(mention, least(i + 1, length(mention)), lit(1))
        return when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new)

    grouped = concat(
        _map_characters(mention, replace_non_separator),
        substr(surrogate, count_non_separators(mention) + 1),
    )
    return _map_characters(
        when(entities.is_grouped(kind), grouped).otherwise(surrogate), match_case
    )
