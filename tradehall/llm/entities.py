"""PII and secret detection in text, using only column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    translate,
    when,
)


@dataclass(frozen=True)
class EntityType:
    """An entity type definition. Patterns are Java regular expressions without capturing groups.

    `head` and `tail` match the prefix and suffix that indicate a value's type, country or gender
    rather than identify its owner. If `grouped` is set, `SEPARATORS` in a mention are only formatting.
    """

    pattern: str | None = None
    head: str = ""
    tail: str = ""
    grouped: bool = False


SEPARATORS = " ().-"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
# English street suffixes and their abbreviations.
_STREET_TYPES = "Street|Avenue|Road|Lane|Boulevard|Drive|Court|Place|Square|Terrace|Way|St|Ave|Rd|Blvd"

ENTITY_TYPES = {
    "email": EntityType(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        tail=r"\.\p{L}+",
    ),
    "ipv4": EntityType(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "ipv6": EntityType(
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}"
    ),
    "ssn": EntityType(r"\d{3}-\d\d-\d{4}", grouped=True),
    "card": EntityType(
        r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        head=r"\d",
        grouped=True,
    ),
    "phone": EntityType(
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}",
        head=r"\+(?:[17]|\d\d)",
        grouped=True,
    ),
    "iban": EntityType(
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        head="....",
        grouped=True,
    ),
    "secret": EntityType(
        r"A[KS]IA[A-Z\d]{16}|(?:gh[pousr]_|sk-|sk_live_|xox[abp]-)[\w-]{16,}+",
        head="a[ks]ia|gh[pousr]_|sk-|sk_live_|xox[abp]-",
    ),
    "street": EntityType(
        rf"\d{{1,5}}\p{{Alpha}}?(?: \p{{Lu}}\p{{Ll}}{{1,30}}+){{1,3}} (?:{_STREET_TYPES})",
        tail=f" (?:{_STREET_TYPES.lower()})",
    ),
    "given name": EntityType(),
    "surname": EntityType(
        tail="[oe]v[aá]?|sk[ia]|dóttir|(?:[ое]в|ин)а?|ск(?:ий|ая)|[οόηήαά]ς|ο[υύ]"
    ),
}

# Common given names by script and gender. A name is only replaced by another from the same list.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Ayşe Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatma Hannah Isabel "
        "Jane Jennifer Jessica Julia Karen Laura Linda Lucía Maria María Marie Mary Monika Olivia Patricia "
        "Sabine Sarah Sofia Sophie Susan Zeynep"
    ).split(),
    ("Latin", "male"): (
        "Ahmet Andreas Antonio Bob Carlos Charles Daniel David François George Hans James Javier John José "
        "Joseph Juan Jürgen Klaus Louis Manuel Matthew Mehmet Michael Miguel Mustafa Nicolas Paul Peter Pierre "
        "Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}
_TITLES = r"(?:Mrs?|Ms|Dr|Prof|Sra?|Mme)\.?|Miss|Herr|Frau|Señora?|Madame|Monsieur|Господин|Госпожа"
_NAME_PATTERN = r"(?:\p{Lu}')?\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+){0,3}"

_START, _END = r"(?<![\w\p{L}])", r"(?![\w\p{L}])"
_SECRET_LABEL = r"(?i:token|secret|password|passwd|key)"
_ASSIGNMENT = r"""[=:] ?["']?"""
_LABELLED_SECRET = rf"""(?<={_ASSIGNMENT})(?<={_SECRET_LABEL}["']? ?{_ASSIGNMENT})(?=[A-Za-z_+/-]*+\d)[\w+/-]{{8,}}+"""
# Skip plain words early: they make up most of the text and no pattern starts with one.
_NOT_PLAIN_WORD = r"(?!\p{L}{1,19}+[.,]?\s)"
_STRUCTURED_ENTITY_PATTERN = "|".join(
    [
        *(spec.pattern for spec in ENTITY_TYPES.values() if spec.pattern),
        _LABELLED_SECRET,
    ]
)


def _is_given_name(word: Column) -> Column:
    return word.isin([name for names in GIVEN_NAMES.values() for name in names])


def extract_person_names(text: Column) -> Column:
    """Extract the distinct words of person names that follow a title or start with a known given name."""

    def extract_name_words(phrase: Column) -> Column:
        words = split(phrase, " ")
        non_title_words = F.filter(words, lambda word: ~word.rlike(f"^(?:{_TITLES})$"))
        full_name = F.slice(words, 1, when(_is_given_name(words[1]), 3).otherwise(2))
        return (
            when(phrase.rlike(f"^(?:{_TITLES}) "), non_title_words)
            .when(_is_given_name(words[0]) & (words[0] != words[1]), full_name)
            .otherwise(array())
        )

    capitalized_pattern = rf"(?=\p{{Lu}}){_START}(?=({_NAME_PATTERN}\.?(?: {_NAME_PATTERN}){{1,2}}){_END})"
    return array_distinct(
        flatten(
            transform(
                regexp_extract_all(text, lit(capitalized_pattern), 1),
                extract_name_words,
            )
        )
    )


def mention_pattern(names: Column) -> Column:
    """Build a regex for all entities in a text. The `names` from `extract_person_names` also match on their own."""
    longer_first = sort_array(names, asc=False)
    alternatives = concat_ws(
        "|", lit(f"{_NOT_PLAIN_WORD}(?:{_STRUCTURED_ENTITY_PATTERN})"), longer_first
    )
    return concat(lit(f"{_START}(?:"), alternatives, lit(f"){_END}"))


def classify_mention(mention: Column, names: Column) -> Column:
    """Return the entity type of a `mention_pattern` match. A match with no known format is a labelled secret."""
    entity_type = when(_is_given_name(mention), "given name").when(
        array_contains(names, mention), "surname"
    )
    for type_name, spec in ENTITY_TYPES.items():
        if spec.pattern:
            entity_type = entity_type.when(
                mention.rlike(f"^(?:{spec.pattern})$"), type_name
            )
    return entity_type.otherwise("secret")


def is_grouped(entity_type: Column) -> Column:
    return entity_type.isin(
        [type_name for type_name, spec in ENTITY_TYPES.items() if spec.grouped]
    )


def normalize_mention(mention: Column, entity_type: Column) -> Column:
    """Return the canonical form of a mention: lowercase, with separators removed for grouped types."""
    return lower(
        when(is_grouped(entity_type), translate(mention, SEPARATORS, "")).otherwise(
            mention
        )
    )
