"""String matching that ignores case, accents and trailing spaces.

Matching uses a normalized string, the *match key*, rather than a collation. Plain strings keep
hash joins and hash aggregation available, and ICU collations also equate characters that must
remain distinct here, such as digits from different scripts.

Only letters are decomposed, each to a single base letter. A Hangul syllable therefore does not
match its separate jamo, and a symbol such as the not-equal sign does not match its decomposed form.
"""

from __future__ import annotations

import unicodedata
from itertools import chain

# The blocks of the Basic Multilingual Plane that contain precomposed accented letters.
_ACCENTED_BLOCKS = (range(0x80, 0x3100), range(0xFB00, 0xFB50))


def _base_letter(letter: str) -> str:
    decomposed = unicodedata.normalize("NFD", letter)
    base = "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    )
    return base.casefold() if len(base.casefold()) == 1 else base


# Maps each lowercase letter to its unaccented form, derived by Unicode decomposition.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, chain(*_ACCENTED_BLOCKS))
    if letter.isalpha() and letter == letter.lower()
    if len(base := _base_letter(letter)) == 1 and base != letter
}
_ACCENTED = "".join(_BASE_LETTERS)
_UNACCENTED = "".join(_BASE_LETTERS.values())


def literal(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def fold_case_and_accents(value: str) -> str:
    """Lowercase the string and strip its accents. ASCII input skips accent handling."""
    unaccented = rf"regexp_replace(translate(lower({value}), '{_ACCENTED}', '{_UNACCENTED}'), r'\pM', '')"
    return f"if(octet_length({value}) = length({value}), lower({value}), {unaccented})"


def match_key(value: str) -> str:
    """Return the normalized key used to compare strings. Null input yields null."""
    return f"rtrim({fold_case_and_accents(value)})"


def required_match_key(value: str) -> str:
    """Return a non-nullable match key for a column that is never null.

    Spark adds a null filter on nullable join keys, which would compute the key twice. The
    fallback, a single space, cannot collide with a real key.
    """
    return f"coalesce({match_key(value)}, ' ')"


def matches(value: str, expected: str) -> str:
    """Check whether the column has the same match key as the constant `expected`."""
    return f"{match_key(value)} = {match_key(literal(expected))}"


def is_blank(value: str) -> str:
    """Check whether the string is null, empty or all spaces."""
    return f"coalesce(rtrim({value}), '') = ''"


def full_match(value: str, pattern: str) -> str:
    """Check whether the entire string, including any trailing newline, matches the regex."""
    return rf"({value} rlike r'\A(?:{pattern})\z')"
