"""Generates surrogates from a secret seed, preserving each value's kind, script and format."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    element_at,
    get,
    initcap,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import string_array
from tallyhouse.llm.entities import HAN_SURNAMES, IDENTIFIER_PATTERNS, append_luhn_digit

# After this many collisions, treat the format's value space as exhausted and lengthen surrogates.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8
_DIGITS = "0123456789"
_PUNCTUATION = r"[^\p{L}\p{M}\p{N}]"


class _Script(NamedTuple):
    """A script's letters for building syllables, and its suffixes for each kind of name."""

    consonants: str
    vowels: str
    female: str
    male: str
    given: str
    surname: str
    female_surname: str = ""


_SCRIPTS = {
    "Cyrillic": _Script(
        "бвгдзклмнпрст",
        "аеиоу",
        "лина рина мила",
        "мир слав дим",
        "ша ня",
        "нов рин",
        "нова рина",
    ),
    "Greek": _Script(
        "βγδκλμνπρστ",
        "αειο",
        "λία νίκη ρίνα",
        "λάος τρης",
        "ρι",
        "πουλος δάκης",
        "πούλου δάκη",
    ),
    "Latin": _Script(
        "bdfgklmnprstv",
        "aeiou",
        "lina bella nette",
        "bert mund rico",
        "ley ryn",
        "son ton ford",
    ),
}
# Replacement letters for caseless scripts.
_OTHER_LETTERS = {
    "Arabic": "بتجدرسفكلمن",
    "Devanagari": "कगतदनपबमरलस",
    "Han": "伟芳敏静丽强磊洋勇杰涛明超霞平刚华文玉兰",
    "Hangul": "민서준지현수영은진호",
    "Hebrew": "בגדהלמנסרשת",
    "Hiragana": "かきさしたなはまやら",
    "Katakana": "カキサシタナハマヤラ",
    "Thai": "กจดตนบปมรลส",
}
_FEMALE_SURNAME_PATTERN = "(?:а|ая|ου|[ηήα])$"


def generate_surrogate(
    kind: Column, value: Column, seed: Column, attempt: int
) -> Column:
    """Generate a candidate surrogate. Retries widen the value space so collisions resolve."""
    substituted = _substitute_characters(value, seed)
    # Keep the first digit: it identifies the card network, or distinguishes mobile from landline.
    number = concat(left(value, lit(1)), substr(substituted, lit(2)))
    tld = substring_index(value, ".", -1)
    email = concat(left(substituted, F.length(value) - F.length(tld)), tld)
    identifier = (
        when(kind == "email", email)
        .when(kind == "ipv4", _generate_ipv4(value, seed))
        .when(kind == "ipv6", _generate_hex(value, seed))
        .when(kind == "card", append_luhn_digit(left(number, F.length(value) - 1)))
        .when(
            kind == "iban",
            _build_iban(left(value, lit(2)), substr(substituted, lit(5))),
        )
        .otherwise(number)
    )
    extra_digits = (
        _seeded_choice(_DIGITS, seed, f"more {n}")
        for n in range(_MAX_FORMAT_PRESERVING_ATTEMPTS, attempt + 1)
    )
    return (
        when(kind.isin(*IDENTIFIER_PATTERNS), concat(identifier, *extra_digits))
        .when(
            kind == "person",
            _generate_han_name(
                value, seed, longer=attempt // _MAX_FORMAT_PRESERVING_ATTEMPTS
            ),
        )
        .otherwise(_generate_name(kind, value, seed, syllables=2 + attempt // 2))
    )


def format_like_mention(
    mention: Column, kind: Column, value: Column, surrogate: Column
) -> Column:
    """Format the surrogate with the mention's letter case, separators and dialing prefix."""
    length = F.length(_strip_punctuation(value))
    surrogate_chars = _strip_punctuation(surrogate)
    # Treat leading zeros in IPv6 groups as punctuation so that they are preserved.
    masked_mention = regexp_replace(mention, "(?<=:0{0,3})0", ":")
    template = when(kind == "ipv6", masked_mention).otherwise(mention)

    def replace_char(char: Column, index: Column) -> Column:
        position = length - F.length(_strip_punctuation(substr(template, index + 2)))
        replacement = substr(surrogate_chars, position, lit(1))
        is_punctuation = substr(template, index + 1, lit(1)).rlike(_PUNCTUATION)
        return (
            when(is_punctuation | (position < 1), char)
            .when(char != lower(char), upper(replacement))
            .otherwise(replacement)
        )

    formatted = array_join(transform(split(mention, ""), replace_char), "")
    return (
        when(
            kind.isin(*IDENTIFIER_PATTERNS),
            concat(formatted, substr(surrogate_chars, length + 1)),
        )
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(initcap(surrogate))
    )


def _strip_punctuation(text: Column) -> Column:
    return regexp_replace(text, _PUNCTUATION, "")


def _seeded_index(count: int | Column, seed: Column, salt: Column | str) -> Column:
    return pmod(xxhash64(seed, lit(salt)), lit(count)).cast("int")


def _seeded_choice(choices: Sequence[str], seed: Column, salt: Column | str) -> Column:
    return get(string_array(choices), _seeded_index(len(choices), seed, salt))


def _substitute_characters(value: Column, seed: Column) -> Column:
    """Replace digits with digits, vowels with vowels, other letters with consonants, per script."""

    def substitute(char: Column, index: Column) -> Column:
        alphabets = {r"\p{N}": _DIGITS}
        for name, script in _SCRIPTS.items():
            alphabets |= {
                f"[{script.vowels}]": script.vowels,
                rf"\p{{Is{name}}}": script.consonants,
            }
        alphabets |= {
            rf"\p{{Is{name}}}": letters for name, letters in _OTHER_LETTERS.items()
        }
        alphabets[r"\p{L}"] = _SCRIPTS["Latin"].consonants
        cases = (
            when(char.rlike(pattern), _seeded_choice(choices, seed, index))
            for pattern, choices in alphabets.items()
        )
        return coalesce(*cases, char)

    return array_join(transform(split(value, ""), substitute), "")


def _generate_ipv4(value: Column, seed: Column) -> Column:
    """Replace each octet with a pseudorandom one that has the same number of digits."""

    def replace_octet(octet: Column, index: Column) -> Column:
        lower_bound = element_at(lit([1, 10, 100]), F.length(octet))
        count = element_at(lit([9, 90, 155]), F.length(octet))
        return (lower_bound + _seeded_index(count, seed, index)).cast("string")

    return array_join(transform(split(value, r"\."), replace_octet), ".")


def _generate_hex(value: Column, seed: Column) -> Column:
    """Replace digits with nonzero digits and hex letters with hex letters.

    The first character is preserved because it identifies the network type.
    """

    def substitute(char: Column, index: Column) -> Column:
        return (
            when((char == ":") | (index == 0), char)
            .when(char <= "9", _seeded_choice(_DIGITS[1:], seed, index))
            .otherwise(_seeded_choice("abcdef", seed, index))
        )

    return array_join(transform(split(value, ""), substitute), "")


def _generate_han_name(value: Column, seed: Column, longer: int) -> Column:
    given_chars = (
        _seeded_choice(_OTHER_LETTERS["Han"], seed, f"letter {n}")
        for n in range(2 + longer)
    )
    return left(
        concat(_seeded_choice(HAN_SURNAMES, seed, "surname"), *given_chars),
        F.length(value) + longer,
    )


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(acc: Column, char: Column) -> Column:
        return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _generate_name(kind: Column, value: Column, seed: Column, syllables: int) -> Column:
    def build_name(script: _Script) -> Column:
        alphabets = [script.consonants, script.vowels] * syllables
        stem = (
            _seeded_choice(choices, seed, f"letter {n}")
            for n, choices in enumerate(alphabets)
        )
        is_female_surname = (kind == "surname") & value.rlike(_FEMALE_SURNAME_PATTERN)
        suffixes = when(is_female_surname, script.female_surname or script.surname)
        for name_kind in ("female", "male", "given", "surname"):
            suffixes = suffixes.when(kind == name_kind, getattr(script, name_kind))
        suffixes = split(suffixes, " ")
        return concat(
            *stem, get(suffixes, _seeded_index(size(suffixes), seed, "ending"))
        )

    script_cases = (
        when(value.rlike(rf"^\p{{Is{n}}}"), build_name(s)) for n, s in _SCRIPTS.items()
    )
    return coalesce(*script_cases, build_name(_SCRIPTS["Latin"]))
