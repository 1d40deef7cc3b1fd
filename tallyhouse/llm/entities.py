"""Regex patterns for detecting PII, and helpers to classify and normalize its mentions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

# Thai, Lao, Chinese, Japanese and Korean letters, which adjoin numbers and foreign words unspaced.
_UNSPACED_SCRIPT_RANGES = r"฀-໿⺀-힯"
_SPACED_WORD_CHAR = rf"[[\p{{L}}\p{{M}}\p{{N}}_]&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_UNSPACED_LETTER = rf"[\p{{L}}&&[{_UNSPACED_SCRIPT_RANGES}]]"
START = f"(?<!{_SPACED_WORD_CHAR})"
END = f"(?!{_SPACED_WORD_CHAR})"
CAPITALISED_WORD = (
    r"(?:\p{Lu}['’])?(?:(?:\p{Lu}[\p{Ll}\p{M}]{1,30}+){1,3}|\p{Lu}{2,30}+)"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_DOMAIN_LABEL = f"[{_SPACED_WORD_CHAR}-]{{1,63}}+"
_EMAIL_LOCAL_PART = (
    rf"{_SPACED_WORD_CHAR}[{_SPACED_WORD_CHAR}.%+-]{{0,63}}+|{_UNSPACED_LETTER}{{1,8}}+"
)
_DOMAIN = (
    rf"{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{1,8}}"
    rf"|{_UNSPACED_LETTER}{{1,20}}+\.(?:{_DOMAIN_LABEL}|{_UNSPACED_LETTER}{{2,3}})"
)
# Regex for each identifier type. If several match, the first takes precedence.
IDENTIFIER_PATTERNS = {
    "email": f"(?:{_EMAIL_LOCAL_PART})@(?:{_DOMAIN})",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": (
        rf"[23fF]\p{{XDigit}}{{3}}(?:(?::{_HEXTET}){{7}}"
        rf"|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})"
    ),
    "card": r"[2-6]\d{12,18}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .-]?\d){7,14}|0\d{2,4}[ -]\d{3,4}[ -]?\d{4}"
    ),
}
# One- and two-digit country calling codes are listed explicitly; all others have three digits.
_COUNTRY_CODE_PATTERN = (
    r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)
_IDENTIFIER_PREFILTER = "[0-9@]"

# Common Chinese surnames. A name must follow "contact", "my name is" or "name", or precede a title.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗郑梁谢宋唐许韩邓冯曹"
_HAN_NAME_PATTERN = (
    rf"(?=[[一-鿿]&&[{HAN_SURNAMES}]])(?:\p{{IsHan}}{{1,3}}?(?=先生|女士|小姐)"
    rf"|(?<=联系|我叫|联系人[:：]|姓名[:：])\p{{IsHan}}{{2,3}})"
)
# Rejects plain lowercase words, and thus most positions, before trying expensive character classes.
_MENTION_START = rf"(?<![a-z])(?![a-z][^\s@]{{0,63}}+(?!@)){START}"
_IDENTIFIER_PATTERN = (
    f"{_MENTION_START}(?:{'|'.join(IDENTIFIER_PATTERNS.values())}){END}"
)
# Matches all candidates for replacement. Which capitalised words are names is decided elsewhere.
MENTION_PATTERN = f"{_MENTION_START}(?:{'|'.join(IDENTIFIER_PATTERNS.values())}|{CAPITALISED_WORD}){END}|{_HAN_NAME_PATTERN}"


def contains_identifier_or_han_name(text: Column) -> Column:
    """Check for an identifier or a Chinese name. Prefilters let most texts skip the full regex."""
    has_identifier = text.rlike(_IDENTIFIER_PREFILTER) & text.rlike(_IDENTIFIER_PATTERN)
    return has_identifier | (
        text.rlike(f"[{_UNSPACED_SCRIPT_RANGES}]") & text.rlike(_HAN_NAME_PATTERN)
    )


def classify_mention(mention: Column) -> Column:
    """Infer the entity type from format alone; null for a word or a number that fails Luhn."""
    type_cases = (
        when(mention.rlike(f"^(?:{pattern})$"), entity_type)
        for entity_type, pattern in IDENTIFIER_PATTERNS.items()
    )
    with_check_digit = append_luhn_digit(left(mention, length(mention) - 1))
    return (
        when(mention.rlike(r"^\d+$"), when(mention == with_check_digit, "card"))
        .when(mention.rlike(_IDENTIFIER_PREFILTER), coalesce(*type_cases))
        .when(mention.rlike(f"^[{HAN_SURNAMES}]"), "person")
    )


def extract_country_code(mention: Column) -> Column:
    """Return a phone number's country calling code, or an empty string if it has none."""
    return regexp_extract(mention, _COUNTRY_CODE_PATTERN, 1)


def normalize_mention(mention: Column, entity_type: Column) -> Column:
    """Return the canonical form: lowercase, without separators, padding or dialling prefix."""
    return (
        when(
            entity_type == "phone",
            regexp_replace(mention, rf"{_COUNTRY_CODE_PATTERN}|^0|\D", ""),
        )
        .when(entity_type == "ipv6", _expand_ipv6(lower(mention)))
        .when(
            entity_type.isin("iban", "card", "ssn"),
            lower(regexp_replace(mention, "[ -]", "")),
        )
        .otherwise(lower(mention))
    )


def append_luhn_digit(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).try_cast("int")

    terms = transform(split(reverse(digits), ""), luhn_term)
    total = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _expand_ipv6(address: Column) -> Column:
    """Expand to eight groups and strip leading zeros, so an all-zero group becomes empty."""
    colons = repeat(lit(":"), 9 - regexp_count(address, lit(":")))
    return regexp_replace(replace(address, lit("::"), colons), ":0+", ":")
