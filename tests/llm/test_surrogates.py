"""All names, addresses and numbers in this module are fictitious test data."""

import ipaddress
import re
from collections import Counter

import pytest

from tallyhouse.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

TEXTS = {
    1: "Write to jo.81@mail.example.com, or JO.81@MAIL.EXAMPLE.COM.",
    2: "Call +1 (988) 555-0142 or 988.555.0142, not 988-555-0143; jo.81@mail.example.com",
    3: "4111 1111 1111 1111 | 4111111111111111 | DE89 3704 0044 0532 0130 00 | 078-05-1120",
    4: "From 192.0.2.14. Version 1.2.3.4.5 of 2024-01-15 costs 1234.",
    5: "Mary Quimby met Mr. John Quimby. Then Mary left, and QUIMBY stayed.",
    6: "Анна Тестова и Иван Тестов",
    7: generate_text("long", 50_000) + " 192.0.2.14",
}
# Braces mark the exact spans that must be replaced.
ANNOTATED_TEXTS = [
    "{Mary} {Ann} {Quimby} met Mr. {Ludwig} van {Quimby}.",
    "Yesterday {Hiroshi} {Tanaka} met {Aisha} {Okafor}. {Tanaka}'s dog barked. It was tired.",
    "{Quimby}, {Mary}",
    "signed {JOHN} {TESTER} under CC BY terms",
    "{2001:db8::1} is {2001:0DB8:0000:0000:0000:0000:0000:0001}, not {2001:db8:1::1} or std::map",
    "请拨打{988-555-0142}联系{王伟}",
    "{محمد@example.com}",
    "{+44 207 946 0958} or {+1 207 946 0958} or {+442079460958}",
    "at 1700000000000, order 5500000000000005",
    "Dear {Okafor}, ask {Ngozi} J. {Eze}-{Bello}. {Mbeki} said so. Everyone said so.",
    "Ripe Apples are under the Apache License, Version 2.0. Dr. {Green} is not.",
    "everyone ate ripe green apples yesterday, {hiroshi.tanaka@example.com} too",
    "请写信给{jo@example.com}谢谢",
]
ANNOTATED_ROWS = [
    (100 + n, re.sub("[{}]", "", text)) for n, text in enumerate(ANNOTATED_TEXTS)
]


@pytest.fixture(scope="module")
def rewritten(spark):
    rows = [
        *TEXTS.items(),
        (4, TEXTS[4]),
        (None, TEXTS[4]),
        *ANNOTATED_ROWS,
        *make_edge_case_rows(),
    ]
    return replace_personal_data(documents(spark, rows), "test key").collect()


@pytest.fixture(scope="module")
def new(rewritten):
    return {
        row.doc_id: [edit.surrogate for edit in row.replacements] for row in rewritten
    }


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def test_replaces_identifiers_and_preserves_format(rewritten):
    for row in rewritten:
        if row.doc_id in (1, 2, 3, 4, 7):
            assert shape(row.text) == shape(TEXTS[row.doc_id])
        assert not re.search(
            r"(?i)jo\.81|555.014|4111 ?1111|192\.0\.2|quimby|Тест", row.text or ""
        )
        if row.doc_id == 4:
            assert row.text.endswith(". Version 1.2.3.4.5 of 2024-01-15 costs 1234.")


def test_entity_variants_share_surrogate_across_documents(new):
    assert new[1] == [new[2][3], new[2][3].upper()] and new[1][0].endswith(".com")
    first, second, other = (re.sub(r"\D", "", number) for number in new[2][:3])
    assert first == f"1{second}" and second != other
    assert new[3][0].replace(" ", "") == new[3][1] and new[4] == new[7]


def test_check_digits_are_valid(new):
    digits = [int(digit) for digit in new[3][1][::-1]]
    assert (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )
    iban = new[3][2].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_names_preserve_gender_script_and_coreference(new):
    mary, quimby, john, *later_mentions = new[5]
    assert later_mentions == [quimby, mary, quimby.upper()] and mary.istitle()
    assert mary.endswith(("lina", "bella", "nette")) and john.endswith(
        ("bert", "mund", "rico")
    )
    assert re.fullmatch(
        "([А-Я][а-я]+а ){2}([А-Я][а-я]+[б-я] ){2}", " ".join(new[6]) + " "
    )


@pytest.mark.parametrize("number", range(len(ANNOTATED_TEXTS)))
def test_replaces_only_annotated_mentions(rewritten, new, number):
    (text,) = (row.text for row in rewritten if row.doc_id == 100 + number)
    originals = re.findall("{(.*?)}", ANNOTATED_TEXTS[number])
    surrogates = new[100 + number]
    assert len(surrogates) == len(originals) and not set(surrogates) & set(originals)
    assert text == re.sub("{.*?}", "{}", ANNOTATED_TEXTS[number]).format(*surrogates)


def test_name_surrogates_are_consistent_across_word_order_and_documents(new):
    mary, _, quimby, ludwig, second_quimby = new[100]
    assert (
        new[102] == [quimby, mary]
        and second_quimby == quimby
        and new[5][:2] == [mary, quimby]
    )
    assert ludwig.endswith(("bert", "mund", "rico"))
    assert new[101][1] == new[101][4] and new[101][3] == new[109][0]
    assert new[103][0] == new[5][2].upper()


def test_ipv6_addresses_and_phone_numbers_are_keyed_by_normalized_value(new):
    compressed, expanded, other = map(ipaddress.IPv6Address, new[104])
    assert compressed == expanded != other
    uk_phone, us_phone, compact_phone = new[107]
    assert uk_phone.startswith("+44 ") and us_phone.startswith("+1 ")
    assert uk_phone[4:] != us_phone[3:] and compact_phone == uk_phone.replace(" ", "")


def test_surrogates_preserve_caseless_scripts(new):
    assert re.fullmatch("[一-鿿]{2}", new[105][1])
    assert re.fullmatch("[ء-ي]{4}@[a-z]{7}.com", new[106][0])


def test_rows_without_pii_are_unchanged(rewritten):
    unchanged = Counter(row[:2] for row in rewritten if not row.replacements)
    assert unchanged == Counter(
        row[:2] for row in [*make_edge_case_rows(), ANNOTATED_ROWS[8]]
    )
    duplicates = [
        row.text for row in rewritten if row.doc_id in (4, None) and row.replacements
    ]
    assert len(duplicates) == 3 and len(set(duplicates)) == 1


def test_surrogates_are_collision_free_and_deterministic_per_key(spark):
    # With 150 of the 6,561 addresses in this format, several initial candidates will collide.
    values = [f"1.{n // 81 + 1}.{n // 9 % 9 + 1}.{n % 9 + 1}" for n in range(150)]
    entities_df = spark.sql(
        "SELECT 'ipv4' AS kind, explode(:values) AS value", {"values": values}
    )
    first, rerun, rekeyed = (
        dict(assign_surrogates(entities_df, key).drop("kind").collect())
        for key in ("k", "k", "other")
    )
    assert set(first) == set(values) and len(set(first.values()) - set(values)) == len(
        values
    )
    assert first == rerun and len(first.items() & rekeyed.items()) < 3


def test_empty_input(spark):
    assert replace_personal_data(documents(spark, []), "test key").collect() == []
