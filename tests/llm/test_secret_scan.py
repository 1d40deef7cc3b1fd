"""All credentials in this module are fake, randomly generated test data."""

import random
import string
from collections import Counter
from itertools import product

import pytest
from pyspark.ml.functions import array_to_vector

from tallyhouse.llm import secret_scan
from tallyhouse.llm.secret_scan import (
    extract_candidates,
    build_corpus_dictionary,
    train_scanner,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)
WORDS = "order store wallet ledger month income report market".split()


def generate_findings(seed, count):
    """Yield findings whose label cannot be predicted from the value, context or path alone."""
    rng = random.Random(seed)

    def random_string(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randint(20, 40)))

    for _ in range(count):
        token = random_string(string.ascii_letters + string.digits)
        digest = random_string("0123456789abcdef")
        value, before, path, is_secret = rng.choice(
            [
                (token, "token=", "src/app.py", True),
                (token, "token=", "tests/fixtures.py", False),
                (digest, "secret: ", "src/app.py", True),
                (digest, "checksum: ", "src/app.py", False),
                (
                    random_string(string.ascii_lowercase),
                    "password=",
                    "src/app.py",
                    True,
                ),
                ("".join(rng.choices(WORDS, k=5)), "password=", "src/app.py", False),
            ]
        )
        yield value, f"{rng.choice(WORDS)} {before}", f" {rng.choice(WORDS)}", path, is_secret


@pytest.fixture(scope="module")
def scanner(spark):
    rows = [
        *generate_findings(1, 900),
        (None, None, None, None, True),
        ("unreviewed", "", "", "", None),
    ]
    dictionary = build_corpus_dictionary(documents(spark, [*enumerate(WORDS)]))
    return train_scanner(spark.createDataFrame(rows, FINDINGS_SCHEMA), dictionary)


def test_classifies_held_out_findings(spark, scanner):
    held_out = [*generate_findings(2, 300)]
    rows = [
        (n, b + value + a, None, path)
        for n, (value, b, a, path, _) in enumerate(held_out)
    ]
    detected = {
        (row.doc_id, row.secret)
        for row in scanner.scan(documents(spark, rows)).collect()
    }
    assert (
        len(detected ^ {(n, row[0]) for n, row in enumerate(held_out) if row[-1]}) <= 3
    )


def test_spans_locate_secret_in_edge_case_rows(spark, scanner):
    secret = "q8Zr1XvB7mKc29LpTs4YwE6u"
    texts = {
        1: f"😀 token={secret} é token={secret}",
        2: f"{generate_text(1, 50_000)} token={secret}",
    }
    texts[None] = texts[1]
    rows = [(doc_id, texts[doc_id], None, "src/app.py") for doc_id in (1, 1, 2, None)]
    findings = scanner.scan(
        documents(spark, rows + make_edge_case_rows()[:11])
    ).collect()
    assert Counter(row.doc_id for row in findings) == {1: 2, 2: 1, None: 2}
    assert all(
        texts[row.doc_id][row.start :][: row.length] == secret for row in findings
    )


def test_candidate_extraction_rules(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    text = f'a = "quoted1" b: short db://user:made-up@host {"x" * 19} "{"y" * 20}" {pem_block}'
    text += f' {"z" * 20}="named-at-length" {"w" * 100_000}'
    candidates = (
        extract_candidates(documents(spark, [(1, text)])).orderBy("start").collect()
    )
    expected = [
        "quoted1",
        "made-up",
        "y" * 20,
        pem_block,
        "z" * 20,
        "named-at-length",
        "w" * 100_000,
    ]
    assert [row.candidate for row in candidates] == expected


def test_dictionary_counts_words_across_all_documents(spark):
    rare_words = ["".join(letters) for letters in product("abcdefghij", repeat=4)]
    texts = [
        "Beta alpha to to",
        None,
        "beta gamma key9inside xqz",
        " ".join(rare_words),
    ]
    expected = dict.fromkeys([*rare_words, "alpha", "gamma"], 1) | {"beta": 2}
    assert (
        dict(build_corpus_dictionary(documents(spark, [*enumerate(texts)])).collect())
        == expected
    )


def test_extracts_full_password_across_assignment_styles(spark):
    cases = {
        "password={}": "Xk7@q9Zr2LmP4",
        "password:  {}, next": "Xk7q9Zr2@LmP4",
        "password\t=\t{}": "Xk7q9Zr2LmP4",
        'password = "{}";': "Xk7,q9;Z'r2",
        "https://user:{}@host.example/path": "Xk7@q9Zr2",
    }
    rows = [
        (n, template.format(value)) for n, (template, value) in enumerate(cases.items())
    ]
    candidates = extract_candidates(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.candidate for row in candidates] == [*cases.values()]


def test_forest_sql_matches_fitted_model(spark, scanner):
    rows = [
        (*row[:-1], row[-1] != (n % 9 == 0))
        for n, row in enumerate(generate_findings(3, 400))
    ]
    features_df = scanner.describe(spark.createDataFrame(rows, FINDINGS_SCHEMA))
    model = secret_scan.fit_forest(features_df, trees=5, depth=6)
    scored_df = model.transform(
        features_df.withColumn("features", array_to_vector("f"))
    )
    pairs = scored_df.selectExpr(
        "probability", secret_scan.forest_to_sql(spark, model)
    ).collect()
    assert [sql_prob for _, sql_prob in pairs] == pytest.approx(
        [probs[1] for probs, _ in pairs]
    )
    assert len({sql_prob for _, sql_prob in pairs}) > 20


def test_reports_every_candidate_without_training_data(spark):
    untrained = train_scanner(
        spark.createDataFrame([], FINDINGS_SCHEMA),
        build_corpus_dictionary(documents(spark, [])),
    )
    assert untrained.scan(documents(spark, [(1, "name=anything")])).count() == 1
    assert untrained.scan(documents(spark, [])).collect() == []
