import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import definitions, queries
from tests.llm.corpus import split_words
from tests.support.tables import assert_same_rows, run_sql

SQL_DEFINED_QUERIES = [
    "exact_duplicates",
    "near_duplicate_classes",
    "repeated_passages",
    "top_collocations",
    "benchmark_matches",
]


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, sample, name):
    expected = run_sql(getattr(definitions, name.upper()), sample)
    assert expected
    assert_same_rows(getattr(queries, name)(spark, sample), expected)


def test_toxicity_recall_and_precision_on_held_out_samples(spark, samples):
    data_dir = str(samples / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scores_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    true_positives = "sum(predicted * toxic)"
    recall_and_precision = labeled_df.selectExpr(
        f"{true_positives} / sum(toxic)", f"{true_positives} / sum(predicted)"
    )
    assert min(recall_and_precision.first()) >= 0.9


def test_token_round_trip_matches_reference_tokenizer(spark, samples):
    data_dir = samples / "sf0.01"
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    expected = []
    for row in pq.read_table(data_dir / "documents.parquet").to_pylist():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests = (
            sha256(content).hexdigest() for content in (np.array(ids, "<u4"), decoded)
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.token_round_trip(spark, str(data_dir)).collect()) == sorted(
        expected
    )


@pytest.fixture(scope="module")
def sample_rows(sample) -> dict[int, dict]:
    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    return {row["doc_id"]: row | {"text": row["text"] or ""} for row in rows}


def test_shard_placement_covers_every_document(spark, sample, sample_rows):
    placements = queries.shard_placement(spark, sample).collect()
    texts = {doc_id: row["text"].encode() for doc_id, row in sample_rows.items()}
    expected = [
        (doc_id, len(text) + 16, crc32(text), "key") for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in placements) == sorted(expected)
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in placements
    )
    sizes = Counter(row.shard for row in placements)
    slots = {(shard, slot) for shard, size in sizes.items() for slot in range(size)}
    assert {(row.shard, row.slot) for row in placements} == slots


def test_packed_pieces_match_tokenizer_ids(spark, sample, sample_rows):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    lengths = Counter()
    ids = {
        doc_id: np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, row in sample_rows.items()
    }
    for row in queries.packed_pieces(spark, sample).collect():
        assert row.ids_crc32 == crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset + row.length <= 1024
        lengths[row.doc_id] += row.length
    assert lengths == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}


def test_source_mix_samples_whole_documents_close_to_targets(
    spark, sample, sample_rows
):
    mixed = queries.source_mix(spark, sample).collect()
    sampled = Counter()
    targets = {}
    for row in mixed:
        text, source = (sample_rows[row.doc_id][name] for name in ("text", "source"))
        assert row.size == len(split_words(text)) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sampled[source], targets[source] = sampled[source] + row.taken, row.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in mixed))
    for source, target in targets.items():
        sizes = (
            row.size for row in mixed if sample_rows[row.doc_id]["source"] == source
        )
        assert abs(sampled[source] - target) <= max(sizes)


def fails_luhn_check(value: str) -> bool:
    weighted = (int(digit) << index % 2 for index, digit in enumerate(value[::-1]))
    return value.isdigit() and sum(sum(divmod(term, 10)) for term in weighted) % 10 > 0


def test_surrogates_warn_on_public_key_and_preserve_text_without_pii(spark, samples):
    data_dir = samples / "sf0.01"
    pii_pattern = re.compile(r"\S+@\S+|\d{16}|555-\d{4}|\d+(?:\.\d+){3}")
    with pytest.warns(UserWarning, match="public key"):
        result = dict(
            queries.surrogate_texts(spark, str(data_dir)).drop("n_replaced").collect()
        )
    unchanged = []
    for row in pq.read_table(data_dir / "documents.parquet").to_pylist():
        original, text = row["text"], result[row["doc_id"]]
        if values := pii_pattern.findall(original or ""):
            assert all((value in text) == fails_luhn_check(value) for value in values)
        else:
            unchanged.append(text == original)
    assert np.mean(unchanged) >= 0.98
