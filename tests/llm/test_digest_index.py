import hashlib
from collections import Counter

from tallyhouse.llm import digest_index
from tallyhouse.llm.digest_index import DigestIndex
from tests.llm.corpus import documents, fold, make_edge_case_rows


def verdicts(index, rows):
    result_df = index.admit(documents(index.spark, rows))
    return sorted(result_df.select("doc_id", "keep_id", "group_size", "kept").collect())


def test_incremental_deduplication_matches_reference(spark, tmp_path):
    rows = [
        (1, "Été"),
        (2, "été"),
        (3, "ÉTé"),
        (4, "été "),
        (None, "no id"),
        *make_edge_case_rows(),
    ]
    result_df = DigestIndex(spark, str(tmp_path)).admit(
        documents(spark, rows), installments=3
    )
    expected = Counter()
    for text in {fold(row[1]) for row in rows}:
        ids = [row[0] for row in rows if fold(row[1]) == text]
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        )
    assert Counter(map(tuple, result_df.drop("row_key").collect())) == expected


def test_removes_duplicates_across_batches(spark, tmp_path, monkeypatch):
    index = DigestIndex(spark, str(tmp_path))
    recorded_calls = []

    def spy_unseen(groups_df, table):
        unseen_df = DigestIndex._unseen(index, groups_df, table)
        recorded_calls.append(
            [{row.last_id for row in df.collect()} for df in (groups_df, unseen_df)]
        )
        return unseen_df

    monkeypatch.setattr(index, "_unseen", spy_unseen)
    docs_df = documents(spark, [(1, "a"), (2, "a"), (3, "b"), (8, "A"), (9, "c")])
    result_df = index.admit(docs_df, installments=2).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert recorded_calls == [[{8, 9}, {8, 9}], [{2, 3}, {3}]]
    assert sorted(result_df.collect()) == [
        (1, 8, 3, False),
        (2, 8, 3, False),
        (3, 3, 1, True),
        (8, 8, 3, True),
        (9, 9, 1, True),
    ]


def test_index_persists_across_sessions_and_ingestion_is_idempotent(spark, tmp_path):
    first_index = DigestIndex(spark, str(tmp_path), buckets=2)
    assert verdicts(first_index, [(1, "a"), (2, "A")]) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
    ]
    second_index = DigestIndex(spark.newSession(), str(tmp_path), buckets=7)
    for _ in range(2):
        assert verdicts(second_index, [(5, "a"), (6, "b")]) == [
            (5, 2, 1, False),
            (6, 6, 1, True),
        ]
    assert verdicts(second_index, []) == []
    assert (
        second_index.buckets == 2
        and spark.read.parquet(f"{tmp_path}/digests").count() == 2
    )


def test_initial_load_determines_bucket_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(digest_index, "TEXTS_PER_BUCKET", 10)
    first_index, second_index = (DigestIndex(spark, str(tmp_path)) for _ in range(2))
    verdicts(first_index, [(n, f"text {n}") for n in range(20)])
    second_result = verdicts(second_index, [(100 + n, f"text {n}") for n in range(50)])
    assert first_index.buckets == second_index.buckets == 8
    assert [row.kept for row in second_result] == [False] * 20 + [True] * 30


def test_anti_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    verdicts(index, [(1, "a")])
    incoming_df = spark.range(9).selectExpr(
        "binary(string(id)) AS digest", "id AS last_id"
    )
    with index._table() as table:
        plan = (
            index._unseen(incoming_df, table)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_new_documents_preserves_columns(spark, tmp_path):
    docs_df = documents(
        spark, [(1, "a", "en"), (2, "A", "fr"), (2, "A", "fr"), (2, "b", "de")]
    )
    deduplicated_df = DigestIndex(spark, str(tmp_path)).new_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:3] for row in deduplicated_df.collect()) == [
        (2, "A", "fr"),
        (2, "b", "de"),
    ]
