import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.packing import assemble_sequences
from tallyhouse.sources.scratch import stage
from tests.llm.corpus import (
    make_near_duplicate_rows,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)


def test_each_stage_outputs_expected_documents(spark):
    texts = [generate_text(n, 200) for n in range(30)]
    texts += [
        texts[0].replace("k", "K"),
        apply_random_edits(texts[1], 1, 2),
        texts[2].replace(" ", "## "),
    ]
    docs_df = documents(
        spark,
        [(n, text, "en", "web") for n, text in enumerate(texts)]
        + make_edge_case_rows(),
    )
    stage_dfs = [docs_df]
    for name, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], "unused"), name))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    stage_dfs[-1] = stage_dfs[-1].filter("piece = 0")
    input_ids, filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    )
    assert input_ids - filtered_ids == Counter(
        [32, 9001, 9002, 9003, 9008, -(2**62), 2**62]
    )
    assert filtered_ids - exact_dedup_ids == Counter([0, 9004, None])
    assert exact_dedup_ids - near_dedup_ids == Counter([31, 9007])
    assert (
        near_dedup_ids <= mixed_ids <= near_dedup_ids + near_dedup_ids
        and mixed_ids != near_dedup_ids
    )
    assert packed_ids == mixed_ids


def test_oversized_group_with_chained_variants_deduplicates_to_one_document(spark):
    docs_df = documents(spark, make_near_duplicate_rows("first"))
    deduplicated_df = corpus_pipeline.drop_near_copies(spark, docs_df, "unused")
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]


def test_packing_stage_preserves_all_tokens(spark):
    texts = {n: generate_text(n, 60 * n) for n in range(12)}
    packed_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, [*texts.items()]), "unused"
    )
    sequences = {
        n: np.frombuffer(ids, "<u4")
        for n, ids, *_ in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for row in packed_df.orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in texts.items()
    }
    assert max(map(len, sequences.values())) == 1024


def test_packing_keeps_empty_texts_and_spreads_duplicates_across_sequences(spark):
    rows = [(n, "a " * 500) for n in range(300)] * 2 + [(300, None), (301, "")]
    packed_rows = corpus_pipeline.pack_sequences(
        spark, documents(spark, rows), "unused"
    ).collect()
    assert Counter(row.doc_id for row in packed_rows) == Counter(row[0] for row in rows)
    assert len({(row.doc_id, row.sequence_id) for row in packed_rows}) > len(rows) - 6


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
