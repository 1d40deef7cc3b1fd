"""The toxic terms in this module are nonsense words invented for testing."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.gru import ForwardPass, init_weights
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.llm.toxicity_model import STRIDE, WINDOW, WindowedBatch
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def example(n):
    rng = random.Random(n)
    words = generate_text(n, rng.randint(5, 200)).split()
    for _ in range(rng.randint(1, 2) * (n % 4 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(["zorgwit", "blarfhead"]))
    return n, " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 1),
    ]
    docs_df = documents(spark, [*map(example, range(400)), *make_edge_case_rows()])
    return train_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), refinements=2, steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in init_weights(3, 4, rng).items()}
    inputs = rng.normal(size=(6, 2, 3))
    mask = np.arange(6)[:, None] < [6, 4]
    grads, d_inputs = ForwardPass(weights, inputs, mask, learning=True).gradients(
        np.ones(2)
    )
    for values, grad in [
        (inputs, d_inputs),
        *((weights[name], grads[name]) for name in weights),
    ]:
        baseline = ForwardPass(weights, inputs, mask).logits
        perturbation = rng.normal(0, 1e-7, values.shape)
        values += perturbation
        delta = (ForwardPass(weights, inputs, mask).logits - baseline).sum()
        assert delta == pytest.approx((grad * perturbation).sum(), rel=1e-3)


def test_forward_pass_matches_reference():
    rng = np.random.default_rng(1)
    weights = {name: rng.normal(w) for name, w in init_weights(3, 4, rng).items()}
    inputs = rng.normal(size=(6, 1, 3))
    mask = np.arange(6)[:, None] >= 2
    head_outputs = np.zeros((6, 2))
    for direction, steps in enumerate([range(6), range(5, -1, -1)]):
        state = np.zeros(4)
        bias = weights["gate_bias"][direction, :, 0]
        for step in steps:
            x_proj = weights["input"][direction] @ inputs[step, 0] + bias
            h_proj = weights["recurrent"][direction] @ state
            reset, update = np.split(1 / (1 + np.exp(-x_proj[4:] - h_proj[4:])), 2)
            state = (1 - update) * state + update * np.tanh(
                x_proj[:4] + reset * h_proj[:4]
            )
            head_outputs[step] += weights["heads"][direction] @ state
    attention_scores, token_logits = head_outputs[2:].T
    expected = (
        np.average(token_logits, weights=np.exp(attention_scores)) + weights["bias"]
    )
    assert ForwardPass(weights, inputs, mask).logits == pytest.approx(expected)


def test_score_ties_select_first_window():
    batch = WindowedBatch(pa.array(["word " * 200] * 2))
    assert batch.strongest(np.zeros(len(batch.rows)), 1).tolist() == [
        0,
        len(batch.rows) // 2,
    ]


def test_windows_overlap_and_mask_selects_each_word_once():
    lengths = [0, 1, WINDOW, WINDOW + 1, 0, WINDOW + STRIDE, 333]
    texts = [
        " ".join(f"t{t}w{n}" for n in range(length)) for t, length in enumerate(lengths)
    ]
    batch = WindowedBatch(pa.array(texts))
    codes, mask = batch.windows(slice(None))
    assert sorted(codes[mask]) == [*range(sum(lengths))]
    assert batch.overlaps[1:][np.diff(batch.rows) == 0].min() == WINDOW - STRIDE


def test_classifies_held_out_documents(spark, model):
    scores = score_toxicity(
        documents(spark, [*map(example, range(400, 600))]), model
    ).collect()
    assert sum((row.score >= 0.5) != (row.doc_id % 4 == 0) for row in scores) <= 2


def test_detects_unseen_spellings_at_end_of_long_text(spark, model):
    text = f"{generate_text('long', 60_000)} Zorgwits, BLARFHEADED!"
    [row] = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert row.score > 0.5 and row.worst_window.endswith("zorgwits blarfheaded")


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    scores = score_toxicity(documents(spark, make_edge_case_rows()), model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score < 0.5 for row in scores)
    assert {row[1:] for row in scores if row.doc_id in (9001, 9002, 9003)} == {
        (0.0, 0, None)
    }


def test_empty_input_and_labels(spark):
    untrained = train_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), untrained).collect() == []
    scores = score_toxicity(
        documents(spark, [example(0), (1, None)]), untrained
    ).collect()
    assert [row.score < 0.5 for row in scores] == [True, True]
