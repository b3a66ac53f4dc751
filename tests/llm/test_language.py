"""Test GRU gradients against finite differences and language identification on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.gru import (
    PADDING,
    Weights,
    compute_gradients,
    init_weights,
    run_inference,
)
from tallyhouse.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    language_runs,
    train_language_model,
)
from tallyhouse.llm.queries import document_languages
from tests.helpers import make_df, values
from tests.llm.corpora import make_documents, collect_sorted, stored


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_language_model(read_table(spark, sample_dir, "documents"))


@pytest.fixture(scope="module")
def samples(large_dir):
    return {
        row["lang"]: row["text"]
        for row in stored(large_dir, "documents")
        if 2000 < row["n_chars"] < 3000
    }


def compute_class_probabilities(weights, symbols):
    """Return probabilities of shape (positions, classes, columns), treating each column as a separate text."""
    probs = np.zeros((len(symbols), weights.to_class.shape[1], symbols.shape[1]))
    for col_idx, column in enumerate(symbols.T):
        ((_, block),) = run_inference(
            weights, column, np.array([0]), np.array([len(column)])
        )
        probs[:, :, col_idx] = block[: len(column), :, 0]
    return probs


def compute_reference_scores(weights, text):
    """Score a text with a reference bidirectional GRU, one byte at a time and in double precision."""
    embedding, input_weights, hidden_weights, output_weights = (
        param.astype(float) for param in weights
    )
    logits = np.zeros((len(text), output_weights.shape[1]))
    for direction, positions in enumerate([range(len(text)), range(len(text))[::-1]]):
        state = np.zeros(hidden_weights.shape[-1])
        for pos in positions:
            input_proj = (input_weights[direction] @ embedding[text[pos]]).reshape(
                3, -1
            )
            hidden_proj = (hidden_weights[direction] @ state).reshape(3, -1)
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            ) + update * state
            logits[pos] += output_weights[direction] @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


def test_report_scores_match_unchunked_reference_gru(spark, samples, tmp_path):
    mixed_text = "".join(samples.values()).encode("ascii", "ignore").decode()
    texts = [
        *samples.values(),
        *(f"a{mixed_text * 2}"[:length] for length in (1, 64, 65, 10_000)),
    ]
    ids = [doc_id for doc_id in range(100) if zlib.crc32(str(doc_id).encode()) % 3 != 1]
    docs = make_df(
        spark,
        "doc_id bigint, text string, lang string",
        zip(ids, texts, [*samples, *[None] * 4]),
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    model = train_language_model(docs)
    for text, row in zip(
        texts, collect_sorted(document_languages(spark, str(tmp_path))), strict=True
    ):
        scores = compute_reference_scores(model.weights, text.encode())
        assert (row.lang_pred, row.score) == (
            model.languages[scores.argmax()],
            pytest.approx(scores.max(), abs=2e-4),
        )


def test_training_samples_from_entire_text(spark):
    alphabets = {"xx": "abcdefgh", "yy": "stuvwxyz"}
    rows = [
        (0, "".join(letter * 1000 for letter in alphabet), lang)
        for lang, alphabet in alphabets.items()
    ]
    model = train_language_model(
        make_df(spark, "doc_id bigint, text string, lang string", rows), steps=60
    )
    test_docs = make_documents(
        spark, [letter * 50 for letter in "".join(alphabets.values())]
    )
    rows = collect_sorted(identify_languages(test_docs, model))
    assert [row.lang_pred for row in rows if row.score > 0.9] == ["xx"] * 8 + ["yy"] * 8


def test_ties_resolve_to_first_language_in_sort_order(spark):
    weights = init_weights(2, 4, np.random.default_rng(0))
    uniform_model = LanguageModel(
        ("de", "en"), weights._replace(to_class=0 * weights.to_class)
    )
    assert values(
        identify_languages(make_documents(spark, ["word"]), uniform_model),
        "lang_pred",
        "score",
    ) == [("de", 0.5)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = Weights(
        *(param.astype(float) for param in init_weights(3, 4, rng, inputs=5))
    )
    symbols = rng.integers(0, 4, (7, 6))
    classes = rng.integers(0, 3, 6)
    symbols[4:, :2] = PADDING

    def compute_loss():
        target_probs = compute_class_probabilities(weights, symbols)[
            :, classes, np.arange(6)
        ]
        return -np.log(target_probs[symbols != PADDING]).mean()

    for param, grad in zip(
        weights, compute_gradients(weights, symbols, classes), strict=True
    ):
        for idx in np.ndindex(param[:4].shape):
            base_loss = compute_loss()
            param[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[idx], abs=1e-5
            )
            param[idx] -= 1e-7


def test_padding_does_not_affect_probabilities():
    weights = init_weights(3, 4, np.random.default_rng(2))
    unpadded = np.array([[5], [6]])
    padded = np.array([[5], [6], [PADDING], [PADDING]])
    assert np.allclose(
        compute_class_probabilities(weights, unpadded),
        compute_class_probabilities(weights, padded)[:2],
    )


@pytest.mark.filterwarnings("error")
def test_saturated_gates_give_finite_probabilities():
    rng = np.random.default_rng(3)
    weights = init_weights(3, 4, rng)
    saturated = weights._replace(from_input=weights.from_input * 10_000)
    assert np.allclose(
        compute_class_probabilities(saturated, rng.integers(0, 256, (20, 5))).sum(
            axis=1
        ),
        1,
    )


def test_held_out_documents_are_identified(spark, large_dir):
    true_langs = {row["doc_id"]: row["lang"] for row in stored(large_dir, "documents")}
    rows = document_languages(spark, large_dir).collect()
    assert len(rows) == len(true_langs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_scores_entire_text_and_marks_texts_without_letters_undetermined(
    spark, model, samples
):
    docs = make_documents(
        spark, [samples["fr"] * 20 + samples["de"] * 80, None, "", "12 + 34 😀"]
    )
    rows = collect_sorted(identify_languages(docs, model))
    assert [row.lang_pred for row in rows] == ["de", "und", "und", "und"]
    assert 0.6 < rows[0].score < 0.9 and {row.score for row in rows[1:]} == {0}
    assert values(filter_by_language_score(docs, model), "doc_id") == [0]


def test_mixed_language_text_is_filtered_out_and_segmented_by_language(
    spark, model, samples
):
    docs = make_documents(spark, ["".join(samples.values()), None])
    assert filter_by_language_score(docs, model).isEmpty()
    runs, null_text_runs = (
        row.language_runs for row in collect_sorted(language_runs(docs, model))
    )
    labels = [run.lang for run in runs for _ in range(run.start, run.stop)]
    true_langs = [lang for lang, text in samples.items() for _ in text.encode()]
    assert (
        null_text_runs == []
        and np.mean(
            [label == lang for label, lang in zip(labels, true_langs, strict=True)]
        )
        > 0.85
    )


def test_training_with_one_or_zero_languages(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string, lang string",
        [(1, "abc", "en"), (2, "def", None), (3, None, "fr")],
    )
    assert values(
        identify_languages(docs, train_language_model(docs)), "lang_pred"
    ) == ["en", "en", "und"]
    untrained_model = train_language_model(docs.filter("doc_id > 1"))
    assert (
        values(identify_languages(docs, untrained_model), "lang_pred", "score")
        == [("und", 0)] * 3
    )
    assert values(filter_by_language_score(docs, untrained_model), "doc_id") == [1, 2]
