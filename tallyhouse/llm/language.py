"""Language identification with a byte-level recurrent network trained on the corpus's own labels.

The network is bidirectional and predicts a probability for each language at every byte. A document's
probabilities are mean-pooled over all its bytes, so for mixed-language text they approximate the
proportion of each language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    slice_texts_by_bytes,
    slice_by_total_size,
    get_utf8_buffers,
)
from tallyhouse.llm.corpus import checkpoint, temp_column_name
from tallyhouse.llm.gru import (
    Weights,
    init_weights,
    run_inference,
    build_padded_batch,
    train,
)
from tallyhouse.llm.spans import let
from tallyhouse.operators.relational import (
    aggregate,
    with_columns,
    project,
    get_top_n_per_key,
)
from tallyhouse.operators.sizing import broadcast_if_small, repartition_for_compute

UNDETERMINED = "und"

_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"
_WINDOWS_PER_STEP = 96

# Per-worker inference limits: the batch size, and the approximate number of per-byte class scores in memory.
_TEXTS_PER_BATCH = 512
_MAX_BUFFERED_SCORES = 16 << 20
_CHUNK_BYTES = 4 << 20


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]  # only ``UNDETERMINED`` if there was no training data
    weights: Weights


def train_language_model(
    docs: DataFrame,
    per_language: int = 1000,
    max_examples: int = 100_000,
    hidden: int = 12,
    steps: int = 300,
    window_bytes: int = 64,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and a letter in ``text``. Training is deterministic.

    Uses a bounded, hash-based sample of ``per_language`` documents per language, capped at ``max_examples``
    in total. Each step backpropagates through windows of ``window_bytes`` sampled from anywhere in those
    texts. Increase ``hidden`` and ``steps`` for more than a handful of languages.
    """
    labeled = project(
        docs.filter(f"lang IS NOT NULL AND {_HAS_LETTER}"),
        "lang",
        "text",
        draw="xxhash64(doc_id, text)",
    )
    # Downsample each language to about twice its sample size, so the ranking stays small for any number of tasks.
    strides = checkpoint(
        aggregate(
            labeled, ["lang"], stride=f"greatest(count(*) DIV {2 * per_language}, 1)"
        )
    )
    downsampled = (
        labeled.join(broadcast_if_small(strides), "lang")
        .filter("pmod(xxhash64(draw), stride) = 0")
        .distinct()
    )
    sample = checkpoint(get_top_n_per_key(downsampled, ["lang"], "draw", per_language))
    windows = _sample_training_windows(
        sample, max_examples, steps * _WINDOWS_PER_STEP, window_bytes
    )
    examples = sorted(windows.collect())

    languages = tuple(sorted({example.lang for example in examples})) or (UNDETERMINED,)
    rng = np.random.default_rng(0)
    weights = init_weights(len(languages), hidden, rng)
    if len(languages) > 1:
        labels = np.array([languages.index(example.lang) for example in examples])
        train(
            weights,
            _generate_training_batches(
                [example.window for example in examples], labels, rng
            ),
            steps,
        )
    return LanguageModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text`` only, and its probability as ``score``.

    Null texts and texts without a letter get ``und`` with score 0. Ties go to the language that
    sorts first. See ``llm.corpus`` for how edge-case rows are handled.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        pooled = _mean_pool_scores(model, texts)
        columns = [
            pa.array(model.languages).take(pooled.argmax(axis=1)),
            pa.array(pooled.max(axis=1).clip(0, 1)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    pred_col = temp_column_name()
    return with_columns(
        repartition_for_compute(docs).withColumn(pred_col, predict("text")),
        lang_pred=f"if({_HAS_LETTER}, {pred_col}.lang_pred, '{UNDETERMINED}')",
        score=f"if({_HAS_LETTER} AND {pred_col}.lang_pred <> '{UNDETERMINED}', round({pred_col}.score, 4), 0D)",
    ).drop(pred_col)


def language_runs(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language_runs``: maximal UTF-8 byte spans with the same predicted ``lang``. Empty for null text."""

    @F.arrow_udf("array<struct<start: bigint, stop: bigint, lang: string>>")
    def predict_runs(texts: pa.Array) -> pa.Array:
        runs = [
            spans
            for chunk in slice_texts_by_bytes(texts, _CHUNK_BYTES)
            for spans in _predict_language_spans(model, texts[chunk])
        ]
        return pa.array(
            runs,
            pa.list_(
                pa.struct(
                    {"start": pa.int64(), "stop": pa.int64(), "lang": pa.string()}
                )
            ),
        )

    return repartition_for_compute(docs).withColumn(
        "language_runs", predict_runs("text")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``.

    If the model was trained without any labels, only texts without a letter are dropped.
    """
    if model.languages == (UNDETERMINED,):
        return docs.filter(_HAS_LETTER)
    identified = identify_languages(project(docs, "text", original="struct(*)"), model)
    return identified.filter(
        f"lang_pred <> '{UNDETERMINED}' AND score >= {min_score}"
    ).select("original.*")


def _sample_training_windows(
    sample: DataFrame, max_examples: int, n_windows: int, window_bytes: int
) -> DataFrame:
    """Sample about ``n_windows`` rows of ``lang`` and ``window``, equally many per text, at pseudorandom offsets."""
    sample_keys = (
        sample.select("position", "lang")
        .orderBy("position", "lang")
        .limit(max_examples)
    )
    windows_per_text = -(-n_windows // max(sample_keys.count(), 1))
    texts = project(
        sample.join(sample_keys, ["position", "lang"]),
        "lang",
        "draw",
        content="binary(text)",
    )
    start_expr = f"int(pmod(xxhash64(draw, _turn), greatest(length(_content) - {window_bytes}, 0) + 1))"
    windows_expr = f"transform(sequence(1, {windows_per_text}), _turn -> substring(_content, {start_expr} + 1, {window_bytes}))"
    return project(
        texts, "lang", window=f"explode({let(windows_expr, _content='content')})"
    )


def _generate_training_batches(
    windows: Sequence[bytes], labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced random batches indefinitely. Some windows are truncated to simulate short texts."""
    data, offsets = get_utf8_buffers(pa.array(windows))
    sample_weights = 1 / np.bincount(labels)[labels]
    max_length = max(map(len, windows))
    while True:
        indices = rng.choice(
            len(windows), _WINDOWS_PER_STEP, p=sample_weights / sample_weights.sum()
        )
        stops = np.minimum(
            offsets[indices + 1],
            offsets[indices] + rng.integers(4, 3 * max_length + 4, len(indices)),
        )
        yield build_padded_batch(data, offsets[indices], stops, max_length), labels[
            indices
        ]


def _read(
    model: LanguageModel, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Run inference in batches of similar-length texts. Yield each block's text indices, offset and probabilities."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    buffer_sizes = np.maximum(
        lengths[longest_first] * len(model.languages),
        _MAX_BUFFERED_SCORES // _TEXTS_PER_BATCH,
    )
    for batch_slice in slice_by_total_size(buffer_sizes, _MAX_BUFFERED_SCORES):
        text_indices = longest_first[batch_slice]
        for block_start, probabilities in run_inference(
            model.weights, data, offsets[text_indices], offsets[text_indices + 1]
        ):
            yield text_indices[: probabilities.shape[2]], block_start, probabilities


def _mean_pool_scores(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    data, offsets = get_utf8_buffers(texts)
    totals = np.zeros((len(texts), len(model.languages)))
    for text_indices, _, probabilities in _read(model, data, offsets):
        totals[text_indices] += probabilities.sum(axis=0).T
    return totals / np.maximum(np.diff(offsets), 1)[:, None]


def _predict_language_spans(
    model: LanguageModel, texts: pa.Array
) -> Iterator[list[tuple[int, int, str]]]:
    data, offsets = get_utf8_buffers(texts)
    labels = np.zeros(len(data), np.int32)
    for text_indices, block_start, probabilities in _read(model, data, offsets):
        positions = (
            offsets[text_indices] + block_start + np.arange(len(probabilities))[:, None]
        )
        in_bounds = positions < offsets[text_indices + 1]
        labels[positions[in_bounds]] = probabilities.argmax(axis=1)[in_bounds]
    for text_start, text_stop in pairwise(offsets):
        text_labels = labels[text_start:text_stop]
        boundaries = np.flatnonzero(
            np.diff(text_labels, prepend=-1, append=-1)
        ).tolist()
        yield [
            (start, stop, model.languages[text_labels[start]])
            for start, stop in pairwise(boundaries)
        ]
