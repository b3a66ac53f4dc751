"""Tests for tokenization against SentencePiece and brute-force segmentation, and for round-trip decoding."""

from __future__ import annotations

import os
import random
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.queries import document_tokens
from tallyhouse.llm.tokens import decode, tokenize
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.llm.word_index import WordIndex
from tallyhouse.session import with_settings
from tests.helpers import get_physical_plan
from tests.llm.corpora import make_documents, collect_sorted, stored


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.mark.parametrize("common_words", [0, 300])
def test_token_ids_match_sentencepiece_on_random_piece_sequences(
    spark, tiny_tasks, vocabulary, library, common_words
):
    rng = random.Random(common_words)
    pieces = list(vocabulary.pieces)
    texts = [
        "".join(rng.choices(pieces[:vocab_size], k=40))
        for vocab_size in (300, 3000, len(pieces))
        for _ in range(150)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=60))
        for alphabet in (" a", "-=*", "./ ", "aelo", "0\r;)")
        for _ in range(30)
    ]
    texts += [f"a{char * count}the" for char in " .-_=*a" for count in range(70)]
    texts += ["", None, " ", "\n\t\0", "<s> <0x41> </s>", "𝔘𝔫𝔦 😀 é́ \ufeff"]
    rows = collect_sorted(
        tokenize(make_documents(spark, texts), vocabulary, common_words=common_words)
    )
    assert [row.token_ids for row in rows] == [
        library.encode(text or "") for text in texts
    ]
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_no_task_needs_two_python_workers(spark, vocabulary):
    plan = get_physical_plan(
        tokenize(
            make_documents(spark, ["one two", "two three"]), vocabulary, common_words=1
        )
    )
    assert (
        "Exchange hashpartitioning"
        in plan[plan.index("MapInArrow") : plan.index("ArrowEvalPython")]
    )


def test_literal_whitespace_marker_round_trips(spark, vocabulary):
    texts = ["a\N{LOWER ONE EIGHTH BLOCK}b", "\N{LOWER ONE EIGHTH BLOCK}" * 100]
    assert all(
        row.round_trip
        for row in tokenize(make_documents(spark, texts), vocabulary).collect()
    )


def test_token_ids_match_sentencepiece_on_long_unbroken_strings(
    spark, vocabulary, library
):
    rng = random.Random(3)
    texts = [
        "a" * 100_000,
        "-" * 100_001,
        "".join(rng.choices("acgt", k=100_000)),
        " " * 3000,
        "х" + "ст" * 2000,
    ]
    texts += [
        "the" * 400,
        "information" * 100,
        *("=" * length for length in range(60, 135)),
    ]
    texts += [
        "".join(rng.choices(alphabet, k=700))
        for alphabet in ("ab", "-=*", "aelo", "etaoinsr", "ло")
    ]
    rows = collect_sorted(tokenize(make_documents(spark, texts), vocabulary))
    assert [
        row.token_ids == ids
        for row, ids in zip(rows, library.encode(texts), strict=True)
    ] == [True] * len(texts)
    assert all(row.round_trip for row in rows)


def test_viterbi_breaks_ties_by_longest_last_piece_at_any_length(spark):
    rng = random.Random(4)
    scores = {
        "a": -1.0,
        "b": -1.0,
        "aa": -2.0,
        "ab": -1.5,
        "ba": -1.5,
        "aaa": -3.0,
        "bab": -2.5,
        "bb": -2.5,
    }
    ids = {piece: 256 + i for i, piece in enumerate(scores)}
    model = Vocabulary(
        {piece: (ids[piece], score) for piece, score in scores.items()}, 0, False, False
    )

    def viterbi(word):
        paths = [(0.0, 0, [])]
        for stop in range(1, len(word) + 1):
            candidates = (
                (piece, paths[stop - len(piece)])
                for piece in scores
                if word[:stop].endswith(piece)
            )
            paths.append(
                max(
                    (path[0] + scores[piece], len(piece), [*path[2], ids[piece]])
                    for piece, path in candidates
                )
            )
        return paths[-1][2]

    texts = [
        "aaaa",
        "a" * 1000,
        "ab" * 250 + "a",
        *("".join(rng.choices("ab", k=k)) for k in range(5, 400, 13)),
    ]
    assert [
        row.token_ids
        for row in collect_sorted(tokenize(make_documents(spark, texts), model))
    ] == list(map(viterbi, texts))


def test_unigram_model_finds_highest_scoring_segmentation(spark):
    rng = random.Random(17)
    pieces = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("abc", repeat=size)
    ]
    scores = {
        piece: -rng.randrange(8, 80) / 8
        for piece in pieces
        if len(piece) == 1 or rng.random() < 0.5
    }
    model = Vocabulary(
        {piece: (256 + n, score) for n, (piece, score) in enumerate(scores.items())},
        0,
        False,
        False,
    )

    def compute_best_score(word):
        return max(
            (
                scores[word[:n]] + compute_best_score(word[n:])
                for n in range(1, len(word) + 1)
                if word[:n] in scores
            ),
            default=0,
        )

    texts = ["".join(rng.choices("abc", k=rng.randrange(1, 13))) for _ in range(100)]
    *rows, oov_row = collect_sorted(
        tokenize(make_documents(spark, [*texts, "é"]), model)
    )
    assert [
        sum(list(scores.values())[token_id - 256] for token_id in row.token_ids)
        for row in rows
    ] == list(map(compute_best_score, texts))
    assert all(row.round_trip for row in rows) and oov_row.token_ids == [0xC3, 0xA9]


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    hello_ids = library.encode("hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, -5, 99_999, *hello_ids],
        [vocabulary.first_byte_id + 0xC3],
    ]
    df = spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>")
    decoded = collect_sorted(df.withColumn("text", decode("ids", vocabulary)))
    assert [row.text for row in decoded] == [None, "", "hello", "hello", "\ufffd"]


def test_report_matches_sentencepiece(spark, sample_dir, library):
    texts = {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}
    actual = {
        row.doc_id: row.token_ids
        for row in document_tokens(spark, sample_dir).filter("round_trip").collect()
    }
    assert actual == {doc_id: library.encode(text) for doc_id, text in texts.items()}


@pytest.mark.parametrize("allowed, largest", [("64m", 4 << 20), ("1m", 1_100_000)])
def test_arrow_batch_size_limit_still_applies_at_execution(
    spark, vocabulary, allowed, largest
):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    with with_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": allowed}):
        encoded = tokenize(make_documents(spark, ["hello"]), vocabulary)
        long_texts = encoded.selectExpr("explode(sequence(1, 2000)) AS n").selectExpr(
            "lpad(n, 5000, 'x') AS text"
        )
        assert (
            max(
                row.size
                for row in long_texts.mapInArrow(get_batch_sizes, "size long").collect()
            )
            <= largest
        )


@pytest.mark.parametrize("listed", [0, 1, 3000])
def test_word_index_distinguishes_words_of_any_length(listed):
    rng = random.Random(listed)
    words = [
        "".join(rng.choices("a\0é", [8, 1, 1], k=rng.randrange(20)))
        for _ in range(20_000)
    ]
    row_by_word = {
        word: row for row, word in enumerate(list(dict.fromkeys(words))[:listed])
    }
    index = WordIndex(pa.array(list(row_by_word), pa.large_string()))
    assert index.rows_of(pa.array(words, pa.large_string())).tolist() == [
        row_by_word.get(word, -1) for word in words
    ]
    assert not len(index.rows_of(pa.array([], pa.large_string())))
