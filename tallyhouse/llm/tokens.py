"""SentencePiece encoding and decoding of a corpus.

Texts are pre-tokenized into words at boundaries that no piece can span, and ``llm.lattice`` encodes each
distinct word in the corpus once. The token ids of a bounded number of the most common words are broadcast.
The remaining words are joined back to their documents, so the join has no hot keys. Each document enters
that join as a compressed ``outline``: for each word, its index in the common-word table or a placeholder.

Encoding leaves the session's Arrow batch size limit lowered, because its final stages are evaluated lazily.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha1
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    limit_arrow_batch_bytes,
    slice_texts_by_bytes,
    slice_by_total_size,
    get_utf8_buffers,
)
from tallyhouse.llm.corpus import DOCUMENT_KEY, select_keyed_texts, checkpoint
from tallyhouse.llm.lattice import encode_words
from tallyhouse.llm.long_words import encode_long_words
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.llm.word_index import WordIndex
from tallyhouse.operators.relational import aggregate, with_columns, project
from tallyhouse.operators.sizing import repartition_for_compute

# Limits on how much text, or how many words' token ids, a worker holds in memory at a time.
_CHUNK_BYTES = 4 << 20
_CHUNK_WORDS = 100_000
# Both the JVM and the Python worker buffer a whole Arrow batch, so a batch should be no larger than a chunk.
_BATCH_BYTES = _CHUNK_BYTES * 7 // 8

# Longer words are encoded in sections and are never treated as common.
_SHORT_WORD_CHARACTERS = 64
_LONG_WORD_TIER = -1
_LATTICE_CHARACTERS_PER_TASK = 200_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class _PreTokenizer(NamedTuple):
    inseparable: np.ndarray
    adds_space: bool

    def words(self, texts: pa.Array) -> pa.LargeListArray:
        """Split each text into words that concatenate back to the text, plus any leading space the model adds."""
        data, offsets = get_utf8_buffers(texts)
        if self.adds_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + np.append(0, np.cumsum(is_nonempty))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.inseparable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(boundaries, offsets), words
        )


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self._letters, self._bounds = get_utf8_buffers(vocabulary.spellings())
        self._sizes = np.append(np.diff(self._bounds), 0)
        self._added = b" " if vocabulary.adds_space else b""

    def __call__(self, ids: pa.Array) -> bytes:
        empty_id = len(self._sizes) - 1
        clamped_ids = np.minimum(
            ids.fill_null(empty_id).to_numpy().astype(np.uint64), empty_id
        ).astype(np.intp)
        sizes = self._sizes.take(clamped_ids)
        shifts = np.repeat(
            self._bounds.take(clamped_ids) - np.cumsum(sizes) + sizes, sizes
        )
        return (
            self._letters.take(shifts + np.arange(len(shifts)))
            .tobytes()
            .removeprefix(self._added)
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, common_words: int = 500_000
) -> DataFrame:
    """Add ``token_ids``, from which ``decode`` restores the text exactly. Null and empty texts produce no tokens.

    The ids match the SentencePiece library for texts and unbroken runs of any length. The one exception is
    U+2581, which the library lossily converts to a space and which is encoded here with byte fallback.
    Ties between paths go to the one with the longer final piece. ``common_words`` limits the broadcast
    size and does not affect the result. See ``llm.corpus`` for how edge-case rows are handled.
    """
    indexed_df, common = _index_document_words(
        docs_df.drop("token_ids"), "struct(*)", vocabulary, common_words
    )
    schema = project(indexed_df, "carried", token_ids="CAST(NULL AS ARRAY<INT>)").schema
    return indexed_df.mapInArrow(partial(_expand_to_token_ids, common), schema).select(
        "carried.*", "token_ids"
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, returning null for a null array.

    Null, unknown and control ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = _Decoder(vocabulary)

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        texts = (
            decoder(ids.values).decode(errors="replace") if ids.is_valid else None
            for ids in id_lists
        )
        return pa.array(texts, pa.string(), size=len(id_lists))

    return decode_ids(token_ids)


def tokenize(
    docs_df: DataFrame, vocabulary: Vocabulary, common_words: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and a ``round_trip`` validation flag for each row.

    The worker that encodes a document decodes it immediately and compares the result to the original by digest.
    """
    passthrough_expr = "struct(doc_id, unhex(sha1(coalesce(text, ''))) AS digest)"
    (indexed_df, common), decoder = _index_document_words(
        docs_df, passthrough_expr, vocabulary, common_words
    ), _Decoder(vocabulary)

    def encode_and_verify(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _expand_to_token_ids(common, batches):
            digests = pa.array(
                [sha1(decoder(ids.values)).digest() for ids in batch["token_ids"]],
                pa.binary(),
            )
            yield batch.append_column(
                "round_trip", pc.equal(digests, batch["carried"].field("digest"))
            )

    schema = project(
        indexed_df,
        "carried",
        token_ids="CAST(NULL AS ARRAY<INT>)",
        round_trip="boolean(NULL)",
    ).schema
    encoded_df = indexed_df.mapInArrow(encode_and_verify, schema)
    return encoded_df.selectExpr(
        "carried.doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "round_trip",
    )


def _index_document_words(
    docs_df: DataFrame, passthrough_expr: str, vocabulary: Vocabulary, common_words: int
) -> tuple[DataFrame, Broadcast]:
    """Return the indexed documents and the broadcast common-word table.

    Each row has ``carried`` (the value of ``passthrough_expr``), ``outline`` (compressed word indices)
    and ``rare`` (the token ids of words missing from the broadcast).
    """
    texts_df = select_keyed_texts(docs_df)
    pre_tokenizer = _PreTokenizer(vocabulary.inseparable(), vocabulary.adds_space)
    limit_arrow_batch_bytes(docs_df.sparkSession, _BATCH_BYTES)
    encoded_words_df, is_common = _encode_distinct_words(
        checkpoint(_count_words(texts_df, pre_tokenizer)), vocabulary, common_words
    )
    common_table = (
        encoded_words_df.filter(is_common)
        .toArrow()
        .sort_by([("tier", "descending"), ("word", "ascending")])
    )
    words, ids = (common_table[column].combine_chunks() for column in ("word", "ids"))
    index = WordIndex(words.cast(pa.large_string()))
    common = docs_df.sparkSession.sparkContext.broadcast(
        {"index": index, "ids": ids.cast(_TOKEN_IDS_TYPE)}
    )

    @F.arrow_udf("binary")
    def index_words(texts: pa.Array) -> pa.Array:
        word_chunks = (
            pre_tokenizer.words(texts[chunk])
            for chunk in slice_texts_by_bytes(texts, _CHUNK_BYTES)
        )
        return pa.array(
            [
                packed
                for words in word_chunks
                for packed in _pack_word_indices(words, common)
            ],
            pa.binary(),
        )

    rare_ids_df = checkpoint(
        _collect_rare_word_ids(
            texts_df, pre_tokenizer, common, encoded_words_df.filter(f"NOT {is_common}")
        )
    )
    keyed_df = project(
        repartition_for_compute(docs_df),
        "text",
        doc=DOCUMENT_KEY,
        carried=passthrough_expr,
    )
    # Force a sort-merge join. A broadcast join would run indexing and expansion in one task, starting a second
    # Python worker per core that stays in use for all later stages and holds its own copy of the common words.
    indexed_df = keyed_df.withColumn("outline", index_words("text")).join(
        rare_ids_df.hint("merge"), "doc", "left"
    )
    return indexed_df.select("carried", "outline", "rare"), common


def _encode_distinct_words(
    word_tiers_df: DataFrame, vocabulary: Vocabulary, common_words: int
) -> tuple[DataFrame, str]:
    """Return the words with their ``ids``, and a predicate for the top frequency tiers that fit in ``common_words``."""
    tier_stats = aggregate(
        word_tiers_df, ["tier"], words="count(*)", characters="sum(length(word))"
    ).collect()
    short_tiers = sorted(
        (stats for stats in tier_stats if stats.tier != _LONG_WORD_TIER), reverse=True
    )
    common_tiers = [
        tier
        for tier, total in zip(
            short_tiers, accumulate(tier.words for tier in short_tiers)
        )
        if total <= common_words
    ]

    num_cores = word_tiers_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_cores,
        sum(stats.characters for stats in tier_stats) // _LATTICE_CHARACTERS_PER_TASK,
    )
    encoded_df = encode_words(
        word_tiers_df.filter(f"tier <> {_LONG_WORD_TIER}").repartition(
            num_partitions, "word"
        ),
        vocabulary,
    )
    if len(short_tiers) < len(tier_stats):
        encoded_df = encoded_df.unionByName(
            encode_long_words(
                word_tiers_df.filter(f"tier = {_LONG_WORD_TIER}"),
                vocabulary,
                num_partitions,
            )
        )
    return checkpoint(encoded_df), (
        f"tier >= {common_tiers[-1].tier}" if common_tiers else "false"
    )


def _count_words(texts_df: DataFrame, pre_tokenizer: _PreTokenizer) -> DataFrame:
    """Return each distinct ``word`` with its frequency ``tier``: ``floor(log2(count))``, or -1 for long words."""

    def count_per_chunk(batches):
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"], _CHUNK_BYTES):
                words, counts = (
                    pre_tokenizer.words(batch["text"][chunk])
                    .values.value_counts()
                    .flatten()
                )
                yield pa.record_batch({"word": words.cast(pa.string()), "n": counts})

    tier_expr = f"if(length(word) > {_SHORT_WORD_CHARACTERS}, {_LONG_WORD_TIER}, int(log2(sum(n))))"
    return aggregate(
        texts_df.select("text").mapInArrow(count_per_chunk, "word string, n long"),
        ["word"],
        tier=tier_expr,
    )


def _collect_rare_word_ids(
    texts_df: DataFrame,
    pre_tokenizer: _PreTokenizer,
    common: Broadcast,
    encoded_words_df: DataFrame,
) -> DataFrame:
    """Collect the token ids of each rare (non-broadcast) word per ``doc``, in text order."""

    def extract_rare_words(batches):
        for batch in batches:
            for chunk in slice_texts_by_bytes(batch["text"], _CHUNK_BYTES):
                words = pre_tokenizer.words(batch["text"][chunk])
                rare_indices = np.flatnonzero(_look_up_common_words(common, words) < 0)
                doc_indices = (
                    np.searchsorted(words.offsets, rare_indices, side="right") - 1
                )
                word_positions = rare_indices - words.offsets.to_numpy()[doc_indices]
                rare_words = words.values.take(rare_indices).cast(pa.string())
                yield pa.record_batch(
                    {
                        "doc": batch["doc"][chunk].take(doc_indices),
                        "slot": word_positions,
                        "word": rare_words,
                    }
                )

    rare_words_df = texts_df.mapInArrow(
        extract_rare_words, "doc struct<id: long, print: long>, slot long, word string"
    )
    ids_by_doc_df = aggregate(
        rare_words_df.join(encoded_words_df, "word"),
        ["doc"],
        answers="collect_set(struct(slot, ids))",
    )
    return project(
        with_columns(ids_by_doc_df, answers="sort_array(answers)"),
        "doc",
        rare="answers.ids",
    )


def _look_up_common_words(common: Broadcast, words: pa.LargeListArray) -> np.ndarray:
    """Return each word's index in the common-word table, or -1 if it is absent."""
    return common.value["index"].rows_of(words.values)


def _pack_word_indices(words: pa.LargeListArray, common: Broadcast) -> Iterator[bytes]:
    """Compress each text's word indices, split into byte planes so that the most common words take almost no space."""
    byte_planes = (
        (_look_up_common_words(common, words) + 1)
        .astype("<i4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    return (
        compress(byte_planes[:, start:stop].tobytes())
        for start, stop in pairwise(words.offsets.to_pylist())
    )


def _expand_to_token_ids(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand compressed word indices into ``token_ids``, yielding each chunk as soon as it is complete."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in filter(len, batches):
        packed_indices = batch["outline"].to_pylist()
        for chunk in slice_by_total_size(
            [zstandard.frame_content_size(packed) // 4 for packed in packed_indices],
            _CHUNK_WORDS,
        ):
            byte_planes = [
                np.frombuffer(decompress(packed), np.uint8).reshape(4, -1).T
                for packed in packed_indices[chunk]
            ]
            indices = (
                np.ascontiguousarray(np.concatenate(byte_planes)).view("<i4").ravel()
                - 1
            )
            common_ids = common.value["ids"].take(indices[indices >= 0])
            rare_ids = batch["rare"][chunk].flatten().cast(_TOKEN_IDS_TYPE)
            text_order = (
                np.where(
                    indices < 0,
                    len(common_ids) + np.cumsum(indices < 0),
                    np.cumsum(indices >= 0),
                )
                - 1
            )
            ids_by_word = pa.concat_arrays([common_ids, rare_ids]).take(text_order)
            ids = pa.ListArray.from_arrays(
                ids_by_word.offsets.take(np.cumsum([0, *map(len, byte_planes)])),
                ids_by_word.values,
            )
            yield pa.record_batch(
                {"carried": batch["carried"][chunk], "token_ids": ids}
            )
