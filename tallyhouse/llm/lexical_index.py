"""An inverted index whose postings are stratified by document length.

BM25 needs only two values from a document to score a term: the term frequency ``tf`` and the length
norm ``m``. Documents with equal ``m`` form a stratum, and a term's postings in a stratum are grouped
into one run per ``tf``, in descending order. All postings in a run therefore have the same impact, and the
first run gives an upper bound on the term's contribution to any document in the stratum.

Text is never shuffled. Each task sorts its documents by ``m`` and indexes them in segments of bounded
size, so neither a frequent term nor a frequent length produces an oversized row. The index is a plain table:

``segment``, ``term``
    One row per term in a segment, plus a segment metadata row with the empty term.
``n_documents``
    The number of documents in the segment that contain the term (any term, in the metadata row).
``runs``
    The postings, by ascending ``m`` and descending ``tf``. ``places`` holds segment-local document indices.
``doc_ids``
    In the metadata row, the document id for each segment-local index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import slice_texts_by_bytes, get_utf8_buffers
from tallyhouse.llm.corpus import NULL_ID_SENTINEL
from tallyhouse.operators.relational import project
from tallyhouse.operators.sizing import repartition_for_compute

SEGMENT_TERM = ""

_INDEX_SCHEMA = """segment long, term string, n_documents long,
    runs array<struct<m: long, tf: long, places: array<int>>>, doc_ids array<long>"""

# Maps each byte to its case-folded value, or to 0 for a delimiter. Matches the tokenization in ``llm.words``.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    "u1",
)


def build_index(
    docs: DataFrame, length_percent: int = 75, segment_bytes: int = 4 << 20
) -> DataFrame:
    """Build an inverted index of every term in each full ``text``. Materialize the result before searching it.

    With ``b = length_percent``, a document of ``n`` terms has ``m = 100 - b + floor(b * n / mean)``, where
    the mean is over documents with at least one term. Documents without terms, including null and empty texts,
    never match. Each row is indexed as a separate document, even if it is a duplicate or its ``doc_id`` is null.
    Other columns are ignored, empty input gives an empty index, and ``segment_bytes`` does not affect results.
    """
    if not 0 <= length_percent <= 100:
        raise ValueError("length_percent must lie between 0 and 100.")

    @F.arrow_udf("long")
    def count_terms(texts: pa.Array) -> pa.Array:
        buffers = (
            get_utf8_buffers(texts[chunk])
            for chunk in slice_texts_by_bytes(texts, segment_bytes)
        )
        term_offsets = (
            np.flatnonzero(
                _mark_term_starts(_CASE_FOLD_TABLE[data], offsets)
            ).searchsorted(offsets)
            for data, offsets in buffers
        )
        return pa.array(
            np.concatenate([np.diff(chunk_offsets) for chunk_offsets in term_offsets])
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            batch[chunk]
            for batch in batches
            for chunk in slice_texts_by_bytes(batch["text"], segment_bytes)
        )
        for segment_id, segment in enumerate(
            segments, start=TaskContext.get().partitionId() << 32
        ):
            yield from _build_segment_index(segment, segment_id).to_batches(10_000)

    texts = project(
        repartition_for_compute(docs.select("doc_id", "text")),
        "text",
        id=f"coalesce(bigint(doc_id), {NULL_ID_SENTINEL}L)",
    )
    with_lengths = texts.withColumn("n", count_terms("text"))
    n_documents, n_terms = with_lengths.selectExpr("count_if(n > 0)", "sum(n)").first()
    relative_length = f"CAST({length_percent} * n AS DECIMAL(19, 0)) * {n_documents}BD DIV {n_terms or 1}BD"
    stratified = project(
        with_lengths, "id", "text", m=f"{100 - length_percent} + {relative_length}"
    ).sortWithinPartitions("m")
    return stratified.mapInArrow(index_partition, _INDEX_SCHEMA)


def _mark_term_starts(folded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a term. ``offsets`` gives the text boundaries."""
    follows_delimiter = np.append(True, folded == 0)
    follows_delimiter[offsets] = True
    return follows_delimiter[:-1] & (folded > 0)


def _build_postings(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, followed by the term index, document index and ``tf`` of each posting."""
    data, offsets = get_utf8_buffers(texts)
    folded = _CASE_FOLD_TABLE[data]
    is_term_start = _mark_term_starts(folded, offsets)
    term_bytes = folded[folded > 0]
    term_offsets = np.append(np.flatnonzero(is_term_start[folded > 0]), len(term_bytes))
    encoded = pa.LargeStringArray.from_buffers(
        len(term_offsets) - 1, *map(pa.py_buffer, (term_offsets, term_bytes))
    ).dictionary_encode()
    doc_indices = np.repeat(
        np.arange(len(texts)),
        np.diff(np.flatnonzero(is_term_start).searchsorted(offsets)),
    )
    posting_keys, tf = np.unique(
        encoded.indices.to_numpy().astype(np.int64) * len(texts) + doc_indices,
        return_counts=True,
    )
    return (
        encoded.dictionary.cast(pa.string()),
        *np.divmod(posting_keys, len(texts)),
        tf,
    )


def _build_segment_index(documents: pa.RecordBatch, segment_id: int) -> pa.Table:
    terms, term_indices, doc_indices, tf = _build_postings(documents["text"])
    m = documents["m"].to_numpy()[doc_indices]
    order = np.lexsort((-tf, m, term_indices))
    term_indices, m, tf, doc_indices = (
        column[order] for column in (term_indices, m, tf, doc_indices)
    )
    run_starts = np.flatnonzero(
        np.diff(term_indices, prepend=-1)
        | np.diff(m, prepend=-1)
        | np.diff(tf, prepend=-1)
    )
    postings = pa.ListArray.from_arrays(
        np.append(run_starts, len(doc_indices)), doc_indices.astype(np.int32)
    )
    runs = pa.StructArray.from_arrays(
        [m[run_starts], tf[run_starts], postings], ["m", "tf", "places"]
    )

    # The segment metadata row comes last.
    row_bounds = np.arange(len(terms) + 2)
    return pa.table(
        {
            "segment": np.full(len(terms) + 1, segment_id),
            "term": pa.concat_arrays([terms, pa.array([SEGMENT_TERM])]),
            "n_documents": np.append(
                np.bincount(term_indices), np.count_nonzero(np.bincount(doc_indices))
            ),
            "runs": pa.ListArray.from_arrays(
                term_indices[run_starts].searchsorted(row_bounds), runs
            ),
            "doc_ids": pa.ListArray.from_arrays(
                (row_bounds > len(terms)) * len(documents), documents["id"]
            ),
        }
    )
