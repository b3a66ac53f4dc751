"""A SentencePiece vocabulary and the lookup tables needed to encode and decode with it in Spark."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_MERGE_RANK = 2**31 - 1
_PIECE_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "score": pa.float32(),
        "rank": pa.int32(),
        "heads": pa.list_(pa.int32()),
        "tails": pa.list_(pa.int32()),
    }
)


class Vocabulary(NamedTuple):
    pieces: Mapping[
        str, tuple[int, float]
    ]  # piece text (with plain spaces) -> (id, score)
    first_byte_id: int  # the 256 byte-fallback tokens have consecutive ids
    by_merges: bool  # True if scores rank BPE merges, False if they are unigram log-probabilities
    adds_space: bool = True  # whether a space is prepended to every non-empty text

    @classmethod
    def load(
        cls, name: str = "piece_bpe_32k.model", model_dir: str | None = None
    ) -> Vocabulary:
        """Load a model from ``model_dir`` (default: ``$TOKENIZER_DIR``). The model must be lossless."""
        model = SentencePieceProcessor(
            model_file=os.path.join(model_dir or os.environ["TOKENIZER_DIR"], name)
        )
        probe = "\N{FULLWIDTH LATIN CAPITAL LETTER A}  b\t"
        normalized = model.normalize(probe).replace(_SPACE_MARK, " ")
        first_byte_id = model.piece_to_id("<0x00>")
        if normalized not in (probe, f" {probe}") or not model.is_byte(first_byte_id):
            raise ValueError(
                f"{name} must have byte fallback and leave texts unnormalized"
            )
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(token_id).replace(_SPACE_MARK, " "): (
                token_id,
                model.get_score(token_id),
            )
            for token_id in range(len(model))
            if not any(is_special(token_id) for is_special in special_token_checks)
        }
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        return cls(pieces, first_byte_id, is_bpe, adds_space=normalized != probe)

    def longest_piece(self) -> int:
        """Return the length of the longest piece, in characters."""
        return max(map(len, self.pieces))

    def piece_table(self) -> pa.Table:
        """Return the pieces that can be edges in a tokenization lattice.

        Unigram pieces have a ``score``, and merged BPE pieces have a ``rank`` giving their merge order.
        ``heads[n - 1]`` is the rank up to which the piece's first ``n`` characters remain a single symbol
        while it is being merged, or -1 if they never form one. ``tails`` is the equivalent for its last
        ``n`` characters.
        """
        unigram_rows = (
            (piece, token_id, score, None, None, None)
            for piece, (token_id, score) in self.pieces.items()
        )
        rows = self._merged_pieces() if self.by_merges else unigram_rows
        return pa.table([list(column) for column in zip(*rows)], schema=_PIECE_SCHEMA)

    def inseparable(self) -> np.ndarray:
        """Return a mask, indexed by ``256 * first + second``, of the byte pairs that a character or piece can span."""
        table = np.zeros((256, 256), bool)
        table[:, 0x80:0xC0] = True
        for first, second in {
            pair for piece in self.pieces for pair in pairwise(piece.encode())
        }:
            table[first, second] = True
        return table.ravel()

    def spellings(self) -> pa.Array:
        """Return the bytes that each token id decodes to. Control ids decode to empty bytes."""
        bytes_by_id = {
            token_id: piece.encode() for piece, (token_id, _) in self.pieces.items()
        }
        bytes_by_id |= {self.first_byte_id + byte: bytes([byte]) for byte in range(256)}
        return pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.large_binary(),
        )

    def _merged_pieces(self) -> Iterator[tuple]:
        scores = sorted({score for _, score in self.pieces.values()}, reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(scores)}
        ranks = {
            piece: rank_by_score[score] for piece, (_, score) in self.pieces.items()
        }
        for piece, (token_id, _) in self.pieces.items():
            if len(piece) == 1:
                yield piece, token_id, None, None, None, None
            elif heads_and_tails := _trace_merges(piece, ranks):
                yield piece, token_id, None, ranks[piece], *heads_and_tails


def _trace_merges(
    piece: str, ranks: Mapping[str, int]
) -> tuple[list[int], list[int]] | None:
    """Replay BPE merges on a piece's characters, recording the rank up to which each first and last symbol remains.

    Return ``(heads, tails)``, or None if the merges never produce the piece.
    """
    symbols = list(piece)
    heads = [-1] * len(piece)
    tails = [-1] * len(piece)
    while True:
        merges = (
            (ranks.get(left + right, _NO_MERGE_RANK), index)
            for index, (left, right) in enumerate(pairwise(symbols))
        )
        rank, index = min(merges, default=(_NO_MERGE_RANK, 0))
        for max_ranks, symbol in ((heads, symbols[0]), (tails, symbols[-1])):
            max_ranks[len(symbol) - 1] = max(max_ranks[len(symbol) - 1], rank)
        if rank == _NO_MERGE_RANK:
            return (heads, tails) if len(symbols) == 1 else None
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
