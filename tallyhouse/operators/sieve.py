"""Bloom filter that prunes stored rows not referenced by a batch before they are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.relational import aggregate, project
from tallyhouse.storage.scratch import materialize

# Maximum size of the broadcast Bloom filter, in 64-bit words.
BLOOM_FILTER_WORDS_SETTING = "spark.tallyhouse.sieveWords"
_MAX_WORDS = 1 << 23

# The false positive rate is about 1 in 150 at _KEYS_PER_WORD, and over 50% at _TOO_MANY_PER_WORD.
_KEYS_PER_WORD, _TOO_MANY_PER_WORD = 4, 32
_BITS_PER_KEY = 4
_HASH_COLUMN = "_sieve_hash"


class BloomFilter:
    """A blocked Bloom filter over ``keys``, stored as a table of words (Putze, Sanders and Singler, 2007).

    Keeps every row whose ``key_exprs`` (by default the columns of ``keys``) match a key, plus a few false
    positives. The number of ``words`` scales with the key ``count``, computed if not provided, up to the
    broadcast limit. If the keys would saturate the filter, ``words`` is 0 and all rows pass through to the next join.
    """

    def __init__(self, keys: DataFrame, *key_exprs: str, count: int | None = None):
        count = keys.count() if count is None else count
        max_words = int(
            keys.sparkSession.conf.get(BLOOM_FILTER_WORDS_SETTING, str(_MAX_WORDS))
        )
        self.words = (
            min(count // _KEYS_PER_WORD + 64, max_words)
            if count <= max_words * _TOO_MANY_PER_WORD
            else 0
        )
        self._on = key_exprs or keys.columns
        if self.words:
            word_index, bitmask = self._place()
            key_masks = project(
                _with_hash(keys, keys.columns), _word=word_index, _bits=bitmask
            )
            self._table = materialize(
                aggregate(key_masks, ["_word"], _set_bits="bit_or(_bits)")
            )

    def __call__(self, df: DataFrame) -> DataFrame:
        if not self.words:
            return df
        word_index, bitmask = self._place()
        might_contain = F.expr(f"{word_index} = _word AND ({bitmask}) & ~_set_bits = 0")
        return (
            _with_hash(df, self._on)
            .join(self._table.hint("broadcast"), might_contain, "left_semi")
            .drop(_HASH_COLUMN)
        )

    def _place(self) -> tuple[str, str]:
        """Return SQL expressions for a hashed key's word index and bitmask."""
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({_HASH_COLUMN}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
        return (
            f"pmod(shiftright({_HASH_COLUMN}, {6 * _BITS_PER_KEY}), {self.words})",
            " | ".join(bit_exprs),
        )


def _with_hash(df: DataFrame, key_exprs: Sequence[str]) -> DataFrame:
    """Add a hash of ``key_exprs``, cast to strings so that integer width does not affect the result."""
    hash_expr = (
        f"xxhash64({', '.join(f'string({key_expr})' for key_expr in key_exprs)})"
    )
    # explode() stops Spark from inlining the hash into the join condition and recomputing it for every bit.
    return project(df, "*", **{_HASH_COLUMN: f"explode(array({hash_expr}))"})
