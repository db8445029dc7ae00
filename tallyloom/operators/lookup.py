"""Skew-tolerant many-to-one joins against lookup tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from tallyloom.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)

# A key is hot if it accounts for at least this fraction of rows, so there are at most 1,000 hot keys.
HOT_KEY_SHARE = 0.001
SALTS_PER_TASK = 4

# Default maximum Bloom filter size in 64-bit words, regardless of key count. The false positive rate
# stays within about 1% for up to five million keys.
BLOOM_WORDS = 2**20
_BYTES_PER_BLOOM_WORD = 16

# Spark estimates scan size from compressed files. Distinct strings expand by roughly this factor when broadcast.
TEXT_KEY_EXPANSION = 16


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table with at most one row per join key. Key column names must match on both sides of the join."""

    table: DataFrame
    keys: Sequence[str]
    null_matches: bool = False

    @property
    def key_hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})"


def keys_fit_broadcast(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``df`` fits the broadcast threshold, allowing for decompression of string ``keys``."""
    expansion_factor = TEXT_KEY_EXPANSION if _has_string_key(df, keys) else 1
    return estimate_size_bytes(df) * expansion_factor <= get_broadcast_threshold(
        df.sparkSession
    )


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_matches: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, keeping the key columns of ``left``. Set ``null_matches`` for a null-safe join."""
    if not null_matches:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def screened_by(
    df: DataFrame, keys_df: DataFrame, bloom_words: int = BLOOM_WORDS
) -> DataFrame:
    """Filter ``df`` without shuffling it, using a size-bounded broadcast Bloom filter built from ``keys_df``.

    All matching rows are returned, along with some false positives. Null is treated as a valid key.
    """
    dtypes = dict(df.dtypes)
    keys_df = keys_df.select(
        *(col(key).try_cast(dtypes[key]).alias(key) for key in keys_df.columns)
    )
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = expr(f"pmod({key_hash}, {bloom_words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (32, 40, 48, 56)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    *,
    null_matches: bool,
    bloom_words: int = BLOOM_WORDS,
) -> DataFrame:
    """Drop most rows of ``df`` with no match in ``keys_df``, so a batch can scan a large table without shuffling it.

    Uses a semi-join if the keys fit the broadcast threshold. Otherwise falls back to a Bloom filter,
    or returns ``df`` unfiltered if ``keys_df`` is at least as large as ``df``.
    """
    if not keys_fit_broadcast(keys_df, keys_df.columns):
        use_bloom_filter = bloom_words > 0 and estimate_size_bytes(
            keys_df
        ) < estimate_size_bytes(df)
        return screened_by(df, keys_df, bloom_words) if use_bloom_filter else df
    return join_on_keys(
        df, keys_df.distinct(), keys_df.columns, "left_semi", null_matches=null_matches
    )


def join_lookups(
    df: DataFrame, *lookups: Lookup, how: str, unique_column: str
) -> DataFrame:
    """Join ``df`` to each lookup in order, salting hot keys where needed to avoid skew.

    Lookup tables get no broadcast hint: Spark broadcasts those within the session's threshold itself.
    Larger ones are reduced with ``prefilter_by_keys``. If the join keys of ``df`` also exceed the
    threshold, hot keys are detected in a single pass and their rows are salted by ``unique_column``.

    ``how`` is ``inner``, ``left`` or ``left_anti``.
    """
    large_lookups = [
        lookup
        for lookup in lookups
        if not keys_fit_broadcast(lookup.table, lookup.keys)
    ]
    shuffled = [
        lookup
        for lookup in large_lookups
        if not keys_fit_broadcast(df.select(*lookup.keys), lookup.keys)
    ]
    hot_hashes = _find_hot_key_hashes(df, shuffled)
    bloom_words = get_broadcast_threshold(df.sparkSession) // _BYTES_PER_BLOOM_WORD

    joined = df
    for lookup in lookups:
        table = lookup.table
        keys = lookup.keys
        null_matches = lookup.null_matches
        if lookup in large_lookups:
            table = prefilter_by_keys(
                table,
                df.select(*keys),
                null_matches=null_matches,
                bloom_words=bloom_words,
            )
            # Force a sort-merge join, since Spark could underestimate string keys and still broadcast the table.
            table = table.hint("merge") if _has_string_key(table, keys) else table
        if hot_hashes.get(lookup):
            joined = _salted_join(
                joined,
                replace(lookup, table=table),
                hot_hashes[lookup],
                how,
                unique_column,
            )
        else:
            joined = join_on_keys(joined, table, keys, how, null_matches=null_matches)
    return joined


def _has_string_key(df: DataFrame, keys: Sequence[str]) -> bool:
    return any(name in keys and dtype == "string" for name, dtype in df.dtypes)


def _find_hot_key_hashes(
    df: DataFrame, lookups: Sequence[Lookup]
) -> dict[Lookup, list[int]]:
    """Find the hot key hashes for each lookup in one pass, without shuffling rows. May include false positives."""
    if not lookups:
        return {}
    hashes = df.selectExpr(
        *(f"{lookup.key_hash} AS hash_{i}" for i, lookup in enumerate(lookups))
    )
    return dict(zip(lookups, hashes.freqItems(hashes.columns, HOT_KEY_SHARE).first()))


def _salted_join(
    df: DataFrame,
    lookup: Lookup,
    hot_hashes: Sequence[int],
    how: str,
    unique_column: str,
) -> DataFrame:
    num_salts = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    is_hot = f"{lookup.key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    row_salt = expr(f"if({is_hot}, pmod(hash({unique_column}), {num_salts}), 0)")
    exploded_salts = expr(f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))")
    return join_on_keys(
        df.withColumn("_salt", row_salt),
        lookup.table.withColumn("_salt", exploded_salts),
        [*lookup.keys, "_salt"],
        how,
        null_matches=lookup.null_matches,
    ).drop("_salt")
