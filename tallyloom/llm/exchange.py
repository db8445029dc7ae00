"""Exchange clustering of symbols into classes, maximising class bigram model likelihood (Kneser and Ney, 1993).

The bigram counts stay distributed, as one row per symbol with its left and right neighbours. In each iteration the
tasks receive the current classes and their bigram matrix, and compute the best class for a subset of the symbols.
Reassigning one subset at a time keeps simultaneous updates from cancelling out (Uszkoreit and Brants, 2008).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyloom.llm.batches import to_binary_array, find_run_offsets, iter_text_slices
from tallyloom.llm.cells import Cells, Records
from tallyloom.llm.words import mix64

# Sentinel symbol at the start and end of every text. The class with the same id is reserved for it.
BOUNDARY = 0

# A pair of symbols, or a count and a symbol, is bit-packed into one 64-bit integer.
SYMBOL_BITS = 20
_SYMBOL_MASK = 2**SYMBOL_BITS - 1

# Number of bigrams a task buffers before emitting partial counts.
_BUFFERED_BIGRAMS = 3_000_000


def count_neighbours(
    df: DataFrame, encode_texts: Callable[[pa.Array], np.ndarray], token_count: int
) -> DataFrame:
    """Return each ``symbol`` with its packed ``followers`` and ``predecessors`` counts over the ``text`` column.

    ``encode_texts`` encodes a batch of texts as one sequence, with ``BOUNDARY`` between them and at both ends. A row
    has at most two entries per neighbour, regardless of its own symbol's frequency.
    """

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        buffer = []
        for batch in iter_text_slices(batches):
            sequence = encode_texts(batch["text"])
            buffer.append(sequence[:-1] << SYMBOL_BITS | sequence[1:])
            if sum(map(len, buffer)) >= _BUFFERED_BIGRAMS:
                yield _count_bigrams(buffer)
                buffer = []
        if buffer:
            yield _count_bigrams(buffer)

    by_pair = Cells.of(
        df, compute_partial_counts, {"pair": np.int64, "count": np.int32}, token_count
    )
    by_symbol = by_pair.regroup(
        _aggregate_neighbour_counts, {"side": np.int32, "entry": np.int64}
    )
    return by_symbol.reduce(
        _group_by_symbol, "symbol int, followers binary, predecessors binary"
    )


def cluster_symbols(
    neighbours_df: DataFrame, counts: np.ndarray, num_classes: int, num_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's class and the class bigram count matrix, given the symbol frequencies in ``counts``.

    Classes are initialised round-robin in frequency order. An update that does not improve the likelihood is
    rejected, and later iterations reassign fewer symbols. The result is independent of the input partitioning.
    """
    classes = np.empty(len(counts), np.int64)
    classes[np.argsort(-counts, kind="stable")] = 1 + np.arange(len(counts)) % (
        num_classes - 1
    )
    classes[BOUNDARY] = BOUNDARY
    matrix = _count_class_bigrams(neighbours_df, classes, num_classes)
    num_buckets = 2
    for iteration in range(num_iterations):
        in_active_bucket = (
            pmod(xxhash64("symbol", lit(iteration // num_buckets)), num_buckets)
            == iteration % num_buckets
        )
        new_classes = _reassign_classes(
            neighbours_df.where(in_active_bucket & (col("symbol") != BOUNDARY)),
            classes,
            matrix,
        )
        if np.array_equal(new_classes, classes):
            continue
        new_matrix = _count_class_bigrams(neighbours_df, new_classes, num_classes)
        if log_likelihood(new_matrix) > log_likelihood(matrix):
            classes, matrix = new_classes, new_matrix
        else:
            num_buckets *= 2
    return classes, matrix


def log_likelihood(matrix: np.ndarray) -> float:
    """Return the class-dependent term of the training text's log-likelihood."""
    return _x_log_x(matrix).sum() - 2 * _x_log_x(matrix.sum(axis=1)).sum()


def find_best_class(
    matrix: np.ndarray,
    current_class: int,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_count: float,
) -> int:
    """Return the class that maximises ``log_likelihood`` for a symbol, preferring ``current_class`` on a tie.

    ``next_counts`` and ``prev_counts`` count its neighbours by class, excluding its ``self_count`` self-transitions.
    """
    remaining = matrix.astype(float)
    remaining[current_class] -= next_counts
    remaining[:, current_class] -= prev_counts
    remaining[current_class, current_class] -= self_count
    baseline = _x_log_x(remaining)
    totals = remaining.sum(axis=1) + prev_counts

    row_gains = _x_log_x(remaining + next_counts) - baseline
    column_gains = _x_log_x(remaining + prev_counts[:, None]) - baseline
    gains = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + column_gains.sum(axis=0)
        - column_gains.diagonal()
    )
    gains += (
        _x_log_x(remaining.diagonal() + next_counts + prev_counts + self_count)
        - baseline.diagonal()
    )
    gains -= 2 * (_x_log_x(totals + next_counts.sum() + self_count) - _x_log_x(totals))
    gains[BOUNDARY] = -np.inf
    best_class = int(gains.argmax())
    return best_class if gains[best_class] > gains[current_class] else current_class


def _count_bigrams(buffer: list[np.ndarray]) -> Records:
    pairs, counts = np.unique(np.concatenate(buffer), return_counts=True)
    return mix64(pairs.view(np.uint64)), (pairs, counts)


def _aggregate_neighbour_counts(
    pair: np.ndarray, count: np.ndarray
) -> Iterator[Records]:
    order = np.argsort(pair)
    run_starts = find_run_offsets(pair[order])[:-1]
    sums = np.add.reduceat(count[order], run_starts, dtype=np.int64)
    left, right = np.divmod(pair[order[run_starts]], 2**SYMBOL_BITS)
    for side, (symbol, neighbour) in enumerate(((left, right), (right, left))):
        yield mix64(symbol.view(np.uint64)), (
            2 * symbol + side,
            sums << SYMBOL_BITS | neighbour,
        )


def _group_by_symbol(side: np.ndarray, entry: np.ndarray) -> pa.Table:
    symbols = np.unique(side // 2)

    def pack_entries(parity: int) -> pa.Array:
        indices = np.flatnonzero(side % 2 == parity)
        indices = indices[np.argsort(side[indices])]
        return to_binary_array(
            np.append(np.searchsorted(side[indices], 2 * symbols), len(indices)),
            entry[indices],
        )

    return pa.table(
        {
            "symbol": symbols,
            "followers": pack_entries(0),
            "predecessors": pack_entries(1),
        }
    )


def _unpack_entries(entries: bytes) -> tuple[np.ndarray, np.ndarray]:
    packed = np.frombuffer(entries, np.int64)
    return packed & _SYMBOL_MASK, packed >> SYMBOL_BITS


def _count_class_bigrams(
    neighbours_df: DataFrame, classes: np.ndarray, num_classes: int
) -> np.ndarray:
    def compute_partial_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_classes, num_classes))
        for batch in batches:
            for symbol, followers in zip(
                batch["symbol"].to_pylist(), batch["followers"]
            ):
                follower_ids, follower_counts = _unpack_entries(followers.as_py())
                counts[classes[symbol]] += np.bincount(
                    classes[follower_ids], follower_counts, num_classes
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": cells, "count": counts.flat[cells].astype(np.int64)}
        )

    partial_counts_df = neighbours_df.select("symbol", "followers").mapInArrow(
        compute_partial_matrix, "cell long, count long"
    )
    matrix = np.zeros((num_classes, num_classes), np.int64)
    for cell, count in partial_counts_df.groupBy("cell").sum("count").collect():
        matrix.flat[cell] = count
    return matrix


def _reassign_classes(
    neighbours_df: DataFrame, classes: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Return a copy of ``classes`` with every symbol in ``neighbours_df`` assigned to its best class."""

    def count_by_class(symbol: int, entries: pa.Scalar) -> tuple[np.ndarray, int]:
        neighbour_ids, counts = _unpack_entries(entries.as_py())
        class_counts = np.bincount(classes[neighbour_ids], counts, len(matrix))
        self_count = counts[neighbour_ids == symbol].sum()
        class_counts[classes[symbol]] -= self_count
        return class_counts, self_count

    def assign_best_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best_classes = []
            for symbol, *sides in zip(
                batch["symbol"].to_pylist(), batch["followers"], batch["predecessors"]
            ):
                (next_counts, self_count), (prev_counts, _) = (
                    count_by_class(symbol, entries) for entries in sides
                )
                best_classes.append(
                    find_best_class(
                        matrix, classes[symbol], next_counts, prev_counts, self_count
                    )
                )
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "chosen": pa.array(best_classes, pa.int32()),
                }
            )

    assignments = neighbours_df.mapInArrow(
        assign_best_classes, "symbol int, chosen int"
    ).toArrow()
    new_classes = classes.copy()
    new_classes[assignments["symbol"].to_numpy()] = assignments["chosen"].to_numpy()
    return new_classes


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
