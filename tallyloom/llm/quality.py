"""Quality filtering using word counts, repetition metrics and a likelihood ratio against trusted text.

Unigrams and bigrams are hashed into a fixed number of buckets (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). One multinomial over the buckets is fitted to trusted documents, and one to the whole
raw corpus. A document's score is the mean log ratio of the two over its n-grams. Fitting takes two aggregations and
evaluation takes one projection, all using only built-in functions.

A heavily duplicated text would have a high likelihood under the raw multinomial from duplication alone, and be rejected
regardless of its quality. Large groups of exact and near-duplicates are therefore downweighted in both multinomials.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyloom.llm.expressions import (
    constant_array,
    covered_length,
    let,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)

BUCKETS = 2**13
MAX_TRUSTED = 50_000
MIN_SCORE = -0.5

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# In Java regexes, \s matches the space and the characters from tab to carriage return.
_WORD = r"\S+"
_TOKEN = r"[a-zA-Z0-9\x80-\x{10FFFF}]++|\p{Punct}++"
_SYMBOL = "[#*$%&|<>]"
_MILLINATS_PER_NAT = 1000

# Phrases end at whitespace, so the phrase boundaries of a near-duplicate realign soon after each edit.
_PHRASE = r"(?s).{1,20}+\S*+"
_PHRASE_BUCKETS = 2**13
# A bucket is hot once its document count exceeds this multiple of the average.
_HOT_BUCKET_THRESHOLD = 2
# Weights are integers so that their sums do not depend on row order.
_FULL_WEIGHT = 2**16


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of trusted to raw probability, stored as integer millinats so that sums are exact."""

    weights: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of a text's n-grams in nats, or 0 if it has none."""
        weight_lookup = constant_array(self.weights)

        def mean_log_ratio(hashes: Column) -> Column:
            weight_sum = aggregate(
                hashes,
                lit(0).cast("long"),
                lambda acc, ngram: acc + weight_lookup[pmod(ngram, len(self.weights))],
            )
            return weight_sum / greatest(size(hashes), lit(1)) / _MILLINATS_PER_NAT

        return let(_hash_ngrams(text), mean_log_ratio)


def fit_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    num_buckets: int = BUCKETS,
    max_trusted: int = MAX_TRUSTED,
) -> QualityModel:
    """Fit a model from the n-gram counts of all ``documents`` and of those whose ``doc_id`` is in ``trusted_ids``.

    At most ``max_trusted`` ids are sampled by hash, which bounds the broadcast size. Null and duplicate ids are
    ignored. The trusted counts are smoothed towards the raw counts, so without trusted text all scores are 0.
    Every row is counted, but members of large duplicate groups are downweighted.
    """
    distinct_ids = trusted_ids.select("doc_id").dropna().distinct()
    sample = (
        distinct_ids.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
        .withColumn("trusted", lit(True))
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sample), "doc_id", "left"
    )
    weighted = labelled.withColumn("weight", _duplication_weight(documents))
    ngrams = weighted.select(
        "weight", "trusted", explode(_hash_ngrams(text_or_empty())).alias("gram")
    )
    counts = ngrams.groupBy(pmod("gram", num_buckets)).agg(
        F.sum("weight"), expr("sum(if(trusted, weight, 0))")
    )

    raw_counts = [1.0] * num_buckets
    trusted_counts = [0.0] * num_buckets
    for bucket, raw_weight, trusted_weight in counts.collect():
        raw_counts[bucket] += raw_weight / _FULL_WEIGHT
        trusted_counts[bucket] += trusted_weight / _FULL_WEIGHT
    raw_total = sum(raw_counts)
    trusted_total = sum(trusted_counts)
    ratios = (
        (trusted * raw_total / raw + num_buckets) / (trusted_total + num_buckets)
        for trusted, raw in zip(trusted_counts, raw_counts)
    )
    return QualityModel(
        tuple(round(_MILLINATS_PER_NAT * math.log(ratio)) for ratio in ratios)
    )


def evaluate_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add quality metrics and a pass/fail result to each row, replacing any columns with the same names.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total code points;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``base_failed``: true if there are fewer than 20 words, or over 30% of them are in repeated 8-grams;
    - ``score``, ``kept``: the model score, and whether the base rules pass with a score of at least ``min_score``.

    Each row is evaluated in full and independently, so duplicate rows get identical results and empty input gives
    empty output. A null or empty text has no words and fails.
    """
    return with_struct_fields(
        documents, _evaluate_text(text_or_empty(), model, min_score)
    )


def remove_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their columns unchanged."""
    kept_col = unique_column_name(documents, "kept")
    evaluated = with_struct_fields(
        documents,
        struct(
            _evaluate_text(text_or_empty(), model, min_score)["kept"].alias(kept_col)
        ),
    )
    return evaluated.where(col(kept_col)).drop(kept_col)


def _duplication_weight(documents: DataFrame) -> Column:
    """Compute each row's weight, reduced if over a third of its phrases hash to hot buckets in ``documents``.

    The weight falls with the square of the bucket load, so a duplicate group's total weight shrinks as the group grows.
    """
    phrases = regexp_extract_all(text_or_empty(), lit(_PHRASE), 0)
    buckets = array_distinct(
        transform(phrases, lambda phrase: pmod(F.hash(phrase), _PHRASE_BUCKETS))
    )
    doc_counts = dict(
        documents.select(explode(buckets).alias("slot"))
        .groupBy("slot")
        .count()
        .collect()
    )
    hot_threshold = _HOT_BUCKET_THRESHOLD * (
        sum(doc_counts.values()) // _PHRASE_BUCKETS + 1
    )
    load_factors = (
        max(doc_counts.get(bucket, 0) / hot_threshold, 1)
        for bucket in range(_PHRASE_BUCKETS)
    )
    weight_lookup = constant_array(
        [math.ceil(_FULL_WEIGHT / load_factor**2) for load_factor in load_factors]
    )
    sorted_weights = sort_array(
        transform(buckets, lambda bucket: weight_lookup[bucket])
    )
    return let(
        sorted_weights, lambda weights: get(weights, (size(weights) / 3).cast("int"))
    )


def _evaluate_text(text: Column, model: QualityModel, min_score: float) -> Column:
    def compute_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(
                _hash_windows(_hash_elements(words), REPEAT_WINDOW),
                _count_words_in_repeats,
            ),
        }
        count_fields = (
            count.cast("long").alias(name) for name, count in counts.items()
        )
        return struct(*count_fields, model.score(text).alias("score"))

    def apply_thresholds(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (metrics["score"] >= min_score)
        )

    return let(
        let(regexp_extract_all(text, lit(_WORD), 0), compute_metrics), apply_thresholds
    )


def _hash_ngrams(text: Column) -> Column:
    """Hash all token unigrams and bigrams. A token is a run of letters and digits, or of punctuation."""
    token_hashes = _hash_elements(regexp_extract_all(text, lit(_TOKEN), 0))
    return let(
        token_hashes, lambda unigrams: concat(unigrams, _hash_windows(unigrams, 2))
    )


def _hash_elements(values: Column) -> Column:
    return transform(values, lambda value: xxhash64(value))


def _hash_windows(hashes: Column, width: int) -> Column:
    """Compute a 64-bit hash of each sliding window of ``width`` values by combining the hashes of its two halves."""
    if width == 1:
        return hashes
    shift = width // 2

    def combine_halves(halves: Column) -> Column:
        count = greatest(size(halves) - shift, lit(0))
        return zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, 1 + shift, count),
            lambda a, b: xxhash64(a, b),
        )

    return let(_hash_windows(hashes, width - shift), combine_halves)


def _count_duplicates(values: Column) -> Column:
    """Count the values that duplicate an earlier value."""
    return size(values) - size(array_distinct(values))


def _count_words_in_repeats(windows: Column) -> Column:
    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return F.filter(sorted_windows, is_duplicate)["start"]

    def count_covered_words(starts: Column) -> Column:
        return covered_length(
            starts, transform(starts, lambda start: start + REPEAT_WINDOW)
        )

    indexed = transform(
        windows, lambda window, i: struct(window.alias("hash"), i.alias("start"))
    )
    return when(
        _count_duplicates(windows) > 0,
        let(let(sort_array(indexed), find_repeat_starts), count_covered_words),
    ).otherwise(0)
