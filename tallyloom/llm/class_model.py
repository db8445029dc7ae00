"""Document scoring with a class-based bigram language model (Brown et al., 1992).

The probability of a word is P(class | previous class) * P(word | class). Classes are learned by exchange clustering.
Frequent words are clustered individually. Rare words have too little bigram context for that, so they are bucketed by
suffix and each bucket is clustered as a unit. Out-of-vocabulary (OOV) words are also assigned a class by suffix.

Word counts are exact and keyed by a 64-bit hash. Frequent word counts are shipped to the tasks. Rare word counts stay
in a DataFrame, and the join against it is not skewed because it contains no frequent keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from tallyloom.llm.batches import (
    to_list_array,
    to_struct_array,
    make_text_udf,
    iter_text_slices,
)
from tallyloom.llm.exchange import (
    BOUNDARY,
    SYMBOL_BITS,
    cluster_symbols,
    count_neighbours,
)
from tallyloom.llm.expressions import (
    constant_array,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from tallyloom.llm.scratch import ScratchSpace
from tallyloom.llm.words import LOWER_CASED, TokenizedTexts

CLASSES = 48
PASSES = 8

# A frequent word must make up at least 1 / MAX_FREQUENT of all tokens, so there are at most MAX_FREQUENT of them.
MAX_FREQUENT = 2**19
MIN_FREQUENT_COUNT = 20

# The absolute discount that reserves mass for each class's OOV words, and additive smoothing for the unigram baseline.
DISCOUNT = 0.75
BASE_PSEUDO_COUNT = 0.5

_SUFFIX_BYTES = 3
_SUFFIX_BUCKETS = 2048
_FIRST_FREQUENT_SYMBOL = 1 + _SUFFIX_BUCKETS
_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double, rare_words array<long>"


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Assigns symbol IDs for clustering: first the text boundary, then rare word suffixes, then frequent words."""

    frequent_hashes: pa.Array

    def symbols(self, vocabulary: pa.Array, hashes: np.ndarray) -> np.ndarray:
        indices = (
            pc.index_in(hashes.view(np.int64), self.frequent_hashes)
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            indices < 0,
            _get_suffix_symbols(vocabulary),
            _FIRST_FREQUENT_SYMBOL + indices.astype(np.int64),
        )

    def sequence(self, texts: pa.Array) -> np.ndarray:
        """Encode all texts as one symbol sequence, with a boundary symbol between texts and at both ends."""
        words = TokenizedTexts(texts, LOWER_CASED)
        symbols = self.symbols(words.vocabulary, words.vocabulary_hashes())
        return np.insert(symbols[words.codes], words.bounds, BOUNDARY)


@dataclass(frozen=True, eq=False)
class ClassModel:
    """Holds each symbol's token count, distinct word count and class, plus class bigram and rare word counts."""

    lexicon: Lexicon
    tokens: np.ndarray
    distinct: np.ndarray
    classes: np.ndarray
    class_bigrams: np.ndarray
    rare_counts: DataFrame

    @property
    def token_count(self) -> int:
        return int(self.tokens.sum())

    def classes_of(self, text: str) -> list[int]:
        """Return the class of each word in ``text``."""
        return self.classes[
            self.lexicon.sequence(pa.array([text.encode()]))[1:-1]
        ].tolist()

    def transitions(self) -> np.ndarray:
        """Return the class transition probabilities, smoothed towards the marginal class distribution."""
        totals = self.class_bigrams.sum(axis=1)
        return (self.class_bigrams + (totals + 1) / (totals + 1).sum()) / (
            totals[:, None] + 1
        )

    def unseen_counts(self) -> np.ndarray:
        """Return the count mass reserved for OOV words in each symbol's class."""
        return (DISCOUNT * np.bincount(self.classes, self.distinct) + 1)[self.classes]

    def emissions(self) -> np.ndarray:
        """Return each symbol's emission probability given its class. Suffix symbols get the OOV probability."""
        counts = self.unseen_counts()
        counts[_FIRST_FREQUENT_SYMBOL:] = (
            self.tokens[_FIRST_FREQUENT_SYMBOL:] - DISCOUNT
        )
        counts[BOUNDARY] = self.tokens[BOUNDARY] + 1
        return counts / (self.class_bigrams.sum(axis=1) + 1)[self.classes]


def train_class_model(
    documents: DataFrame,
    classes: int = CLASSES,
    passes: int = PASSES,
    max_frequent: int = MAX_FREQUENT,
    min_frequent_count: int = MIN_FREQUENT_COUNT,
) -> ClassModel:
    """Count the tokens and bigrams in ``text``, then cluster the words in ``passes`` passes over those counts.

    Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with an end-of-text token. A null or
    empty text has only that token. Duplicate rows are all counted. Empty input produces a model with no known tokens.
    """
    if classes < 2 or not 0 < max_frequent <= 2**SYMBOL_BITS - _FIRST_FREQUENT_SYMBOL:
        raise ValueError(
            f"A model needs two classes or more, and has room for 2**{SYMBOL_BITS} symbols."
        )
    spark = documents.sparkSession
    texts_df = documents.select(text_bytes().alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        _count_words, "word long, ending long, count long"
    )
    total_counts_df = partial_counts_df.groupBy("word", "ending").agg(
        F.sum("count").alias("count")
    )
    words_df = ScratchSpace(spark, "class_model").keep(total_counts_df, "words")

    text_count = texts_df.count()
    total_tokens = text_count + (words_df.agg(F.sum("count")).first()[0] or 0)
    is_frequent = col("count") >= max(
        min_frequent_count, math.ceil(total_tokens / max_frequent)
    )
    frequent_words = words_df.where(is_frequent).toArrow().sort_by("word")
    rare_df = words_df.where(~is_frequent)
    token_counts = np.concatenate(
        (
            [text_count],
            np.zeros(_SUFFIX_BUCKETS, np.int64),
            frequent_words["count"].to_numpy(),
        )
    )
    distinct_counts = np.minimum(token_counts, 1)
    for suffix, n_tokens, n_words in (
        rare_df.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        token_counts[suffix], distinct_counts[suffix] = n_tokens, n_words

    lexicon = Lexicon(frequent_words["word"].combine_chunks())
    with ScratchSpace(spark, "bigrams") as scratch:
        neighbours_df = scratch.keep(
            count_neighbours(texts_df, lexicon.sequence, total_tokens), "neighbours"
        )
        return ClassModel(
            lexicon,
            token_counts,
            distinct_counts,
            *cluster_symbols(neighbours_df, token_counts, classes, passes),
            rare_df,
        )


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Score each document, dropping ``text`` and adding or overwriting these columns:

    - ``n_tokens`` and ``n_known``: the number of tokens, and how many of them occur in the training data;
    - ``score`` and ``perplexity``: the log10 probability of the whole text, and its per-token perplexity;
    - ``base_score``: the log10 probability under a unigram baseline with add-0.5 smoothing.

    A null or empty text has only the end-of-text token. Duplicate rows get identical results, and empty input
    produces empty output.
    """
    row_id_col, partial_col, correction_col = temp_cols = [
        unique_column_name(documents, name) for name in ("row_no", "partial", "rest")
    ]
    new_cols = {
        row_id_col: monotonically_increasing_id(),
        partial_col: _make_partial_score_udf(model)(text_bytes()),
    }
    scored_df = ScratchSpace(documents.sparkSession, "scores").keep(
        documents.withColumns(new_cols).drop("text"), "partial"
    )

    # The partial scores treat every rare word as OOV. These sums correct for the rare words seen in training.
    unseen_count = constant_array(
        model.unseen_counts()[:_FIRST_FREQUENT_SYMBOL].tolist(), "double"
    )[col("ending")]
    corrections = struct(
        count("*").alias("n_known"),
        F.sum(log10(1 + col("count") / BASE_PSEUDO_COUNT)).alias("base_score"),
        F.sum(log10((col("count") - DISCOUNT) / unseen_count)).alias("score"),
    )
    rare_tokens_df = scored_df.select(
        row_id_col, explode(col(partial_col)["rare_words"]).alias("word")
    )
    corrections_df = (
        rare_tokens_df.join(model.rare_counts, "word")
        .groupBy(row_id_col)
        .agg(corrections.alias(correction_col))
    )

    def apply_correction(name: str):
        return (
            col(partial_col)[name] + coalesce(col(correction_col)[name], lit(0))
        ).alias(name)

    n_tokens = col(partial_col)["n_tokens"].alias("n_tokens")
    perplexity = F.pow(10.0, -apply_correction("score") / n_tokens).alias("perplexity")
    scores = struct(
        n_tokens, *map(apply_correction, ("n_known", "base_score", "score")), perplexity
    )
    joined_df = scored_df.withColumn(
        partial_col, col(partial_col).dropFields("rare_words")
    ).join(corrections_df, row_id_col, "left")
    return with_struct_fields(joined_df, scores).drop(*temp_cols)


def _make_partial_score_udf(model: ClassModel):
    """Create a UDF that scores texts with all rare words treated as OOV, and also returns those words' hashes."""
    lexicon, classes = model.lexicon, model.classes
    log_transitions = np.log10(model.transitions())
    log_emissions = np.log10(model.emissions())
    known_counts = model.tokens.copy()
    known_counts[1:_FIRST_FREQUENT_SYMBOL] = 0
    smoothed_total = model.token_count + BASE_PSEUDO_COUNT * (model.distinct.sum() + 1)
    log_unigrams = np.log10((known_counts + BASE_PSEUDO_COUNT) / smoothed_total)

    def score_texts(texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts, LOWER_CASED)
        hashes = words.vocabulary_hashes()
        symbols = lexicon.symbols(words.vocabulary, hashes)[words.codes]
        sequence = np.insert(symbols, words.bounds, BOUNDARY)
        tokens = sequence[1:]
        class_ids = classes[sequence]
        text_starts = words.bounds[:-1] + np.arange(len(texts))
        rare_indices = np.flatnonzero(symbols < _FIRST_FREQUENT_SYMBOL)
        return to_struct_array(
            n_tokens=words.counts + 1,
            n_known=np.add.reduceat(
                known_counts[tokens] > 0, text_starts, dtype=np.int64
            ),
            base_score=np.add.reduceat(log_unigrams[tokens], text_starts),
            score=np.add.reduceat(
                log_transitions[class_ids[:-1], class_ids[1:]] + log_emissions[tokens],
                text_starts,
            ),
            rare_words=to_list_array(
                np.searchsorted(rare_indices, words.bounds),
                hashes.view(np.int64)[words.codes[rare_indices]],
            ),
        )

    return make_text_udf(score_texts, _PARTIAL_SCORE_SCHEMA)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        words = TokenizedTexts(batch["text"], LOWER_CASED)
        hashes = words.vocabulary_hashes().view(np.int64)
        suffix_symbols = _get_suffix_symbols(words.vocabulary)
        yield pa.record_batch(
            {
                "word": hashes,
                "ending": suffix_symbols,
                "count": np.bincount(words.codes),
            }
        )


def _get_suffix_symbols(vocabulary: pa.Array) -> np.ndarray:
    suffixes = pc.binary_slice(vocabulary, -_SUFFIX_BYTES).dictionary_encode()
    symbols = [
        1 + xxhash.xxh64_intdigest(suffix) % _SUFFIX_BUCKETS
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(symbols, np.int64)[suffixes.indices.to_numpy()]
