"""Secrets: fixed patterns, plus any token that reads more like a random string than like an identifier.

Two first-order Markov chains over characters are trained from labelled samples, one on random strings and one on
ordinary identifiers. A token's score is the log-likelihood ratio of the two. Counting and scanning use built-in
functions only, and the scan needs no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from tallyloom.llm.expressions import (
    constant_array,
    let,
    total,
    text_or_empty,
    with_struct_fields,
)
from tallyloom.llm.spans import find_matches, combine_spans, to_scored_span

PATTERN_KINDS = ("assign", "access", "hex")
MIN_TOKEN_CHARS = 16
MIN_LOG_RATIO = 6.0

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY = "AKIA[A-Z0-9]{12,}"
_HEX_RUN = "[0-9a-f]{32,}"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_CLASS_OF = {
    character: members for members in _CHARACTER_CLASSES for character in members
}
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_CODES = range(ord(min(_CLASS_OF)), ord(max(_CLASS_OF)) + 1)
_MILLINATS_PER_NAT = 1000


@dataclass(frozen=True)
class SecretModel:
    """For each pair of characters, how much likelier it is in a random string, in thousandths of a nat."""

    weights: tuple[int, ...]

    def log_ratio(self, token: Column) -> Column:
        """The log-likelihood ratio in nats of a token of two or more ASCII letters, digits and ``+/_-``."""

        def pair_weights(codes: Column) -> Column:
            table = constant_array(self.weights)
            followers = F.slice(codes, 2, size(codes))
            return transform(
                followers, lambda code, n: table[codes[n] * len(_CODES) + code]
            )

        codes = transform(
            split(token, ""), lambda character: F.ascii(character) - _CODES.start
        )
        return total(let(codes, pair_weights)) / _MILLINATS_PER_NAT


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both chains to any number of samples with a string ``value`` and a boolean ``is_secret``.

    Rows with a null in either are skipped. Only the counts of character pairs, under 9,000 rows, leave the cluster.
    Without samples the chains are equal, and no token is flagged.
    """
    pairs = regexp_extract_all("value", lit(f"(?=({_TOKEN_CHARACTER}{{2}}))"), 1)
    counted = (
        samples.select("is_secret", explode(pairs).alias("pair"))
        .groupBy("is_secret", "pair")
        .count()
        .collect()
    )
    random, ordinary = (
        _fit_markov_chain(
            Counter({pair: count for label, pair, count in counted if label is wanted})
        )
        for wanted in (True, False)
    )

    def weight(first: str, second: str) -> int:
        if first not in _CLASS_OF or second not in _CLASS_OF:
            return 0
        return round(
            _MILLINATS_PER_NAT
            * math.log(random(first, second) / ordinary(first, second))
        )

    return SecretModel(
        tuple(weight(chr(first), chr(second)) for first in _CODES for second in _CODES)
    )


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_chars: int = MIN_TOKEN_CHARS,
) -> DataFrame:
    """Add ``spans`` (kind, start, end, score) to every row, in place of any column of that name.

    The kinds, in the order that settles equal starts:

    - ``assign``: a name such as ``password`` with the value of 8 or more characters that it is given;
    - ``access``: a cloud access key id;
    - ``hex``: 32 or more lower-case hexadecimal digits;
    - ``random``: a token of ``min_chars`` or more that scores ``min_log_ratio`` or more. Only these have a score.

    Each row is scanned whole and on its own, so repeated rows get equal results and no rows give no rows. A null
    or empty text has no spans. Spans of different kinds may overlap.
    """
    text = text_or_empty()

    def unscored(matches: Column) -> Column:
        return transform(matches, lambda match: to_scored_span(match, lit(None)))

    def assigns_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], _ASSIGNMENT, 1))
            >= _MIN_ASSIGNED_CHARS
        )

    assignments = F.filter(find_matches(text, _ASSIGNMENT), assigns_enough)
    tokens = find_matches(text, f"{_TOKEN_CHARACTER}{{{min_chars},}}")
    scored_tokens = transform(
        tokens, lambda token: to_scored_span(token, model.log_ratio(token["value"]))
    )
    spans = combine_spans(
        {
            "assign": when(text.rlike("[:=]"), unscored(assignments)).otherwise(
                array()
            ),
            "access": unscored(find_matches(text, _ACCESS_KEY)),
            "hex": unscored(find_matches(text, _HEX_RUN)),
            "random": F.filter(
                scored_tokens, lambda place: place["score"] >= min_log_ratio
            ),
        }
    )
    return with_struct_fields(documents, struct(spans.alias("spans")))


def _fit_markov_chain(pair_counts: Counter[str]) -> Callable[[str, str], float]:
    """The probability of one character after another.

    Half of it comes from the transitions between character classes, so that a pair of letters that the samples
    happen to lack is not taken for proof of randomness.
    """
    after_character = Counter()
    after_class = Counter()
    between_classes = Counter()
    for (first, second), count in pair_counts.items():
        after_character[first] += count
        after_class[_CLASS_OF[first]] += count
        between_classes[_CLASS_OF[first], _CLASS_OF[second]] += count

    def probability(first: str, second: str) -> float:
        source = _CLASS_OF[first]
        target = _CLASS_OF[second]
        by_class = (
            (between_classes[source, target] + 1)
            / (after_class[source] + len(_CHARACTER_CLASSES))
            / len(target)
        )
        by_character = (pair_counts[first + second] + by_class) / (
            after_character[first] + 1
        )
        return (by_character + by_class) / 2

    return probability
