"""PII detection using regex matching, checksum validation and context keyword scoring.

Everything is a column expression, so scanning the corpus needs no shuffle or Python UDF.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    conv,
    forall,
    least,
    left,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyloom.llm.expressions import (
    let,
    total,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from tallyloom.llm.spans import (
    find_matches,
    combine_spans,
    redact_spans,
    to_scored_span,
)

MIN_SCORE = 0.5
POSITIVE_CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

# Context keywords suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Matches of ``pattern`` (Java regex) that fail the ``confirm`` validator are dropped. The rest get the base
    ``score``, boosted if a ``support`` keyword is nearby. Texts that fail the cheaper ``trigger`` regex are skipped.
    """

    kind: str
    pattern: str
    trigger: str
    score: float
    support: Sequence[str]
    confirm: Callable[[Column], Column] | None = None


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn check digit used by payment cards (ISO/IEC 7812)."""

    def luhn_term(digit: Column, position: Column) -> Column:
        value = digit.cast("int")
        return (
            when(position % 2 == 0, value)
            .when(value < 5, 2 * value)
            .otherwise(2 * value - 9)
        )

    return total(transform(split(reverse(digits), ""), luhn_term)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the check digits of an IBAN without spaces (ISO 7064). Letters map to the values 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return concat(remainder, conv(character, 36, 10)).cast("int") % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _make_luhn_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def validate(value: Column) -> Column:
        return let(
            _extract_digits(value),
            lambda digits: F.length(digits).between(min_digits, max_digits)
            & passes_luhn(digits),
        )

    return validate


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    return let(replace(value, lit(" ")), passes_mod_97)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000")


# Country codes by IBAN length. Matching the exact length keeps a following word out of the match.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
_IBAN_LAYOUTS = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Possessive quantifiers and look-behinds find the same matches as the plain patterns would, but in linear time and
# without recursion on long runs. These four recognizers score above MIN_SCORE regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        score=0.9,
        support=("contact", "email", "mail"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        trigger=r"\.[0-9]",
        score=0.75,
        support=("address", "client", "host", "ip"),
        confirm=_is_ipv4_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        trigger="[0-9]",
        score=0.8,
        support=("amex", "card", "credit", "mastercard", "visa"),
        confirm=_make_luhn_validator(14, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=r"\+",
        score=0.75,
        support=("call", "fax", "mobile", "phone", "tel"),
        confirm=_is_phone_number,
    ),
)

# Except for IBANs, these formats are ambiguous and need a supporting context keyword.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_LAYOUTS})(?![A-Za-z0-9])",
        trigger="[A-Z][0-9]",
        score=0.85,
        support=("account", "bank", "iban"),
        confirm=_is_iban,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        trigger="-[0-9]",
        score=0.3,
        support=("social security", "ssn", "taxpayer"),
        confirm=_is_valid_ssn,
    ),
    Recognizer(
        "insurance_number",
        r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{3}\1[0-9]{3}(?![\w-])",
        trigger="[0-9]{3}",
        score=0.3,
        support=("assurance sociale", "social insurance"),
        confirm=_make_luhn_validator(9, 9),
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        trigger="[0-9]{4}",
        score=0.3,
        support=("call", "fax", "mobile", "phone", "tel"),
    ),
)
RECOGNIZERS = (*BASE_RECOGNIZERS, *EXTENDED_RECOGNIZERS)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the validated spans scoring at least ``min_score``, sorted by start and then by recognizer order."""
    return combine_spans(
        {
            recognizer.kind: _apply_recognizer(text, recognizer, min_score)
            for recognizer in recognizers
        }
    )


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace a ``spans`` column (kind, start, end, score) with the PII detected in each row.

    Each row is scanned in full and independently, so duplicate rows get identical results and empty input gives empty
    output. A null or empty text has no spans. Spans of different kinds may overlap.
    """
    return with_struct_fields(
        documents,
        struct(find_pii_spans(text_or_empty(), recognizers, min_score).alias("spans")),
    )


def redact_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with its kind, e.g. ``[EMAIL]``.

    All rows and all other columns are preserved, and a null text stays null.
    """
    spans_col = unique_column_name(documents, "spans")
    with_spans = with_struct_fields(
        documents,
        struct(
            find_pii_spans(text_or_empty(), recognizers, min_score).alias(spans_col)
        ),
    )
    return with_struct_fields(
        with_spans, struct(redact_spans(col("text"), col(spans_col)).alias("text"))
    ).drop(spans_col)


def _apply_recognizer(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    def score_match(match: Column) -> Column:
        bonus = POSITIVE_CONTEXT_BONUS * _keyword_indicator(
            match["context"], recognizer.support
        )
        penalty = NEGATIVE_CONTEXT_PENALTY * _keyword_indicator(
            match["context"], NEGATIVE_CONTEXT_WORDS
        )
        return to_scored_span(
            match, F.round(least(recognizer.score + bonus - penalty, lit(1.0)), 2)
        )

    matches = find_matches(text, recognizer.pattern)
    if recognizer.confirm:
        matches = F.filter(matches, lambda match: recognizer.confirm(match["value"]))
    accepted = F.filter(
        transform(matches, score_match), lambda span: span["score"] >= min_score
    )
    return when(text.rlike(recognizer.trigger), accepted).otherwise(array())


def _keyword_indicator(context: Column, keywords: Sequence[str]) -> Column:
    """Return 1 if the context contains any of the keywords (case-insensitive), otherwise 0."""
    if not keywords:
        return lit(0)
    alternation = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
    return context.rlike(rf"(?iu)\b(?:{alternation})\b").cast("int")
