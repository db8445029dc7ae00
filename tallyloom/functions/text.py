"""Column expressions that normalize order keys and extract brands from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    isnull,
    lit,
    lower,
    overlay,
    regexp_extract,
    replace,
    substring,
    upper,
    when,
)

# Fallback brands for a null product name and for a name that contains no words.
MISSING_NAME_BRAND = "Necunoscut"
UNRECOGNIZED_BRAND = "Brand Necunoscut"

# The UTF-8 bytes of the Unicode replacement character, incorrectly decoded as Latin-1.
_MOJIBAKE = "ï¿½"

_BRAND_CHARACTERS = "A-Za-z0-9&"
_BRAND_AFTER_BY = rf"(?U)(?:^|[^\p{{L}}\p{{N}}_])[bB][yY]\s++([{_BRAND_CHARACTERS}]+)"
_FIRST_WORD_OR_AMPERSAND_PAIR = (
    r"(?U)(?<!\S)([^\sA-Za-z]*+[A-Za-z]\S*+)(?:\s++&\s++(\S+))?"
)
_WITHOUT_EDGE_PUNCTUATION = rf"[{_BRAND_CHARACTERS}](?:.*[{_BRAND_CHARACTERS}])?"
_EDGE_WHITESPACE = r"(?U)^\s++|(?<!\s)\s++\z"


def strip_whitespace(column: str) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    # Fast path: nearly all keys start and end with a visible ASCII character and can skip the regex.
    edge_codes = (f"ascii({column})", f"ascii(substring({column}, -1))")
    is_trimmed = " AND ".join(f"{code} > 32 AND {code} < 127" for code in edge_codes)
    return expr(
        f"if({is_trimmed}, {column}, regexp_replace({column}, r'{_EDGE_WHITESPACE}', ''))"
    )


def extract_brand(product_name: str) -> Column:
    """Infer the brand from a product name.

    ``Desk Lamp by LUMO`` returns ``Lumo``. Without a "by", the brand is the first word containing an ASCII
    letter (``12 (ACME) Clips`` returns ``Acme``). If an ampersand follows, the next word is included too
    (``Stone & WOOD, Shelf`` returns ``Stone & Wood``).
    """
    cleaned_name = replace(product_name, lit(_MOJIBAKE), lit(" "))
    explicit_brand = regexp_extract(cleaned_name, _BRAND_AFTER_BY, 1)
    first_word = regexp_extract(cleaned_name, _FIRST_WORD_OR_AMPERSAND_PAIR, 1)
    second_word = regexp_extract(cleaned_name, _FIRST_WORD_OR_AMPERSAND_PAIR, 2)
    return (
        when(isnull(product_name), MISSING_NAME_BRAND)
        .when(explicit_brand != "", _normalize_brand(explicit_brand))
        .when(first_word == "", UNRECOGNIZED_BRAND)
        .when(second_word == "", _normalize_brand(first_word))
        .otherwise(
            concat_ws(
                " & ", _normalize_brand(first_word), _normalize_brand(second_word)
            )
        )
    )


def _normalize_brand(word: Column) -> Column:
    stripped = regexp_extract(word, _WITHOUT_EDGE_PUNCTUATION, 0)
    return overlay(lower(stripped), upper(substring(stripped, 1, 1)), 1)
