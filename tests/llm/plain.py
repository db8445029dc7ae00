"""Brute-force reference implementations of the operators in pure Python."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER_CASE))


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )


def windows(sequence: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def compute_contamination(
    documents: list[dict], benchmark: list[dict], width: int = 13
) -> list[dict]:
    item_ids_by_ngram = defaultdict(set)
    for item in benchmark:
        if item_words := split_normalized_words(item["text"]):
            for ngram in windows(item_words, min(width, len(item_words))):
                item_ids_by_ngram[ngram].add(item["item_id"])
    results = []
    lengths = set(map(len, item_ids_by_ngram))
    for document in documents:
        words = split_normalized_words(document["text"])
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(
                        str(item_id)
                        for item_id in item_ids_by_ngram[ngram]
                        if item_id is not None
                    )
        results.append(
            {
                "doc_id": document["doc_id"],
                "n_words": len(words),
                "n_hit": len(matched_positions),
                "n_items": len(matched_ids),
                "items_sha256": sha256(",".join(sorted(matched_ids))),
                "contaminated": bool(matched_positions)
                and 20 * len(matched_positions) >= len(words),
            }
        )
    return results


def find_repeated_passages(documents: list[dict], width: int = 50) -> list[dict]:
    min_id_by_ngram = {}
    for document in documents:
        if (doc_id := document["doc_id"]) is not None:
            for ngram in windows(split_words(document["text"]), width):
                min_id_by_ngram[ngram] = min(min_id_by_ngram.get(ngram, doc_id), doc_id)
    results = []
    for document in documents:
        doc_id, words, removed = (
            document["doc_id"],
            split_words(document["text"]),
            set(),
        )
        for start, ngram in enumerate(windows(words, width)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed.update(range(start, start + width))
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        results.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_removed": len(removed),
                "kept_sha256": sha256(kept_text),
            }
        )
    return results


def quality_measures(document: dict) -> dict:
    text = document["text"] or ""
    words = split_words(document["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    ngram_counts = Counter(windows(words, 8))
    repeated = {
        start + i
        for start, ngram in enumerate(windows(words, 8))
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return {
        "doc_id": document["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_lowercase_words(text)
    return frozenset(windows(words, min(width, len(words))) if words else ())


def links(
    documents: list[dict], width: int = 5, percent: int = 75
) -> list[tuple[int, int, float]]:
    shingle_sets = [
        (row["doc_id"], shingles(row["text"], width))
        for row in documents
        if row["doc_id"] is not None
    ]
    similar_pairs = []
    for (left_id, left_set), (right_id, right_set) in combinations(
        [entry for entry in shingle_sets if entry[1]], 2
    ):
        if 100 * min(len(left_set), len(right_set)) >= percent * max(
            len(left_set), len(right_set)
        ):
            intersection_size = len(left_set & right_set)
            union_size = len(left_set) + len(right_set) - intersection_size
            if 100 * intersection_size >= percent * union_size:
                similar_pairs.append(
                    (
                        min(left_id, right_id),
                        max(left_id, right_id),
                        intersection_size / union_size,
                    )
                )
    return similar_pairs


def near_duplicates(
    documents: list[dict], width: int = 5, percent: int = 75
) -> list[dict]:
    components = {document["doc_id"]: {document["doc_id"]} for document in documents}
    for left_id, right_id, _ in links(documents, width, percent):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        {
            "doc_id": document["doc_id"],
            "n_shingles": len(shingles(document["text"], width)),
            "component_id": min(components[document["doc_id"]]),
        }
        for document in documents
    ]


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PERSONAL_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_extract_digits(match)) <= 19
        and is_luhn_valid(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    text = text or ""
    # The naive email regex takes quadratic time on long words, so skip it for texts without an @.
    applicable_rules = {
        kind: rule for kind, rule in rules.items() if kind != "email" or "@" in text
    }
    detected_spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in applicable_rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(detected_spans, key=lambda span: span[1])


def build_span_report(document: dict, rules: dict) -> dict:
    detected_spans = spans(document["text"], rules)
    counts = {
        f"n_{kind}": sum(span[0] == kind for span in detected_spans) for kind in rules
    }
    serialized_spans = ",".join(":".join(map(str, span)) for span in detected_spans)
    return {
        "doc_id": document["doc_id"],
        **counts,
        "base_sha256": sha256(serialized_spans),
    }


def redacted(text: str | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for kind, start, end in spans(text, PERSONAL_RULES):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
