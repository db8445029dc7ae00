"""Small test corpora. All texts, people, accounts and keys are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    component_id count digest findings group host id ids kept key lines matches n_tokens n_words offsets owner page_key
    partial path place positions record rest row row_key row_no score shard shared size slot spans trusted word
""".split()
FILES_PER_TABLE = 3


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate synthetic words. Sequences from different seeds are unlikely to share a 5-gram."""
    rng = random.Random(str(seed))
    syllables = "an el in on ur ta ri mo ke su".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def apply_random_edits(words: Sequence[str], seed: object, num_edits: int) -> str:
    rng, words = random.Random(str(seed)), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] += "n"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table("documents", rows).select(["doc_id", "text"])
    )


def create_table_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows))


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_corpus(
    folder: Path, extra_columns: Sequence[str] = (), **tables: Sequence[tuple]
) -> str:
    """Write each table as multiple Parquet part files. Columns omitted from a row are null."""
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir()
        for file_no in range(FILES_PER_TABLE):
            table = _to_arrow_table(
                name, tables.get(name, [])[file_no::FILES_PER_TABLE]
            )
            for column in extra_columns:
                table = table.append_column(
                    column, pa.array([f"own {column}"] * len(table), pa.string())
                )
            pq.write_table(
                table, folder / f"{name}.parquet" / f"part-{file_no}.parquet"
            )
    return str(folder)


def write_edge_case_corpus(folder: Path) -> str:
    question = generate_text("question", 30)
    passage = generate_text("passage", 70)
    original_words = generate_words("original", 200)
    clean_texts = [generate_text(n, 40 + 7 * n) for n in range(30)]
    texts = [
        *clean_texts,
        None,
        None,
        "",
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "ONE",
        "one two\tthree",
        "One  Two three ",
        "﻿École 𝒳😀 İstanbul no break\x85 \x00 \x1c▁ x@y.zz 😀 1.2.3.4",
        "la " * 400,
        "la " * 60,
        "same line\nsame line\n \n \nsame line\r\n" + clean_texts[0],
        clean_texts[1],
        clean_texts[1].upper(),
        "*** ".join(generate_words("junk", 300)),
        " ".join(original_words),
        *(apply_random_edits(original_words, n, n) for n in range(1, 10)),
        f"{generate_text('left', 33)} {passage}",
        f"{passage}\n{generate_text('right', 12)}",
        f"{generate_text('twice', 9)} {passage} and {passage}",
        f"{generate_text('host', 100)} {question.title()}, {generate_text('rest', 50)}",
        f"{generate_text('diluted', 900)} {' '.join(question.split()[5:20])}",
        f"{generate_text('short item', 25)} What's two-plus-two?",
        f"{generate_text('contact', 30)} mail a.b@example.com.c@example.org or call +1 (202) 555-0143 from 10.0.0.256",
        f"{generate_text('card', 30)} 4111 1111 1111 1111, 4111111111111112 and 192.0.2.1.5.6.7.8",
        f"{generate_text('keys', 30)} API_KEY = \"{'0123456789abcdef' * 2}\" token:short AKIA{'Z' * 11} AKIA{'Z' * 12}",
        f"{generate_text('long', 60_000)} {passage} {question} end@example.com",
        "x" * 300_000,
        "1 " * 30_000 + "a." * 30_000,
    ]
    documents = [
        (10 * n - 50, text, None if n % 7 else "en") for n, text in enumerate(texts)
    ]
    documents += [
        documents[3],
        documents[3],
        (None, clean_texts[4]),
        (None, clean_texts[4]),
        (None, None),
    ]
    documents += [
        (documents[5][0], generate_text("same id", 80)),
        (2**63 - 1, clean_texts[6]),
        (-(2**63), clean_texts[7]),
    ]

    labels = [(doc_id, 1, 0) for doc_id, *_ in documents[:30]]
    labels += [
        labels[0],
        (None, 1, 0),
        (7, 1, 0),
        (250, 1, None),
        (400, 0, 0),
        (410, None, None),
    ]
    benchmark = [
        (2, question),
        (10, question),
        (2, question),
        (3, "what s two plus two"),
        (4, None),
        (5, "?!"),
    ]
    benchmark += [(None, clean_texts[9]), (6, "la " * 20)]
    render_page = "<nav>Home</nav><article><p>{}</p></article>".format
    pages = [
        (n, f"https://example.com/{n}", render_page(text))
        for n, text in enumerate(texts)
    ]
    pages += [
        pages[0],
        (None, None, render_page("no address")),
        (0, "", ""),
        (1, "https://example.com/1", None),
    ]
    return write_corpus(
        folder,
        CONFLICTING_COLUMN_NAMES,
        documents=documents,
        labels=labels,
        benchmark=benchmark,
        pages=pages,
    )


def _to_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows], pa.schema(SCHEMAS[name])
    )
