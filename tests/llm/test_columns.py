"""Test that operators preserve every column they do not replace, regardless of its name."""

import pytest

from tallyloom import cli
from tallyloom.llm import queries
from tallyloom.llm.class_model import score_documents, train_class_model
from tallyloom.llm.page_diff import extract_main_text
from tallyloom.llm.substrings import remove_repeated_passages
from tallyloom.llm.tables import read_table
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import assert_same_rows


def score_by_own_model(documents):
    return score_documents(documents, train_class_model(documents, passes=0))


@pytest.mark.parametrize(
    ("operator", "table", "replaced"),
    [
        (remove_repeated_passages, "documents", ["n_words"]),
        (score_by_own_model, "documents", ["n_tokens", "score"]),
        (extract_main_text, "pages", []),
    ],
)
def test_preserves_columns_with_conflicting_names(
    spark, awkward_corpus, operator, table, replaced
):
    input_df = read_table(spark, awkward_corpus, table)
    preserved_columns = [
        input_df.columns[0],
        *(name for name in CONFLICTING_COLUMN_NAMES if name not in replaced),
    ]
    result_df = operator(input_df)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert_same_rows(
        result_df.select(preserved_columns), input_df.select(preserved_columns)
    )


def test_cli_exposes_all_ten_queries():
    assert len(list(cli.jobs([queries]))) == 10
    assert (
        cli.build_parser([queries])
        .parse_args(["shard-placement", "corpus", "--shards", "7"])
        .shards
        == 7
    )
