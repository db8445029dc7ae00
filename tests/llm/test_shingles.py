import random
from collections import Counter

from pyspark.sql.functions import col

from tallyloom.llm.expressions import text_bytes
from tallyloom.llm.scratch import ScratchSpace
from tallyloom.llm.shingles import Shingler
from tests.llm.corpus import create_documents_df


def test_common_word_runs_do_not_give_unrelated_texts_shared_prefix_tokens(
    spark, configure
):
    # Synthetic texts: runs of a few common words alternate with words unique to each text.
    rng = random.Random(3)
    common_words = "the of and to in is".split()
    texts = [
        " ".join(
            rng.choice(common_words) if position % 20 < 10 else f"w{n}x{position}"
            for position in range(100)
        )
        for n in range(300)
    ]
    # Use tiny batches to simulate a large corpus, where texts sharing a run are rarely in the same batch.
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    texts_df = create_documents_df(spark, enumerate(texts)).select(
        text_bytes().alias("text")
    )
    shingler = Shingler(5)
    with ScratchSpace(spark, "test") as scratch:
        sketch_col = shingler.sketch(
            col("text"), shingler.frequent(texts_df, scratch), 75
        )
        sketches = (
            texts_df.select(sketch_col.alias("sketch")).select("sketch.*").collect()
        )
    assert all(len(row.rare_prefix) == row.size // 4 + 1 for row in sketches)
    assert (
        max(Counter(token for row in sketches for token in row.rare_prefix).values())
        == 1
    )
