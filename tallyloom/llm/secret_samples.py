"""Synthetic training samples for the secret scanner, for corpora without labelled data.

Real leaked keys should not be stored in a training table, and they are not needed: a key is a random string in a
known encoding. Identifiers are built from the corpus vocabulary so that its languages are not flagged as secrets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    base64,
    broadcast,
    col,
    concat_ws,
    explode,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

SAMPLE_DOCUMENTS = 2_000
NAMES_PER_DOCUMENT = 20
GENERATED_SAMPLES = 20_000

# Words commonly used in source code identifiers, regardless of the language of the surrounding text.
PROGRAMMING_WORDS = """
    abstract access account adapter add address application array async auth backup base buffer build builder
    button cache callback change check class client column command config connection container content context
    control count create current customer data database debug default delete description device directory display
    document element enable engine environment error event exception execute export factory field file filter find
    format function get global group handler header helper host http image import index information input instance
    interface item java json key layout length library limit list listener load local logger manager mapping maximum
    memory message method minimum model module name network node number object option output package page parameter
    parse path payment policy process product project property provider public query queue read record register
    remove request resource response result retry schema search security server service session set settings size
    source start state status storage stream string system table task template test thread timeout transaction type
    update user util validate value version view window worker write
""".split()

_WORDS_PER_NAME = 3


def build_labelled_samples(
    documents: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    identifiers_per_document: int = NAMES_PER_DOCUMENT,
    num_generated: int = GENERATED_SAMPLES,
) -> DataFrame:
    """Build a deterministic training set with ``value`` and ``is_secret`` columns.

    It contains ``num_generated`` random strings, the same number of identifiers built from ``PROGRAMMING_WORDS``,
    and ``identifiers_per_document`` identifiers from each of up to ``max_documents`` texts, sampled by hash.
    Texts without words produce no samples.
    """
    seeds = documents.sparkSession.range(num_generated).select(
        xxhash64("id").alias("seed")
    )
    texts = documents.where(col("text").isNotNull()).select(
        xxhash64("text").alias("draw"), "text"
    )
    sampled_hashes = (
        texts.select("draw").distinct().orderBy("draw").limit(max_documents)
    )
    words = regexp_extract_all(
        "text", lit(r"(?<![\w+/-])[A-Za-z][a-z]{1,29}(?![\w+/-])"), 0
    )
    vocabularies = (
        texts.join(broadcast(sampled_hashes), "draw", "left_semi")
        .select("draw", words.alias("words"))
        .distinct()
    )
    identifiers = transform(
        sequence(lit(1), lit(identifiers_per_document)),
        lambda i: _random_identifier(col("words"), xxhash64("draw", i)),
    )

    corpus_identifiers = vocabularies.select(
        explode(when(size("words") > 0, identifiers)).alias("value")
    )
    code_identifiers = seeds.select(
        _random_identifier(split(lit(" ".join(PROGRAMMING_WORDS)), " "), col("seed"))
    )
    negative_samples = corpus_identifiers.union(code_identifiers).withColumn(
        "is_secret", lit(False)
    )
    return negative_samples.union(seeds.select(_random_string(col("seed")), lit(True)))


def _seeded_choice(choices: Column, seed: Column, salt: str) -> Column:
    return choices[pmod(xxhash64(seed, lit(salt)), size(choices)).cast("int")]


def _random_identifier(vocabulary: Column, seed: Column) -> Column:
    """Generate a multi-word identifier in a common naming convention, sometimes with a numeric suffix."""
    words = lower(
        concat_ws(
            " ",
            *(
                _seeded_choice(vocabulary, seed, f"word {n}")
                for n in range(_WORDS_PER_NAME)
            ),
        )
    )
    cased = _seeded_choice(
        array(words, words, initcap(words), initcap(words), upper(words)), seed, "case"
    )
    suffix = pmod(seed, _seeded_choice(lit([10, 10**4, 10**9]), seed, "digits"))
    identifier = _seeded_choice(
        array(cased, cased, cased, concat_ws(" ", cased, suffix)), seed, "number"
    )
    return replace(
        identifier,
        lit(" "),
        _seeded_choice(lit(["", "", "", "_", "_", "-", "/"]), seed, "separator"),
    )


def _random_string(seed: Column) -> Column:
    """Generate a 256-bit hash of the seed in an encoding commonly used for keys."""
    digest = sha2(seed.cast("string"), 256)
    base_64 = base64(unhex(digest))
    base_62 = translate(base_64, "+/=", "")
    encodings = (
        digest,
        upper(digest),
        base_64,
        translate(base_64, "+/", "-_"),
        base_62,
    )
    return _seeded_choice(
        array(*encodings, upper(base_62), lower(base_62)), seed, "encoding"
    )
