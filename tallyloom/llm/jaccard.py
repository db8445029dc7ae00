"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because the bitmaps of its upper nodes saturate. The corpus is
therefore first split into candidate groups, each with its own tree, without losing any matching pair:

1. Identical texts are deduplicated. Texts of similar size that share a prefix token form a group. Groups with the same
   first member are merged, so that near-duplicates are compared a few times rather than once per token.
2. Each group's tree of small hashed bitmaps is self-joined. Pairs that cannot be pruned remain in the same group.
3. Only those candidates are read again. Their trees use exact bitmaps, so the remaining pairs are true matches.

A group too large for one task is split into blocks, and each task joins a block's tree with itself or with one other
(a tile). Such a group is first connected through overlapping blocks, in linear time. Only the members left outside
its largest component are then compared with every block.

A text is shuffled once per group or tile that contains it, which can total many times the corpus size. Each such step
therefore runs in passes over a subset of its keys, and one pass's shuffle files are freed before the next begins.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyloom.llm.batches import map_groups
from tallyloom.llm.components import connected_components
from tallyloom.llm.expressions import text_bytes, text_digest
from tallyloom.llm.scratch import ScratchSpace
from tallyloom.llm.shingles import Shingler
from tallyloom.llm.signature_tree import (
    Node,
    TreeJoin,
    build_exact_leaves,
    build_hashed_leaf,
    max_overlap,
)
from tallyloom.operators.lookup import screened_by

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BLOCK_BYTES = 2 * 1024 * 1024

# A pass shuffles about this many bytes per shingle in the corpus. A step below the minimum is not worth splitting.
PASS_BYTES_PER_TOKEN = 1.5
MIN_PASS_BYTES = 128 * 1024 * 1024

# Fixed overhead per member on top of its signature, which also bounds the number of members in a block.
_MEMBER_BYTES = 4096
_HASHED_BYTES_PER_TOKEN = 1
_EXACT_BYTES_PER_TOKEN = 8
_POSTING_BYTES, _ROW_BYTES = 20, 64
_TILE_KEYS = ("group", "row", "column")
_MEMBERS_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "member": pa.int64(),
        "digest": pa.binary(),
        "size": pa.int64(),
    }
)
_STAR_EDGES_SCHEMA = pa.schema({"label": pa.int64(), "component": pa.int64()})
_LINKS_SCHEMA = pa.schema(
    {"doc_a": pa.int64(), "doc_b": pa.int64(), "similarity": pa.float64()}
)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` (smallest id with the same text) per row.

    A text's shingle set holds its distinct n-grams of ``shingle_width`` words, with ASCII letters lowercased; a shorter
    text is one shingle. Two documents match when their sets have a Jaccard similarity of at least ``percent``.
    ``component_id`` is the smallest id in the document's connected component of matches.

    Null and empty texts have no shingles and never match. Rows with a null id never match either, and get a null
    component. Rows that share an id are treated as one document, with the matches of all its texts. Other columns
    are ignored, and empty input produces empty output.
    """
    with ScratchSpace(documents.sparkSession, "jaccard_steps") as scratch:
        candidates = _CandidateGroups(
            documents, Shingler(shingle_width), percent, block_bytes, scratch
        )
        canonical_ids_df = candidates.texts.select(
            "digest", col("member").alias("copy_of")
        )
        docs_df = (
            candidates.sketches.select("doc_id", "digest", "size")
            .join(canonical_ids_df, "digest", "left")
            .drop("digest")
        )
        components_df = candidates.components(
            docs_df.select("doc_id", "copy_of")
        ).withColumnRenamed("member", "doc_id")
        result_df = docs_df.join(components_df, "doc_id", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
            coalesce("copy_of", "doc_id").alias("copy_of"),
        )
        return ScratchSpace(documents.sparkSession, "jaccard").keep(result_df, "groups")


def find_similar_pairs(
    documents: DataFrame,
    shingle_width: int = SHINGLE_WORDS,
    percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_a``, ``doc_b`` and ``similarity`` for every matching pair of distinct texts.

    Matches are defined as in ``find_near_duplicate_groups``. Each text is identified by its smallest document id.
    The number of pairs is quadratic in the size of a near-duplicate group.
    """
    with ScratchSpace(documents.sparkSession, "jaccard_steps") as scratch:
        candidates = _CandidateGroups(
            documents, Shingler(shingle_width), percent, block_bytes, scratch
        )
        return ScratchSpace(documents.sparkSession, "jaccard").keep(
            candidates.all_links(), "pairs"
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``.

    Rows that share that id are deduplicated by text. All rows with a null id are kept. Columns are unchanged.
    """
    groups_df = (
        find_near_duplicate_groups(documents, shingle_width, percent)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = col("doc_id") == col("component_id")
    affected_df = ScratchSpace(documents.sparkSession, "duplicates").keep(
        groups_df.where(~is_canonical | (col("count") > 1)), "ids"
    )
    # The set of affected ids grows with the corpus, so avoid a broadcast join.
    unaffected_df = documents.join(
        affected_df.hint("shuffle_hash"),
        documents["doc_id"] == affected_df["doc_id"],
        "left_anti",
    )
    if affected_df.where(is_canonical).isEmpty():
        return unaffected_df
    duplicate_id_df = documents.join(
        affected_df.where(is_canonical),
        documents["doc_id"] == affected_df["doc_id"],
        "left_semi",
    )
    canonical_row = min_by(struct("*"), xxhash64(to_json(struct("*")))).alias("row")
    return unaffected_df.union(
        duplicate_id_df.groupBy("doc_id", text_digest())
        .agg(canonical_row)
        .select("row.*")
    )


class _CandidateGroups:
    """Groups of distinct texts that remain after hashed-bitmap pruning, and the shingle sets of their members."""

    def __init__(
        self,
        documents: DataFrame,
        shingler: Shingler,
        percent: int,
        block_bytes: int,
        scratch: ScratchSpace,
    ):
        if shingler.width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
            )
        self._percent = percent
        self._block_bytes = block_bytes
        self._scratch = scratch
        docs_df = documents.select(
            col("doc_id").cast("long"),
            text_digest().alias("digest"),
            text_bytes().alias("text"),
        )

        sketch = shingler.sketch(
            col("text"), shingler.frequent(docs_df, scratch), percent
        )
        sketches_df = docs_df.select("doc_id", "digest", sketch.alias("sketch")).select(
            "doc_id", "digest", "sketch.*"
        )
        self.sketches = scratch.keep(sketches_df, "sketches")
        valid_df = self.sketches.where(col("doc_id").isNotNull() & (col("size") > 0))
        self._pass_bytes = max(
            MIN_PASS_BYTES, int(PASS_BYTES_PER_TOKEN * _total(valid_df, col("size")))
        )
        agg_exprs = F.min("doc_id").alias("member"), first("bitmap").alias("bitmap")
        self.texts = scratch.keep(
            valid_df.groupBy("digest", "size").agg(*agg_exprs), "texts"
        )

        candidates_df = scratch.keep(
            self._refined(self._prefix_groups(valid_df)), "suspects"
        )
        self._members = self._with_block_count(candidates_df, _EXACT_BYTES_PER_TOKEN)
        tokens = shingler.packed_set(col("text")).alias("tokens")
        self._sets = scratch.keep(
            _get_member_texts(candidates_df, docs_df).select("digest", tokens), "sets"
        )

    def components(self, known_edges_df: DataFrame) -> DataFrame:
        """Run ``connected_components`` over ``known_edges_df`` and all matching pairs of texts."""
        block_ids = array(
            *(pmod(xxhash64("digest", lit(salt)), "blocks") for salt in range(2))
        )
        replicated_df = self._members.withColumn(
            "row", explode(array_distinct(block_ids))
        )
        tiles_df = replicated_df.withColumns(
            {"column": col("row"), "block": col("row"), "label": col("member")}
        )
        components_df = connected_components(
            known_edges_df.union(self._stars(tiles_df, self._sets)), self._scratch
        )

        multi_block_df = self._members.where(col("blocks") > 1)
        if multi_block_df.isEmpty():
            return components_df
        labelled_df = multi_block_df.join(components_df, "member", "left").withColumn(
            "label", coalesce("component", "member")
        )
        labelled_df = self._scratch.keep(labelled_df, "labelled")
        missed_edges_df = self._stars(
            self._tiles_of_strays(labelled_df),
            screened_by(self._sets, labelled_df.select("digest")),
        )
        merged_df = connected_components(missed_edges_df, self._scratch)
        relabelled_df = components_df.join(
            merged_df.toDF("component", "merged"), "component", "left"
        )
        return relabelled_df.select(
            "member", coalesce("merged", "component").alias("component")
        ).union(merged_df)

    def all_links(self) -> DataFrame:
        block = pmod(xxhash64("digest"), "blocks")
        tiles_df = _replicate_to_tiles(
            self._members.withColumn("label", col("member")),
            block,
            col("blocks"),
            col("blocks"),
        )
        pairs_df = self._traversed(
            tiles_df, self._sets, _score_tile_pairs, _LINKS_SCHEMA
        )
        return pairs_df.where(col("doc_a") < col("doc_b")).distinct()

    def _prefix_groups(self, sketches_df: DataFrame) -> DataFrame:
        """Group texts by prefix filtering, so that every matching pair shares at least one group.

        That group comes from the pair's first common token. A token's position in a text's prefix therefore bounds the
        size of the texts it can match, and each token's posting list splits into runs of compatible sizes.
        Frequent tokens bypass the window functions, since they map directly to a group.
        """
        text_hash = xxhash64("digest").alias("handle")
        postings_df = sketches_df.select(text_hash, "size", "rare_prefix").select(
            "handle", "size", posexplode("rare_prefix")
        )
        max_match_size = expr(
            f"(size - pos) * {100 + self._percent} div {self._percent} - size"
        )
        size_window = Window.partitionBy("token").orderBy("size", "handle")
        prev_max_match_size = coalesce(
            F.max(max_match_size).over(
                size_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        )
        run_min_size = F.max("opening").over(
            size_window.rowsBetween(Window.unboundedPreceding, 0)
        )

        def assign_groups(bucket_df: DataFrame) -> DataFrame:
            size_runs_df = (
                _group_shared_postings(bucket_df, "token")
                .withColumn(
                    "opening", when(col("size") > prev_max_match_size, col("size"))
                )
                .withColumn("smallest", run_min_size)
                .where(max_match_size >= col("smallest"))
            )
            return _group_shared_postings(size_runs_df, "token", "smallest").select(
                "handle", "group"
            )

        shuffle_bytes = (
            _total(sketches_df, expr(f"size * {100 - self._percent} div 100 + 1"))
            * _POSTING_BYTES
        )
        rare_groups_df = self._in_passes(
            assign_groups,
            postings_df.withColumnRenamed("col", "token"),
            ["token"],
            shuffle_bytes,
        )
        memberships_df = rare_groups_df.union(
            sketches_df.select(text_hash, explode("hubs"))
        ).distinct()
        members_df = memberships_df.join(
            self.texts.select(text_hash, "member", "digest", "size"), "handle"
        )
        return self._scratch.keep(
            members_df.select(*_MEMBERS_SCHEMA.names), "prefix_groups"
        )

    def _refined(self, members_df: DataFrame) -> DataFrame:
        """Split each group that fits in one task into connected components, using its hashed bitmaps."""

        def split_groups(bucket_df: DataFrame) -> DataFrame:
            joined_df = bucket_df.join(self.texts.select("digest", "bitmap"), "digest")
            signatures_df = joined_df.select(
                "group",
                "member",
                "digest",
                xxhash64("digest").alias("label"),
                "size",
                "bitmap",
            )
            return map_groups(
                signatures_df,
                1,
                partial(_split_into_components, percent=self._percent),
                _MEMBERS_SCHEMA,
            )

        sized_df = self._with_block_count(members_df, _HASHED_BYTES_PER_TOKEN)
        shuffle_bytes = _total(
            members_df, col("size") * _HASHED_BYTES_PER_TOKEN + _ROW_BYTES
        )
        multi_block_df = sized_df.where(col("blocks") > 1).select(
            *_MEMBERS_SCHEMA.names
        )
        return (
            self._in_passes(
                split_groups,
                sized_df.where(col("blocks") == 1),
                ["group"],
                shuffle_bytes,
            )
            .union(multi_block_df)
            .distinct()
        )

    def _with_block_count(
        self, members_df: DataFrame, bytes_per_token: int
    ) -> DataFrame:
        """Drop singleton groups and add the number of ``blocks`` that each member's group needs."""
        num_blocks = self._blocks(_estimate_bytes(bytes_per_token)).alias("blocks")
        group_sizes_df = members_df.groupBy("group").agg(
            count("*").alias("n"), num_blocks
        )
        return members_df.join(
            self._scratch.keep(
                group_sizes_df.where(col("n") > 1).drop("n"), "group_sizes"
            ),
            "group",
        )

    def _blocks(self, weight: Column) -> Column:
        return ceil(weight / self._block_bytes)

    def _tiles_of_strays(self, labelled_df: DataFrame) -> DataFrame:
        """Build tiles that cover every pair of a group's members, except pairs within its largest component."""
        component_sizes_df = labelled_df.groupBy("group", "label").agg(
            _estimate_bytes(_EXACT_BYTES_PER_TOKEN).alias("weight")
        )
        block_counts_df = component_sizes_df.groupBy("group").agg(
            max_by("label", "weight").alias("largest"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("open"),
            self._blocks(F.max("weight")).alias("closed"),
        )
        members_df = labelled_df.join(
            self._scratch.keep(block_counts_df.where(col("open") > 0), "stray_blocks"),
            "group",
        )
        is_outside_largest = col("label") != col("largest")
        text_hash = xxhash64("digest")
        block = when(is_outside_largest, pmod(text_hash, "open")).otherwise(
            col("open") + pmod(text_hash, "closed")
        )
        return _replicate_to_tiles(
            members_df, block, col("open"), col("open") + col("closed")
        )

    def _stars(self, tiles_df: DataFrame, shingle_sets_df: DataFrame) -> DataFrame:
        return self._traversed(
            tiles_df, shingle_sets_df, _find_tile_star_edges, _STAR_EDGES_SCHEMA
        )

    def _traversed(
        self,
        tiles_df: DataFrame,
        shingle_sets_df: DataFrame,
        tile_fn: Callable,
        schema: pa.Schema,
    ) -> DataFrame:
        def process_tiles(bucket_df: DataFrame) -> DataFrame:
            return map_groups(
                _join_shingle_sets(bucket_df, shingle_sets_df),
                len(_TILE_KEYS),
                partial(tile_fn, percent=self._percent),
                schema,
            )

        shuffle_bytes = _total(
            tiles_df, col("size") * _EXACT_BYTES_PER_TOKEN + _ROW_BYTES
        )
        return self._in_passes(process_tiles, tiles_df, _TILE_KEYS, shuffle_bytes)

    def _in_passes(
        self,
        transform: Callable[[DataFrame], DataFrame],
        rows: DataFrame,
        keys: Sequence[str],
        shuffle_bytes: int,
    ) -> DataFrame:
        """Apply ``transform`` to ``rows`` one hash bucket at a time, to limit the shuffle size of each pass.

        ``shuffle_bytes`` estimates the total shuffle size. ``transform`` must only combine rows with equal ``keys``.
        """
        num_passes = -(-shuffle_bytes // self._pass_bytes)
        if num_passes <= 1:
            return transform(rows)
        bucket = pmod(xxhash64(*keys), num_passes)
        return reduce(
            DataFrame.union,
            (
                self._scratch.keep(transform(rows.where(bucket == i)), "pass")
                for i in range(num_passes)
            ),
        )


def _total(rows: DataFrame, amount: Column) -> int:
    return rows.agg(F.sum(amount)).first()[0] or 0


def _get_member_texts(members_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Return one row per member text.

    The prefilter drops most other rows before the shuffle, but it saturates as the number of members grows.
    """
    member_keys_df = members_df.select(col("member").alias("doc_id"), "digest")
    prefiltered_df = screened_by(rows, member_keys_df.select("doc_id"))
    return prefiltered_df.join(
        member_keys_df.hint("shuffle_hash"), ["doc_id", "digest"], "left_semi"
    ).distinct()


def _split_into_components(group: list[tuple], percent: int) -> Iterator[tuple]:
    """Return the members that have a candidate match, regrouped by the smallest label in their component."""
    join = TreeJoin(percent, spanning=True)
    leaves = [
        build_hashed_leaf((member, digest), *signature)
        for _, member, digest, *signature in group
    ]
    matched_leaves = {
        leaf.item: leaf for pair in join.pairs_within(leaves) for leaf in pair
    }
    return (
        (join.component(leaf.label), *leaf.item, leaf.smallest)
        for leaf in matched_leaves.values()
    )


def _join_shingle_sets(tiles_df: DataFrame, shingle_sets_df: DataFrame) -> DataFrame:
    return tiles_df.join(shingle_sets_df, "digest").select(
        *_TILE_KEYS, "block", "member", "label", "tokens"
    )


def _find_tile_pairs(tile: list[tuple], join: TreeJoin) -> Iterator[tuple[Node, Node]]:
    """Return a tile's matching pairs: within one block if ``row`` equals ``column``, otherwise between the two."""
    _, row, column = tile[0][:3]
    blocks, members, labels, packed_sets = list(zip(*tile))[3:]
    leaves = build_exact_leaves(
        members, labels, [np.frombuffer(tokens, np.int64) for tokens in packed_sets]
    )
    sides = (
        [leaf for leaf, block in zip(leaves, blocks) if block == side]
        for side in (row, column)
    )
    return join.pairs_within(leaves) if row == column else join.pairs_between(*sides)


def _find_tile_star_edges(tile: list[tuple], percent: int) -> Iterator[tuple]:
    """Return an edge from each matched label to the smallest label in its connected component within the tile."""
    join = TreeJoin(percent, spanning=True)
    matched_labels = {
        leaf.label for pair in _find_tile_pairs(tile, join) for leaf in pair
    }
    return ((label, join.component(label)) for label in matched_labels)


def _score_tile_pairs(tile: list[tuple], percent: int) -> Iterator[tuple]:
    for left, right in _find_tile_pairs(tile, TreeJoin(percent, spanning=False)):
        overlap = max_overlap(left, right)
        yield *sorted((left.item, right.item)), overlap / (
            left.smallest + right.smallest - overlap
        )


def _estimate_bytes(bytes_per_token: int) -> Column:
    return F.sum(col("size") * bytes_per_token + _MEMBER_BYTES)


def _group_shared_postings(postings_df: DataFrame, *keys: str) -> DataFrame:
    """Keep postings whose keys occur in multiple texts, setting ``group`` to the minimum ``handle`` per key."""
    key_window = Window.partitionBy(*keys)
    bounds_df = postings_df.withColumns(
        {
            "group": F.min("handle").over(key_window),
            "last": F.max("handle").over(key_window),
        }
    )
    return bounds_df.where(col("group") != col("last")).drop("last")


def _replicate_to_tiles(
    members_df: DataFrame, block: Column, num_active_blocks: Column, num_blocks: Column
) -> DataFrame:
    """Replicate each member to every block pair with its own block and any of the first ``num_active_blocks``."""
    num_partners = when(col("block") < num_active_blocks, num_blocks).otherwise(
        num_active_blocks
    )
    paired_df = members_df.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    )
    return paired_df.withColumns(
        {"row": least("block", "partner"), "column": greatest("block", "partner")}
    )
