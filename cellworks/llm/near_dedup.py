"""Near-duplicate document detection using a multi-index Hamming join on MinHash signatures.

The search covers every pair of signatures within the index's maximum distance, without
enumerating all pairs in a large group of near-duplicates:

1. Deduplicate identical shingle sets, keeping one representative document per set.
2. Compare each document with the closest leaders (minimum ids) of its index buckets.
3. Split buckets that still span multiple groups into tiles, and compare all cross-group
   signature pairs in each tile. The number of candidates is not capped.
4. Verify the texts of candidate pairs block by block, returning only spanning forest edges.

Every edge is verified against the Jaccard similarity of the full shingle sets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellworks.llm.batches import select_id_and_text
from cellworks.llm.minhash import HammingIndex
from cellworks.llm.near_matcher import (
    EDGE_SCHEMA,
    BLOCK_PAIR_SCHEMA,
    POSTING_SCHEMA,
    SKETCH_SCHEMA,
    MinHashMatcher,
)
from cellworks.llm.row_masks import prefilter_by_keys
from cellworks.operators.links import connected_components
from cellworks.plans.joins import lookup_join
from cellworks.plans.ranking import top_k_per_group
from cellworks.plans.sizing import (
    SizedFrame,
    checkpoint_sized,
    shuffle_partitions,
    ensure_parallelism,
)
from cellworks.plans.skew import HotKeys
from cellworks.plans.tiles import (
    TILE,
    block_count,
    replicate_to_tiles,
    assign_partner_tile,
)
from cellworks.plans.workspace import Workspace, reduced_broadcast_limit, workspace

SHINGLE_WORDS = 5
MIN_JACCARD_SIMILARITY = 0.8
MAX_LEADER_ATTEMPTS = 2
BLOCK_ROWS = 256
BLOCK_SHINGLES = 1 << 19


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = MIN_JACCARD_SIMILARITY,
    index: HammingIndex | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    Two documents match if the Jaccard similarity of their word shingles is at least
    ``similarity``. The default index misses one in 10,000 pairs exactly at the threshold, and far
    fewer above it. ``component_id`` is the minimum id in the connected component and identifies
    the document that is kept.

    Texts are not truncated. Null or blank texts have no shingles and never match. Rows with a null
    id never match either; they are kept and have a null component. Rows with the same id,
    including duplicate rows, share a component. Other columns are ignored, and empty input
    produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("A shingle must hold at least one word")
    index = index or HammingIndex.for_similarity(similarity)
    matcher = MinHashMatcher(
        shingle_words, Fraction(similarity).limit_denominator(), index
    )
    texts = select_id_and_text(docs).withColumn("text", F.col("text").cast("binary"))
    with workspace(docs.sparkSession) as ws:
        sketches = ws.save(
            ensure_parallelism(texts).mapInArrow(matcher.sketch, SKETCH_SCHEMA)
        ).frame
        groups = _NearDuplicateSearch(matcher, block_rows, sketches, texts, ws).groups()
        shingle_counts = sketches.select("doc_id", "n_shingles")
        component_id = F.coalesce("low", "doc_id")
        return checkpoint_sized(
            lookup_join(
                shingle_counts, _key_by_member(groups), ["doc_id"], "left"
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        ).frame


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = MIN_JACCARD_SIMILARITY,
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``find_near_duplicates``, with all columns unchanged."""
    dedup_results = find_near_duplicates(docs, shingle_words, similarity)
    duplicate_ids = checkpoint_sized(
        dedup_results.where(~F.col("kept")).select("doc_id")
    )
    with reduced_broadcast_limit(docs.sparkSession):
        duplicates = duplicate_ids.join_side()
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


class _NearDuplicateSearch:
    """Search state for one corpus: its index and the texts that share a bucket or shingle set."""

    def __init__(
        self,
        matcher: MinHashMatcher,
        block_rows: int,
        sketches: DataFrame,
        texts: DataFrame,
        ws: Workspace,
    ):
        self._matcher = matcher
        self._block_rows = block_rows
        self._save = ws.save
        self._tasks = shuffle_partitions(texts.sparkSession)
        self._signatures, self._copies = self._distinct_sets(sketches)
        self._members = ws.save(self._bucket_members()).frame
        duplicate_ids = self._copies.select(F.explode(F.array("low", "high")))
        candidate_ids = ws.save(
            self._members.select("doc_id").union(duplicate_ids).distinct()
        )
        prefiltered = prefilter_by_keys(texts, candidate_ids, ws, "doc_id")
        self._texts = ws.save(
            prefiltered.join(candidate_ids.join_side(), "doc_id", "left_semi")
        )

    def groups(self) -> SizedFrame:
        """Map each matched document (``high``) to the minimum id in its group (``low``)."""
        groups = connected_components(self._confirm(self._first_tries()).frame)
        unresolved = self._unsettled_members(groups)
        if (
            unresolved.rows
            and (edges := self._confirm(self._open_meetings(unresolved.frame))).rows
        ):
            return connected_components(edges.frame.unionByName(groups.frame))
        return groups

    def _distinct_sets(self, sketches: DataFrame) -> tuple[SizedFrame, DataFrame]:
        """Return one document and signature per shingle set, and edges to its duplicates."""
        valid_sketches = sketches.where(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        distinct_sets = self._save(
            valid_sketches.groupBy("set_digest", "n_shingles", "signature").agg(
                F.min("doc_id").alias("low"), F.count("*").alias("holders")
            )
        )
        duplicate_sets = distinct_sets.where(F.col("holders") > 1).select(
            "set_digest", "low"
        )
        doc_digests = valid_sketches.select("set_digest", F.col("doc_id").alias("high"))
        duplicate_pairs = lookup_join(
            doc_digests, duplicate_sets, ["set_digest"]
        ).where(F.col("low") != F.col("high"))
        signatures = distinct_sets.select(
            F.col("low").alias("doc_id"), "n_shingles", "signature"
        )
        return signatures, duplicate_pairs.select("low", "high")

    def _bucket_members(self) -> DataFrame:
        """Return ``(key, doc_id, leader)`` for shared buckets; ``leader`` is the minimum id."""
        repartitioned = self._signatures.frame.repartition(self._tasks, "doc_id")
        postings = repartitioned.mapInArrow(self._matcher.post, POSTING_SCHEMA)

        def with_leader(df: DataFrame) -> DataFrame:
            window = Window.partitionBy("key")
            id_bounds = {
                "leader": F.min("doc_id").over(window),
                "last": F.max("doc_id").over(window),
            }
            return (
                df.withColumns(id_bounds)
                .where(F.col("leader") != F.col("last"))
                .drop("last")
            )

        hot_keys = HotKeys(postings, ["key"])
        if not hot_keys:
            return with_leader(postings)
        hot_postings, other_postings = hot_keys.split(postings)
        leaders = self._save(
            hot_postings.groupBy("key").agg(F.min("doc_id").alias("leader"))
        )
        return with_leader(other_postings).unionByName(
            lookup_join(hot_postings, leaders, ["key"])
        )

    def _first_tries(self) -> DataFrame:
        """Build the initial candidate pairs, one per tile.

        Each duplicate is paired with the representative of its shingle set, and each
        representative with its closest bucket leaders.
        """
        non_leaders = self._members.where(F.col("doc_id") != F.col("leader")).select(
            "leader", "doc_id"
        )
        pairs = self._save(non_leaders.toDF("low", "high").distinct()).frame
        for side in ("low", "high"):
            signature_cols = (
                F.col("doc_id").alias(side),
                F.col("signature").alias(f"{side}_signature"),
            )
            pairs = lookup_join(pairs, self._signatures.select(*signature_cols), [side])
        distance = F.arrow_udf(self._matcher.distances, "int")(
            "low_signature", "high_signature"
        )
        pair_distances = pairs.select("low", "high", distance.alias("distance"))
        closest = top_k_per_group(
            pair_distances, ["high"], ["distance", "low"], MAX_LEADER_ATTEMPTS, "rank"
        )
        close_pairs = closest.where(
            F.col("distance") <= self._matcher.index.max_distance
        )
        candidate_pairs = (
            close_pairs.select("low", "high").union(self._copies).toDF(*TILE)
        )
        tile_rows = candidate_pairs.withColumn("doc_id", F.explode(F.array(*TILE)))
        return tile_rows.withColumns(
            {"block": F.col("doc_id"), "group": F.col("doc_id")}
        )

    def _confirm(self, candidates: DataFrame) -> SizedFrame:
        """Verify tiled ``(doc_id, group, block)`` candidates and return edges between groups."""
        return self._save(
            lookup_join(self._save(candidates).frame, self._texts, ["doc_id"])
            .repartition(self._tasks, *TILE)
            .sortWithinPartitions(*TILE)
            .mapInArrow(self._matcher.confirm, EDGE_SCHEMA)
        )

    def _unsettled_members(self, groups: SizedFrame) -> SizedFrame:
        """Return the members of multi-group buckets, with the size of the largest group."""
        members = lookup_join(
            self._members.drop("leader"), _key_by_member(groups), ["doc_id"], "left"
        )
        members = members.select(
            "key", "doc_id", F.coalesce("low", "doc_id").alias("group")
        )
        members = self._save(members).frame
        bucket_stats = self._save(
            members.groupBy("key", "group")
            .count()
            .groupBy("key")
            .agg(
                F.max_by("group", "count").alias("largest"),
                F.max("count").alias("insiders"),
                F.sum("count").alias("size"),
            )
            .where(F.col("size") > F.col("insiders"))
        )
        return self._save(lookup_join(members, bucket_stats, ["key"]))

    def _open_meetings(self, unresolved: DataFrame) -> DataFrame:
        """Build text block pairs that cover all cross-group pairs with close signatures.

        In a multi-block bucket, the largest group gets dedicated blocks that are never compared
        with each other. The cost therefore scales with the number of documents outside that
        group, rather than quadratically with its size.
        """
        documents = self._in_text_blocks(unresolved)
        n_largest_blocks = block_count(F.col("insiders"), self._block_rows)
        n_other_blocks = block_count(
            F.col("size") - F.col("insiders"), self._block_rows
        )
        is_small = F.col("size") <= self._block_rows
        in_largest = F.col("group") == F.col("largest")
        block = (
            F.when(is_small, 0)
            .when(in_largest, n_other_blocks + _assign_block(n_largest_blocks))
            .otherwise(_assign_block(n_other_blocks))
        )
        n_partners = F.when(is_small | in_largest, n_other_blocks).otherwise(
            n_other_blocks + n_largest_blocks
        )
        with_signature = unresolved.join(documents.join_side().drop("group"), "doc_id")
        candidates = (
            replicate_to_tiles(with_signature, block, n_partners)
            .select("key", *TILE, "block", "doc_id", "group", "signature", "text_block")
            .repartition(self._tasks, "key", *TILE)
            .sortWithinPartitions("key", *TILE)
            .mapInArrow(self._matcher.arrange_meetings, BLOCK_PAIR_SCHEMA)
            .groupBy("block", "partner")
            .agg(
                F.explode(F.array_distinct(F.flatten(F.collect_set("doc_ids")))).alias(
                    "doc_id"
                )
            )
        )
        with_group = candidates.join(
            documents.join_side().select("doc_id", "group"), "doc_id"
        )
        return assign_partner_tile(with_group)

    def _in_text_blocks(self, unresolved: DataFrame) -> SizedFrame:
        """Return each document's ``signature`` and ``text_block``.

        Blocks are bounded by row and shingle count. Documents whose largest buckets have the same
        dominant group are co-located, so that many close pairs fall into few block pairs.
        """
        blocking_key = F.max_by(
            F.xxhash64("largest", F.col("group") == F.col("largest")), "size"
        )
        keyed_docs = unresolved.groupBy("doc_id", "group").agg(
            blocking_key.alias("home")
        )
        keyed_docs = self._save(
            keyed_docs.join(self._signatures.join_side(), "doc_id")
        ).frame
        n_blocks_by_rows = block_count(F.count("*"), self._block_rows)
        n_blocks = F.greatest(
            n_blocks_by_rows, block_count(F.sum("n_shingles"), BLOCK_SHINGLES)
        )
        block_counts = self._save(
            keyed_docs.groupBy("home").agg(n_blocks.alias("blocks"))
        )
        text_block = F.xxhash64("home", _assign_block(F.col("blocks"))).alias(
            "text_block"
        )
        with_block_count = lookup_join(keyed_docs, block_counts, ["home"])
        return self._save(
            with_block_count.select("doc_id", "group", "signature", text_block)
        )


def _assign_block(n_blocks: Column) -> Column:
    """Assign a document to a block by hash range, so different block counts largely align."""
    return F.floor(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40) * n_blocks)


def _key_by_member(groups: SizedFrame) -> SizedFrame:
    return groups.select(F.col("high").alias("doc_id"), "low")
