"""Near-duplicate detection with MinHash LSH and sequential Bayesian verification.

Documents with the same shingle set are collapsed into one node. Nodes that share an LSH bucket are
candidates, but candidate pairs are never materialised as rows: nodes are grouped into tiles of
bounded size, and each tile returns only a spanning forest of its edges. The first pass assigns
each node to a few tiles, which connects most near-duplicates at linear cost. The second pass
compares nodes that share a bucket but are still unconnected, unless exact counts of unshared
shingles rule out a match. Every candidate pair is therefore compared, proven to be below the
threshold, or already in the same connected component.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import merge_connected_labels
from lotwise.llm.documents import (
    HASH_BATCH_BYTES,
    KEY_COLUMNS,
    left_join_on_key,
    make_text_udf,
    row_key,
    sanitise_text,
)
from lotwise.llm.minhash import (
    BYTES_PER_HASH,
    POSTING_SCHEMA,
    MULTIPLE_LABELS,
    SKETCH_SCHEMA,
    SimilarityConfig,
)
from lotwise.llm.workspace import Workspace, workspace
from lotwise.operators.joins import lookup
from lotwise.sources.scratch import materialise

BLOCK_NODES = 500
# A node's weight grows by one per this many bytes of text, so blocks of long texts fit in memory.
_NODE_BYTES = 4096
_POOL_KEY = ["core", "pool"]
# For each node kind, the kinds it must be compared with. Kinds 0 and 1 are outside a pool's core
# component, and 2 and 3 are inside it. Odd kinds have `cost > room`, so no two of them can match.
_PARTNER_BLOCKS_SQL = "array(array(0, 1, 2, 3), array(0, 2), array(0, 1), array(0))"


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the component's minimum id) and `kept` (row has that id).

    Text is split on ASCII whitespace, with A-Z lower-cased. Two documents are connected if the
    Jaccard similarity of their shingle sets reaches the threshold, which is always verified on the
    full sets. A text with fewer words than the shingle size is treated as one shingle.

    Null, empty and blank texts never match. Duplicate rows get identical results, so several may
    be `kept`; use `drop_near_duplicates` to keep exactly one. `component_id` is null if all ids in
    the component are null. Long texts are not truncated. Empty input gives empty output, and other
    columns pass through unless an output column has the same name.
    """
    groups = _find_duplicate_groups(docs, similarity, block_nodes)
    components = groups.selectExpr(
        *KEY_COLUMNS, "n_shingles", "keeper.doc_id AS component_id"
    )
    return left_join_on_key(docs, row_key(), components).withColumn(
        "kept", F.expr("doc_id <=> component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep only the row with the minimum id in each `group_near_duplicates` component, unchanged.

    Ties are broken by a hash of the text, then by a hash of the other columns.
    """
    groups = _find_duplicate_groups(docs, similarity, block_nodes)
    canonical_keys = groups.filter(
        "rank = keeper.rank AND variant = keeper.variant"
    ).select(*KEY_COLUMNS)
    keyed_rows = docs.select(row_key().alias("key"), F.struct("*").alias("row")).select(
        "key.*", "row"
    )
    tiebreaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    deduplicated = keyed_rows.groupBy(*KEY_COLUMNS).agg(
        F.min_by("row", tiebreaker).alias("row")
    )
    return deduplicated.join(canonical_keys, list(KEY_COLUMNS), "left_semi").select(
        "row.*"
    )


def _find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Return each row key with its `n_shingles` and `keeper`, its component's minimum key and id."""
    texts = docs.select(
        row_key().alias("key"),
        F.col("doc_id").cast("long"),
        sanitise_text().alias("text"),
    ).select("key.*", "doc_id", "text")
    sketch = make_text_udf(similarity.sketch, SKETCH_SCHEMA, 2 * HASH_BATCH_BYTES)(
        "text"
    )
    doc_key = F.struct(*KEY_COLUMNS, "doc_id")
    with workspace(docs.sparkSession) as ws:
        sketches = ws.save(
            texts.withColumn("sketch", sketch).select(
                *KEY_COLUMNS, "doc_id", "sketch.*"
            )
        )
        # Node ids are assigned after grouping by digest, so they are uncorrelated with the edges.
        nodes = ws.save(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min(doc_key).alias("first"), F.first("signature").alias("signature"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        labels = _CandidateSearch(nodes, texts, similarity, block_nodes, ws).labels()
        nodes = nodes.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
        canonical_by_label = nodes.groupBy("label").agg(F.min("first").alias("keeper"))
        canonical_by_digest = lookup(nodes, canonical_by_label, ["label"]).select(
            "digest", "keeper"
        )
        groups = (
            sketches.drop("signature")
            .distinct()
            .join(canonical_by_digest, "digest", "left")
        )
        canonical_key = F.coalesce("keeper", doc_key).alias("keeper")
        return materialise(groups.select(*KEY_COLUMNS, "n_shingles", canonical_key))


def find_shared_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each `node` of each multi-node LSH `bucket`, with its size `n` and minimum, `pivot`."""
    band_bytes = similarity.rows * BYTES_PER_HASH
    bands = nodes.withColumn(
        "band", F.expr(f"explode(sequence(0, {similarity.bands - 1}))")
    )
    bucket_expr = f"xxhash64(band, substring(signature, band * {band_bytes} + 1, {band_bytes})) AS bucket"
    members = bands.selectExpr("node", bucket_expr)
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    return lookup(members, buckets.filter("n > 1"), ["bucket"])


def _suspects(
    nodes: DataFrame, members: DataFrame, texts: DataFrame, block_nodes: int
) -> DataFrame:
    """Return the candidate nodes with their text, `weight` and first-pass grouping keys, `homes`.

    `homes` holds the node's minimum pivot, plus the node itself if it is a pivot.
    """
    homes_expr = "array_distinct(array(min(pivot), if(max(pivot) = node, node, min(pivot)))) AS homes"
    candidates = nodes.join(members.groupBy("node").agg(F.expr(homes_expr)), "node")
    return (
        texts.join(
            candidates.select("first.*", "node", "n_shingles", "signature", "homes"),
            list(KEY_COLUMNS),
        )
        .select("node", "n_shingles", "signature", "homes", "text")
        .dropDuplicates(["node"])
        .withColumn(
            "weight",
            F.expr(f"least(1 + octet_length(text) div {_NODE_BYTES}, {block_nodes})"),
        )
    )


def _prune_core_nodes(pools: DataFrame) -> DataFrame:
    """Drop core nodes whose `cost` exceeds the `room` of every non-core node in their pool."""
    max_slack = (
        pools.filter("label != core")
        .groupBy(_POOL_KEY)
        .agg(F.max("room").alias("most_room"))
    )
    return lookup(pools, max_slack, _POOL_KEY).filter(
        "label != core OR cost <= most_room"
    )


class _CandidateSearch:
    """Two-pass search for near-duplicates among nodes that share an LSH bucket."""

    def __init__(
        self,
        nodes: DataFrame,
        texts: DataFrame,
        similarity: SimilarityConfig,
        block_nodes: int,
        ws: Workspace,
    ):
        self._similarity = similarity
        self._block_nodes = block_nodes
        self._work = ws
        self._members = ws.save(find_shared_buckets(nodes, similarity))
        self._suspects = ws.save(_suspects(nodes, self._members, texts, block_nodes))

    def labels(self) -> DataFrame:
        """Return the connected component `label` of each candidate node."""
        labels = self._suspects.selectExpr(
            "node", "node AS label", "weight", "n_shingles"
        )
        labels = merge_connected_labels(
            labels, self._links(self._first_tiles()), self._work
        )
        pools = self._work.save(
            self._with_room(self._work.save(self._unsettled_pools(labels)))
        )
        edges = self._links(self._tiles_of(self._work.save(_prune_core_nodes(pools))))
        return merge_connected_labels(labels.select("node", "label"), edges, self._work)

    def _first_tiles(self) -> DataFrame:
        """Assign nodes to first-pass tiles by their `homes` keys.

        Oversized groups are hashed into blocks twice, with different salts, so the blocks connect.
        """
        assignments = self._suspects.selectExpr(
            "explode(homes) AS home", "node", "weight"
        )
        block_counts = assignments.groupBy("home").agg(
            self._n_blocks("weight").alias("n_blocks")
        )
        tile_expr = "array(home, deal, pmod(xxhash64(node, deal), n_blocks)) AS tile"
        return (
            lookup(assignments, block_counts, ["home"])
            .withColumn("deal", F.expr("explode(sequence(1, least(n_blocks, 2)))"))
            .selectExpr(tile_expr, "node", "node AS label")
        )

    def _unsettled_pools(self, labels: DataFrame) -> DataFrame:
        """Return the nodes of buckets that span several components. The largest one is the `core`.

        Buckets with the same core are merged into a pool if they are large or have the same pivot,
        which avoids shuffling a node once per band.
        """
        labels_with_size = lookup(labels, labels.groupBy("label").count(), ["label"])
        members = self._work.save(self._members.join(labels_with_size, "node"))
        buckets = members.groupBy("bucket").agg(
            F.expr("max_by(label, struct(count, -label)) AS core"),
            F.expr("min(label) < max(label) AS is_mixed"),
        )
        pool_expr = f"if(n > {self._block_nodes}, -1L, pivot) AS pool"
        unresolved = lookup(members, buckets.filter("is_mixed"), ["bucket"])
        return unresolved.selectExpr("core", pool_expr, *labels.columns).distinct()

    def _with_room(self, pools: DataFrame) -> DataFrame:
        """Keep nodes that can still match, adding `cost` and `room` (the maximum cost of a match).

        A shingle is private if no unresolved node in another component contains it. If a node has
        n shingles, u of them private, and another node has v private shingles, their similarity is
        at most (n - u) / (n + v). This prunes pages that share only boilerplate without any
        pairwise comparison.
        """
        texts = self._suspects.select("node", "text")
        nodes = pools.select("node", "label").distinct().join(texts, "node")
        postings = self._work.save(
            nodes.mapInArrow(self._similarity.holders, POSTING_SCHEMA)
        )
        is_private = F.expr(
            f"min(label) = max(label) AND min(label) != {MULTIPLE_LABELS} AS is_private"
        )
        private_shingles = (
            postings.groupBy("shingle").agg(is_private).filter("is_private")
        )
        private_counts = (
            lookup(postings, private_shingles, ["shingle"], "left_semi")
            .groupBy("node")
            .count()
        )
        numerator, denominator = self._similarity.exact_threshold.as_integer_ratio()
        slack_expr = (
            f"{denominator} * (n_shingles - count) - {numerator} * n_shingles AS room"
        )
        with_counts = pools.join(private_counts, "node", "left").fillna(0, ["count"])
        return with_counts.selectExpr(
            "*", f"{numerator} * count AS cost", slack_expr
        ).filter("room >= 0")

    def _tiles_of(self, pools: DataFrame) -> DataFrame:
        """Assign one tile per small pool, or else one per pair of blocks whose kinds can match."""
        with_kind = pools.withColumn(
            "kind", F.expr("2 * int(label = core) + int(cost > room)")
        )
        n_blocks = (
            self._n_blocks(f"if(kind = {kind}, weight, 0)") for kind in range(4)
        )
        pool_stats = with_kind.groupBy(_POOL_KEY).agg(
            F.array(*n_blocks).alias("n_blocks"),
            (self._n_blocks("weight") <= 1).alias("is_small"),
            F.expr("min(label) < max(label) AND any(cost <= room) AS can_link"),
        )
        nodes = lookup(with_kind, pool_stats.filter("can_link"), _POOL_KEY).repartition(
            "node"
        )
        block_expr = (
            "if(is_small, 0, 4 * pmod(xxhash64(node), n_blocks[kind]) + kind) AS block"
        )
        other_blocks_expr = (
            "sequence(partner, if(is_small, 0, 4 * n_blocks[partner] - 1), 4)"
        )
        tile_expr = (
            "array(core, pool, least(block, other), greatest(block, other)) AS tile"
        )
        return (
            nodes.selectExpr(
                "*",
                f"explode(if(is_small, array(0), {_PARTNER_BLOCKS_SQL}[kind])) AS partner",
            )
            .filter("is_small OR n_blocks[partner] > 0")
            .selectExpr("*", block_expr, f"explode({other_blocks_expr}) AS other")
            .selectExpr(tile_expr, "node", "label")
        )

    def _n_blocks(self, weight_expr: str) -> Column:
        return F.ceil(F.sum(F.expr(weight_expr)) / self._block_nodes)

    def _links(self, tiles: DataFrame) -> DataFrame:
        similarity = self._similarity
        stages = self._similarity.looks()

        def find_edges(tile: pa.Table) -> pa.Table:
            return similarity.link(tile, stages)

        tiles_with_text = tiles.join(
            self._suspects.select("node", "signature", "text"), "node"
        )
        return tiles_with_text.groupBy("tile").applyInArrow(
            find_edges, "a LONG, b LONG"
        )
