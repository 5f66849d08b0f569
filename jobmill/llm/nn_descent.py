"""Near-duplicate embedding detection using NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Nearest-neighbour lists are initialised
from random-projection trees and refined iteratively by comparing each node's forward and reverse neighbours with each
other. Edges at or above the cosine threshold are called links. A list doubles in capacity when it fills with links, so
no link is ever evicted. A recall audit against brute-force search decides whether more trees and rounds are needed.

Duplicates would make the search quadratic, so identical vectors are deduplicated into one node, and nodes within half
the threshold angle of a common centroid are grouped into a ball. By the triangle inequality, all members of a ball are
linked, so their pairs are never materialised.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmill.llm import cosine_kernels as kernels
from jobmill.llm.support.components import connected_components
from jobmill.llm.support.tiles import assign_single_slice_tiles, assign_all_pairs_tiles
from jobmill.operators.relational import aggregate, lookup_join, with_columns
from jobmill.storage.workspace import Workspace

_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)
_BALL_TREES = 4
_SHALLOW_DEPTH = 7
_ROUNDING_TOLERANCE = 1e-9

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Vectors are linked when their cosine similarity is at least `threshold`.

    - `neighbours` is the initial capacity of each neighbour list. Candidates with a similarity below `floor` are not
      useful to the search and are dropped; set it to -1 to keep them.
    - Each sweep seeds the lists from `trees` trees with about `leaf_rows` rows per leaf, then refines them until a
      round finds no new links and the fraction of changed edges is at most `tolerance`. Greater depths require more
      trees; see `trees_at`.
    - The audit compares hash-partitioned blocks of about `audit_probes` vectors with all other vectors. It stops once
      it can tell whether recall is above or below `min_recall` with an error probability of at most `audit_risk`, or
      has probed every vector. Sparser links require more blocks. Recall below `min_recall` triggers another sweep, up
      to `max_sweeps`. Only one block is collected at a time, and a sample of the same size is used to centre the trees.
    """

    threshold: float = 0.9
    neighbours: int = 8
    floor: float = 0.5
    trees: int = 16
    leaf_rows: int = 512
    tolerance: float = 0.02
    audit_probes: int = 2048
    min_recall: float = 0.99
    max_sweeps: int = 16
    seed: int = 0
    audit_risk: float = 0.05

    def __post_init__(self):
        if not -1 <= self.floor <= self.threshold <= 1:
            raise ValueError("Need -1 <= floor <= threshold <= 1")

    def trees_at(self, depth: int) -> int:
        """Return the number of trees needed at the given depth.

        A pair at the threshold must be at least as likely to share a leaf as with `trees` trees of `_SHALLOW_DEPTH`.
        """
        collision_prob = 1 - math.acos(self.threshold) / math.pi
        if depth <= _SHALLOW_DEPTH or collision_prob in (0, 1):
            return self.trees
        return math.ceil(
            self.trees
            * math.log1p(-(collision_prob**_SHALLOW_DEPTH))
            / math.log1p(-(collision_prob**depth))
        )


@dataclass(frozen=True)
class NearDuplicates:
    """The result of `find_near_duplicates`.

    - `vectors`: one row per input row, with `vec_id`, `n_links` (the number of other rows directly linked to it),
      `component_id` (the smallest id in its connected component), `kept` (whether `vec_id` equals `component_id`),
      and `node` and `ball` (both null for invalid embeddings).
    - `links`: `node`, `other` and `cosine` for the links between different balls, in both directions.
    - `recall`: the mean recall per audited vector, counting only links outside its ball. None if all vectors were
      audited and none has such a link.
    """

    vectors: DataFrame
    links: DataFrame
    recall: float | None


def find_near_duplicates(
    embeddings: DataFrame,
    workspace: Workspace,
    settings: NNDescentConfig = NNDescentConfig(),
) -> NearDuplicates:
    """Link `(vec_id, embedding)` rows whose cosine similarity meets the threshold, with no false positives.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never linked. Vectors of
    different dimensions are never linked to each other. Duplicate rows are linked to each other and are all returned.
    Rows with a null id are linked as usual, but `component_id` is null only if every id in the component is null.
    Other columns are ignored, and empty input produces empty output. Raises `RuntimeError` if the audited recall is
    still below `min_recall` after `max_sweeps` sweeps.
    """
    rows, points = _assign_node_ids(embeddings, workspace)
    builder = _NeighbourGraphBuilder(points, workspace, settings)
    for sweep in range(settings.max_sweeps):
        builder.seed(sweep)
        while builder.refine():
            pass
        recall = builder.audit(sweep)
        _log.info(
            "Sweep %d ended after round %d with recall %s", sweep, builder.round, recall
        )
        if recall is None or recall >= settings.min_recall:
            vectors = _build_row_results(
                rows, builder.points, builder.links(), workspace
            )
            return NearDuplicates(
                vectors, builder.links().select("node", "other", "cosine"), recall
            )
    raise RuntimeError(
        f"Recall stayed below {settings.min_recall} after {settings.max_sweeps} sweeps; use more trees"
    )


class _NeighbourGraphBuilder:
    """Builds the neighbour graph iteratively, materialising each version before deriving the next."""

    def __init__(
        self, points: DataFrame, workspace: Workspace, settings: NNDescentConfig
    ):
        self.workspace = workspace
        self.settings = settings
        self.graph = None
        self.round = 0
        self.nodes = points.count()
        self.depth = max((self.nodes // settings.leaf_rows).bit_length(), 1)
        sample = self._sample(points, "centre")["vector"].combine_chunks()
        self.centres = {
            dim: np.median(unit_vectors, axis=0)
            for dim, _, unit_vectors in kernels.group_by_dimension(sample)
        }
        # Skip centring for small samples: the median of a few vectors lies between them, so every hyperplane through
        # it would separate them.
        self.centres = self.centres if len(sample) >= settings.leaf_rows else {}
        self.points = workspace.stage(self._with_balls(points))

    def links(self) -> DataFrame:
        return self.graph.filter(F.col("cosine") >= self.settings.threshold)

    def seed(self, sweep: int) -> None:
        """Seed the neighbour lists by comparing nodes that share a leaf in a new random-projection forest.

        In oversized leaves, balls are compared through their representative nodes.
        """
        trees = self.settings.trees_at(self.depth)
        leaves = self._in_leaves(
            self.points.select("node", "ball", "vector"), trees, sweep + 1
        )
        self._compare(leaves, passive="node != ball")

    def refine(self) -> bool:
        """Run one neighbours-of-neighbours join around balls whose edges changed. Return True if not yet converged."""
        endpoints_expr = "inline(array((node, other_ball AS bucket), (other AS node, ball AS bucket)))"
        candidates = self.graph.selectExpr("round", endpoints_expr)
        changed_buckets = (
            candidates.filter(F.col("round") == self.round).select("bucket").distinct()
        )
        candidates = lookup_join(
            candidates.drop("round").distinct(), changed_buckets, ["bucket"], "semi"
        )
        # Resample the buckets of high-degree nodes each round. All nodes rank buckets by the same hash, which
        # concentrates them in a few shared buckets.
        rank_expr = f"row_number() OVER (PARTITION BY node ORDER BY xxhash64(bucket, {self.round}))"
        sampled_candidates = (
            with_columns(candidates, lot=rank_expr)
            .filter(F.col("lot") <= 2 * self.settings.neighbours)
            .drop("lot")
        )
        ball_members = lookup_join(
            self.points.selectExpr("node", "ball AS bucket"),
            changed_buckets,
            ["bucket"],
            "semi",
        )
        node_buckets = aggregate(
            sampled_candidates.union(ball_members),
            ["node"],
            buckets="collect_list(bucket)",
        )
        bucketed_points = self.workspace.stage(
            self.points.select("node", "ball", "vector").join(node_buckets, "node")
        )
        self._compare(
            with_columns(bucketed_points, bucket="explode(buckets)").drop("buckets"),
            passive="ball = bucket",
        )

        is_new = f"round = {self.round}"
        edge_count, new_edge_count, new_link_count = self.graph.selectExpr(
            "count(*)",
            f"count_if({is_new})",
            f"count_if({is_new} AND cosine >= {self.settings.threshold}D)",
        ).first()
        return (
            new_link_count > 0 or new_edge_count > self.settings.tolerance * edge_count
        )

    def audit(self, sweep: int) -> float | None:
        """Estimate recall by probing new blocks of nodes until the comparison with `min_recall` is conclusive.

        Return None if no node has a true link outside its ball.
        """
        settings = self.settings
        num_blocks = math.ceil(self.nodes / settings.audit_probes)
        node_hash = F.xxhash64("node", F.lit(settings.seed), F.lit(sweep))
        linked_count, recall_sum = 0, 0.0
        for block in range(num_blocks):
            block_linked_count, block_recall_sum = self._probe(
                F.pmod(node_hash, num_blocks) == block
            )
            linked_count = linked_count + block_linked_count
            recall_sum = recall_sum + block_recall_sum
            # Alpha spending: the per-block error budgets sum to less than `audit_risk` for any number of tests.
            alpha = settings.audit_risk / ((block + 1) * (block + 2))
            if (
                linked_count
                and _chernoff_bound(
                    recall_sum / linked_count, linked_count, settings.min_recall
                )
                <= alpha
            ):
                break
        return recall_sum / linked_count if linked_count else None

    def _probe(self, probe_filter: Column) -> tuple[int, float]:
        """Return the number of probed nodes with true links outside their ball, and the sum of their recalls."""
        threshold = self.settings.threshold
        points = self.points.select("node", "ball", "vector")
        probes = points.sparkSession.sparkContext.broadcast(
            points.filter(probe_filter).toArrow()
        )

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return kernels.count_exact_links(batches, probes.value, threshold)

        exact_counts = points.mapInArrow(count_links, "node long, links long")
        combined_counts = exact_counts.withColumn("found", F.lit(0)).union(
            self.links().filter(probe_filter).selectExpr("node", "0", "1")
        )
        probe_counts = aggregate(
            combined_counts, ["node"], found="sum(found)", links="sum(links)"
        ).filter("links > 0")
        linked_count, recall_sum = probe_counts.selectExpr(
            "count(*)", "coalesce(sum(least(found / links, 1)), 0)"
        ).first()
        probes.destroy()
        return linked_count, recall_sum

    def _compare(self, bucketed_points: DataFrame, passive: str) -> None:
        """Compare nodes pairwise within each `bucket` and merge the candidate edges into their neighbour lists."""
        settings = self.settings
        self.round += 1
        tiles = assign_all_pairs_tiles(
            bucketed_points, "node", settings.leaf_rows, self.workspace, passive
        )
        neighbour_kernel = partial(
            kernels.neighbour_lists,
            neighbours=settings.neighbours,
            threshold=settings.threshold,
            floor=settings.floor,
        )
        candidates = tiles.mapInArrow(neighbour_kernel, kernels.EDGE_SCHEMA).withColumn(
            "round", F.lit(self.round)
        )
        candidates = candidates if self.graph is None else candidates.union(self.graph)
        edges = aggregate(
            candidates,
            ["node", "ball", "other", "other_ball"],
            cosine="max(cosine)",
            round="min(round)",
        )

        load_factor_expr = f"count_if(cosine >= {settings.threshold}D) OVER (PARTITION BY node) div {settings.neighbours}"
        ranked = with_columns(
            edges,
            rank="row_number() OVER (PARTITION BY node ORDER BY cosine DESC, other)",
            room=f"shiftleft({settings.neighbours}L, length(ltrim('0', bin({load_factor_expr}))))",
        )
        self.graph = self.workspace.stage(
            ranked.filter("rank <= room").drop("rank", "room")
        )

    def _with_balls(self, points: DataFrame) -> DataFrame:
        """Add a `ball` column holding the id of the ball's representative, its smallest node.

        Connected components of highly similar nodes form clusters, and each ball is centred on a cluster's mean
        direction. Noisy duplicates are much closer to this centroid than to each other, so the ball covers far more
        of them than one centred on a member would.
        """
        min_cosine = (
            math.cos(math.acos(self.settings.threshold) / 2) + _ROUNDING_TOLERANCE
        )
        vectors = points.select("node", "vector")
        tiles = assign_single_slice_tiles(
            self._in_leaves(vectors, _BALL_TREES, 0),
            "node",
            self.settings.leaf_rows,
            self.workspace,
        )
        edges = tiles.mapInArrow(
            partial(kernels.tight_edges, min_cosine=min_cosine), "a long, b long"
        )
        roots = connected_components(edges, self.workspace)
        clusters = lookup_join(
            vectors,
            roots.union(roots.selectExpr("root AS node", "root").distinct()),
            ["node"],
            "inner",
        )

        similarity = F.arrow_udf(kernels.paired_cosines, "double")("vector", "centre")
        with_centroids = lookup_join(
            clusters, _compute_centroids(clusters), ["root"], "inner"
        )
        ball_members = self.workspace.stage(
            with_centroids.filter(similarity >= min_cosine).select("node", "root")
        )
        balls = lookup_join(
            ball_members, aggregate(ball_members, ["root"], ball="min(node)"), ["root"]
        ).drop("root")
        return with_columns(
            lookup_join(points, balls, ["node"]), ball="coalesce(ball, node)"
        )

    def _in_leaves(self, points: DataFrame, trees: int, forest_id: int) -> DataFrame:
        codes = partial(
            kernels.leaf_codes, centres=self.centres, trees=trees, depth=self.depth
        )
        seed = [self.settings.seed, forest_id]

        @F.arrow_udf("array<long>")
        def assign_leaves(vectors: pa.Array) -> pa.Array:
            return codes(vectors, seed=seed)

        with_leaves = self.workspace.stage(
            points.withColumn("leaves", assign_leaves("vector"))
        )
        exploded = with_leaves.selectExpr(
            *points.columns, "posexplode(leaves) AS (tree, leaf)"
        )
        return with_columns(
            exploded, bucket=f"xxhash64({forest_id}, tree, leaf, size(vector))"
        ).drop("tree", "leaf")

    def _sample(self, points: DataFrame, salt: str) -> pa.Table:
        node_hash = F.xxhash64("node", F.lit(self.settings.seed), F.lit(salt))
        sampled_nodes = (
            points.select("node").orderBy(node_hash).limit(self.settings.audit_probes)
        )
        return points.join(F.broadcast(sampled_nodes), "node", "semi").toArrow()


def _chernoff_bound(observed: float, num_probes: int, target: float) -> float:
    """Return the Chernoff bound on the probability of `observed` recall if true recall is on the other side of `target`."""
    return (
        target**observed
        * (1 - target) ** (1 - observed)
        / (observed**observed * (1 - observed) ** (1 - observed))
    ) ** num_probes


def _assign_node_ids(
    embeddings: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their `node` ids, and the deduplicated valid vectors.

    A node id is the hash of a vector. Hashing is retried with a new salt until there are no collisions.
    """
    for salt in count():
        rows = embeddings.selectExpr(
            "vec_id",
            "embedding",
            f"if({_IS_VALID_EMBEDDING}, xxhash64({salt}, embedding), NULL) AS node",
        )
        valid_rows = rows.filter("node IS NOT NULL").withColumnRenamed(
            "embedding", "vector"
        )
        points = workspace.stage(
            aggregate(
                valid_rows,
                ["node", "vector"],
                copies="count(*)",
                first_id="min(vec_id)",
            )
        )
        if points.selectExpr("count(*) = count(DISTINCT node)").first()[0]:
            return rows.drop("embedding"), points


def _compute_centroids(clusters: DataFrame) -> DataFrame:
    """Compute the `centre` of each `root`, dropping clusters whose vectors cancel out. Only partial sums are shuffled."""
    partial_sums = clusters.select("root", "vector").mapInArrow(
        kernels.unit_sums, "root long, place long, value double"
    )
    sums = aggregate(partial_sums, ["root", "place"], value="sum(value)")
    centroids = aggregate(
        sums, ["root"], centre="sort_array(collect_list(struct(place, value))).value"
    )
    return centroids.filter("exists(centre, x -> x != 0)")


def _build_row_results(
    rows: DataFrame, points: DataFrame, links: DataFrame, workspace: Workspace
) -> DataFrame:
    roots = connected_components(
        links.selectExpr("ball AS a", "other_ball AS b"), workspace
    )
    balls = aggregate(
        points, ["ball"], ball_rows="sum(copies)", first_id="min(first_id)"
    )
    balls = with_columns(
        lookup_join(balls, roots.withColumnRenamed("node", "ball"), ["ball"]),
        root="coalesce(root, ball)",
    )
    balls = lookup_join(
        balls.drop("first_id"),
        aggregate(balls, ["root"], component_id="min(first_id)"),
        ["root"],
    )

    weighted_links = lookup_join(
        links, points.selectExpr("node AS other", "copies"), ["other"]
    )
    nodes = lookup_join(
        points.select("node", "ball"),
        aggregate(weighted_links, ["node"], outside="sum(copies)"),
        ["node"],
    )
    return lookup_join(rows, lookup_join(nodes, balls, ["ball"]), ["node"]).selectExpr(
        "vec_id",
        "coalesce(ball_rows - 1, 0) + coalesce(outside, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
        "node",
        "ball",
    )
