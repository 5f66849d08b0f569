"""Mix sources to target weights using a multivariate hypergeometric splitting tree, in pure Spark SQL.

1. The word budget is allocated by weight, with a cap on how many times each source can be repeated.
2. Each source's documents are shuffled and drawn over successive epochs until its target is met. Consecutive draws
   are grouped into blocks, and the block count is the source's exact quota.
3. A binary tree over the shards splits the quotas: each left child samples its blocks from its parent without
   replacement. Shards therefore get balanced block counts, with the same source distribution as a full block shuffle.
4. Each shard takes a disjoint range of each source's permuted blocks and shuffles its rows.

Arbitrary skew across sources is supported. The list of sources and their weights must fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmill.llm.support.frames import (
    join_by_document,
    with_running_totals,
    text_key,
    uniform,
)
from jobmill.operators.relational import aggregate, lookup_join, with_columns
from jobmill.storage.workspace import Workspace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^61 - 1. Modular multiplication by a prime larger than any block count permutes the block indices.
_PRIME = 2_305_843_009_213_693_951
# The hypergeometric tail probability beyond this many standard deviations is below double precision.
_MAX_STDDEVS = 10


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: `budget` is a multiple of the corpus word count, and `max_repeats` caps the draws per document."""

    budget: float = 1.0
    max_repeats: int = 2
    shards: int = 16
    block_documents: int = 32
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_repeats, self.shards, self.block_documents) < 1
        ):
            raise ValueError(
                "The budget must not be negative, and repeats, shards and block size must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by `plan_mix`.

    - `sizes`: `doc_id`, `text_key`, `source`, `size` and `row` (the index within the source) for each input row.
    - `sources`: `source`, `source_rows`, `source_size`, `weight` and `target`.
    - `draws`: the columns of `sizes` plus `epoch`, `block`, `shard` and `shuffle_key` for each draw of a row. Shards
      are read in `shuffle_key` order.
    """

    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def uses(self) -> DataFrame:
        """Return each input row with its source statistics, sampled word count (`taken`) and assigned `shards`."""
        usage = aggregate(
            self.draws,
            ["source", "row"],
            taken="sum(size)",
            shards="sort_array(collect_list(shard))",
        )
        rows = lookup_join(
            lookup_join(self.sizes, self.sources, ["source"]), usage, ["source", "row"]
        )
        return with_columns(
            rows, taken="coalesce(taken, 0)", shards="coalesce(shards, array())"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return `shard`, `shuffle_key` and the full `document` struct for each draw from the planned documents.

        Rows with the same id, text and source are deduplicated to one arbitrary row before joining to the draws.
        """
        keys = ["doc_id", "text_key", "source"]
        duplicate_keys = (
            aggregate(self.sizes, keys, rows="count(*)")
            .filter("rows > 1")
            .select("doc_id", "text_key")
        )
        rows = documents.select(
            "doc_id", "text", "source", F.struct("*").alias("whole")
        )
        if not duplicate_keys.isEmpty():
            duplicates = join_by_document(rows, duplicate_keys, "semi").withColumn(
                "text_key", text_key()
            )
            rows = join_by_document(rows, duplicate_keys, "anti").union(
                duplicates.dropDuplicates(keys).drop("text_key")
            )
        draws = self.draws.selectExpr(
            "doc_id",
            "text_key",
            "xxhash64(source) AS source_key",
            "shard",
            "shuffle_key",
        )
        sampled = join_by_document(rows, draws, "inner").filter(
            "xxhash64(source) = source_key"
        )
        return sampled.selectExpr("shard", "shuffle_key", "whole AS document")

    def shuffled(self, documents: DataFrame) -> DataFrame:
        """Return the result of `apply` in training order, ready to be written by shard."""
        sort_keys = ["shard", "shuffle_key"]
        return (
            self.apply(documents)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    workspace: Workspace,
    config: MixConfig = MixConfig(),
) -> MixPlan:
    """Plan a mix of documents `(doc_id, text, source)` using the `weights` table `(source, weight)`.

    Size is the word count of the full text, or 0 for null or empty text. Each source's sampled word count is within
    half a document of its target. A null source is treated as a regular source. Sources without a positive weight are
    not sampled, and multiple weights for a source are summed. Duplicate rows and rows with null ids count as separate
    documents. Other columns are ignored, and empty input gives an empty mix. The result is deterministic for a given
    seed, regardless of partitioning.
    """
    word_counts = documents.select(
        "doc_id",
        text_key().alias("text_key"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
    )
    word_counts = workspace.stage(
        word_counts.withColumn(
            "lot", F.xxhash64("doc_id", "text_key", F.lit(config.seed))
        )
    )

    totals = aggregate(
        word_counts, ["source"], source_rows="count(*)", source_size="sum(size)"
    )
    source_stats = lookup_join(
        totals, aggregate(weights, ["source"], weight="double(sum(weight))"), ["source"]
    )
    sources = workspace.stage(compute_source_targets(source_stats, config))

    ordered = with_running_totals(
        word_counts, ["source"], ["lot", "doc_id", "text_key"], "size", workspace
    )
    ordered = workspace.stage(
        ordered.withColumnRenamed("rows_before", "row").drop("lot")
    )
    candidates = lookup_join(ordered, sources, ["source"]).withColumn(
        "epoch", F.explode(F.lit(list(range(config.max_repeats))))
    )
    draws = with_columns(
        candidates.filter(
            "epoch * source_size + sum_before + size / 2 <= target AND epoch * source_size < target"
        ),
        block=f"(epoch * source_rows + row) div {config.block_documents}",
    )

    quotas = workspace.stage(aggregate(draws, ["source"], blocks="max(block) + 1"))
    sizes = ordered.drop("sum_before")
    sharded = assign_blocks_to_shards(
        draws, quotas, config.shards, config.seed
    ).selectExpr(
        *sizes.columns,
        "epoch",
        "block",
        "shard",
        f"xxhash64(source, row, epoch, {config.seed}) AS shuffle_key",
    )
    return MixPlan(sizes, sources, workspace.stage(sharded))


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""
    index = (
        F.row_number().over(
            Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))
        )
        - 1
    )
    return (
        documents.select("source")
        .distinct()
        .withColumn("weight", F.get(F.lit(list(weights)), index % len(weights)))
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` word count to rows with `source_size` and `weight`.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming all earlier ones are capped
    gives a candidate rate of words per unit weight for the rest. The true rate is the maximum of these candidates.
    """
    capped = with_columns(
        sources,
        weight="if(weight > 0, weight, 0D)",
        _cap=f"if(weight > 0, double(source_size) * {config.max_repeats}, 0D)",
    )
    window_prefix = (
        "PARTITION BY 0 ORDER BY try_divide(_cap, weight), source ROWS BETWEEN"
    )
    budget = f"double({config.budget}) * sum(source_size) OVER (PARTITION BY 0)"
    allocated = f"coalesce(sum(_cap) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    remaining_weight = (
        f"sum(weight) OVER ({window_prefix} CURRENT ROW AND UNBOUNDED FOLLOWING)"
    )
    with_rates = with_columns(
        capped, _rate=f"try_divide({budget} - {allocated}, {remaining_weight})"
    )
    target = "least(_cap, weight * max(_rate) OVER (PARTITION BY 0))"
    return with_columns(with_rates, target=target).drop("_cap", "_rate")


def assign_blocks_to_shards(
    draws: DataFrame, quotas: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Add a `shard` column to rows with `source` and `block`, given the staged quotas `(source, blocks)`.

    Each block is assigned to the shard whose range contains its permuted position. A bucketed range join avoids
    enumerating blocks: each source's positions are split into `num_shards` buckets, and a row joins only the ranges
    that overlap its bucket. The lookup table thus has at most two rows per source and shard, regardless of corpus size.
    """
    width = f"(blocks div {num_shards} + 1)"
    overlapping_buckets = (
        f"explode(sequence(first div {width}, (first + count - 1) div {width}))"
    )
    ranges = with_columns(
        split_quotas(quotas, num_shards, seed), stretch=overlapping_buckets
    ).drop("blocks")

    permuted = f"(cast(block AS decimal(18)) * {_PRIME}BD + pmod(xxhash64(source, {seed}), blocks)) % blocks"
    positions = with_columns(
        lookup_join(draws, quotas, ["source"], "inner"), place=f"bigint({permuted})"
    )
    candidates = lookup_join(
        with_columns(positions, stretch=f"place div {width}"),
        ranges,
        ["source", "stretch"],
        "inner",
    )
    return candidates.filter("first <= place AND place < first + count").select(
        *draws.columns, "shard"
    )


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split quotas `(source, blocks)` into `(shard, source, blocks, first, count)`.

    The block ranges `[first, first + count)` cover each source's quota exactly once, and shard totals differ by at
    most one. Each tree node is a single row with one entry per source.
    """
    entry = "struct(source, blocks, 0L AS first, blocks AS count)"
    nodes = aggregate(
        quotas, [], urn=f"sort_array(collect_list({entry}))", total="sum(blocks)"
    )
    nodes = nodes.selectExpr("0 AS low", f"{num_shards} AS high", "total", "urn")
    for _ in range((num_shards - 1).bit_length()):
        nodes = _bisect_shard_ranges(nodes, seed).repartition("low")
    return nodes.selectExpr("low AS shard", "inline(urn)").filter("count > 0")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement, using `key` as the random seed.

    Iterates over the possible counts in ascending order, deriving each probability from the previous one, and selects
    a count by weighted reservoir sampling.
    """
    p = successes / F.greatest(population, F.lit(1))
    margin = _MAX_STDDEVS * (
        F.sqrt(draws * p * (1 - p) * (1 - draws / F.greatest(population, F.lit(1)))) + 1
    )
    min_count = F.greatest(
        F.lit(0), draws + successes - population, F.floor(draws * p - margin)
    )
    max_count = F.least(successes, draws, F.ceil(draws * p + margin))

    def update_reservoir(state: Column, count: Column) -> Column:
        odds = (successes - count).cast("double") * (draws - count) / (count + 1)
        odds = state.chance * odds / (population - successes - draws + count + 1)
        return F.struct(
            F.when(uniform(key, count) < state.chance, count)
            .otherwise(state.pick)
            .alias("pick"),
            (odds / (1 + odds)).alias("chance"),
        )

    initial_state = F.struct(min_count.alias("pick"), F.lit(1.0).alias("chance"))
    return F.aggregate(
        F.sequence(min_count, max_count), initial_state, update_reservoir
    ).pick


def _bisect_shard_ranges(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node's shard range `[low, high)` into two child nodes. Single-shard nodes are unchanged."""
    midpoint = "int((low + high) div 2)"

    def sample_source(state: Column, entry: Column) -> Column:
        key = F.xxhash64(F.lit(seed), "low", "high", F.size(state.taken))
        sampled_count = F.array(
            sample_hypergeometric(state.population, entry["count"], state.draws, key)
        )
        return F.transform(
            sampled_count,
            lambda count: F.struct(
                (state.population - entry["count"]).alias("population"),
                (state.draws - count).alias("draws"),
                F.array_append(state.taken, count).alias("taken"),
            ),
        )[0]

    parents = with_columns(
        nodes, left_total=f"total * ({midpoint} - low) div (high - low)"
    )
    initial_state = F.expr(
        "struct(total AS population, left_total AS draws, cast(array() AS array<long>) AS taken)"
    )
    sampled = parents.withColumn(
        "taken",
        F.explode(F.array(F.aggregate("urn", initial_state, sample_source).taken)),
    )

    def build_child_expr(
        low: str, high: str, total: str, first: str, count: str
    ) -> str:
        entry = f"struct(e.source AS source, e.blocks AS blocks, {first} AS first, {count} AS count)"
        entries = f"filter(zip_with(urn, taken, (e, n) -> {entry}), e -> e.count > 0)"
        return (
            f"struct({low} AS low, {high} AS high, {total} AS total, {entries} AS urn)"
        )

    left = build_child_expr("low", midpoint, "left_total", "e.first", "n")
    right = build_child_expr(
        midpoint, "high", "total - left_total", "e.first + n", "e.count - n"
    )
    return sampled.selectExpr(f"inline(array({left}, {right}))").filter("total > 0")
