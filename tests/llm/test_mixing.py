from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from jobmill.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    assign_blocks_to_shards,
    sample_hypergeometric,
    plan_mix,
    compute_source_targets,
    split_quotas,
)
from jobmill.session import create_small_df
from jobmill.storage.workspace import Workspace
from tests.comparison import collect_rows, collect_values
from tests.llm.corpus import documents, generate_text, uses_python_worker

ROWS = [
    (i, generate_text(i, 5 + i % 9), "en", ("a", "b", "b", "c", None)[i % 5])
    for i in range(200)
]
ROWS += [
    (300, None, None, "a"),
    (301, "", None, "a"),
    (None, "x y\x0bz", None, "a"),
    ROWS[0],
]
ROWS += [(0, ROWS[0][1], "en", "empty"), (302, "long " * 5000, None, "a")]
RECIPE = MixConfig(budget=1.7, shards=5, block_documents=4)


def build_mix_plan(docs_df):
    return plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df, (20, 2, 1, 0)),
        Workspace(docs_df.sparkSession),
        RECIPE,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(documents(spark, ROWS))


def test_weights_cycle_over_sources_with_null_last(spark):
    docs_df = documents(
        spark, [(1, "", "", source) for source in ("b", None, "Z", "é", "b")]
    )
    assert collect_rows(assign_cyclic_weights(docs_df, (5, 2, 1))) == [
        (None, 5),
        ("Z", 5),
        ("b", 2),
        ("é", 1),
    ]


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (0.016, [10, 4, 2, 0, 0]),
        (0.3, [20, 180, 100, 0, 0]),
        (9, [20, 180, 1600, 0, 0]),
    ],
)
def test_budget_above_source_cap_is_redistributed(spark, budget, targets):
    rows = [
        ("a", 10, 5.0),
        ("b", 90, 2.0),
        ("c", 800, 1.0),
        ("d", 0, 5.0),
        ("e", 100, None),
    ]
    sources_df = create_small_df(
        spark, rows, "source string, source_size long, weight double"
    )
    actual = collect_rows(
        compute_source_targets(sources_df, MixConfig(budget=budget)), "source", "target"
    )
    assert [target for _, target in actual] == pytest.approx(targets)


@pytest.mark.parametrize(
    ("population", "marked", "draws"),
    [(20, 7, 12), (3000, 900, 1500), (9, 9, 4), (0, 0, 0)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    param_cols = (F.lit(value).cast("long") for value in (population, marked, draws))
    observed = Counter(
        collect_values(
            spark.range(4000).select(
                sample_hypergeometric(*param_cols, F.col("id")).alias("k")
            ),
            "k",
        )
    )
    cdf_error = 0
    for count in range(draws + 1):
        num_combinations = comb(marked, count) * comb(
            population - marked, draws - count
        )
        cdf_error += observed[count] / 4000 - num_combinations / comb(population, draws)
        assert abs(cdf_error) < 0.03


def test_split_quotas_preserves_totals_and_balances_shards(spark):
    quotas = {"hot": 1_000_003, "small": 3, None: 250_000}
    ranges = collect_rows(
        split_quotas(
            create_small_df(spark, list(quotas.items()), "source string, blocks long"),
            7,
            seed=1,
        )
    )
    shard_totals, source_totals = Counter(), Counter()
    for shard, source, _, first_block, count in ranges:
        assert first_block == source_totals[source]
        assert count == pytest.approx(quotas[source] / 7, abs=1000)
        source_totals[source] += count
        shard_totals[shard] += count
    assert source_totals == quotas
    assert sorted(shard_totals) == list(range(7))
    assert max(shard_totals.values()) - min(shard_totals.values()) <= 1


def test_source_totals_are_within_half_a_document_of_targets(mix):
    assert not uses_python_worker(mix.uses())
    usage_rows = mix.uses().collect()
    assert len(usage_rows) == len(ROWS)
    assert {row.doc_id: row.size for row in usage_rows}.items() >= {
        300: 0,
        301: 0,
        None: 2,
        302: 5000,
    }.items()
    assert all(
        row.taken == row.size * len(row.shards) <= 2 * row.size for row in usage_rows
    )
    assert {len(row.shards) for row in usage_rows} == {0, 1, 2}
    targets = {row.source: row.target for row in usage_rows}
    assert sum(targets.values()) == pytest.approx(
        1.7 * sum(row.size for row in usage_rows)
    )
    for source, target in targets.items():
        source_rows = [row for row in usage_rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_mix_assigns_each_block_to_one_shard(mix):
    blocks = set(collect_rows(mix.draws, "source", "block", "shard"))
    assert len(blocks) == len({block[:2] for block in blocks})
    blocks_per_shard = Counter(shard for *_, shard in blocks)
    assert len(blocks_per_shard) == 5
    assert max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 1


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_rows(
        build_mix_plan(documents(spark, ROWS[::-1]).repartition(4)).draws
    ) == collect_rows(mix.draws)


def test_shuffled_output_has_one_row_per_draw(spark, mix):
    docs_df = documents(spark, ROWS)
    shuffled_rows = mix.shuffled(docs_df).collect()
    assert list(shuffled_rows[0].document.asDict()) == docs_df.columns
    actual = [
        (row.shard, row.shuffle_key, row.document.doc_id, row.document.source)
        for row in shuffled_rows
    ]
    assert actual == collect_rows(mix.draws, "shard", "shuffle_key", "doc_id", "source")


def test_empty_input_returns_empty_mix(spark):
    assert build_mix_plan(documents(spark, [])).uses().isEmpty()


def test_block_assignments_match_split_quotas(spark):
    quotas_df = create_small_df(
        spark,
        [("large", 1000), (None, 37), ("fewer than shards", 2)],
        "source string, blocks long",
    )
    blocks_df = quotas_df.selectExpr(
        "source", "explode(sequence(0, blocks - 1)) AS block"
    )
    assignments = collect_rows(assign_blocks_to_shards(blocks_df, quotas_df, 7, 3))
    assert [row[:2] for row in assignments] == collect_rows(blocks_df)
    shard_quotas = collect_rows(
        split_quotas(quotas_df, 7, 3), "source", "shard", "count"
    )
    assert Counter((source, shard) for source, _, shard in assignments) == {
        row[:2]: row[2] for row in shard_quotas
    }


def test_shard_assignment_does_not_materialise_all_blocks(spark):
    quotas_df = create_small_df(
        spark, [("hot", 10**10), ("small", 5)], "source string, blocks long"
    )
    blocks_df = spark.range(0, 10**10, 10**8 + 1).selectExpr(
        "'hot' AS source", "id AS block"
    )
    shards = collect_values(
        assign_blocks_to_shards(blocks_df, quotas_df, 2, 0), "shard"
    )
    assert len(shards) == 100
    assert set(shards) == {0, 1}
