from collections import Counter

import corpus_pipeline
from tests.comparison import collect_rows, collect_values
from tests.llm.corpus import documents, generate_text, table

BENCHMARK_TEXT = generate_text(5000, 30)


def write_input_tables(spark, input_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )


def test_each_stage_produces_expected_documents(spark, workspace):
    clean = [(i, generate_text(i), "en", f"source{i % 3}") for i in range(120)]
    clean += [
        (None, generate_text(120), None, None),
        (121, generate_text(121, 5000), "en", "source0"),
    ]
    # Deliberately corrupt the text to create low-quality examples.
    corrupted = [
        (i, generate_text(i).upper().replace(" ", "!! "), "en", "source0")
        for i in range(200, 260)
    ]
    duplicates = [clean[1], (300, clean[2][1] + " ", "en", None)]
    contaminated = [(400, f"{generate_text(400)} {BENCHMARK_TEXT}", "en", "source1")]
    labels = [(row[0], 1) for row in clean] + [(row[0], 0) for row in corrupted]
    write_input_tables(
        spark,
        workspace.path,
        clean + corrupted + duplicates + contaminated + [(500, None), (501, "")],
        labels,
    )

    docs_df = spark.read.parquet(workspace / "documents.parquet")
    input_columns = docs_df.columns
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = workspace.stage(stage(spark, docs_df, workspace.path))
        id_counts_by_stage.append(Counter(collect_values(docs_df, "doc_id")))

    assert id_counts_by_stage[:3] == [
        Counter(row[0] for row in rows)
        for rows in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    assert id_counts_by_stage[3].keys() <= id_counts_by_stage[2].keys()
    assert set(id_counts_by_stage[3].values()) == {1, 2}
    assert id_counts_by_stage[4] == id_counts_by_stage[3]
    assert (
        len(set(collect_rows(docs_df, "shard", "slot")))
        == id_counts_by_stage[4].total()
    )


def test_empty_corpus_produces_no_shards(spark, workspace):
    write_input_tables(spark, workspace.path, [], [])
    assert corpus_pipeline.run(spark, workspace.path).isEmpty()
