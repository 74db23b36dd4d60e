import corpus_pipeline
from meterhouse.operators.staging import create_local_dataframe, stage
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = generate_text("footer", 8)
LEAK = generate_text("leak", 14)


def corpus(spark, corpus_dir, texts: list[tuple]) -> str:
    rows = [
        (n, text, None if n == 500 else "aa", None, len(text or ""))
        for n, text in texts
    ]
    with_conflicting_columns(
        create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_local_dataframe(
        spark, [(1, LEAK), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        (n, f"{generate_text(n)}\n{FOOTER}" if n < 15 else generate_text(n))
        for n in range(120)
    ]
    texts += [
        (500, generate_text(0, 60, "zz")),
        (501, None),
        (502, "..."),
        (503, generate_text(3).upper()),
    ]
    texts += [(504, f"{generate_text(504)} {LEAK}"), texts[50]]
    corpus_dir = corpus(spark, tmp_path, texts)
    docs_df, ids_by_stage = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, apply_stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, stage(apply_stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())

    assert (
        ids_by_stage["language_id"]
        == ids_by_stage["line_dedup"]
        == sorted([*range(120), 50, 503, 504])
    )
    assert ids_by_stage["simhash_near_dedup"] == [*range(120), 504]
    assert ids_by_stage["benchmark_decontamination"] == [*range(120)]
    for row in docs_df.collect():
        assert row.text == generate_text(row.doc_id) and row.n_chars == len(row.text)


def test_pipeline_filters_and_tokenizes_edge_case_documents(spark, tmp_path):
    corpus_dir = corpus(
        spark,
        tmp_path,
        [(n, generate_text(n)) for n in range(40)] + edge_case_documents(),
    )
    tokens_df = corpus_pipeline.run(spark, corpus_dir)
    assert set(CONFLICTING_COLUMNS) < set(tokens_df.columns)
    rows = tokens_df.collect()
    doc_ids = [row.doc_id for row in rows]
    assert [doc_ids.count(n) for n in (9001, 9002, 9006, 9008, 9009, None)] == [
        0,
        0,
        1,
        1,
        2,
        1,
    ]
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in rows
    )


def test_empty_corpus_writes_empty_output(spark, tmp_path):
    corpus_pipeline.main([corpus(spark, tmp_path, []), f"{tmp_path}/tokens"])
    assert spark.read.parquet(f"{tmp_path}/tokens").select("token_ids").collect() == []
