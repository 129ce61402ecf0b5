import pytest

import corpus_pipeline
from tablegate.llm.queries import VOCABULARY_FILE
from tablegate.llm.tokenization import read_vocabulary
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import (
    documents,
    generate_words,
    replaced,
    text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = text(0, 20)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    make_df(spark, "item_id bigint, text string", (1, BENCHMARK_ITEM)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, data_dir):
    source_words = generate_words(1, 200)
    unique_text = text(2, 150)
    texts = [
        " ".join(source_words),
        "too short",
        " ".join(replaced(source_words, 7)),
        " ".join([unique_text, *source_words[50:120]]),
        f"{text(3, 80)} {BENCHMARK_ITEM}",
        text(4, 80),
    ]
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out"), "doc_id", "token_ids"
    )

    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    doc_ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")]
        for stage_df in stage_dfs
    ]
    assert doc_ids_by_stage == [[0, 2, 3, 4, 5], [0, 3, 4, 5], [0, 3, 4, 5], [0, 3, 5]]
    assert stage_dfs[-1].where("n_chars != length(text)").isEmpty()
    tokens = read_vocabulary(VOCABULARY_FILE)
    decoded = [
        (doc_id, b"".join(tokens[token_id] for token_id in token_ids).decode())
        for doc_id, token_ids in encoded
    ]
    assert decoded == [(0, texts[0]), (3, unique_text), (5, texts[5])]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    texts = [None, "", text(1, 60), text(1, 60), text(2, 60), text(3, 100_000)]
    docs_df = documents(
        spark,
        texts,
        ids=[1, 2, 3, 3, None, 4],
        sources=[None, "a", "a", "a", None, "b"],
    )
    result_df = stage(spark, with_conflicting_columns(docs_df), data_dir)
    assert result_df.count() == {"quality_rules": 4, "jaccard_join": 5}.get(name, 6)
    assert stage is corpus_pipeline.tokenize or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), data_dir).isEmpty()
