"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from policylake.llm.frames import stored
from policylake.llm.token_files import read_token_files
from policylake.storage import Location
from tests.llm.support import (
    SYLLABLES,
    make_document,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    make_documents_with_invalid_ids,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_sorted_tuples


def test_each_stage_drops_expected_documents(spark, tmp_path):
    languages = list(SYLLABLES) * 100
    clean_rows = [
        make_document(
            n,
            generate_text(n, 150, lang),
            lang=lang,
            source="web" if n % 5 else "books",
        )
        for n, lang in enumerate(languages)
    ]
    benchmark_text = generate_text(999, 25)
    bad_rows = [
        make_document(1000, "404 - 500"),
        make_document(1001, clean_rows[0]["text"]),
        make_document(1002, replace_random_words(clean_rows[3]["text"], 1, edits=2)),
        make_document(1003, f"{generate_text(998)} {benchmark_text}"),
    ]
    corpus_dir = write_corpus(
        tmp_path / "corpus",
        documents=clean_rows + bad_rows,
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    documents_df, ids_by_stage = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        documents_df = stored(stage(spark, documents_df, corpus_dir))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in to_sorted_tuples(documents_df, "doc_id")
        ]
    assert ids_by_stage["language_id"] == [*range(300), 1001, 1002, 1003]
    assert ids_by_stage["near_duplicates"] == [*range(300), 1003]
    assert ids_by_stage["decontamination"] == list(range(300))
    assert (
        120 < len(ids_by_stage["mixing"]) < 180
        and ids_by_stage["token_ids"] == ids_by_stage["mixing"]
    )

    output_dir = Location(spark, str(tmp_path / "tokens"))
    assert to_sorted_tuples(
        corpus_pipeline.run(spark, corpus_dir, output_dir.path)
    ) == to_sorted_tuples(documents_df)
    assert to_sorted_tuples(
        read_token_files(output_dir, with_ids=False)
    ) == to_sorted_tuples(documents_df)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, name, stage
):
    corpus_dir = write_corpus(tmp_path)
    rows = make_edge_case_documents() + make_documents_with_invalid_ids()
    documents_df = with_conflicting_columns(table(spark, "documents", rows))
    result_df = stage(spark, documents_df, corpus_dir)
    if name == "token_ids":
        assert result_df.count() == len(rows)
    else:
        assert result_df.dtypes == documents_df.dtypes
        assert (
            set()
            < set(to_sorted_tuples(result_df.drop("lang")))
            <= set(to_sorted_tuples(documents_df.drop("lang")))
        )
    assert stage(spark, documents_df.limit(0), corpus_dir).collect() == []
