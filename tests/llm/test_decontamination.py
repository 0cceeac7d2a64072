"""Test benchmark n-gram matching against a brute-force search. All items are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from policylake.llm.decontamination import Benchmark, WindowIndex
from policylake.llm.words import Words
from tests.llm.support import (
    make_document,
    make_edge_case_documents,
    generate_text,
    make_documents_with_invalid_ids,
    table,
    with_conflicting_columns,
)
from tests.support import get_final_plan, to_sorted_tuples

word_lists = st.lists(
    st.lists(st.sampled_from(["a", "b", "ab", "é"]), max_size=9), max_size=5
)


def find_reference_matches(
    words: list[str], items: list[list[str]], window_size: int
) -> tuple[set, set]:
    matched_positions, matched_ids = set(), set()
    for item_id, item in enumerate(items):
        size = min(window_size, len(item))
        windows = [item[i : i + size] for i in range(len(item) - size + 1) if item]
        for i in range(len(words)):
            if words[i : i + size] in windows:
                matched_positions.update(range(i, i + size))
                matched_ids.add(str(item_id))
    return matched_positions, matched_ids


def scan_for_matches(
    texts: list[list[str]], items: list[list[str]]
) -> list[tuple[set, set]]:
    item_ids = pa.array(map(str, range(len(items))), pa.string())
    index = WindowIndex(
        item_ids, pa.array([", ".join(item) for item in items], pa.string()), 3
    )
    _, spans, matched_ids = index.scan(
        pa.array([" ".join(words) for words in texts], pa.string())
    )
    matched_positions = [
        [
            pos
            for span in doc_spans
            for pos in range(span["first_word"], span["end_word"])
        ]
        for doc_spans in spans.to_pylist()
    ]
    assert all(positions == sorted(set(positions)) for positions in matched_positions)
    return [
        (set(positions), set(ids))
        for positions, ids in zip(matched_positions, matched_ids.to_pylist())
    ]


@given(word_lists, word_lists)
def test_scan_matches_brute_force_search(texts, items):
    assert scan_for_matches(texts, items) == [
        find_reference_matches(words, items, 3) for words in texts
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", property(lambda self: np.ones(len(self.starts), "u8"))
    )
    texts = [list("xabcx"), list("xyz"), list("cba")]
    items = [list("abc"), list("cba")]
    assert scan_for_matches(texts, items) == [
        ({1, 2, 3}, {"0"}),
        (set(), set()),
        ({0, 1, 2}, {"1"}),
    ]


@pytest.mark.parametrize("set_text_bytes", [10**6, 12])
def test_removes_spans_and_documents_regardless_of_shard_count(spark, set_text_bytes):
    texts = ["one two three four", "THREE-four, five", "é!", "six seven eight"]
    items = table(
        spark, "benchmark", ({"item_id": 9 + n, "text": texts[n]} for n in range(4))
    )
    benchmark = Benchmark(items, window_words=3, set_text_bytes=set_text_bytes)
    assert benchmark.sets == (1 if set_text_bytes > 100 else 5)
    rows = [
        make_document(1, "Ä: One two\nthree four five; keep é"),
        make_document(2, "six seven É"),
    ]
    documents = with_conflicting_columns(
        table(spark, "documents", [*rows, make_document(3, None)])
    )

    matches = benchmark.find(documents).orderBy("doc_id").collect()
    assert [row[1:4] for row in matches] == [
        (8, 6, ["10", "11", "9"]),
        (3, 0, []),
        (0, 0, []),
    ]
    assert matches[0].spans == [(1, 6, 4, 27), (7, 8, 34, 36)]
    cleaned = benchmark.remove_spans(documents)
    assert cleaned.dtypes == documents.dtypes
    cleaned_texts = dict(to_sorted_tuples(cleaned, "doc_id", "text"))
    assert cleaned_texts == {1: "Ä: \n; keep \n", 2: "six seven É", 3: None}
    assert to_sorted_tuples(benchmark.remove_documents(documents)) == to_sorted_tuples(
        documents.filter("doc_id > 1")
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents() + make_documents_with_invalid_ids()
    suffix = " ".join(rows[10]["text"].split()[-12:])
    items = [(1, None), (2, ""), (3, "?!"), *[(4, suffix)] * 2, (4, f"{suffix} x")]
    items.append((None, generate_text(3)))
    items = table(
        spark, "benchmark", ({"item_id": n, "text": text} for n, text in items)
    )
    benchmark = Benchmark(with_conflicting_columns(items))
    matches = benchmark.find(
        with_conflicting_columns(table(spark, "documents", rows))
    ).toArrow()
    assert matches.num_rows == len(rows)
    assert [
        row
        for row in to_sorted_tuples(matches, "doc_id", "n_words", "n_hit", "items")
        if row[2]
    ] == [
        (None, 60, 60, []),
        (20, 450_000, 12, ["4"]),
        *[(30, 60, 60, [])] * 3,
    ]


def test_empty_benchmark_keeps_all_documents_without_shuffle(spark):
    documents = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    cleaned = Benchmark(table(spark, "benchmark", [])).remove_documents(documents)
    assert "Exchange" not in get_final_plan(cleaned) and cleaned.count() == 3
