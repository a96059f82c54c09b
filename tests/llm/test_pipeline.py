"""Test the corpus pipeline with synthetic documents that target each stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from placewise.llm.runtime import materialize_stage
from tests.llm.corpus import (
    CLASHING_NAMES,
    collect_multiset,
    fetch,
    make_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_tokens import encode_text, unpacked

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
ITEM = generate_text(500, 25)
PASSAGE = generate_text(501, 150)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    passage_50_words, passage_51_words = (
        " ".join(word + "ka" for word in generate_text(n, n).split()) for n in (50, 51)
    )
    assert 250 < len(passage_50_words.encode()) < 400 > len(passage_51_words.encode())
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(60)}
    clean_texts |= {
        60: f"{generate_text(60, 100)}<{passage_50_words}>",
        61: f"{generate_text(61, 100)}[{passage_50_words}]",
    }
    dirty_texts = {
        100: generate_text(100, 80, "при вет мир да"),
        101: clean_texts[1],
        102: clean_texts[2] + " ka",
        103: f"{generate_text(103, 150)} é{PASSAGE}.",
        104: f"{generate_text(104, 150)} ũ{PASSAGE}!",
        105: f"{generate_text(105, 100)} {ITEM}",
        106: PASSAGE,
        107: f"{generate_text(107, 100)}<{passage_51_words}>",
        108: f"{generate_text(108, 100)}[{passage_51_words}]",
    }
    rows = [
        (doc_id, text, "aa", None, len(text)) for doc_id, text in clean_texts.items()
    ]
    rows += [
        (doc_id, text, None, "web", None)
        for doc_id, text in [*dirty_texts.items(), *make_edge_case_rows()]
    ]
    docs, dropped_ids_by_stage = make_df(spark, rows, **COLUMNS), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = collect_multiset(docs, "doc_id"), materialize_stage(
            spark, stage, docs, folder
        )
        dropped_ids_by_stage.append(
            {doc_id for (doc_id,) in input_ids - collect_multiset(docs, "doc_id")}
        )
        assert docs.columns == [*COLUMNS, *CLASHING_NAMES]
    assert {100, 9000, 9001, 9002, 9004, None} <= dropped_ids_by_stage[0]
    assert dropped_ids_by_stage[1:] == [{101, 102, 9020}, {106}, {105}]

    output_rows = fetch(docs)
    assert {(*row, *CLASHING_NAMES) for row in rows[: len(clean_texts)]} <= set(
        output_rows
    )
    trimmed_docs = {
        doc_id: (text, n_chars)
        for doc_id, text, _, _, n_chars, *_ in output_rows
        if doc_id in dirty_texts
    }
    expected_texts = {
        103: f"{generate_text(103, 150)} .",
        104: f"{generate_text(104, 150)} !",
    }
    expected_texts |= {
        107: f"{generate_text(107, 100)}<>",
        108: f"{generate_text(108, 100)}[]",
    }
    assert trimmed_docs == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert Counter(doc_id for doc_id, *_ in output_rows) >= Counter(
        {9007: 1, 9020: 1, 9021: 2, None: 2}
    )

    packed_rows = fetch(
        corpus_pipeline.STAGES[-1][1](spark, docs, folder), "doc_id", "ids"
    )
    token_counts = Counter(
        (doc_id, token) for doc_id, ids in packed_rows for token in unpacked(ids)
    )
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text, *_ in output_rows
        for token in encode_text(text)
    )


def test_intermediate_stages_preserve_null_and_empty_texts(spark, folder):
    docs = make_df(
        spark,
        [
            (1, None, None, None, None),
            (2, "", "aa", "web", 0),
            (None, " ", None, None, 1),
        ],
        **COLUMNS,
    )
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert collect_multiset(stage(spark, docs, folder)) == collect_multiset(docs)


def test_empty_input(spark, folder):
    pq.write_table(pa.schema(COLUMNS).empty_table(), f"{folder}/documents.parquet")
    assert fetch(corpus_pipeline.run(spark, folder)) == []
