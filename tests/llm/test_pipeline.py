"""Tests that each pipeline stage takes effect and leaves clean documents unchanged. Text is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from sendscope.llm.queries import load_default_piece_model
from sendscope.sources.scratch import materialize
from tests.llm.corpus import (
    LONG_TEXT_WORDS,
    apply_random_edits,
    random_words,
    random_text,
    with_extra_columns,
)
from tests.support import collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = "aeioukltn"
CLEAN_DOCS = {n: random_text(n, 200, LETTERS).replace(" ", "\n", 1) for n in range(40)}
UNIQUE_PASSAGE = random_text("own", 150, LETTERS)
PLANTED_DOCS = {
    50: CLEAN_DOCS[1],
    51: apply_random_edits(random_words(2, 200, LETTERS), 2, 0),
    52: f"{UNIQUE_PASSAGE} {random_text(3, 60, LETTERS)}",
    53: random_text(4, 60, LETTERS),
    54: "12 34 !!",
    55: random_text(0, 80, "αβγδεζηθ"),
}


def documents(spark):
    rows = [
        (n, text, None if n in (0, 55) else "xx", f"s{n % 3}", len(text))
        for n, text in (CLEAN_DOCS | PLANTED_DOCS).items()
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_filter_stage_removes_only_its_target_documents(spark):
    docs_df, remaining_ids = documents(spark), []
    for _, stage in STAGES[:3]:
        docs_df = materialize(stage(spark, docs_df, ""))
        texts = dict(collect_rows(docs_df, "doc_id", "text"))
        assert (
            CLEAN_DOCS.items() <= texts.items()
            and docs_df.dtypes == documents(spark).dtypes
        )
        remaining_ids.append(sorted(texts.keys() - CLEAN_DOCS.keys()))
    assert remaining_ids == [[50, 51, 52, 53], [52, 53], [52]]
    assert texts[52] == f"{UNIQUE_PASSAGE} "
    assert docs_df.filter("n_chars != length(text) OR NOT lang <=> 'xx'").isEmpty()


def test_pipeline_outputs_tokenized_data_mixture(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decode = SentencePieceProcessor(
        model_proto=load_default_piece_model().serialized
    ).decode
    texts = CLEAN_DOCS | {52: f"{UNIQUE_PASSAGE} "}
    assert all(
        row.round_trip and decode(row.token_ids) == texts[row.doc_id] for row in rows
    )
    n_words = sum(len(texts[row.doc_id].split()) for row in rows)
    assert n_words == pytest.approx(1.5 * (40 * 200 + 150), abs=300)


def test_stage_output_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_files, exists_by_stage = [], []

    def spy_stage(spark, docs_df, sf_dir):
        input_files.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("watch", spy_stage)] * 4)
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(
        CLEAN_DOCS | PLANTED_DOCS
    )
    assert exists_by_stage[-1] == [True, False, False, True]


@pytest.mark.parametrize(("number", "n_rows"), [(0, 4), (1, 4), (2, 7), (3, 5), (4, 7)])
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, number, n_rows):
    rows = [
        (None, None, None, None, None),
        (None, "without an id", "xx", "b", 13),
        (1, None, "xx", "a", 0),
        (2, "", "xx", None, 0),
        *[(3, "twice the same", "xx", "b", None)] * 2,
        (4, random_text(0, LONG_TEXT_WORDS), "yy", "a", 1),
    ]
    docs_df = with_extra_columns(
        spark.createDataFrame(rows, SCHEMA), "rejected", "kept", "n_words", "shard"
    )
    _, stage = STAGES[number]
    result_df = materialize(stage(spark, docs_df, ""))
    assert result_df.count() == n_rows
    assert stage is STAGES[-1][1] or tuple(result_df.columns) == COLUMNS
    assert stage(spark, materialize(docs_df.limit(0)), "").collect() == []
