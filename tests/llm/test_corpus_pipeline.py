"""Test that each pipeline stage takes effect and that clean documents pass through unchanged."""

import shutil

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.helpers import frame, add_conflicting_columns
from tillmark.llm.runtime import read_table
from tillmark.llm.standard import load_piece_model
from tillmark.session import stage

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def clean(spark, sample) -> list[str]:
    """Return distinct English texts labelled clean that contain no digits or benchmark items."""
    labels_df = read_table(spark, sample, "labels").filter("quality = 1 AND toxic = 0")
    docs = (
        read_table(spark, sample, "documents")
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
    )
    candidates_df = docs.filter(
        "lang = 'en' AND n_chars BETWEEN 1500 AND 3000 AND text NOT RLIKE '[0-9]'"
    )
    items = [row.text for row in read_table(spark, sample, "benchmark").collect()]
    return [
        row.text
        for row in candidates_df.take(12)
        if not any(item in row.text for item in items)
    ]


def test_each_stage_handles_its_injected_case(spark, sample, clean):
    benchmark_item = read_table(spark, sample, "benchmark").first().text
    # The spam, toxic text and email address are synthetic.
    email = "kim.7@mail.example.com"
    texts = {
        1: clean[0],
        2: clean[0],
        3: clean[0] + " Thus.",
        4: f"{clean[1]} {benchmark_item}",
        5: f"{clean[2]} {email}",
        6: "BUY!! NOW!! " * 50,
        7: clean[3] + " idiot moron scum stupid loser pathetic" * 3,
        8: None,
        9: "",
        None: clean[4],
    }
    rows = [(n, text, None, None, None) for n, text in (*texts.items(), (1, clean[0]))]
    docs = add_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "kept", "n_replaced", "doc", "row"
    )
    input_dtypes, ids_per_stage = docs.dtypes, []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, sample))
        assert docs.dtypes == input_dtypes
        ids_per_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_per_stage == [[0, 1, 1, 2, 3, 4, 5], [0, 1, 4, 5], [0, 1, 5], [0, 1, 5]]

    remaining = {row.doc_id: row for row in docs.collect()}
    assert tuple(remaining[1]) == (*rows[0], *["clash"] * 4)
    assert email not in remaining[5].text and remaining[5].n_chars == len(
        remaining[5].text
    )
    tokenizer = SentencePieceProcessor(model_proto=load_piece_model().serialised)
    for row in corpus_pipeline.STAGES[-1][1](spark, docs, sample).collect():
        assert tokenizer.decode(row.token_ids) == remaining.pop(row.doc_id).text
    assert not remaining


def test_pipeline_runs_end_to_end_on_sample(spark, sample):
    encoded_df = corpus_pipeline.run(spark, sample)
    retention_rate = encoded_df.count() / read_table(spark, sample, "documents").count()
    assert 0.6 < retention_rate < 0.8 and encoded_df.filter("n_tokens = 0").isEmpty()


def test_pipeline_handles_empty_corpus(spark, sample, tmp_path):
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for table in ("labels", "benchmark"):
        shutil.copy(f"{sample}/{table}.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
