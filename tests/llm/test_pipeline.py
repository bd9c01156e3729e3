"""Tests that each pipeline stage removes exactly the synthetic records that target it."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from shufflescope.llm.tables import load_corpus_table
from shufflescope.workspace import materialize
from tests.llm.corpora import generate_text, with_conflicting_columns, write_corpus


def test_each_stage_removes_only_expected_records(spark, tmp_path):
    question = generate_text(900, 20)
    boilerplate = "Subscribe to our newsletter today."
    clean = {doc_id: generate_text(doc_id) for doc_id in range(60)}
    clean |= {
        60: f"{generate_text(60)}\n{boilerplate}",
        61: f"{generate_text(61)}\n{boilerplate}",
        62: generate_text(62, 30_000),
    }
    # Synthetic low-quality documents, duplicates and benchmark contamination.
    junk = {
        doc_id: "### ".join(generate_text(doc_id).split()) for doc_id in range(100, 112)
    } | {112: None, 113: ""}
    injected = {
        200: generate_text(1),
        300: generate_text(2).replace("\n", " "),
        400: f"{generate_text(400)} {question}",
    }
    rows = [
        (doc_id, text, None, "made-up", len(text or ""))
        for doc_id, text in (clean | junk | injected).items()
    ]
    lab = write_corpus(
        tmp_path,
        documents=[*rows, rows[5], (None, generate_text(500), *[None] * 3)],
        benchmark=[(1, question)],
    )

    docs = with_conflicting_columns(load_corpus_table(spark, lab, "documents"))
    input_dtypes = docs.dtypes
    doc_ids = {None, *clean, *junk, *injected}
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, lab))
        output_rows = docs.collect()
        assert docs.dtypes == input_dtypes and all(
            row.n_chars == len(row.text)
            for row in output_rows
            if row.doc_id is not None
        )
        removed_by_stage.append(
            doc_ids - (doc_ids := {row.doc_id for row in output_rows})
        )
    assert removed_by_stage == [set(junk), {None, 200}, {300}, {400}]
    assert sorted(row[:2] for row in output_rows) == sorted(
        (clean | {61: generate_text(61)}).items()
    )

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, lab).collect()
    assert {row.doc_id for row in packed if row.batch_id is not None} == set(
        clean
    ) and len(packed) > len(clean)
    tokens_by_doc = {doc_id: [] for doc_id in clean}
    for row in sorted(packed):
        tokens_by_doc[row.doc_id] += row.input_ids
    decode = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    ).decode
    assert {
        doc_id: decode(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    } == {row.doc_id: row.text for row in output_rows}


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert "batch_id" in packed.columns and packed.isEmpty()
