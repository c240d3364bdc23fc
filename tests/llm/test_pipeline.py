"""Corpus pipeline tests. The injected documents, including their email addresses and corrupted text, are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardmart.llm.chat import conversation_perspectives
from cardmart.llm.corpus import read_table
from cardmart.llm.fingerprints import weighted_fingerprints
from cardmart.llm.licenses import document_licenses
from cardmart.sources.scratch import ensure_checkpoint_root, spilled
from tests.llm.texts import (
    generate_random_text,
    collect_sorted_by_id,
    documents,
    stored,
)

JUNK, COPY, NEAR_COPY, LEAKED, ONLY_LEAK, PRIVATE, NULL, EMPTY = range(9001, 9009)
EXTRA_COLUMNS = {
    "score": "mine",
    "keep": "mine",
    "spans": "mine",
    "clean_text": "mine",
    "others": "mine",
}


def write_corpus(output_dir, source_dir, docs):
    for name in ("labels", "benchmark"):
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet"),
            output_dir / f"{name}.parquet",
        )
    pq.write_table(docs, output_dir / "documents.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def stages(spark, data_root, tmp_path_factory):
    """Return the pipeline input and each stage's output as rows keyed by doc_id."""
    source_dir = data_root / "sf0.01"
    docs = stored(source_dir, "documents")
    high_quality_ids = {
        label["doc_id"]
        for label in stored(source_dir, "labels")
        if label["quality"] == 1
    }
    texts_by_length = sorted(
        {doc["text"] for doc in docs if doc["doc_id"] in high_quality_ids}, key=len
    )
    passage = stored(source_dir, "benchmark")[0]["text"]
    injected_texts = {
        JUNK: "!! ".join(texts_by_length[-5].upper().split()),
        COPY: texts_by_length[-1],
        NEAR_COPY: f"{texts_by_length[-1]} the",
        LEAKED: f"{texts_by_length[-2][:900]} {passage} {texts_by_length[-3][:900]}",
        ONLY_LEAK: passage,
        PRIVATE: f"{texts_by_length[-4][:900]} someone@mail.example.com {texts_by_length[-6][:900]}",
        NULL: None,
        EMPTY: "",
    }
    docs += [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in injected_texts.items()
    ]
    table = pa.Table.from_pylist([doc | EXTRA_COLUMNS for doc in docs])
    corpus_dir = write_corpus(tmp_path_factory.mktemp("corpus"), source_dir, table)

    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(spilled(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [{row.doc_id: row for row in df.collect()} for df in stage_dfs]


def test_each_filter_drops_expected_injected_documents(stages):
    dropped_ids = [
        before.keys() - after.keys() for before, after in zip(stages, stages[1:])
    ]
    assert (
        JUNK in dropped_ids[0]
        and {COPY, NEAR_COPY} <= dropped_ids[1]
        and ONLY_LEAK in dropped_ids[2]
    )
    assert dropped_ids[3] == dropped_ids[4] == set()
    assert len(stages[-1]) > 0.7 * len(stages[0])
    assert len({row.text or "" for row in stages[2].values()}) == len(stages[2])


def test_tokenizes_redacted_text_and_preserves_other_columns(stages):
    input_rows, output_rows = stages[0], stages[-1]
    assert "[…]" in output_rows[LEAKED].text and "[EMAIL]" in output_rows[PRIVATE].text
    assert all(
        row.round_trip and row.n_chars == len(row.text or "")
        for row in output_rows.values()
    )
    assert all(
        row[name] == value
        for row in output_rows.values()
        for name, value in EXTRA_COLUMNS.items()
    )
    assert sum(
        row.text == input_rows[doc_id].text for doc_id, row in output_rows.items()
    ) > 0.85 * len(output_rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_texts_duplicate_rows_and_column_collisions(
    spark, data_root, name
):
    sf_dir = data_root / "sf0.001"
    rng = random.Random(0)
    passage = stored(sf_dir, "benchmark")[0]["text"]
    prefix = generate_random_text(rng, 40_000)
    texts = [
        None,
        "",
        generate_random_text(rng, 30),
        f"{prefix} {passage} end@example.com",
    ]
    colliding_columns = (
        f"'mine' AS {column}" for column in (*EXTRA_COLUMNS, "n_tokens")
    )
    docs = documents(spark, texts).selectExpr(
        "doc_id + 9000 AS doc_id", "text", *colliding_columns
    )
    rows = collect_sorted_by_id(
        dict(corpus_pipeline.STAGES)[name](spark, docs.union(docs), str(sf_dir))
    )

    assert rows[::2] == rows[1::2] and all(
        row[column] == "mine" for row in rows for column in EXTRA_COLUMNS
    )
    retained_indices = {"quality": [2, 3], "near_duplicates": [0, 2, 3]}.get(
        name, [0, 1, 2, 3]
    )
    assert [row.text for row in rows[:-2:2]] == [
        texts[index] for index in retained_indices[:-1]
    ]
    expected_substring = {"decontamination": "[…]", "personal_data": "[EMAIL]"}.get(
        name, passage
    )
    assert rows[-1].text.startswith(prefix) and expected_substring in rows[-1].text
    assert [row.n_tokens for row in rows[:4]] == [0 if name == "tokens" else "mine"] * 4


def test_missing_tokenizer_fails_before_reading_documents(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "no such folder")


def test_empty_corpus_produces_empty_output(spark, data_root, tmp_path):
    source_dir = data_root / "sf0.001"
    result = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, source_dir, pq.read_table(source_dir / "documents.parquet")[:0]
        ),
    )
    assert result.isEmpty() and "token_ids" in result.columns


def test_run_deletes_intermediate_checkpoints_and_preserves_input(
    spark, data_root, tmp_path, monkeypatch
):
    def list_checkpoints() -> list[Path]:
        return list(Path(ensure_checkpoint_root(spark)).glob("*/stage-counted-*"))

    def record_checkpoint_count(spark, docs, sf_dir):
        checkpoint_counts.append(len(list_checkpoints()))
        return docs

    source_dir = data_root / "sf0.001"
    checkpoint_counts = []
    corpus_dir = write_corpus(
        tmp_path, source_dir, pq.read_table(source_dir / "documents.parquet")
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("counted", record_checkpoint_count)] * 3
    )
    result = corpus_pipeline.run(spark, corpus_dir)
    assert checkpoint_counts == [0, 1, 1] and len(list_checkpoints()) == 1
    assert collect_sorted_by_id(result) == collect_sorted_by_id(
        read_table(spark, corpus_dir, "documents")
    )


def test_native_operators_use_no_python_udfs(spark, data_root, capsys):
    sf_dir = str(data_root / "sf0.001")
    docs = read_table(spark, sf_dir, "documents")
    document_licenses(spark, sf_dir).explain()
    assert "Exchange" not in (plans := capsys.readouterr().out)
    weighted_fingerprints(docs).explain()
    conversation_perspectives(spark, sf_dir).explain()
    corpus_pipeline.mask_personal_data(spark, docs, sf_dir).explain()
    plans += capsys.readouterr().out
    assert not any(
        node in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
