"""End-to-end tests for the corpus pipeline. All insults and credentials are synthetic test data."""

import re
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pytest

import corpus_pipeline
from tallyframe import workspace
from tallyframe.llm import jobs
from tallyframe.session import ARROW_BATCH_CONF
from tests.builders import add_table_file, values
from tests.compare import physical_plan
from tests.llm.corpus import (
    conflicting_columns_preserved,
    documents,
    reference_token_ids,
    random_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    texts = {
        doc_id: " ".join(
            random_words(doc_id, 80, 300) + ["idiot", "moron"] * (doc_id % 5 == 0)
        )
        for doc_id in range(100)
    }
    texts |= {
        100: texts[1].replace(" ", "\n"),
        101: texts[2] + " more",
        102: texts[0],
        103: None,
        104: "",
    }
    texts |= {
        105: "my password=made-up-value stays hidden",
        106: " ".join(random_words(106, 100_000, 300)),
    }
    label_rows = [
        {"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)} for doc_id in range(100)
    ]
    tables_dir = add_table_file(
        tmp_path, "labels", pa.Table.from_pylist(label_rows, LABELS_SCHEMA)
    )
    raw_df = documents(spark, [*texts.items(), (3, texts[3]), (None, "nameless")])
    docs_df = input_df = with_conflicting_columns(
        raw_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    )

    remaining_ids = [None, *sorted([*texts, 3])]
    removed_ids_by_stage = [[*range(0, 100, 5), 102], [None, 3, 100, 104], [101], []]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        docs_df = workspace.materialize(stage(spark, docs_df, tables_dir))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert values(docs_df, "doc_id") == remaining_ids
        assert docs_df.dtypes == input_df.dtypes and conflicting_columns_preserved(
            docs_df
        )

    texts[105] = "my password=<redacted> stays hidden"
    assert values(docs_df.where("doc_id = 105"), "text", "n_chars") == [
        (texts[105], 35)
    ]
    pieces = values(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, tables_dir),
        "doc_id",
        "start",
        "ids",
    )
    expected = reference_token_ids(
        jobs.WORD_TOKENIZER, [texts[doc_id] for doc_id in remaining_ids]
    )
    assert [token for *_, ids in pieces for token in ids] == [
        token for ids in expected for token in [*ids, 2]
    ]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    add_table_file(tmp_path, "labels", LABELS_SCHEMA.empty_table())
    tables_dir = add_table_file(
        tmp_path,
        "documents",
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}).empty_table(),
    )
    assert corpus_pipeline.run(spark, tables_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        jobs.page_texts_without_boilerplate,
        jobs.exact_duplicate_groups,
        jobs.secret_spans,
    ],
)
def test_boilerplate_dedup_and_secret_jobs_avoid_python_udfs_and_cross_joins(
    spark, sample_tables, monkeypatch, job
):
    plans, original_write = [], workspace._written

    def record_plan_and_write(spark, df, path):
        plans.append(physical_plan(df))
        return original_write(spark, df, path)

    monkeypatch.setattr(workspace, "_written", record_plan_and_write)
    plans.append(physical_plan(job(spark, sample_tables)))
    assert len(plans) > 1 and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.page_texts_without_boilerplate,
        jobs.exact_duplicate_groups,
        jobs.packed_pieces,
        jobs.toxicity_scores,
        jobs.document_shards,
        jobs.embedding_components,
        jobs.secret_spans,
        jobs.encoding_digests,
        jobs.near_duplicate_components,
        jobs.document_token_counts,
        jobs.benchmark_matches,
    ],
)
def test_job_restores_session_conf_and_removes_unused_scratch_tables(
    spark, sample_tables, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(workspace, "_scratch_folder", lambda _: str(tmp_path))
    session = spark.newSession()
    for conf_key in ARROW_BATCH_CONF:
        session.conf.unset(conf_key)
    original_conf = session.conf.getAll
    input_dirs = {
        Path(urlsplit(file_uri).path).parent
        for file_uri in job(session, sample_tables).inputFiles()
    }
    assert session.conf.getAll == original_conf
    assert set(tmp_path.iterdir()) <= input_dirs
