"""Test jobs against their SQL definitions and verify each stage of the corpus pipeline."""

import duckdb
import pytest

import corpus_pipeline
from airtally.definitions import load_definition
from airtally.llm import jobs
from tests.llm.support import make_df, with_conflicting_columns
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (jobs.exact_dedup, "documents", "exact_duplicate_groups"),
        (jobs.jaccard_join, "documents", "near_duplicate_classes"),
        (jobs.warc_round_trip, "pages", "archived_pages"),
    ],
)
def test_job_matches_sql_definition(spark, sample_dir, job, table, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
        )
        assert_same_rows(
            job(spark, sample_dir),
            connection.sql(load_definition(statement)).to_arrow_table(),
        )


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_each_stage_removes_only_expected_documents(
    spark, tmp_path, monkeypatch, id_type
):
    # All texts are synthetic.
    def make_text(topic: str) -> str:
        return " ".join(f"the {topic} of day {day} was fine" for day in range(30))

    def make_doc_ids(*indices: int) -> list:
        return [index if id_type == "long" else f"page/{index:02}" for index in indices]

    # Include enough clean documents that the sampled mixture cannot be empty by chance.
    clean_indices = range(8, 28)
    question = "which of the following animals sleeps through the whole winter"
    texts = [
        None,
        "123",
        make_text("rain"),
        make_text("rain"),
        make_text("wind"),
        f"{make_text('wind')} indeed",
        f"{make_text('snow')} {question}",
        make_text("sun"),
        *(make_text(f"cloud{index}") for index in clean_indices),
    ]
    rows = [
        (
            *make_doc_ids(index),
            text,
            "en" if index % 2 else None,
            None if index == 7 else "web",
            None,
        )
        for index, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        make_df(spark, [*rows, rows[7]], DOCUMENT_SCHEMA.replace("long", id_type, 1))
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [(1, question)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    input_ids_by_stage = {}

    def spy_on_stage(name, stage):
        def wrapper(session, input_df, data_dir):
            assert input_df.columns == docs.columns and input_df.inputFiles()
            input_ids_by_stage[name] = sorted(row.doc_id for row in input_df.collect())
            return stage(session, input_df, data_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    mixture = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert list(input_ids_by_stage.items()) == [
        ("language_id", make_doc_ids(0, 1, 2, 3, 4, 5, 6, 7, 7, *clean_indices)),
        ("exact_dedup", make_doc_ids(2, 3, 4, 5, 6, 7, 7, *clean_indices)),
        ("jaccard_join", make_doc_ids(3, 4, 5, 6, 7, *clean_indices)),
        ("benchmark_decontamination", make_doc_ids(3, 4, 6, 7, *clean_indices)),
        ("source_mixture", make_doc_ids(3, 4, 7, *clean_indices)),
    ]
    assert mixture and {row.doc_id for row in mixture} <= set(
        make_doc_ids(3, 4, 7, *clean_indices)
    )


def test_empty_corpus_returns_empty_mixture(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, [], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
