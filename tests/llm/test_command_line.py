"""Test that the CLI forwards options to the job, writes the full result and never overwrites existing output."""

import pytest

from airtally.llm import __main__ as command_line
from tests.llm.support import make_df, sort_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "start_session", lambda name: spark)


def test_forwards_option_to_job(spark, tmp_path):
    # Synthetic texts that share a 26-byte substring.
    rows = [
        (1, "1abcdefghijklmnopqrstuvwxyz"),
        (2, "2abcdefghijklmnopqrstuvwxyz"),
        (3, None),
    ]
    make_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    command_line.main(
        ["suffix_array_dedup", str(tmp_path), f"{tmp_path}/result", "--window", "20"]
    )
    result = spark.read.parquet(f"{tmp_path}/result").select("doc_id", "n_removed")
    assert sort_rows(result.collect()) == [(1, 26), (2, 26), (3, 0)]


def test_writes_one_example_per_reply(spark, tmp_path):
    # Synthetic conversation turns.
    rows = [
        (1, turn, "assistant" if turn % 2 else "user", f"line {turn}")
        for turn in range(5)
    ]
    turns = make_df(spark, rows, "conv_id long, turn long, role string, text string")
    turns.write.parquet(f"{tmp_path}/conversations.parquet")
    command_line.main(["chat_examples", str(tmp_path), f"{tmp_path}/result"])
    examples = spark.read.parquet(f"{tmp_path}/result").collect()
    assert sorted(row.text[row.loss_start : row.loss_stop] for row in examples) == [
        "line 1",
        "line 3",
    ]


def test_rejects_existing_output_before_reading_input(tmp_path, capsys):
    with pytest.raises(SystemExit):
        command_line.main(["exact_dedup", f"{tmp_path}/missing", str(tmp_path)])
    assert "already exists" in capsys.readouterr().err
