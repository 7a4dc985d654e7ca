"""End-to-end tests for the output of each CLI command. The texts and the email address are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fieldfold.llm.cli import main
from fieldfold.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpora import random_text

ENGLISH = random_text(random.Random(1), 80)
FRENCH = random_text(random.Random(2), 80, "fr")
TEXTS = [
    ENGLISH,
    ENGLISH,
    f"{ENGLISH} more",
    FRENCH,
    "mail ann@example.com the secret question",
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("commands")
    ids = range(len(TEXTS))
    columns = {
        "doc_id": ids,
        "text": TEXTS,
        "lang": ["en", None, None, "fr", None],
        "source": ["web"] * len(TEXTS),
    }
    pq.write_table(pa.table(columns), data_dir / "docs")
    pq.write_table(
        pa.table({"item_id": [1], "text": ["The secret question?"]}),
        data_dir / "benchmark",
    )
    pq.write_table(
        pa.table(
            {"page_id": ids, "url": ["http://a.example/"] * len(ids), "html": TEXTS}
        ),
        data_dir / "pages",
    )
    return data_dir


@pytest.fixture
def run(spark, tables, tmp_path):
    """Return a function that runs a command and returns its output columns, sorted by the first column."""

    def run_command(
        command: str, *options: object, source=tables / "docs"
    ) -> dict[str, list]:
        main([command, *map(str, [source, tmp_path / "output", *options])])
        table = pq.read_table(tmp_path / "output")
        return table.sort_by(table.column_names[0]).to_pydict()

    return run_command


def test_languages(run):
    assert run("languages")["lang_pred"][:4] == ["en", "en", "en", "fr"]


@pytest.mark.parametrize(
    ("command", "kept"),
    [("drop-copies", [0, 2, 3, 4]), ("drop-near-copies", [0, 3, 4])],
)
def test_removes_duplicates_and_preserves_columns(run, tables, command, kept):
    assert run(command) == pq.read_table(tables / "docs").take(kept).to_pydict()


def test_cut_repeats(run):
    assert run("cut-repeats", "--min-words", 20)["text"] == ["", "", "more", *TEXTS[3:]]


@pytest.mark.parametrize(
    ("flags", "last"), [([], []), (["--cut"], ["mail ann@example.com "])]
)
def test_decontaminate(run, tables, flags, last):
    assert run("decontaminate", "--benchmark", tables / "benchmark", *flags)[
        "text"
    ] == [*TEXTS[:4], *last]


def test_redact(run):
    assert run("redact")["text"] == [*TEXTS[:4], "mail [email] the secret question"]


def test_trained_model_scores_frequent_text_higher(run, tables, tmp_path):
    main(["train", str(tables / "docs"), str(tmp_path / "model")])
    english_score, duplicate_score, _, french_score, _ = run(
        "score", "--model", tmp_path / "model"
    )["score"]
    assert (
        english_score == pytest.approx(duplicate_score)
        and french_score < english_score < 0
    )


def test_shard(run):
    sharded = run("shard", "--shards", 2)
    assert sharded["text"] == TEXTS and sorted(sharded["shard"]) == [0, 0, 0, 1, 1]


def test_packed_sequences_decode_to_original_texts(run):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    eos_id = 50256
    (tokens,) = run("pack", "--tokenizer", tokenizer_path, "--end-id", eos_id)["tokens"]
    text = Tokenizer.from_file(tokenizer_path).decode(
        np.frombuffer(tokens, "<u4").tolist(), skip_special_tokens=False
    )
    assert sorted(text.split("<|endoftext|>")[:-1]) == sorted(TEXTS)


def test_archive_and_extract_round_trip(run, tables, tmp_path):
    main(["archive", str(tables / "pages"), str(tmp_path / "archives")])
    assert sorted(run("extract", source=tmp_path / "archives")["payload"]) == sorted(
        map(str.encode, TEXTS)
    )


def test_rejects_existing_output_path(spark, tables, capsys):
    with pytest.raises(SystemExit):
        main(["redact", str(tables / "docs"), str(tables / "docs")])
    assert "already exists" in capsys.readouterr().err
