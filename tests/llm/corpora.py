"""Small test corpora covering edge cases. All texts, addresses, numbers and keys are synthetic."""

from __future__ import annotations

import random
import re
import string
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# The two languages in each family share half of their syllables.
SYLLABLES = {
    "de": "en er st an sch ung ei ß ü keit ge ach".split(),
    "en": "en er st an th ing wh ly ed ble ea sh".split(),
    "es": "que la es de ción ado ñ rr os mi ue í".split(),
    "fr": "que la es de eau oi è ç ment ier aux ou".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score words spans count value name size shard slot start length tile bucket place rank kind row".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_changes: int) -> str:
    """Replace ``num_changes`` randomly chosen words with random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a corpus DataFrame with sequential document ids starting at 0."""
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())})
    )


@cache
def benchmark_items() -> dict[int, str | None]:
    rng = random.Random(1)
    long_text = random_text(rng, 30)
    shared_text = random_text(rng, 10)
    return {
        2: long_text,
        10: shared_text,
        100: f"{shared_text} more",
        3: "Tiny item, É!",
        4: None,
        5: "?!",
        6: "solitary",
    }


@cache
def documents() -> dict[int, dict]:
    """Return the test documents keyed by id."""
    rng, items = random.Random(2), benchmark_items()
    rows = [
        (random_text(rng, rng.randint(30, 120), lang), lang)
        for lang in SYLLABLES
        for _ in range(25)
    ]
    base_text = random_text(rng, 300)
    long_text = random_text(rng, 9000)
    passage = random_text(rng, 36)
    edge_cases = [
        None,
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "12 + 34",
        "a",
        "A",
        "a b",
        " a b",
    ]
    edge_cases += ["a\n\tb", "a\xa0b", "a\x00b", "😀 É é"]
    edge_cases += [
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\n "),
    ]
    edge_cases += [
        replace_random_words(rng, base_text, num_changes) for num_changes in range(1, 9)
    ]
    edge_cases += [
        long_text,
        long_text,
        long_text + " tail",
        "echo " * 36,
        "echo " * 35 + "end",
        "ö" * 3000,
    ]
    edge_cases += [
        f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}",
        f"{passage}\n",
        " ".join(passage.split(" ")[:34]),
    ]
    edge_cases += [
        f"{random_text(rng, 20)} {items[2].title()}. {items[10]}",
        " ".join(items[2].split(" ")[3:12]),
    ]
    edge_cases += ["TINY-item É and tiny item é", "Solitary", "solitaryish"]
    edge_cases += [
        "😀 ann@mail.example.com, 10.0.0.256 or 10.0.0.25; 4111 1111 1111 1111 +1 (415) 555-0100"
    ]
    rows += [(text, None) for text in edge_cases]
    sources = ["web"] * 6 + ["books", "books", "code", None]
    return {
        7 * index
        - 50: {
            "doc_id": 7 * index - 50,
            "text": text,
            "lang": lang,
            "source": rng.choice(sources),
        }
        for index, (text, lang) in enumerate(rows)
    }


def texts() -> dict[int, str]:
    return {doc_id: row["text"] or "" for doc_id, row in documents().items()}


def _make_pages() -> list[dict]:
    large, small = "é" * 500, "é" * 499 + "."
    bodies = [
        None,
        "",
        large,
        large,
        large,
        small,
        small,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        *texts().values(),
    ]
    urls = [None, "", "http://a.example/é x\r\nWARC-Type: forged", "http://b.example/"]
    return [
        {"page_id": index - 3, "url": urls[index % 4], "html": html}
        for index, html in enumerate(bodies)
    ]


def write_corpus(folder: Path, empty: bool = False, messy: bool = False) -> str:
    """Write the corpus tables. ``messy`` adds duplicate rows, null ids and conflicting column names."""
    items = [
        {"item_id": item_id, "text": text}
        for item_id, text in benchmark_items().items()
    ]
    for name, rows in {
        "documents": list(documents().values()),
        "benchmark": items,
        "pages": _make_pages(),
    }.items():
        table = pa.Table.from_pylist(rows)
        if messy:
            id_column = table.column_names[0]
            text_column = "html" if name == "pages" else "text"
            dirty_rows = [
                {**rows[-1], text_column: None},
                {**rows[-1], id_column: None, text_column: "stray"},
            ]
            table = pa.Table.from_pylist(
                [*rows, *rows[::9], *dirty_rows][::-1], table.schema
            )
            for column in CONFLICTING_COLUMNS:
                table = table.append_column(column, pa.array(["extra"] * len(table)))
        (folder / f"{name}.parquet").mkdir()
        for partition_id in range(3):
            partition = table.slice(0, 0) if empty else table[partition_id::3]
            pq.write_table(
                partition, folder / f"{name}.parquet" / f"part-{partition_id}.parquet"
            )
    return str(folder)
