"""Test the Katz backoff model against a naive reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from fieldfold.llm.backoff import good_turing_discounts
from fieldfold.llm.katz import KatzModel
from fieldfold.llm.queries import language_model_scores
from fieldfold.llm.vocabulary import Vocabulary
from fieldfold.operators import joins
from tests.compare import assert_same_rows
from tests.llm.corpora import ascii_lower, make_corpus, texts, words_of

START, END, UNKNOWN = "<s> ", "</s> ", "<unk> "


def tokenize_text(text: str | None) -> list[str]:
    return [*words_of(ascii_lower(text)), END]


class ReferenceKatz:
    """Reference model that computes backoff weights by summing lower-order probabilities over all unseen words."""

    def __init__(self, train_texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in train_texts:
            for history, word in self.events(text):
                for start in range(order):
                    self.followers[history[start:]][word] += 1
        self.words = [*self.followers[()], UNKNOWN]
        counts_by_order = [
            [
                c
                for h, word_counts in self.followers.items()
                if len(h) == n
                for c in word_counts.values()
            ]
            for n in range(order)
        ]
        self.discounts = [
            good_turing_discounts(Counter(counts)).tolist()
            for counts in counts_by_order
        ]
        self.distribution = cache(self.distribution)

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        padded = [START] * (self.order - 1) + tokenize_text(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def distribution(self, history: tuple) -> dict[str, float]:
        word_counts = self.followers[history]
        discounts = self.discounts[len(history)]
        lower_order_probs = (
            self.distribution(history[1:])
            if history
            else dict.fromkeys(self.words, 1.0)
        )
        discounted = {
            word: count - discounts[min(count, len(discounts) - 1)]
            for word, count in word_counts.items()
        }
        total = word_counts.total() + (discounted == word_counts)
        backoff_weight = (1 - sum(discounted.values()) / total) / sum(
            lower_order_probs[word] for word in self.words if word not in word_counts
        )
        return {
            word: (
                discounted[word] / total
                if word in word_counts
                else backoff_weight * lower_order_probs[word]
            )
            for word in self.words
        }

    def score(self, text: str | None) -> float:
        distributions = (
            (self.distribution(history), word) for history, word in self.events(text)
        )
        return sum(
            math.log10(probs.get(word, probs[UNKNOWN])) for probs, word in distributions
        )


def make_zipf_texts(seed: int, num_texts: int, vocab_size: int) -> list[str]:
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(vocab_size)]
    weights = [1 / (rank + 1) for rank in range(vocab_size)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(40)))
        for _ in range(num_texts)
    ]


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Train on skewed data (one bigram is a third of the tokens) to force context splitting and bucket replication."""
    train_texts = [*make_zipf_texts(1, 80, 300), None, "hot pair " * 400, "Long" * 30]
    path = str(tmp_path_factory.mktemp("katz"))
    docs_df = make_corpus(spark, train_texts)
    vocabulary = Vocabulary.fit(docs_df, f"{path}/vocabulary")
    model = KatzModel.fit(vocabulary.encode(docs_df), vocabulary, 3, path)
    assert all(len(order.level.crowded) for order in model.orders)
    eval_texts = [
        *make_zipf_texts(2, 30, 400),
        "",
        "HOT pair w0",
        "long" * 30,
        "pair hot " * 900,
        *train_texts[:10],
    ]
    return (
        train_texts,
        path,
        eval_texts,
        vocabulary.encode(make_corpus(spark, eval_texts), common_words=5),
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_loaded_model_scores_match_reference(spark, trained, order):
    train_texts, path, eval_texts, encoded_df = trained
    reference = ReferenceKatz(train_texts, order)
    assert all(
        math.isclose(sum(reference.distribution(history).values()), 1)
        for history in list(reference.followers)
    )
    scores_df = KatzModel.load(spark, path, order).score(
        encoded_df, sweeps=1 if order == 3 else 2
    )
    assert_same_rows(scores_df.collect(), enumerate(map(reference.score, eval_texts)))


def test_frequent_long_and_unknown_words_are_salted_and_keep_their_ids(
    spark, scattered, monkeypatch, tmp_path
):
    hot_keys = []
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(
        joins, "materialize", lambda rows, _: hot_keys.extend(rows.collect()) or rows
    )
    long_word = "long" * 30
    vocabulary = Vocabulary.fit(
        make_corpus(spark, [f"{long_word} {long_word}"]), str(tmp_path / "vocabulary")
    )
    encoded_df = vocabulary.encode(make_corpus(spark, [f"{long_word} unseen"] * 40))
    assert [np.frombuffer(row.ids, "<i4").tolist() for row in encoded_df.collect()] == [
        [1, 3, 2]
    ] * 40
    assert [num_salts for _, num_salts in hot_keys] == [4, 4]


def test_job_excludes_held_out_documents_from_counts(spark, scattered, messy_dir):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts()
    }
    counts = Counter(
        token
        for doc_id, text in texts().items()
        if not held_out[doc_id]
        for token in tokenize_text(text)
    )
    total = counts.total() + 0.1 * (len(counts) + 1)

    def build_expected_row(doc_id: int, tokens: list[str]) -> tuple:
        unigram_score = sum(
            math.log10((counts[token] + 0.1) / total) for token in tokens
        )
        return (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            unigram_score,
        )

    rows = language_model_scores(spark, messy_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        [
            build_expected_row(doc_id, tokenize_text(text))
            for doc_id, text in texts().items()
        ],
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_good_turing_discounted_mass_equals_singleton_count():
    counts_of_counts = {1: 2000, 2: 450, 3: 190, 4: 105, 5: 68, 6: 48}
    discounts = good_turing_discounts(counts_of_counts)
    assert sum(
        discounts[count] * num_ngrams for count, num_ngrams in counts_of_counts.items()
    ) == pytest.approx(2000)
    assert 1 - discounts[1] == pytest.approx(
        (2 * 450 / 2000 - 6 * 48 / 2000) / (1 - 6 * 48 / 2000)
    )


@pytest.mark.parametrize(
    "counts_of_counts",
    [{}, {1: 9}, {2: 5}, {1: 90, 2: 80, 3: 5}, {1: 99, 2: 20, 3: 5, 4: 30}],
)
def test_irregular_counts_produce_valid_discounts(counts_of_counts):
    discounts = good_turing_discounts(counts_of_counts)[1:-1]
    assert ((0 < discounts) & (discounts < np.arange(1, len(discounts) + 1))).all()
