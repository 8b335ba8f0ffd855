"""Test the trained models on held-out documents and algorithm-specific cases."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forumflow.llm import quality, queries
from forumflow.llm.label_model import fit_label_model
from forumflow.llm.language import CharNgramHasher, fit_language_model
from forumflow.llm.personal_data import fit_personal_data_model
from forumflow.llm.personal_patterns import KINDS, find_pattern_spans
from forumflow.llm.skip_chain import BeliefPropagation, TokenGraph
from forumflow.llm.tables import read_corpus_table
from forumflow.llm.terms import Vocabulary, select_predictive_terms, get_word_terms
from forumflow.llm.toxicity import ToxicityModel, fit_toxicity_model
from forumflow.llm.training import SampleLimit
from tests.llm import brute_force
from tests.support import assert_rows, collect_rows

LABEL_SCHEMA = "doc_id long, label int"


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def make_random_text(rng, num_words):
    return " ".join(
        "".join(rng.choices("aeinost", k=rng.randint(2, 6))) for _ in range(num_words)
    )


@pytest.mark.parametrize(
    "query, column, fold, folds, least",
    [
        (queries.quality_scores, "quality", 2, 4, 0.98),
        (queries.toxicity_scores, "toxic", 1, 3, 0.95),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, corpus_dir, table, tmp_path, query, column, fold, folds, least
):
    labels = {row["doc_id"]: row[column] for row in table("labels")}
    flipped = [
        (key, label ^ (assign_fold(key, folds) == fold))
        for key, label in labels.items()
    ]
    spark.createDataFrame(flipped, f"doc_id long, {column} int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    rows = collect_rows(query(spark, str(tmp_path)))
    assert len(rows) == len(table("documents"))
    for row in rows:
        assert row["held_out"] == (assign_fold(row["doc_id"], folds) == fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    test_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in test_rows])
        >= least
    )


@pytest.mark.parametrize("fit", [quality.fit_quality_model, fit_toxicity_model])
def test_fit_and_score_handle_edge_cases_and_empty_input(
    spark, documents, odd_texts, fit
):
    rows = [*enumerate(odd_texts), (3, "a"), (None, "a")]
    labels = [(n, n % 2) for n in range(12)] + [(1, None), (2, 1), (3, 7), (None, 1)]
    for train_rows in (rows, []):
        model = fit(documents(train_rows), spark.createDataFrame(labels, LABEL_SCHEMA))
        scores = [
            (row.doc_id, row.score) for row in model.score(documents(rows)).collect()
        ]
        assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
        assert dict(scores)[0] == pytest.approx(dict(scores)[1])
        assert model.score(documents([])).collect() == []


def test_sample_respects_limits_without_truncation_or_duplicates(documents):
    docs_df = documents([(n, f"{n // 2:0100d}") for n in range(100)])
    texts = [
        row.text
        for row in SampleLimit(80, 1_050)
        .draw(docs_df, docs_df.select("doc_id"))
        .collect()
    ]
    assert len(set(texts)) == len(texts) == 10 and set(map(len, texts)) == {100}


def test_attention_identifies_low_quality_passage(spark, documents):
    rng = random.Random(1)
    passage_words = quality.PASSAGE_WORDS
    rows = []
    for doc_id in range(300):
        passages = [make_random_text(rng, passage_words) for _ in range(8)]
        if doc_id % 2:
            passages[doc_id // 2 % 8] = make_random_text(rng, passage_words).upper()
        rows.append((doc_id, " ".join(passages)))
    labels_df = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABEL_SCHEMA
    )
    model = quality.fit_quality_model(documents(rows), labels_df)
    for row in model.score(documents(rows[200:])).collect():
        assert (row.score >= 0.7) == (row.doc_id % 2 == 0)
        assert row.score >= 0.7 or np.argmax(row.attention) == row.doc_id // 2 % 8


def test_batched_attention_matches_per_document_scores():
    rng = np.random.default_rng(0)
    initial_weights = quality.init_weights(4, rng)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights.items()
    }
    features = rng.normal(0, 0.3, (12, quality.FEATURES))
    offsets = np.array([0, 1, 8, 12])
    expected = [
        brute_force.gated_attention_score(weights, bag)
        for bag in np.split(features, offsets[1:-1])
    ]
    assert quality.AttentionPass(weights, features, offsets).scores == pytest.approx(
        expected
    )


def test_attention_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = quality.init_weights(4, rng)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }
    bags = rng.normal(0, 0.3, (6, quality.FEATURES)), np.array([0, 1, 6])

    def loss(overrides):
        negative_score, positive_score = quality.AttentionPass(
            weights | overrides, *bags
        ).scores
        return -np.log((1 - negative_score) * positive_score) / 2

    for name, grad in (
        quality.AttentionPass(weights, *bags).gradient(np.array([0, 1])).items()
    ):
        step = rng.normal(0, 1e-6, grad.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((grad * step).sum(), rel=1e-4)


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    labels = rng.random(50_000) < 0.3
    accuracies = np.array([0.9, 0.85, 0.8, 0.8, 0.7])
    votes = labels[:, None] ^ (rng.random((len(labels), 5)) > accuracies)
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.zeros((2, len(counts))))
    assert model.accuracies[:5] == pytest.approx(accuracies, abs=0.03)
    assert model.correlations[4, 5] > 10 * model.correlations[0, 1]
    majority_vote_accuracy = ((votes.mean(axis=1) > 0.5) == labels).mean()
    assert (
        (model.posterior(votes) > 0.5) == labels
    ).mean() > majority_vote_accuracy + 0.05


def test_toxicity_model_learns_from_word_lists_without_labels(spark, documents):
    # The toxic examples are synthetic.
    rng = random.Random(2)
    insults = ["idiot", "moron", "stupid loser", "worthless scum"]
    rows = [
        (n, f"{make_random_text(rng, 40)} {insults[n % 4] if n % 5 == 0 else ''}")
        for n in range(600)
    ]
    model = fit_toxicity_model(documents(rows), spark.createDataFrame([], LABEL_SCHEMA))
    test_texts = [
        make_random_text(rng, 5_000),
        "What a stupid IDIOT.",
        f"{make_random_text(rng, 900)} worthless scum",
    ]
    scores = dict(model.score(documents(enumerate(test_texts))).collect())
    assert scores[0] < 0.1 and min(scores[1], scores[2]) >= 0.7


def test_toxicity_scores_match_reference_linear_model(documents):
    weights = {"bad": (1.0, 0.5), "dreadfully": (2.0, 0.0), "meh": (0.0, 1.5)}
    terms = get_word_terms(list(weights))
    matrix = np.array(list(weights.values()))[np.argsort(terms)].T
    model = ToxicityModel([], None, Vocabulary(terms), matrix, -3.0)
    texts = [
        "",
        "fine",
        "Bad, bad... DREADFULLY bad!",
        "meh " + "fine " * 300,
        "badge meh-bad",
    ]
    expected = enumerate(
        brute_force.linear_word_score(weights, -3.0, text) for text in texts
    )
    assert_rows(model.score(documents(enumerate(texts))), expected)


def test_term_selection_keeps_all_predictive_terms(spark):
    # Synthetic vocabulary of 6,000 words, each appearing in two positive examples.
    words = [f"{i:04d}" for i in range(6_000)]
    positives = [
        (" ".join(words[start : start + 10]), 1.0) for start in range(0, 6_000, 10)
    ]
    sample_df = spark.createDataFrame(
        [*positives * 2, *[("plain", 0.0)] * 9_000], ["text", "target"]
    )
    assert np.isin(
        get_word_terms([*words, "plain"]), select_predictive_terms(sample_df, 2.0)
    ).sum() == len(words)


def test_predicts_languages_of_held_out_documents(spark, corpus_dir, table):
    labels = {row["doc_id"]: row["lang"] for row in table("documents")}
    rows = collect_rows(queries.document_languages(spark, corpus_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: assign_fold(doc_id, 5) == 0 for doc_id in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_language_scores_match_naive_bayes_without_hashing(documents):
    train_rows = [
        ("the cat", "en"),
        ("The hat", "en"),
        ("le chat", "fr"),
        ("가 cat", "ko"),
    ]
    docs_df = documents([(doc_id, *row) for doc_id, row in enumerate(train_rows)])
    model = fit_language_model(docs_df, CharNgramHasher(bits=20))
    texts = ["at", "Hat", "cat", "le 가"]
    for row in model.predict(documents(enumerate(texts))).collect():
        expected = brute_force.language_posteriors(train_rows, texts[row.doc_id], 2**20)
        assert row.lang_pred == max(expected, key=expected.get)
        assert row.score == pytest.approx(expected[row.lang_pred], rel=1e-4)


def test_language_model_ignores_held_out_labels_and_breaks_ties_alphabetically(
    spark, documents, tmp_path
):
    held_out = [doc_id for doc_id in range(30) if assign_fold(doc_id, 5) == 0]
    first_id, second_id, *_ = sorted({*range(30)} - {*held_out})
    rows = [
        (first_id, "same", "y"),
        (second_id, "same", "x"),
        *((n, "same", "a") for n in held_out),
    ]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.document_languages(spark, str(tmp_path))
    assert_rows(result_df.select("lang_pred", "score"), [("x", 0.5)] * len(rows))


def test_language_is_undetermined_without_letters_or_training_data(
    documents, odd_texts
):
    train_rows = [
        (1, "a w w1 zzz", "en"),
        (2, "가나 다라", "ko"),
        (3, "가나", None),
        (None, None, "en"),
    ]
    docs_df = documents([*enumerate(odd_texts), (None, "A W"), (None, "A W")])
    result_df = fit_language_model(documents(train_rows)).predict(docs_df)
    languages = ["und", "und", "und", "en", "und", "ko", "en", "en"]
    assert_rows(
        result_df.drop("score"), [*enumerate(languages), (None, "en"), (None, "en")]
    )
    assert all(
        (row.score >= 0.5) == (row.lang_pred != "und") for row in result_df.collect()
    )
    untrained_model = fit_language_model(documents([]))
    assert_rows(
        untrained_model.predict(docs_df).drop("doc_id").distinct(), [("und", 0.0)]
    )


# All names, addresses and numbers below are synthetic test data.
PII_FRAGMENTS = [
    *"@.-+_ ()é",
    "a",
    "b.c",
    "1",
    "25",
    "256.",
    "1.2.",
    "007",
    "4111 1111",
    "11111111",
    "+44 20",
]


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), min_size=6, max_size=30).map("".join))
def test_pii_pattern_spans_match_brute_force(text):
    data = text.encode()
    actual = [
        (KINDS[kind], len(data[:start].decode()), len(data[:end].decode()))
        for start, kind, end in find_pattern_spans(data)
    ]
    assert actual == brute_force.find_pii_spans(text)


def test_pii_detection_preserves_base_spans_and_does_not_flag_clean_documents(
    spark, corpus_dir, corpus
):
    rows = {
        row["doc_id"]: row
        for row in collect_rows(queries.personal_data_spans(spark, corpus_dir))
    }
    assert len(rows) == len(corpus)
    for doc_id, text in corpus:
        row, spans = rows[doc_id], brute_force.find_pii_spans(text)
        serialized = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert set(serialized) <= set(row["spans"].split(",")) and bool(
            row["spans"]
        ) == bool(spans)


@pytest.mark.parametrize(
    "lasts, error", [([2], 1e-6), ([], 0.02)], ids=["tree", "loop"]
)
def test_belief_propagation_matches_exact_marginals(lasts, error):
    rng, lasts = np.random.default_rng(3), np.array(lasts, int)
    chain, skip = rng.uniform(0, 1, (2, 3, 3)) * (1 - np.eye(3))
    weights = {"token": rng.normal(size=(7, 3)), "chain": chain, "skip": skip}
    graph = TokenGraph(
        np.arange(7)[None], np.zeros(7, int), lasts, np.array([1]), np.array([5])
    )
    edges = [(n, n + 1, chain) for n in range(6) if n not in lasts] + [(1, 5, 3 * skip)]
    expected = brute_force.label_marginals(weights["token"], edges)
    assert BeliefPropagation(weights, graph, tolerance=1e-9).marginals == pytest.approx(
        expected, abs=error
    )


def test_evidence_propagates_along_entire_chain():
    weights = {
        "token": np.zeros((1, 2)),
        "chain": 9 * (1 - np.eye(2)),
        "skip": np.zeros((2, 2)),
    }
    known_labels = np.r_[1, np.zeros(39, int)]
    empty = np.zeros(0, int)
    beliefs = BeliefPropagation(
        weights, TokenGraph(np.zeros((1, 40), int), known_labels, empty, empty, empty)
    )
    assert beliefs.marginals[1].min() > 0.99 and beliefs.sweeps == 40


def test_distant_pii_mention_requires_full_value_in_same_document(
    spark, corpus_dir, documents, odd_texts
):
    filler = " and so on" * 200
    card = "4111 1111 1111 1111"
    phone = "+1 (316) 555-2121"
    email = "quillon.7@mail.example.org"
    cases = {
        f"é😀 {card} was used{filler} the one ending in 1111 is not 5678": [
            card,
            "1111",
        ],
        f"call {phone} now{filler} or try 555-2121 later in 2024": [phone, "555-2121"],
        f"write to {email} today{filler} we met Quillon in town": [email, "Quillon"],
        f"we met Quillon in town{filler} the one ending in 1111 or 555-2121": [],
        "ask info@example.org for info about it": ["info@example.org"],
        f"write to marzipan@example.org today{filler} we met Marzipan in town": [
            "marzipan@example.org"
        ],
        f"write to quillonaxa@example.org today{filler} we met Quillonaxb in town": [
            "quillonaxa@example.org"
        ],
        "ring (212) 555-0100 now": ["(212) 555-0100"],
        "version 1.2.3 of 2024-01-02 " + "2024 " * 300: [],
        "@" + "x" * 200_000 + " " + "9" * 200_000: [],
    } | dict.fromkeys(odd_texts, [])
    # These texts match no PII pattern, so they never appear in a training sample.
    clean_df = documents([(-1, "marzipan is sweet"), (-2, "more Marzipan")]).select(
        "doc_id", "text"
    )
    corpus_df = read_corpus_table(spark, corpus_dir, "documents").select(
        "doc_id", "text"
    )
    model = fit_personal_data_model(corpus_df.union(clean_df))
    texts = list(cases)
    for row in model.find(documents(list(enumerate(texts)))).collect():
        text = texts[row.doc_id]
        assert [text[span.start : span.end] for span in row.spans] == cases[text]


def test_pii_model_falls_back_to_patterns_without_training_data(documents):
    model = fit_personal_data_model(documents([]))
    spans = [{"kind": "ip", "start": 0, "end": 7}]
    assert_rows(
        model.find(documents([(None, "1.2.3.4 a 1234")] * 2)),
        [(None, spans, spans)] * 2,
    )
    assert_rows(model.find(documents([(1, None)])), [(1, [], [])])
    assert model.find(documents([])).collect() == []
