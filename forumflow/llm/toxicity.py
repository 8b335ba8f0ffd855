"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Cheap labeling functions vote on every document: word lists, regex patterns, and lexicons mined from
any available labels. A generative label model weights them by their accuracies and correlations. A
linear classifier is then trained on its posterior labels, so it can generalize beyond the terms
that the labeling functions use.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.llm.label_model import LabelModel, fit_label_model
from forumflow.llm.terms import (
    CHUNK_BYTES,
    TermCounts,
    Vocabulary,
    scale_term_frequency,
    select_predictive_terms,
    get_word_terms,
)
from forumflow.llm.texts import Columns, map_texts
from forumflow.llm.training import (
    Parameters,
    SampleLimit,
    binary_targets,
    minimize,
    sigmoid,
)
from forumflow.operators.keyed import total
from forumflow.sources.storage import stage

log = logging.getLogger(__name__)

# Common abusive English words; each list is one labeling function.
WORD_LISTS = {
    "insult": "cretin dumbass idiot idiots imbecile jerk loser losers moron morons scum scumbag",
    "contempt": "brainless despicable disgusting dumb idiotic pathetic stupid vile worthless",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucker fucking shit wanker",
}

# Regular expressions (RE2) for abusive phrases; each is one labeling function.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:an? |so )?(?:idiot|moron|stupid|fool|ugly)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself|go die)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|screw you|nobody likes you)\b",
    "masked_word": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|1d1ot|id10t)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,}!{2}",
}

# One lexicon is mined for each (minimum term count, minimum term frequency) pair.
MINED_RULES = ((1, 0), (1, 0), (1, 0), (1, 0), (2, 0), (2, 0), (1, 0.004), (1, 0.004))

# Distinct vote patterns are collected to the driver, and n labeling functions give up to 2**n.
MAX_LABELING_FUNCTIONS = 20


@dataclass(frozen=True)
class Lexicon:
    """Labeling function that flags texts in which a ``members`` term meets both thresholds."""

    members: np.ndarray
    min_count: int = 1
    min_share: float = 0

    def is_enough(self, term_counts: TermCounts) -> np.ndarray:
        return (term_counts.counts >= self.min_count) & (
            term_counts.shares >= self.min_share
        )

    def vote(self, term_counts: TermCounts) -> np.ndarray:
        return (
            term_counts.per_text(
                self.members[term_counts.columns] & self.is_enough(term_counts)
            )
            > 0
        )


@dataclass(frozen=True)
class LabelingFunctions:
    vocabulary: Vocabulary
    lexicons: dict[str, Lexicon]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def vote(self, texts: pa.Array) -> Columns:
        """Return each text's votes as a bitmask, with bits in the order of ``names``."""
        term_counts = self.vocabulary.count(texts)
        votes = [lexicon.vote(term_counts) for lexicon in self.lexicons.values()]
        votes += [
            pc.match_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        ]
        return [
            sum(np.asarray(vote, np.int64) << bit for bit, vote in enumerate(votes))
        ]


@dataclass(frozen=True)
class ToxicityModel:
    voter_names: list[str]
    label_model: LabelModel
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1 based only on its text.

        Null or empty texts get the lowest possible score. Every row is scored, regardless of id.
        Long texts are processed in slices, so they need little memory beyond their own size.
        """

        def score_texts(texts: pa.Array) -> Columns:
            term_counts = self.vocabulary.count(texts)
            contributions = (
                self.weights[:, term_counts.columns] * _features(term_counts)
            ).sum(axis=0)
            return [sigmoid(self.bias + term_counts.per_text(contributions))]

        return map_texts(
            docs.select("doc_id", "text"), score_texts, "score double", CHUNK_BYTES
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    word_lists: Mapping[str, str] = WORD_LISTS,
    patterns: Mapping[str, str] = PATTERNS,
    sample: SampleLimit = SampleLimit(rows=20_000, text_bytes=2**26),
    significance: float = 2.0,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and any ``labels`` (``doc_id``, ``label`` 0 or 1).

    The label model is fitted on the votes for all documents. Lexicons are mined from a bounded
    ``sample`` of the labeled documents, and the classifier is fitted on a bounded sample of all
    documents. Both may use any term that predicts toxicity at the given ``significance``, in
    standard deviations. Without labels, only the ``word_lists`` and ``patterns`` vote. Null labels
    are treated as unlabeled.
    """
    if len(word_lists) + len(patterns) + len(MINED_RULES) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"At most {MAX_LABELING_FUNCTIONS - len(MINED_RULES)} lists and patterns can vote."
        )
    seed_terms = {
        name: get_word_terms(words.split()) for name, words in word_lists.items()
    }
    targets_df = binary_targets(labels)
    labeling_funcs = _build_labeling_functions(
        sample.draw(docs, targets_df), seed_terms, patterns, significance, sample.seed
    )

    texts_df = docs.select("doc_id", "text")
    votes_df = stage(
        map_texts(texts_df, labeling_funcs.vote, "votes long", CHUNK_BYTES), "votes"
    )
    label_model, posteriors_df = _fit_vote_posteriors(
        votes_df.join(targets_df, "doc_id", "left"), len(labeling_funcs.names)
    )
    log.info(
        "voters' accuracies: %s",
        dict(zip(labeling_funcs.names, label_model.accuracies.round(3))),
    )

    train_df = sample.draw(
        docs, votes_df.join(F.broadcast(posteriors_df), "votes").drop("votes")
    )
    vocabulary = _build_vocabulary(train_df, significance, seed_terms)
    group_masks = [np.isin(vocabulary.terms, terms) for terms in seed_terms.values()]
    weights, bias = _fit_classifier(
        *vocabulary.gather(train_df), group_masks, len(vocabulary.terms)
    )
    return ToxicityModel(labeling_funcs.names, label_model, vocabulary, weights, bias)


def _build_vocabulary(
    sample: DataFrame, significance: float, seed_terms: Mapping[str, np.ndarray]
) -> Vocabulary:
    return Vocabulary(
        np.concatenate(
            [select_predictive_terms(sample, significance), *seed_terms.values()]
        )
    )


def _build_labeling_functions(
    labeled_df: DataFrame,
    seed_terms: Mapping[str, np.ndarray],
    patterns: Mapping[str, str],
    significance: float,
    seed: int,
) -> LabelingFunctions:
    """Build labeling functions from the word lists, the patterns and one mined lexicon per rule.

    Each lexicon is mined from its own random subsample of ``labeled_df``.
    """
    vocabulary = _build_vocabulary(labeled_df, significance, seed_terms)
    lexicons = {
        name: Lexicon(np.isin(vocabulary.terms, terms))
        for name, terms in seed_terms.items()
    }
    term_counts, targets = vocabulary.gather(labeled_df)
    rng = np.random.default_rng(seed)
    for index, rule in enumerate(MINED_RULES):
        empty_lexicon = Lexicon(np.zeros(len(vocabulary.terms), bool), *rule)
        in_subsample = rng.random(len(targets)) < 0.8
        lexicons[f"mined_{index}"] = _mine_lexicon(
            empty_lexicon, term_counts, targets, in_subsample
        )
    return LabelingFunctions(vocabulary, lexicons, dict(patterns))


def _mine_lexicon(
    lexicon: Lexicon,
    term_counts: TermCounts,
    targets: np.ndarray,
    in_subsample: np.ndarray,
    min_precision: float = 0.9,
    min_gain: int = 3,
) -> Lexicon:
    """Greedily add the high-precision term that covers the most uncovered toxic texts.

    A term that only co-occurs with abusive terms adds no coverage, so it is excluded.
    """
    mask = lexicon.is_enough(term_counts) & in_subsample[term_counts.rows]
    rows = term_counts.rows[mask]
    columns = term_counts.columns[mask]
    members = lexicon.members.copy()
    is_precise = np.bincount(columns, targets[rows] - min_precision, len(members)) > 0
    # Among terms with equal coverage, prefer the one with the higher term frequency.
    weights = is_precise[columns] * (1 + np.sqrt(term_counts.shares[mask]))
    uncovered = targets.copy()
    while True:
        gains = np.bincount(columns, weights * uncovered[rows], len(members))
        if gains.max(initial=0) < min_gain:
            return replace(lexicon, members=members)
        members[gains.argmax()] = True
        uncovered[rows[columns == gains.argmax()]] = 0


def _fit_vote_posteriors(
    votes_df: DataFrame, num_functions: int
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and its posterior ``target`` for each ``votes`` pattern."""
    target = F.col("target")
    counts_df = votes_df.groupBy("votes").agg(
        F.count_if(target.isNull()), total(1 - target), total(target)
    )
    patterns, unlabeled_counts, *labeled_counts = map(
        np.asarray, counts_df.toArrow().sort_by("votes").columns
    )
    votes = (patterns[:, None] >> np.arange(num_functions)) & 1
    model = fit_label_model(votes, unlabeled_counts, np.stack(labeled_counts))
    posteriors = pa.table({"votes": patterns, "target": model.posterior(votes)})
    return model, votes_df.sparkSession.createDataFrame(posteriors)


def _features(term_counts: TermCounts) -> np.ndarray:
    """Return two features per matrix entry: the log term count and the scaled term frequency."""
    return np.stack(
        [np.log2(1 + term_counts.counts), scale_term_frequency(term_counts.shares)]
    )


def _fit_classifier(
    term_counts: TermCounts,
    targets: np.ndarray,
    group_masks: Sequence[np.ndarray],
    num_terms: int,
) -> tuple[np.ndarray, float]:
    """Fit a sparse logistic regression on soft labels, with per-term and shared per-group weights.

    Weights are non-negative, so harmless text cannot offset abuse. The shared weights also apply
    to word-list terms that do not occur in the sample.
    """
    membership = np.array(group_masks, float).reshape(len(group_masks), num_terms)
    shapes = {"own": (2, num_terms), "shared": (2, len(group_masks)), "bias": 1}
    params = {name: np.zeros(shape) for name, shape in shapes.items()}
    # Penalize frequencies more than counts: where both fit the labels, padding should not hide abuse.
    features = _features(term_counts)
    l1_penalty = np.array([[0.2], [0.6]])

    def compute_weights() -> np.ndarray:
        return params["own"] + params["shared"] @ membership

    def compute_gradients(_step: int) -> Parameters:
        scores = term_counts.per_text(
            (compute_weights()[:, term_counts.columns] * features).sum(axis=0)
        )
        errors = sigmoid(params["bias"] + scores) - targets
        entry_grads = features * errors[term_counts.rows]
        term_grads = np.stack(
            [np.bincount(term_counts.columns, row, num_terms) for row in entry_grads]
        )
        return {
            "own": term_grads + l1_penalty,
            "shared": term_grads @ membership.T + l1_penalty,
            "bias": errors.sum(),
        }

    minimize(
        params, compute_gradients, steps=600, rate=0.5, non_negative=("own", "shared")
    )
    return compute_weights(), float(params["bias"][0])
