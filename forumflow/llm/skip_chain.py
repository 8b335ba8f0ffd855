"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation.

In addition to the linear chain, *skip* edges connect similar tokens at any distance, so evidence
at one mention informs the others. Arrays have shape (labels, tokens).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from forumflow.llm.training import Parameters, minimize

# Messages advance one edge per sweep, until no probability changes by more than this.
TOLERANCE = 1e-3

# Messages may not converge on cyclic graphs; after this many sweeps the latest beliefs are used.
MAX_SWEEPS = 200

# Number of tokens whose messages are held in memory at a time (about 30 MB).
BLOCK_TOKENS = 2**17

# Scale up skip weights so that a single skip edge can outweigh all of a token's features.
_SKIP_SCALE = np.float64(3)


@dataclass(frozen=True)
class TokenGraph:
    """A graph over the concatenated tokens of a batch of texts.

    ``features`` has one row of feature ids per template. The chain breaks after each token in
    ``lasts``. A skip edge connects each target token in ``echoes`` to the corresponding token in
    ``sources``. A nonzero value in ``known`` fixes that token's label.
    """

    features: np.ndarray
    known: np.ndarray
    lasts: np.ndarray
    sources: np.ndarray
    echoes: np.ndarray

    def part(self, start: int, end: int) -> TokenGraph:
        """Return the subgraph induced by the tokens in ``[start, end)``, reindexed from 0."""

        def in_range(tokens: np.ndarray, end: int = end) -> np.ndarray:
            return (start <= tokens) & (tokens < end)

        is_internal = in_range(self.sources) & in_range(self.echoes)
        return TokenGraph(
            self.features[:, start:end],
            self.known[start:end],
            self.lasts[in_range(self.lasts, end - 1)] - start,
            self.sources[is_internal] - start,
            self.echoes[is_internal] - start,
        )


class BeliefPropagation:
    """Run synchronous belief propagation, recording the ``marginals`` and number of ``sweeps``.

    For a subgraph, ``outside`` holds the boundary tokens that have edges to the rest of the graph,
    and the sum of the log messages each receives over those edges.
    """

    def __init__(
        self,
        weights: Parameters,
        graph: TokenGraph,
        tolerance: float = TOLERANCE,
        outside: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        self._graph = graph
        self._chain, self._skip = _potentials(weights)
        scores = sum(
            weights["token"].take(row, axis=0) for row in graph.features
        ).T.copy()
        unary = np.exp(np.maximum(scores - scores.max(axis=0), -30))
        clamped = np.flatnonzero(graph.known)
        unary[:, clamped] = np.eye(len(unary))[:, graph.known[clamped]]
        boundary, boundary_logs = outside or (clamped[:0], unary[:, :0])
        linked, inverse = np.unique(
            np.r_[graph.sources, graph.echoes, boundary], return_inverse=True
        )

        forward, backward = np.ones((2, *unary[:, 1:].shape), unary.dtype)
        to_target, to_source = np.ones((2, len(unary), len(graph.echoes)), unary.dtype)
        beliefs = _normalize(unary)
        max_delta = np.inf
        self.sweeps = 0
        while max_delta > tolerance and self.sweeps < MAX_SWEEPS:
            # Each endpoint sends its belief with the other endpoint's message divided out.
            self._sources = beliefs[:, graph.sources] / to_source
            self._echoes = beliefs[:, graph.echoes] / to_target
            forward, backward = (
                _normalize(self._chain.T @ (beliefs[:, :-1] / backward)),
                _normalize(self._chain @ (beliefs[:, 1:] / forward)),
            )
            forward[:, graph.lasts] = backward[:, graph.lasts] = 1
            prev_beliefs, beliefs = beliefs, unary.copy()
            beliefs[:, 1:] *= forward
            beliefs[:, :-1] *= backward
            if len(linked):
                to_target = _normalize(self._skip.T @ self._sources)
                to_source = _normalize(self._skip @ self._echoes)
                # A source can have any number of targets, so combine their messages in log space.
                log_messages = np.hstack(
                    [np.log(to_source), np.log(to_target), boundary_logs]
                )
                log_sums = np.stack([np.bincount(inverse, row) for row in log_messages])
                beliefs[:, linked] *= np.exp(log_sums - log_sums.max(axis=0))
            beliefs[:, clamped] = unary[:, clamped]
            max_delta = np.abs(_normalize(beliefs) - prev_beliefs).max(initial=0)
            self.sweeps += 1
        self.marginals = beliefs
        self._rightward = forward
        self._leftward = backward

    def gradient(self, labels: np.ndarray, feature_count: int) -> Parameters:
        """Compute the negative log-likelihood gradient from expected and observed counts."""
        graph = self._graph
        observed = np.eye(len(self.marginals), dtype=self.marginals.dtype)[:, labels]
        features = graph.features.ravel()
        token_grads = [
            np.bincount(features, np.tile(errors, len(graph.features)), feature_count)
            for errors in self.marginals - observed
        ]
        left_tokens = np.delete(np.arange(len(labels) - 1), graph.lasts)
        expected_chain = _sum_pairwise_marginals(
            self.marginals[:, left_tokens] / self._leftward[:, left_tokens],
            self._chain,
            self.marginals[:, left_tokens + 1] / self._rightward[:, left_tokens],
        )
        expected_skip = _sum_pairwise_marginals(self._sources, self._skip, self._echoes)
        return {
            "token": np.stack(token_grads, axis=1, dtype=observed.dtype),
            "chain": observed[:, left_tokens] @ observed[:, left_tokens + 1].T
            - expected_chain,
            "skip": _SKIP_SCALE
            * (
                observed[:, graph.sources] @ observed[:, graph.echoes].T - expected_skip
            ),
        }


class _CrossBlockEdges:
    """The edges that cross block boundaries, with the latest message received at each endpoint."""

    def __init__(self, weights: Parameters, graph: TokenGraph):
        boundaries = np.arange(BLOCK_TOKENS, len(graph.known), BLOCK_TOKENS)
        left_tokens = np.setdiff1d(boundaries - 1, graph.lasts)
        is_cross_block = graph.sources // BLOCK_TOKENS != graph.echoes // BLOCK_TOKENS
        sides = [
            left_tokens,
            graph.sources[is_cross_block],
            left_tokens + 1,
            graph.echoes[is_cross_block],
        ]
        chain, skip = _potentials(weights)
        self._potentials = [chain.T, skip.T, chain, skip]
        self._sides = np.repeat(
            np.arange(len(sides), dtype=np.int8), list(map(len, sides))
        )
        self._blocks, self._tokens = np.divmod(
            np.concatenate(sides, dtype=np.int32), BLOCK_TOKENS
        )
        self._messages = np.full(
            (len(chain), len(self._tokens)), 1 / len(chain), chain.dtype
        )

    def into(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's incoming messages as the ``outside`` input of ``BeliefPropagation``."""
        endpoints = np.flatnonzero(self._blocks == block)
        tokens, inverse = np.unique(self._tokens[endpoints], return_inverse=True)
        return tokens, np.stack(
            [np.bincount(inverse, np.log(row[endpoints])) for row in self._messages]
        )

    def send(self, block: int, marginals: np.ndarray) -> set[int]:
        """Send a block's outgoing messages and return the blocks whose inputs changed."""
        endpoints = np.flatnonzero(self._blocks == block)
        dirty_blocks = set()
        for side in np.unique(self._sides[endpoints]):
            senders = endpoints[self._sides[endpoints] == side]
            receivers = (senders + len(self._tokens) // 2) % len(self._tokens)
            cavity_beliefs = (
                marginals[:, self._tokens[senders]] / self._messages[:, senders]
            )
            outgoing = _normalize(self._potentials[side] @ cavity_beliefs)
            has_changed = (
                np.abs(outgoing / self._messages[:, receivers] - 1) > TOLERANCE
            ).any(axis=0)
            self._messages[:, receivers] = outgoing
            dirty_blocks.update(
                np.unique(self._blocks[receivers[has_changed]]).tolist()
            )
        return dirty_blocks


def block_marginals(
    weights: Parameters, graph: TokenGraph
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield marginals block by block; if a block is yielded again, its last result is final.

    This is ``BeliefPropagation`` with a different message schedule, and no edges are dropped. Only
    cross-block messages are stored, and a block is recomputed whenever an incoming one changes.
    """
    num_tokens = len(graph.known)
    cross_edges = _CrossBlockEdges(weights, graph)
    pending = set(range(-(-num_tokens // BLOCK_TOKENS)))
    for _ in range(MAX_SWEEPS):
        for block in sorted(pending):
            start = block * BLOCK_TOKENS
            end = min((block + 1) * BLOCK_TOKENS, num_tokens)
            beliefs = BeliefPropagation(
                weights, graph.part(start, end), outside=cross_edges.into(block)
            )
            pending = (pending - {block}) | cross_edges.send(block, beliefs.marginals)
            yield slice(start, end), beliefs.marginals
        if not pending:
            return


def fit_skip_chain(
    batches: Sequence[tuple[TokenGraph, np.ndarray]],
    feature_count: int,
    label_count: int,
    steps: int = 200,
    l2_penalty: float = 0.02,
) -> Parameters:
    """Maximize the L2-regularized likelihood of labelled graphs; no batches give a uniform model.

    Edge weights are non-negative costs for endpoints with different labels. Edges can therefore
    propagate evidence but never create it, no matter how often a token repeats.
    """
    pairwise_shape = (label_count, label_count)
    shapes = {
        "token": (feature_count, label_count),
        "chain": pairwise_shape,
        "skip": pairwise_shape,
    }
    weights = {name: np.zeros(shape, np.float32) for name, shape in shapes.items()}

    def compute_gradient(step: int) -> Parameters:
        graph, labels = batches[step % len(batches)]
        grads = BeliefPropagation(weights, graph).gradient(labels, feature_count)
        np.fill_diagonal(grads["chain"], 0)
        np.fill_diagonal(grads["skip"], 0)
        return {name: grad + l2_penalty * weights[name] for name, grad in grads.items()}

    minimize(
        weights,
        compute_gradient,
        steps if batches else 0,
        rate=0.3,
        non_negative=("chain", "skip"),
    )
    return weights


def _potentials(weights: Parameters) -> tuple[np.ndarray, np.ndarray]:
    return np.exp(-weights["chain"]), np.exp(-_SKIP_SCALE * weights["skip"])


def _normalize(values: np.ndarray) -> np.ndarray:
    values *= 1 / values.sum(axis=0)
    return values


def _sum_pairwise_marginals(
    left: np.ndarray, potential: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Sum the joint label distributions of the given edges."""
    left = _normalize(left.astype(np.float64))
    right = _normalize(right.astype(np.float64))
    return potential * ((left / (left * (potential @ right)).sum(axis=0)) @ right.T)
