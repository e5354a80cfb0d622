"""A small NumPy neural network that predicts a token from its left and right context.

The context embeddings feed a single ReLU hidden layer. The output softmax is factored into a class
and a token within that class (Mikolov et al., "Extensions of recurrent neural network language
model", 2011), so computing an exact probability costs about O(sqrt(vocabulary size)).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from orrery.llm.batches import balanced_ranges, lengths_to_offsets

LEARNING_RATE = 0.05
# Initial value of Adagrad's squared-gradient accumulator. Limits the update from one rare token.
_INITIAL_ACCUMULATOR = 1.0


class NetworkShape(NamedTuple):
    """Context tokens per side, embedding size, hidden layer size and number of output classes."""

    reach: int = 2
    embedding: int = 8
    hidden: int = 16
    classes: int = 40


def _softmax_in_place(
    logits: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> np.ndarray:
    """Return the log-probability of each column's target, overwriting ``logits``.

    If ``compute_grad`` is true, ``logits`` holds the loss gradients afterwards.
    """
    target_indices = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / exp_sums
        logits[target_indices] -= 1
    return target_logits - np.log(exp_sums)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Compute ``table[rows] += values``, accumulating over duplicate row indices.

    Loops over columns because ``np.add.at`` is only fast on 1-D arrays.
    """
    for column in range(table.shape[1]):
        np.add.at(table[:, column], rows, values[:, column])


class WindowNetwork:
    """Context-window language model, initialized to the unigram distribution of ``counts``.

    ``counts`` holds a positive count for each token id, most frequent first. All weights are
    stored in the flat ``parameters`` vector so that model replicas are easy to average.

    Ids above ``size`` are ``variants`` of id 0. As targets they map to id 0, but as context
    tokens each has its own embedding.
    """

    def __init__(
        self,
        counts: np.ndarray,
        shape: NetworkShape = NetworkShape(),
        seed: int = 0,
        variants: int = 0,
    ):
        self.shape, self.size = shape, len(counts)
        # Balancing classes by total square-root frequency minimizes the outputs computed per token.
        sqrt_counts = np.ceil(100 * np.sqrt(counts)).astype(np.int64)
        self._classes = list(
            balanced_ranges(sqrt_counts, -(-sqrt_counts.sum() // shape.classes))
        )
        self._class_of = np.repeat(
            np.arange(len(self._classes), dtype=np.int16),
            np.diff(self._classes).ravel(),
        )
        # Embedding ``size`` is the padding token. The last column of each output layer is its bias.
        self._shapes = [
            (self.size + 1 + variants, shape.embedding),
            (2 * shape.reach * shape.embedding, shape.hidden),
            (len(self._classes), shape.hidden),
            (self.size, shape.hidden),
        ]
        self.parameters = np.zeros(np.prod(self._shapes, axis=1).sum(), np.float32)
        self._squares = np.full_like(self.parameters, _INITIAL_ACCUMULATOR)
        embeddings, hidden_weights, class_weights, token_weights = self._layers(
            self.parameters
        )
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        # Initialize variants close together, with noise to break symmetry during training.
        embeddings[self.size + 1 :] = embeddings[0] + 0.1 * embeddings[self.size + 1 :]
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        class_weights[:, -1] = np.log(np.bincount(self._class_of, counts))
        token_weights[:, -1] = np.log(counts)

    @property
    def state(self) -> np.ndarray:
        """Full training state: the parameters followed by their accumulated squared gradients."""
        return np.concatenate([self.parameters, self._squares])

    @state.setter
    def state(self, vector: np.ndarray) -> None:
        self.parameters, self._squares = np.split(vector, 2)

    def _layers(self, vector: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([rows * columns for rows, columns in self._shapes])
        return [
            layer.reshape(shape)
            for layer, shape in zip(np.split(vector, ends), self._shapes)
        ]

    def windows(
        self, ids: np.ndarray, lengths: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (context ids, target ids) for every token in the concatenated texts."""
        radius = self.shape.reach
        positions = np.arange(len(ids)) + radius * np.repeat(
            np.arange(1, len(lengths) + 1), lengths
        )
        padded = np.full(len(ids) + radius * (len(lengths) + 1), self.size, np.int32)
        padded[positions] = ids
        context_offsets = np.r_[-radius:0, 1 : radius + 1]
        targets = np.where(ids > self.size, 0, ids)
        for start in range(0, len(ids), batch_size):
            yield padded[
                positions[start : start + batch_size, None] + context_offsets
            ], targets[start : start + batch_size]

    def log_probabilities(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log-probability of each target given its context.

        If ``gradient`` is given, fill it with the gradient of the total negative log-likelihood.
        """
        embeddings, hidden_weights, class_weights, token_weights = self._layers(
            self.parameters
        )
        compute_grad = gradient is not None
        order = np.argsort(self._class_of[targets], kind="stable")
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        target_classes = self._class_of[targets]
        inputs = embeddings.take(contexts.ravel(), axis=0).reshape(len(targets), -1)
        hidden = inputs @ hidden_weights
        np.maximum(hidden, 0, out=hidden)
        hidden[:, -1] = 1

        logits = class_weights @ hidden.T
        log_probs = _softmax_in_place(logits, target_classes, compute_grad)
        if compute_grad:
            gradient.fill(0)
            (
                grad_embeddings,
                grad_hidden_weights,
                grad_class_weights,
                grad_token_weights,
            ) = self._layers(gradient)
            # The in-place softmax has replaced the logits with their gradients.
            grad_class_weights[:], grad_hidden = (
                logits @ hidden,
                logits.T @ class_weights,
            )
        class_offsets = lengths_to_offsets(
            np.bincount(target_classes, minlength=len(class_weights))
        ).tolist()
        for (low, high), start, stop in zip(
            self._classes, class_offsets, class_offsets[1:]
        ):
            if start < stop and high - low > 1:
                logits = token_weights[low:high] @ hidden[start:stop].T
                log_probs[start:stop] += _softmax_in_place(
                    logits, targets[start:stop] - low, compute_grad
                )
                if compute_grad:
                    np.matmul(
                        logits, hidden[start:stop], out=grad_token_weights[low:high]
                    )
                    grad_hidden[start:stop] += logits.T @ token_weights[low:high]
        if compute_grad:
            grad_hidden *= hidden > 0
            grad_hidden[:, -1] = 0
            grad_hidden_weights[:] = inputs.T @ grad_hidden
            grad_inputs = (grad_hidden @ hidden_weights.T).reshape(
                -1, self.shape.embedding
            )
            _scatter_add_rows(
                grad_embeddings, contexts.ravel().astype(np.intp), grad_inputs
            )
        unsorted_log_probs = np.empty_like(log_probs)
        unsorted_log_probs[order] = log_probs
        return unsorted_log_probs

    def train(self, batches: Iterator[tuple[np.ndarray, np.ndarray]]) -> int:
        """Take an Adagrad step on each batch of windows, and return the number of tokens seen."""
        self.parameters, self._squares = self.parameters.copy(), self._squares.copy()
        gradient = np.empty_like(self.parameters)
        scratch = np.empty_like(self.parameters)
        accumulator, n_tokens = self._squares, 0
        for contexts, targets in batches:
            self.log_probabilities(contexts, targets, gradient)
            accumulator += np.square(gradient, out=scratch)
            gradient /= np.sqrt(accumulator, out=scratch)
            gradient *= LEARNING_RATE
            self.parameters -= gradient
            n_tokens += len(targets)
        return n_tokens
