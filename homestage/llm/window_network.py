"""A neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and fed to one hidden layer. The softmax is factored into a token class and a
token within that class, so its cost scales with the square root of the vocabulary size and probabilities stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from homestage.llm.arrays import changes, parent_indices
from homestage.llm.networks import Adam, Shapes, layer_views, zero_weights

_SLICE_SIZE = 2048

# Buffers with one row per example, reused across batches. Reallocating them would cause a page fault every few rows.
Workspace = dict[str, np.ndarray]


def _affine(
    inputs: np.ndarray, weights: np.ndarray, bias: np.ndarray, out: np.ndarray
) -> np.ndarray:
    return np.add(np.matmul(inputs, weights, out=out), bias, out=out)


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows`` to ``table`` at ``indices``. A complex view adds two columns for the cost of one."""
    view_dtype = (
        table.dtype if table.shape[1] % 2 else np.result_type(table.dtype, np.complex64)
    )
    indices = indices.astype(np.intp)
    for column, values in zip(table.view(view_dtype).T, rows.view(view_dtype).T):
        np.add.at(column, indices, values)


def _softmax_terms(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the softmax numerators in place and return them with their row sums."""
    terms = np.exp(np.clip(logits, -60, 60, out=logits), out=logits)
    return terms, terms @ np.ones(terms.shape[1], terms.dtype)


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the flat index of the given column in each row of the matrix."""
    return np.arange(0, matrix.size, matrix.shape[1]) + columns


def _class_slices(classes: np.ndarray) -> Iterator[tuple[int, slice]]:
    boundaries = [*np.flatnonzero(changes(classes)).tolist(), len(classes)]
    return (
        (classes[start], slice(start, end))
        for start, end in zip(boundaries, boundaries[1:])
    )


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture. The context is ``reach`` tokens on each side, padded at text boundaries."""

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    classes: int = 64
    class_size: int = 96

    @property
    def vocabulary(self) -> int:
        return self.classes * self.class_size

    @property
    def shapes(self) -> Shapes:
        return {
            "embeddings": (self.vocabulary + 1, self.embedding),
            "inner": (2 * self.reach * self.embedding, self.hidden),
            "inner_bias": (self.hidden,),
            "classes": (self.hidden, self.classes),
            "class_bias": (self.classes,),
            "tokens": (self.classes, self.hidden, self.class_size),
            "token_bias": (self.classes, self.class_size),
        }

    def initial_weights(
        self, counts: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Initialize weights to predict the unigram distribution, so that training only has to learn the context."""
        weights = zero_weights(self.shapes)
        params = layer_views(weights, self.shapes)
        smoothed = counts.reshape(self.classes, self.class_size) + 0.1
        params["embeddings"][:] = rng.normal(0, 0.1, params["embeddings"].shape)
        params["inner"][:] = rng.normal(
            0, len(params["inner"]) ** -0.5, params["inner"].shape
        )
        params["class_bias"][:] = np.log(smoothed.sum(1) / smoothed.sum())
        params["token_bias"][:] = np.log(smoothed / smoothed.sum(1, keepdims=True))
        return weights

    def contexts(self, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one row of context tokens per token. ``counts`` is the number of tokens in each text."""
        positions = np.arange(len(tokens)) + self.reach * (parent_indices(counts) + 1)
        padded = np.full(
            len(tokens) + self.reach * (len(counts) + 1), self.vocabulary, np.int32
        )
        padded[positions] = tokens
        return np.stack(
            [
                padded[positions + shift]
                for shift in range(-self.reach, self.reach + 1)
                if shift
            ],
            axis=1,
        )

    def _workspace(self, batch_size: int, dtype: np.dtype) -> Workspace:
        input_dim = 2 * self.reach * self.embedding
        widths = {
            "inputs": input_dim,
            "classes": self.classes,
            "tokens": self.class_size,
        }
        widths |= dict.fromkeys(["hidden", "errors", "spare"], self.hidden)
        return {
            name: np.empty((batch_size, width), dtype) for name, width in widths.items()
        }

    def _forward(
        self,
        params: dict,
        contexts: np.ndarray,
        classes: np.ndarray,
        buffers: Workspace,
    ) -> tuple:
        """Run the forward pass and return each layer's activations. Examples must be sorted by class."""
        inputs, hidden, class_logits, token_logits = (
            buffers[name][: len(contexts)]
            for name in ("inputs", "hidden", "classes", "tokens")
        )
        # In its default mode, ``take`` would write to a temporary array first.
        params["embeddings"].take(
            contexts, axis=0, out=inputs.reshape(*contexts.shape, -1), mode="clip"
        )
        np.tanh(
            _affine(inputs, params["inner"], params["inner_bias"], hidden), out=hidden
        )
        _affine(hidden, params["classes"], params["class_bias"], class_logits)
        for class_id, rows in _class_slices(classes):
            _affine(
                hidden[rows],
                params["tokens"][class_id],
                params["token_bias"][class_id],
                token_logits[rows],
            )
        return (
            inputs,
            hidden,
            _softmax_terms(class_logits),
            _softmax_terms(token_logits),
        )

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each token given its context."""
        params = layer_views(weights, self.shapes)
        buffers = self._workspace(_SLICE_SIZE, weights.dtype)
        order = np.argsort(
            tokens.astype(np.min_scalar_type(self.vocabulary)), kind="stable"
        )
        contexts = contexts.take(order, axis=0)
        labels = np.divmod(tokens[order], self.class_size)
        log_probs = np.zeros(len(tokens))
        results = np.empty(len(tokens))
        for start in range(0, len(order), _SLICE_SIZE):
            rows = slice(start, start + _SLICE_SIZE)
            for (terms, totals), label in zip(
                self._forward(params, contexts[rows], labels[0][rows], buffers)[2:],
                labels,
            ):
                log_probs[rows] += np.log(
                    terms.take(_flat_indices(terms, label[rows]))
                ) - np.log(totals)
        results[order] = log_probs
        return results

    def gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        tokens: np.ndarray,
        buffers: Workspace | None = None,
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood of the tokens."""
        buffers = buffers or self._workspace(len(tokens), weights.dtype)
        order = np.argsort(tokens)
        gradient = np.zeros_like(weights)
        contexts = contexts.take(order, axis=0)
        labels = np.divmod(tokens[order], self.class_size)
        params = layer_views(weights, self.shapes)
        grads = layer_views(gradient, self.shapes)
        inputs, hidden, *outputs = self._forward(params, contexts, labels[0], buffers)
        for (terms, totals), label in zip(outputs, labels):
            terms /= totals[:, None] * len(tokens)
            terms.reshape(-1)[_flat_indices(terms, label)] -= 1 / len(tokens)
        (class_grad, _), (token_grad, _) = outputs

        hidden_grad = buffers["errors"][: len(tokens)]
        scratch = buffers["spare"][: len(tokens)]
        for class_id, rows in _class_slices(labels[0]):
            np.matmul(hidden[rows].T, token_grad[rows], out=grads["tokens"][class_id])
            token_grad[rows].sum(0, out=grads["token_bias"][class_id])
            np.matmul(token_grad[rows], params["tokens"][class_id].T, out=scratch[rows])
        grads["classes"][:], grads["class_bias"][:] = (
            hidden.T @ class_grad,
            class_grad.sum(0),
        )
        np.add(
            np.matmul(class_grad, params["classes"].T, out=hidden_grad),
            scratch,
            out=hidden_grad,
        )
        hidden_grad *= np.subtract(
            1, np.multiply(hidden, hidden, out=scratch), out=scratch
        )
        grads["inner"][:], grads["inner_bias"][:] = (
            inputs.T @ hidden_grad,
            hidden_grad.sum(0),
        )
        input_grad = np.matmul(hidden_grad, params["inner"].T, out=inputs)
        _scatter_add_rows(
            grads["embeddings"],
            contexts.ravel(),
            input_grad.reshape(-1, self.embedding),
        )
        return gradient

    def trained(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        tokens: np.ndarray,
        max_steps: int,
        learning_rate: float,
    ) -> np.ndarray:
        """Train for one epoch in at most ``max_steps`` batches and return the updated weights."""
        optimizer = Adam(weights.copy())
        batch_size = max(64, -(-len(tokens) // max_steps))
        buffers = self._workspace(batch_size, weights.dtype)
        for start in range(0, len(tokens), batch_size):
            batch = slice(start, start + batch_size)
            gradient = self.gradient(
                optimizer.weights, contexts[batch], tokens[batch], buffers
            )
            optimizer.step(gradient, learning_rate * (1 - start / len(tokens)))
        return optimizer.weights
