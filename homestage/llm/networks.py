"""Shared utilities for the small NumPy networks: flat weight vectors and the Adam optimizer."""

from __future__ import annotations

import math

import numpy as np

Shapes = dict[str, tuple[int, ...]]


def zero_weights(shapes: Shapes) -> np.ndarray:
    return np.zeros(sum(map(math.prod, shapes.values())), np.float32)


def layer_views(weights: np.ndarray, shapes: Shapes) -> dict[str, np.ndarray]:
    """Split a flat weight vector into named views. Writing to a view modifies the original vector."""
    parts = np.split(
        weights, np.cumsum([math.prod(shape) for shape in shapes.values()])
    )
    return {
        name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts)
    }


class Adam:
    """Updates a weight vector in place (Kingma and Ba, "Adam: a method for stochastic optimization")."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.steps = weights, 0
        self.mean = np.zeros_like(weights)
        self.square = np.zeros_like(weights)
        self._spares = np.empty_like(weights), np.empty_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        update, denominator = self._spares
        np.subtract(gradient, self.mean, out=update)
        self.mean += np.multiply(update, 0.1, out=update)
        np.subtract(
            np.multiply(gradient, gradient, out=update), self.square, out=update
        )
        self.square += np.multiply(update, 0.001, out=update)
        step_size = (
            learning_rate * math.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        )
        np.add(np.sqrt(self.square, out=denominator), 1e-6, out=denominator)
        self.weights -= np.divide(
            np.multiply(self.mean, step_size, out=update), denominator, out=update
        )
