"""Gradient descent for the small models that are fitted on bounded samples."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._slots, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            denominator = np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-8
            param -= learning_rate * exp_avg / (1 - 0.9**self._steps) / denominator
