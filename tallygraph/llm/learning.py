"""The sigmoid function and Adam optimizer shared by the small models in this package."""

from collections.abc import Callable, Sequence

import numpy as np

# Decay rates for Adam's first and second moment estimates (Kingma and Ba, 2015).
_ADAM_BETAS = 0.9, 0.999


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Optimize ``parameters`` in place with Adam, decaying ``learning_rate`` linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - _ADAM_BETAS[1] ** step)
            / (1 - _ADAM_BETAS[0] ** step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += (1 - _ADAM_BETAS[0]) * (gradient - m)
            v += (1 - _ADAM_BETAS[1]) * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
