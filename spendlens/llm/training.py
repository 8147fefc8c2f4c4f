"""Adam optimiser for the small text models, which are fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

# Adam's decay rates for the first and second moments of the gradients.
_ADAM_BETAS = (0.9, 0.999)


def minimise_with_adam(
    weights: Weights, grad_fn: Callable[[Weights], Weights], steps: int, lr: float
) -> Weights:
    """Update ``weights`` in place with Adam, decaying ``lr`` linearly to zero. ``grad_fn`` samples its own batches."""
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            lr
            * (1 - (step - 1) / steps)
            * (1 - _ADAM_BETAS[1] ** step) ** 0.5
            / (1 - _ADAM_BETAS[0] ** step)
        )
        for name, gradient in grad_fn(weights).items():
            first_moments[name] += (1 - _ADAM_BETAS[0]) * (
                gradient - first_moments[name]
            )
            second_moments[name] += (1 - _ADAM_BETAS[1]) * (
                gradient * gradient - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    return weights
