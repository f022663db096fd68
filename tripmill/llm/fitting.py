"""Numerical optimisation for models trained on a bounded labelled sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, x0: np.ndarray, max_steps: int = 200, tolerance: float = 1e-6
) -> np.ndarray:
    """Find the minimiser of a smooth `objective` with L-BFGS. `objective` must return its value and gradient."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=10)
    for _ in range(max_steps):
        direction = -_inverse_hessian_times(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            next_value, next_gradient = objective(x + step_size * direction)
            if next_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        step = step_size * direction
        gradient_delta = next_gradient - gradient
        improvement = value - next_value
        x = x + step
        value = next_value
        gradient = next_gradient
        if improvement <= tolerance * abs(value):
            break
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
    return x


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    product, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append((step @ product) / (step @ gradient_delta))
        product -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    product *= (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        product += (
            alphas.pop() - (gradient_delta @ product) / (step @ gradient_delta)
        ) * step
    return product
