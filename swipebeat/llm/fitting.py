"""Numerical helpers for fitting small models on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow for large positive or negative inputs."""
    return np.exp(-np.logaddexp(0, -values))


def minimise_lbfgs(
    objective: Objective,
    initial_params: np.ndarray,
    max_steps: int = 100,
    history_size: int = 8,
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS. The objective must return ``(loss, gradient)``."""
    params = initial_params
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    for _ in range(max_steps):
        step = -_compute_lbfgs_direction(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * _deterministic_dot(gradient, step):
                break
            step /= 2
        else:
            break
        if _deterministic_dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= 1e-9 * max(1.0, abs(loss)):
            break
    return params


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    if not history:
        return gradient / max(1.0, _deterministic_dot(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(
            _deterministic_dot(step, direction) / _deterministic_dot(step, grad_diff)
        )
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _deterministic_dot(step, grad_diff) / _deterministic_dot(
        grad_diff, grad_diff
    )
    for step, grad_diff in history:
        direction += (
            alphas.pop()
            - _deterministic_dot(grad_diff, direction)
            / _deterministic_dot(step, grad_diff)
        ) * step
    return direction


def _deterministic_dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product whose summation order, unlike BLAS, is independent of core count."""
    return float(np.sum(left * right))
