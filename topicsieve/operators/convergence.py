"""Convergence checks, non-convergence warnings and an L-BFGS optimizer for iterative fits."""

import math
import warnings
from collections import deque
from collections.abc import Callable
from itertools import pairwise

import numpy as np

# A fit has converged once its relative improvement is below this for two consecutive iterations.
TOLERANCE = 1e-3

LBFGS_HISTORY_SIZE = 6

# An optimizer holds two vectors per history entry, plus its point, proposal, gradient and curvatures.
VECTORS_PER_OPTIMIZER = 2 * LBFGS_HISTORY_SIZE + 4

# History vectors longer than this are stored as float32, since they only guide the next step.
MAX_DOUBLE_STEP = 2**18


class ConvergenceWarning(RuntimeWarning):
    """A fit reached its iteration limit before converging."""


def run_until_converged(
    fit_name: str, step: Callable[[], float], max_iterations: int
) -> None:
    """Call ``step``, which returns its relative gain, until convergence; warn at the limit."""
    gains = (step() for _ in range(max_iterations))
    if not any(max(pair) < TOLERANCE for pair in pairwise(gains)):
        message = f"{fit_name} has not converged after {max_iterations} iterations; raise max_iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)


class LbfgsOptimizer:
    """L-BFGS for a positive objective, run one evaluation at a time so fits can share a data pass.

    Args:
        curvatures: An approximate Hessian diagonal, used to precondition the steps.
        convexity: The strong convexity constant, a lower bound on the second derivative in any
            direction.

    Attributes:
        point: The best point so far.
        proposal: The next point at which to evaluate the objective.
        possible_gain: An upper bound on the remaining relative improvement, derived from the
            gradient. Convergence is tested on this bound because the first steps from a warm start
            improve little, however far away the minimum is.
    """

    def __init__(
        self, start: np.ndarray, curvatures: np.ndarray, convexity: float
    ) -> None:
        self.point = start
        self.proposal = start
        self.possible_gain = math.inf
        self._curvatures = curvatures
        self._convexity = convexity
        self._value = math.inf
        self._gradient = None
        self._history = deque(maxlen=LBFGS_HISTORY_SIZE)

    def advance(self, value: float, gradient: np.ndarray) -> bool:
        """Accept the proposal and return True if its objective ``value`` is lower, else backtrack."""
        step = self.proposal - self.point
        if not value < self._value:
            self.proposal = self.point + step / 4
            return False
        if (
            self._gradient is not None
            and np.vdot(step, grad_delta := gradient - self._gradient) > 0
        ):
            dtype = np.float32 if step.size > MAX_DOUBLE_STEP else np.float64
            step = step.astype(dtype, copy=False)
            grad_delta = grad_delta.astype(dtype, copy=False)
            self._history.append((step, grad_delta))
        self.point, self._value, self._gradient = self.proposal, value, gradient
        self.proposal = self.point - _estimate_newton_step(
            gradient, self._curvatures, self._history
        )
        self.possible_gain = value and np.vdot(gradient, gradient) / (
            2 * self._convexity * value
        )
        return True

    def stop(self) -> None:
        """Release the state needed for further steps, keeping only the best point."""
        self.proposal = self._gradient = self._curvatures = None
        self._history.clear()


def minimize(
    fit_name: str,
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    curvatures: np.ndarray,
    convexity: float,
    max_iterations: int,
) -> np.ndarray:
    """Minimize ``objective``, which returns a value and gradient, with :class:`LbfgsOptimizer`."""
    optimizer = LbfgsOptimizer(start, curvatures, convexity)

    def run_iteration() -> float:
        if optimizer.possible_gain >= TOLERANCE:
            optimizer.advance(*objective(optimizer.proposal))
        return optimizer.possible_gain

    run_until_converged(fit_name, run_iteration, max_iterations)
    return optimizer.point


def _estimate_newton_step(
    gradient: np.ndarray, curvatures: np.ndarray, history: deque
) -> np.ndarray:
    """Approximate the inverse Hessian times the gradient with the L-BFGS two-loop recursion."""
    if not history:
        return gradient / curvatures
    alphas, dtype = [], history[-1][0].dtype
    estimate = gradient.astype(dtype)
    curvatures = curvatures.astype(dtype, copy=False)
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, estimate) / np.vdot(step, grad_delta))
        estimate -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    estimate /= curvatures
    estimate *= np.vdot(step, grad_delta)
    estimate /= np.vdot(grad_delta, grad_delta / curvatures)
    for step, grad_delta in history:
        estimate += step * (
            alphas.pop() - np.vdot(grad_delta, estimate) / np.vdot(step, grad_delta)
        )
    return estimate
