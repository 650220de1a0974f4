"""Check that fitting a large model uses bounded memory, using a synthetic objective."""

import tracemalloc

import numpy as np

from topicsieve.operators.convergence import minimize


def test_minimize_converges_with_bounded_history_memory():
    scales = np.geomspace(1, 100, 2**18 + 1)

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        return 1 + scales @ (x - 3) ** 2, 2 * scales * (x - 3)

    x0 = np.zeros_like(scales)
    curvatures = np.full_like(scales, 200)
    tracemalloc.start()
    try:
        solution = minimize("a made-up fit", objective, x0, curvatures, 2.0, 200)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert objective(solution)[0] < 1.001 and peak_bytes < 15 * scales.nbytes
