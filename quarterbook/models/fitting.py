"""Convergence check for iterative models. Reaching the iteration limit is an error."""

from quarterbook.errors import ConvergenceError

MAX_ITERATIONS = 1000


def require_convergence(iterations: int, model_name: str) -> int:
    """Return ``iterations``, or raise ``ConvergenceError`` if it reached ``MAX_ITERATIONS``."""
    if iterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"The {model_name} model did not converge in {iterations} iterations."
        )
    return iterations
