"""Reject model fits that hit the iteration limit before converging."""

MAX_ITERATIONS = 500


def require_convergence(model_name: str, num_iterations: int) -> None:
    """Raise `RuntimeError` if the fit reached `MAX_ITERATIONS`."""
    if num_iterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The {model_name} model did not converge in {MAX_ITERATIONS} steps"
        )
