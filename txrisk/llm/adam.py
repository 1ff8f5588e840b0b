"""The Adam optimizer (Kingma and Ba 2015), for small models trained in NumPy."""

from collections.abc import Mapping

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


class Adam:
    """Updates named arrays in place. The learning rate decays linearly to zero over the last third of `n_steps`."""

    def __init__(self, parameters: Mapping[str, np.ndarray], rate: float, n_steps: int):
        self._parameters = parameters
        self._rate = rate
        self._n_steps = n_steps
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }
        self._n_taken = 0

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        """Apply one Adam update to each parameter in `gradients`."""
        rate = self._rate * min(1.0, 3 * (1 - self._n_taken / self._n_steps))
        self._n_taken += 1
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            param = self._parameters[name]
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - _SQUARE_DECAY**self._n_taken)) + _EPSILON
            )
            param -= (
                rate * first_moment / (1 - _MEAN_DECAY**self._n_taken) / denominator
            )
