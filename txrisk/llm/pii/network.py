"""The tagging network: character embeddings, a bidirectional LSTM, and a CRF over the summed emission scores."""

import string

import numpy as np

from txrisk.llm.adam import Adam
from txrisk.llm.pii import crf, lstm

# The input vocabulary. Digits share one class, letters are case-insensitive, and unlisted characters map to one unknown class.
_CHARACTER_CLASSES = (
    string.whitespace + "\N{NO-BREAK SPACE}",
    string.digits,
    *(letter + letter.upper() for letter in string.ascii_lowercase),
    *"@.-+:/_,",
    "([{",
    ")]}",
    "!\"#$%&'*;<=>?\\^`|~",
)
_CODE_POINT_TO_CLASS = np.full(257, len(_CHARACTER_CLASSES), np.uint8)
for _number, _characters in enumerate(_CHARACTER_CLASSES):
    _CODE_POINT_TO_CLASS[list(map(ord, _characters))] = _number

SPACE_CLASS = _CODE_POINT_TO_CLASS[ord(" ")]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}
_EMBEDDING_SIZE = 7
_TRAINING_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_MAX_GRADIENT_NORM = 5.0


def encode_characters(text: str) -> np.ndarray:
    """Map each code point of `text` to its character class id."""
    return _CODE_POINT_TO_CLASS.take(
        np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip"
    )


class BiLstmCrf:
    """A BiLSTM-CRF with `n_units` per direction. Character id and tag arrays have shape (time, window)."""

    def __init__(self, n_kinds: int, n_units: int, rng: np.random.Generator):
        n_tags = 2 * n_kinds + 1
        self.parameters = {
            "embedding": rng.normal(
                0, 1, (_EMBEDDING_SIZE, len(_CHARACTER_CLASSES) + 1)
            ).astype(np.float32),
            "transitions": crf.initial_transitions(n_kinds),
        }
        for direction in _DIRECTIONS:
            self.parameters[direction] = lstm.initial_weights(
                _EMBEDDING_SIZE, n_units, rng
            )
            self.parameters[f"{direction}_scores"] = rng.normal(
                0, 0.3, (n_tags, n_units)
            ).astype(np.float32)

    def emissions(self, char_ids: np.ndarray) -> np.ndarray:
        """Compute the emission score of every tag for every character, with shape (time, tag, window)."""
        embeddings = self._embed(char_ids)
        scores = np.zeros(
            (len(char_ids), len(self.parameters["transitions"]), char_ids.shape[1]),
            embeddings.dtype,
        )
        for direction, order in _DIRECTIONS.items():
            for step_scores, step in zip(
                scores[order], lstm.run(self.parameters[direction], embeddings[order])
            ):
                step_scores += self.parameters[f"{direction}_scores"] @ step.hidden
        return scores

    def gradients(
        self, char_ids: np.ndarray, tags: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute each parameter's gradient of the negative log-likelihood, averaged over the windows."""
        parameters = self.parameters
        embeddings = self._embed(char_ids)
        activations = {
            direction: lstm.Step(
                *map(np.array, zip(*lstm.run(parameters[direction], embeddings[order])))
            )
            for direction, order in _DIRECTIONS.items()
        }
        emissions = sum(
            parameters[f"{direction}_scores"] @ activations[direction].hidden[order]
            for direction, order in _DIRECTIONS.items()
        )
        d_emissions, d_transitions = crf.gradients(
            emissions, parameters["transitions"], tags
        )

        gradients = {"transitions": d_transitions}
        d_embeddings = 0
        for direction, order in _DIRECTIONS.items():
            steps = activations[direction]
            d_scores = d_emissions[order]
            gradients[f"{direction}_scores"] = (
                d_scores @ steps.hidden.transpose(0, 2, 1)
            ).sum(axis=0)
            d_hidden = parameters[f"{direction}_scores"].T @ d_scores
            gradients[direction], d_sequence = lstm.backpropagate(
                parameters[direction], steps, d_hidden
            )
            d_embeddings = d_embeddings + d_sequence[order]
        one_hot = np.eye(parameters["embedding"].shape[1], dtype=embeddings.dtype)[
            char_ids
        ]
        gradients["embedding"] = (d_embeddings @ one_hot).sum(axis=0)
        return {
            name: gradient / char_ids.shape[1] for name, gradient in gradients.items()
        }

    def train(
        self,
        char_ids: np.ndarray,
        tags: np.ndarray,
        n_steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Run `n_steps` Adam updates on random mini-batches of windows, with gradient norm clipping."""
        optimiser = Adam(self.parameters, _LEARNING_RATE, n_steps)
        for _ in range(n_steps):
            batch_indices = rng.integers(char_ids.shape[1], size=_TRAINING_BATCH_SIZE)
            gradients = self.gradients(
                char_ids[:, batch_indices], tags[:, batch_indices]
            )
            norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients.values())
            )
            clip_factor = _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
            optimiser.step(
                {name: gradient * clip_factor for name, gradient in gradients.items()}
            )

    def _embed(self, char_ids: np.ndarray) -> np.ndarray:
        return self.parameters["embedding"].take(char_ids, axis=1).transpose(1, 0, 2)
