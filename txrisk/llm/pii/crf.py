"""A linear-chain conditional random field (CRF) over BIO (begin/inside/outside) tags.

Tag 0 is outside; kind k uses tags 2k + 1 (begin) and 2k + 2 (inside). Emission scores have shape
(time, tag, window), and `transitions[a, b]` is the score of the transition from tag a to tag b.
"""

import numpy as np

OUTSIDE_TAG = 0

_FORBIDDEN_SCORE = -1e4


def initial_transitions(n_kinds: int) -> np.ndarray:
    """Initialise transitions so an inside tag can only follow a tag of the same kind. A window may start with any tag."""
    tag_to_kind = (np.arange(2 * n_kinds + 1) - 1) // 2
    transitions = np.zeros((len(tag_to_kind),) * 2, np.float32)
    transitions[:, 2::2] = np.where(
        tag_to_kind[:, None] == tag_to_kind[2::2], 0, _FORBIDDEN_SCORE
    )
    return transitions


def gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the summed negative log-likelihood of `tags` (time, window) using forward-backward."""
    exp_emissions = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=float
    )
    exp_transitions = np.exp(transitions, dtype=float)
    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    incoming = np.ones_like(exp_emissions[0])
    for t in range(len(exp_emissions)):
        exp_emissions[t] /= (incoming * exp_emissions[t]).sum(axis=0)
        forward[t] = incoming * exp_emissions[t]
        incoming = exp_transitions.T @ forward[t]
    for t in range(len(exp_emissions) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_emissions[t] * backward[t])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        emissions.dtype
    )
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].transpose(0, 2, 1)
    ).sum(axis=0)
    observed_counts = (one_hot[:-1] @ one_hot[1:].transpose(0, 2, 1)).sum(axis=0)
    return (forward * backward).astype(
        emissions.dtype
    ) - one_hot, expected_counts.astype(emissions.dtype) - observed_counts


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tags (time, window) using the Viterbi algorithm. Ties go to the lower tag."""
    n_steps, n_tags, n_windows = emissions.shape
    tiled_transitions = np.repeat(transitions[:, :, None], n_windows, axis=2)
    best_scores = emissions.copy()
    stays_outside = np.empty((n_steps, n_windows), bool)
    for t in range(1, n_steps):
        candidate_scores = best_scores[t - 1][:, None] + tiled_transitions
        best_incoming = candidate_scores.max(axis=0)
        stays_outside[t] = (
            best_incoming[OUTSIDE_TAG] == candidate_scores[OUTSIDE_TAG, OUTSIDE_TAG]
        )
        best_scores[t] += best_incoming

    # Nearly all transitions are outside-to-outside, so compute backpointers only for the other cases.
    tags = np.full((n_steps, n_windows), OUTSIDE_TAG, np.min_scalar_type(n_tags))
    tags[-1] = best_scores[-1].argmax(axis=0)
    for t in range(n_steps - 1, 0, -1):
        active_windows = np.flatnonzero((tags[t] != OUTSIDE_TAG) | ~stays_outside[t])
        if len(active_windows):
            tags[t - 1, active_windows] = (
                best_scores[t - 1][:, active_windows]
                + transitions[:, tags[t, active_windows]]
            ).argmax(axis=0)
    return tags
