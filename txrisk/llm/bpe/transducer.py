"""BPE merge rules as a finite-state transducer from bytes to token ids.

A token sequence is the encoding of its bytes if and only if no merge would cross any of its boundaries, which can be
checked independently for each adjacent pair (Berglund and van der Merwe 2023). A nondeterministic automaton can thus
guess token boundaries and check each token against the previous one. `Transducer` tracks all candidate paths at once.
"""

import math
from collections.abc import Mapping
from itertools import pairwise
from os.path import commonprefix

TokenIds = tuple[int, ...]

START_STATE = b""

_SINGLE_BYTES = [bytes([value]) for value in range(256)]


def recover_merges(ranks: Mapping[bytes, int]) -> dict[bytes, tuple[bytes, bytes]]:
    """Recover the merge pair for each multi-byte token, which a rank file does not store."""
    if not all(byte in ranks for byte in _SINGLE_BYTES):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    merges = {}
    for token, rank in ranks.items():
        parts = [_SINGLE_BYTES[value] for value in token]
        while len(parts) > 2:
            min_rank, i = min(
                (ranks.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            if min_rank >= rank:
                raise ValueError(
                    f"Token {rank} cannot be merged from tokens of lower rank"
                )
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges[token] = parts[0], parts[1]
    return merges


class Transducer:
    """A deterministic transducer whose arcs are built lazily on first use.

    A state is identified by the bytes read but not yet emitted. A token is emitted as soon as all viable paths agree
    on it, so lookahead is bounded by the vocabulary. Running time is therefore linear in the input, even for long runs
    with no separator. When the cache reaches `max_arcs`, it is cleared and arcs are rebuilt on demand.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        merges: Mapping[bytes, tuple[bytes, bytes]],
        max_arcs: int = 2**18,
    ):
        self._ranks = ranks
        self._merges = merges
        self._max_arcs = max_arcs
        self._unfinished = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._arcs: dict[bytes, tuple[TokenIds, bytes]] = {}
        self._paths: dict[bytes, tuple[bytes, ...]] = {START_STATE: ()}

    def encode(self, data: bytes) -> list[int]:
        """Encode a complete input as token ids."""
        ids, state = self.advance(START_STATE, data)
        return ids + self.finish(state)

    def advance(self, state: bytes, data: bytes) -> tuple[list[int], bytes]:
        """Consume `data` and return the token ids that later input cannot change, along with the new state."""
        ids, arcs = [], self._arcs
        for value in data:
            pending = state + _SINGLE_BYTES[value]
            emitted, state = arcs.get(pending) or self._build_arc(pending)
            ids += emitted
        return ids, state

    def finish(self, state: bytes) -> list[int]:
        """Return the remaining token ids for an input that ends in `state`."""
        return [self._ranks[token] for token in self._path(state)]

    def _build_arc(self, pending: bytes) -> tuple[TokenIds, bytes]:
        """Build and cache the arc for `pending`. A path is viable if the bytes after it are a proper token prefix."""
        if len(self._arcs) >= self._max_arcs:
            self._arcs.clear()
            self._paths = {START_STATE: ()}
        viable_paths = [
            self._path(pending[:i])
            for i in range(len(pending) + 1)
            if pending[i:] in self._unfinished
        ]
        common_tokens = commonprefix(viable_paths)
        arc = self._arcs[pending] = (
            tuple(self._ranks[token] for token in common_tokens),
            pending[sum(map(len, common_tokens)) :],
        )
        return arc

    def _path(self, data: bytes) -> tuple[bytes, ...]:
        """Return the unique valid tokenization of `data`."""
        paths = self._paths
        if data not in paths:
            for prefix in (data[:end] for end in range(1, len(data) + 1)):
                if prefix not in paths:
                    paths[prefix] = next(
                        (*paths[prefix[:i]], prefix[i:])
                        for i in range(len(prefix))
                        if prefix[i:] in self._ranks
                        and (
                            i == 0
                            or self._may_follow(paths[prefix[:i]][-1], prefix[i:])
                        )
                    )
        return paths[data]

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Check that `right` can follow `left`: undo their merges, latest first, and look for an earlier one across them.

        Merges of equal rank apply leftmost first.
        """
        ranks = self._ranks
        merges = self._merges
        rank_limit = math.inf
        while ranks.get(left + right, math.inf) >= rank_limit:
            if left in merges and (right not in merges or ranks[left] > ranks[right]):
                rank_limit, left = ranks[left], merges[left][1]
            elif right in merges:
                rank_limit = ranks[right] + 1
                right = merges[right][0]
            else:
                return True
        return False
