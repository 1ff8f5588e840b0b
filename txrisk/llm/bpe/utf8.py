"""Incremental UTF-8 decoding for byte streams in which a character may span several tokens."""

_CONTINUATION = range(0x80, 0xC0)

# Well-formed UTF-8 sequences (Unicode, table 3-7): lead bytes and their required continuation byte ranges.
_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION)),
    (range(0xE1, 0xED), (_CONTINUATION, _CONTINUATION)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION)),
    (range(0xEE, 0xF0), (_CONTINUATION, _CONTINUATION)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION, _CONTINUATION)),
    (range(0xF1, 0xF4), (_CONTINUATION, _CONTINUATION, _CONTINUATION)),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION, _CONTINUATION)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: expected for leads, expected in _SEQUENCES for lead in leads
}
_MAX_INCOMPLETE_BYTES = 3


class IncrementalUtf8Decoder:
    """An incremental decoder that buffers incomplete characters and decodes invalid bytes as U+FFFD.

    The output does not depend on how the input is chunked.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Consume `data` and return the characters it completes."""
        data = self._held + data
        n_complete_bytes = len(data) - _count_incomplete_bytes(data)
        self._held = data[n_complete_bytes:]
        return data[:n_complete_bytes].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of the stream. A truncated character becomes U+FFFD."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")


def _count_incomplete_bytes(data: bytes) -> int:
    """Count the trailing bytes of an incomplete character, using a state machine over the expected byte ranges.

    Any lead byte resets the state, so the last three bytes determine the final state.
    """
    expected, n_read = (), 0
    for value in data[-_MAX_INCOMPLETE_BYTES:]:
        if expected and value in expected[0]:
            expected, n_read = expected[1:], n_read + 1
        else:
            expected = _CONTINUATIONS_BY_LEAD_BYTE.get(value, ())
            n_read = 1
    return n_read if expected else 0
