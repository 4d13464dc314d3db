"""Incremental UTF-8 decoding of token bytes that never splits a multi-byte character."""

_CONTINUATION_BYTES = range(0x80, 0xC0)

# Valid continuation byte ranges for each lead byte (Unicode, table 3-7).
_CONTINUATIONS_BY_LEAD_BYTE = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE1, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


class Utf8Stream:
    """Incremental UTF-8 decoder whose state is the continuation byte ranges an incomplete character still needs.

    A lead byte resets the state and a character has at most four bytes, so the last three bytes of
    any input determine the state. Ill-formed sequences are replaced with U+FFFD.
    """

    def __init__(self):
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Decode ``data`` and return the complete characters, buffering any incomplete trailing sequence."""
        data = self._unfinished + data
        expected_ranges, pending_len = (), 0
        for byte in data[-3:]:
            if expected_ranges and byte in expected_ranges[0]:
                expected_ranges = expected_ranges[1:]
                pending_len = pending_len + 1
            else:
                expected_ranges = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                pending_len = 1
        complete_len = len(data) - pending_len if expected_ranges else len(data)
        self._unfinished = data[complete_len:]
        return data[:complete_len].decode(errors="replace")

    def close(self) -> str:
        """Flush and reset the decoder for reuse, returning U+FFFD if the stream ended mid-character."""
        pending, self._unfinished = self._unfinished, b""
        return "\ufffd" if pending else ""
