"""Split very long texts at word boundaries to avoid holding the full word list in memory."""

import re
from collections.abc import Iterator

BLOCK_BYTES = 1 << 18

_WHITESPACE = re.compile(rb"\s")


def iter_word_blocks(text: bytes) -> Iterator[bytes]:
    """Yield the text in blocks of about ``BLOCK_BYTES`` bytes, splitting after ASCII whitespace."""
    start = 0
    while match := _WHITESPACE.search(text, start + BLOCK_BYTES):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]
