"""Word splitting shared by the corpus operators.

Texts are handled as UTF-8 bytes: ``bytes.split()`` cuts at the six ASCII white
space characters (space and U+0009 to U+000D) and at nothing else, and lower
case applies to A-Z alone, so results do not depend on a Unicode version.
"""

from __future__ import annotations

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def lower_words(text: bytes) -> list[bytes]:
    """White-space separated words with A-Z in lower case."""
    return text.translate(LOWER).split()
