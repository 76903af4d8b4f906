"""Words made of letters and digits, as search and licence matching use them.

A term is a run of ASCII letters, digits and non-ASCII characters.  Only A to Z are
lower-cased, so a term has as many bytes as it had in the text.
"""

from __future__ import annotations

import numpy as np

from larder.llm.textbytes import LOWER, RollingHash, word_bounds

_TERM_BYTES = LOWER.copy()
_TERM_BYTES[[b for b in range(0x80) if not chr(b).isalnum()]] = 0x20


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a chunk of texts, and the first term of each text.

    The second array has one entry more than there are texts.
    """
    plain = _TERM_BYTES[data]
    starts, ends, first = word_bounds(plain, offsets)
    return RollingHash(plain).of(starts, ends), first


def hashes_of(text: str | None) -> np.ndarray:
    """Hashes of the terms of one text, in order; none for a null text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    return term_hashes(data, np.array([0, len(data)]))[0]
