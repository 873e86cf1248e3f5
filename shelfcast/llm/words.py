"""Words as all text operators here count them: runs of anything but space and the controls 0x09-0x0D."""

from __future__ import annotations

#: The same rule as a regular expression for Spark and Python.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8; ``bytes.split`` breaks at exactly the six characters of the rule."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


_TERM_BYTES = bytes(ord(chr(x).lower()) if chr(x).isalnum() else 32 for x in range(128)) + bytes(range(128, 256))


def split_terms(text: str | None) -> list[bytes]:
    """Search terms of a text as UTF-8: runs of digits, letters and anything beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split() if text else []
