"""Word tokenisation for comparing texts by content."""

import re

# Kana and Han are written without spaces, so each character is treated as a separate token.
_WORD_PATTERN = re.compile(r"[^\W぀-ヿ㐀-鿿]+|\w")


def tokenise_words(text: str | None) -> list[str]:
    """Split the full text into lowercase word tokens. Return an empty list for null input."""
    return _WORD_PATTERN.findall(text.lower()) if text else []
