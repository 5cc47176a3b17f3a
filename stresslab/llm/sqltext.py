"""SQL fragments shared by the text operators.

Higher-order functions evaluate their lambda bodies once per element, so an expensive value used
inside a lambda has to be bound first; ``let`` does that with a one-element array.
"""

from __future__ import annotations

# A word is a run of characters other than the space and U+0009 to U+000D.
SEPARATORS = r"[ \\t-\\r]+"


def let(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` bound to ``value``, computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def words(text: str) -> str:
    """The words of a text column as an array."""
    return f"filter(split({text}, '{SEPARATORS}', -1), w -> w <> '')"
