"""Characters, and texts by their number of them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

# Unicode's White_Space characters, as byte-level split patterns see them.
WHITE_SPACE = "".join(
    map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def in_parts(texts: Iterable[str], most: int) -> Iterator[list[str]]:
    """The texts in lists of about ``most`` characters, which bounds what is held at once; a longer text stands alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
