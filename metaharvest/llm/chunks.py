"""Encoding texts through tables of distinct chunks.

A tokenizer never merges across certain places of a text, such as the gap
before a word.  Cut there, a text is a sequence of chunks, most of which
recur: each distinct chunk is encoded once by the tokenizer library and
looked up afterwards.
"""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from typing import Any

#: Characters of text cut into chunks at a time.
GROUP = 1 << 22
#: Longer chunks are encoded anew each time rather than kept.
LONG = 100


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder`` (default: the folder in
    the environment variable ``TOKENIZER_DIR``).  Read on the driver and sent
    along with the tasks, so executors need no such folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class ChunkTable:
    """A table from chunks to what ``encode`` makes of them.

    Holds about ``most`` chunks besides the ``fixed`` ones, the ones used
    last.  Forgetting costs time but never changes a result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Any]], fixed: dict[str, Any] | None = None, most: int = 300_000) -> None:
        self._encode, self._fixed, self._most = encode, fixed or {}, most
        self._recent: dict[str, Any] = {}
        self._older: dict[str, Any] = {}

    def __call__(self, distinct: set[str]) -> dict[str, Any]:
        """The values of a set of chunks."""
        found, missing = {}, []
        for table in (self._fixed, self._recent, self._older):
            missing = []
            for chunk in distinct:
                if chunk in table:
                    found[chunk] = table[chunk]
                else:
                    missing.append(chunk)
            if table is self._older:
                break
            distinct = missing
        if len(self._recent) > self._most // 2:
            self._older, self._recent = self._recent, {}
        found.update(zip(missing, self._encode(missing), strict=True))
        self._recent.update((chunk, found[chunk]) for chunk in distinct if len(chunk) <= LONG)
        return found


def encode_texts(
    texts: Iterable[str | None], cut: Callable[[str], list[str]], values: Callable[[set[str]], dict[str, Any]]
) -> Iterator[Iterator[Any]]:
    """The chunk values of each text, to be read before the next text's.

    Texts are cut and looked up in groups, each distinct chunk of a group
    once.  A missing text is treated as an empty one.
    """
    waiting: list[list[str]] = []
    size = 0
    for text in texts:
        waiting.append(cut(text or ""))
        size += len(text or "")
        if size >= GROUP:
            yield from _look_up(waiting, values)
            waiting, size = [], 0
    yield from _look_up(waiting, values)


def _look_up(texts: list[list[str]], values: Callable[[set[str]], dict[str, Any]]) -> Iterator[Iterator[Any]]:
    table = values(set().union(*texts))
    for chunks in texts:
        yield map(table.__getitem__, chunks)


def id_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    return array("I", ids).tobytes() if sys.byteorder == "little" else b"".join(i.to_bytes(4, "little") for i in ids)
