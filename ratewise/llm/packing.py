"""Packing tokenised documents into training sequences by best-fit decreasing.

Documents longer than a window are first cut into full windows.  What remains
is placed longest first, each piece into the open window that it fills most
tightly; a segment tree over remaining capacities finds that window.  Pieces
are dealt evenly over groups of bounded size, which are packed side by side.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.characters import WHITE_SPACE, in_parts
from ratewise.llm.collecting import uncollected
from ratewise.llm.workers import kept_between_tasks

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Words whose ids a worker remembers; beyond that it forgets those not at hand.
REMEMBERED_WORDS = 450_000
# Words met in one part only that a worker remembers besides, up to twice as many.
RECENT_WORDS = 150_000
# Words of letters encoded as one text.
JOINED_WORDS = 500
# Characters encoded at once.
PART_CHARS = 1_000_000
# Pieces packed together: enough that the last, part-filled windows don't matter.
GROUP_PIECES = 50_000
# str.split() is faster than the pattern, but also cuts at these four separators.
_SEPARATORS = tuple(map(chr, range(0x1C, 0x20)))
_SIGMA = chr(0x3A3)
_WORDS = re.compile(f"[^{WHITE_SPACE}]+").findall


def _parts(word: str) -> tuple[str, str]:
    """The letters of a word, normalised, apart from the full stops and commas after them.

    The letters are empty if the word has others within, or needs more than
    lowering: composed characters, or a capital sigma, which depends on what
    follows it.
    """
    letters = word.rstrip(".,")
    lower = letters.lower()
    plain = lower.isalpha() and _SIGMA not in letters and unicodedata.is_normalized("NFC", lower)
    return (lower, word[len(letters) :]) if plain else ("", word)


def _joined_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], Iterator[bytes]]:
    """Ids of words that hold letters only, many encoded as one text, which is cut after tokens that end a word."""
    tokens = tokenizer.get_vocab()
    closes = np.zeros(max(tokens.values()) + 1, dtype=bool)
    closes[[at for token, at in tokens.items() if token.endswith("</w>")]] = True

    def encode(words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), JOINED_WORDS):
            group = words[at : at + JOINED_WORDS]
            (encoding,) = tokenizer.encode_batch_fast([" ".join(group)], add_special_tokens=False)
            ids = np.array(encoding.ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(closes[ids]) + 1)).tolist()
            whole = ids.tobytes()
            if len(ends) == len(group):
                yield from (whole[a:b] for a, b in zip([0, *ends], ends))
            else:  # some word is more than one to the tokenizer
                yield from (array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(group, add_special_tokens=False))

    return encode


def word_encoder(tokenizer_json: str) -> Callable[[list[str]], list[bytes]]:
    """Ids of whole texts as little-endian unsigned 32-bit integers, encoding each word once.

    For tokenizers that lower texts, drop white space, part letters from
    punctuation and mark the ends of words, so that words don't depend on each
    other.
    """
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer_json)
    encode_letters = _joined_encoder(Tokenizer.from_str(json.dumps(json.loads(tokenizer_json) | {"normalizer": None})))
    known: dict[str, bytes] = {}  # words as they stand in texts
    recent: dict[str, bytes] = {}  # those met in one part only, which most never come back from
    older: dict[str, bytes] = {}  # those that were recent before
    rests_known: dict[str, bytes] = {}

    def learn(words: set[str]) -> None:
        parts = {word: _parts(word) for word in words}
        letters = list({lower for lower, _ in parts.values() if lower})
        ids = dict(zip(letters, encode_letters(letters)))
        rests = list({rest for _, rest in parts.values()}.difference(rests_known))
        encoded = whole.encode_batch_fast(rests, add_special_tokens=False)
        new = {rest: array("I", e.ids).tobytes() for rest, e in zip(rests, encoded)}
        rests_known.update((rest, i) for rest, i in new.items() if len(rest) < 3)
        for word, (lower, rest) in parts.items():
            after = new[rest] if rest in new else rests_known[rest]
            recent[word] = ids[lower] + after if lower else after

    @uncollected()
    def encode(texts: list[str]) -> list[bytes]:
        split = [_WORDS(t) if any(s in t for s in _SEPARATORS) else t.split() for t in texts]
        if len(known) > REMEMBERED_WORDS:  # the words at hand are the likeliest to come again
            again = {word: known[word] for word in set().union(*split).intersection(known)}
            known.clear()
            known.update(again)
            rests_known.clear()
        found = [list(map(known.get, words)) for words in split]
        missed = {word for words, ids in zip(split, found) if None in ids for word, i in zip(words, ids) if i is None}
        back = {word: seen.pop(word) for seen in (recent, older) for word in missed.intersection(seen)}
        known.update(back)
        if len(recent) > RECENT_WORDS:
            older.clear()
            older.update(recent)
            recent.clear()
        learn(missed.difference(back))
        here = {word: known[word] if word in back else recent[word] for word in missed}
        return [
            b"".join([here[w] if i is None else i for w, i in zip(words, ids)] if None in ids else ids)
            for words, ids in zip(split, found)
        ]

    return encode


def cut_into_windows(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces ``doc_id, start, length, doc_tokens, ids`` of at most ``window`` tokens.

    A document is its ids by the tokenizers library, without added special
    tokens, and then ``end_id``; a NULL text counts as an empty one.  ``start``
    counts the document's ids before the piece; ``ids`` holds little-endian
    unsigned 32-bit integers.  Repeated rows are packed as often as they occur.
    """
    with open(tokenizer_path, encoding="utf-8") as file:  # configuration, which lies where the driver runs
        model = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_between_tasks(word_encoder, model.value)
        for batch in batches:
            row = 0
            # Texts become Python strings one part at a time, since a batch may hold many long ones.
            for texts in in_parts((text.as_py() for text in batch["text"]), PART_CHARS):
                rows, pieces = [], []
                for row, ids in enumerate(encode(texts), row):
                    ids += end
                    for start in range(0, len(ids), 4 * window):
                        piece = ids[start : start + 4 * window]
                        rows.append(row)
                        pieces.append((start // 4, len(piece) // 4, len(ids) // 4, piece))
                row += 1
                starts, lengths, totals, cut_ids = zip(*pieces)
                columns = {"doc_id": batch["doc_id"].take(pa.array(rows)), "start": starts, "length": lengths, "doc_tokens": totals}
                yield pa.RecordBatch.from_pydict(columns | {"ids": pa.array(cut_ids, pa.binary())})

    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it of each piece; no length may exceed ``window``."""
    size = 1 << int(window).bit_length()
    tree = [0] * (2 * size)  # how many open windows have a remaining capacity in each node's range
    open_windows: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]
    windows, offsets, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def count(capacity: int, change: int) -> None:
        node = capacity + size
        while node:
            tree[node] += change
            node >>= 1

    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        node = length + size
        while node and not tree[node]:  # up to the first subtree at or right of ``length`` that holds a window
            while node & 1:
                node >>= 1
            node = node + 1 if node else 0
        if node:
            while node < size:
                node = 2 * node + (not tree[2 * node])
            capacity = node - size
            at, offset = open_windows[capacity].pop()
            count(capacity, -1)
        else:
            at, offset, capacity = opened, 0, window
            opened += 1
        windows[piece], offsets[piece] = at, offset
        if capacity > length:
            open_windows[capacity - length].append((at, offset + length))
            count(capacity - length, 1)
    return windows, offsets


def pack(pieces: DataFrame, window: int = 4096, length_col: str = "length") -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there, counted from 0 without gaps.

    Keeps every column of the input, so leave wide ones out where they aren't
    needed.  Every length must lie between 1 and ``window``.
    """
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("sequence_id", F.monotonically_increasing_id() % groups)

    def place(group: pd.DataFrame) -> pd.DataFrame:
        windows, offsets = best_fit_decreasing(group[length_col].to_numpy(), window)
        return group.assign(sequence_id=group["sequence_id"] + groups * windows, offset=offsets)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*pieces.dtypes, ("sequence_id", "long"), ("offset", "long")])
    return dealt.groupBy("sequence_id").applyInPandas(place, schema)
