r"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are split where the pattern ::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

would split them, but without a regular expression: every code point gets a
class, every class is a transition function of a small automaton, and since
composing functions is associative, many stretches of text are scanned side by
side and joined afterwards.  The slices between boundaries are encoded by pair
merging, once for each distinct slice that a worker remembers.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.characters import in_parts
from ratewise.llm.collecting import uncollected
from ratewise.llm.workers import kept_between_tasks

# Classes of code points.  A white space character that ends its run before
# other text is a class of its own, as is an apostrophe that opens a contraction.
LETTER, NUMBER, OTHER, SPACE, LAST_SPACE, LAST_BLANK, SHORT_ENDING, LONG_ENDING, BREAK = range(9)
# States: what the token that the last code point belongs to may still take in.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_BLANK, IN_SPACES, ONE_MORE, TWO_MORE = range(8)

# Slices whose ids a worker remembers; beyond that it starts afresh.
REMEMBERED_SLICES = 500_000
# Code points scanned at once, and in how many stretches side by side.
SCAN_CHARS, LANES = 1_000_000, 2048


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a token starts at this code point."""
    if kind == LETTER and state in (ONE_MORE, TWO_MORE):
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    if kind in (SHORT_ENDING, LONG_ENDING):
        if state not in (IN_OTHERS, AFTER_BLANK):
            return (ONE_MORE if kind == SHORT_ENDING else TWO_MORE), True
        kind = OTHER
    if kind in (LETTER, NUMBER, OTHER):
        into = (IN_LETTERS, IN_NUMBERS, IN_OTHERS)[kind]
        return into, state not in (into, AFTER_BLANK)
    if kind == SPACE:
        return IN_SPACES, state != IN_SPACES
    return (AFTER_BLANK if kind == LAST_BLANK else FRESH), True


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Next states and starts by (state, class); the composed functions, and their table by (function, class)."""
    steps = [[_step(state, kind) for kind in range(9)] for state in range(8)]
    following = np.array([[s for s, _ in row] for row in steps], dtype=np.uint8)
    starts = np.array([[s for _, s in row] for row in steps], dtype=bool)
    functions, table = [tuple(range(8))], []
    for composed in functions:  # grows until no composition is new
        row = [tuple(int(following[s, kind]) for s in composed) for kind in range(9)]
        functions.extend(f for f in dict.fromkeys(row) if f not in functions)
        table.append([functions.index(f) for f in row])
    return following, starts, np.array(functions, dtype=np.uint8), np.array(table, dtype=np.uint16)


@functools.cache
def _code_point_classes() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for code in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(code))[0]
        if category == "L":
            kinds[code] = LETTER
        elif category == "N":
            kinds[code] = NUMBER
        elif category == "Z":
            kinds[code] = SPACE
    kinds[[*range(9, 14), 0x85]] = SPACE
    return kinds


def _classes(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    kinds = _code_point_classes()[codes]
    kinds[breaks] = BREAK
    ends = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] < SPACE))
    kinds[ends] = np.where(codes[ends] == 0x20, LAST_BLANK, LAST_SPACE)
    quotes = np.flatnonzero(codes[:-2] == ord("'")) if len(codes) > 2 else np.array([], dtype=np.int64)
    first, second = codes[quotes + 1], codes[quotes + 2]
    kinds[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = SHORT_ENDING
    for a, b in ("re", "ve", "ll"):
        kinds[quotes[(first == ord(a)) & (second == ord(b))]] = LONG_ENDING
    return kinds


def token_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined by line feeds, where a pre-token or such a line feed starts, and where the line feeds are."""
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    following, starts, functions, table = _automaton()
    lanes = min(LANES, len(codes))
    width = -(-len(codes) // lanes)
    kinds = np.full(lanes * width, BREAK, dtype=np.uint8)
    kinds[: len(codes)] = _classes(codes, breaks)
    columns = np.ascontiguousarray(kinds.reshape(lanes, width).T)
    composed = np.zeros(lanes, dtype=np.uint16)
    for column in columns:  # each lane's function, whatever state it is entered in
        composed = table[composed, column]
    state, entered = FRESH, np.empty(lanes, dtype=np.uint8)
    for lane, function in enumerate(functions[composed]):
        entered[lane] = state
        state = function[state]
    found = np.empty(columns.shape, dtype=bool)
    for column, at in zip(columns, found):
        at[:] = starts[entered, column]
        entered = following[entered, column]
    return joined, np.flatnonzero(found.T.ravel()[: len(codes)]), breaks


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings by rank."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self._merge = tiktoken.Encoding("slices", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._known: dict[str, bytes] = {}

    @uncollected()
    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not texts:
            return []
        joined, starts, breaks = token_starts(texts)
        at = starts.tolist()
        slices = [joined[a:b] for a, b in zip(at, at[1:])]  # the last start is the last line feed
        found = list(map(self._known.get, slices))
        if None in found:
            if len(self._known) > REMEMBERED_SLICES:
                self._known.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    piece = slices[i]
                    if piece not in self._known:
                        self._known[piece] = np.array(self._merge(piece), dtype="<u4").tobytes()
                    found[i] = self._known[piece]
        ends = np.searchsorted(starts, breaks).tolist()
        return [b"".join(found[a:b]) for a, b in zip([0, *(e + 1 for e in ends)], ends)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def load_bpe(ranks_file: bytes) -> ByteBpe:
    """From the lines of a rank file: a base64 byte string and its rank."""
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())})


def encode_and_decode(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, n_tokens, ids, decoded``: its ids and the bytes that they decode to.

    ``ids`` holds little-endian unsigned 32-bit integers.  A NULL text counts
    as an empty one, which has no ids.  Every input row gives one row, with
    other columns of the input ignored; special tokens are ordinary text.
    """
    return _encoded(documents, ranks_path, id_col, text_col, "ids binary, decoded binary", lambda ids, text: (ids, text))


def encoding_digests(documents: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``encode_and_decode``, with SHA-256 digests ``ids_sha256`` and ``decoded_sha256`` in place of the bytes."""
    return _encoded(
        documents,
        ranks_path,
        id_col,
        text_col,
        "ids_sha256 string, decoded_sha256 string",
        lambda ids, text: (hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()),
    )


def _encoded(documents: DataFrame, ranks_path: str, id_col: str, text_col: str, columns: str, made) -> DataFrame:
    with open(ranks_path, "rb") as file:  # configuration, which lies where the driver runs
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = ["n_tokens", *(c.split()[0] for c in columns.split(", "))]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = kept_between_tasks(load_bpe, ranks.value)
        for batch in batches:
            done = 0
            for texts in in_parts(batch["text"], SCAN_CHARS):
                values = [(len(ids) // 4, *made(ids, bpe.decode(ids))) for ids in bpe.encode(texts)]
                part = pd.DataFrame(values, columns=names)
                part.insert(0, "doc_id", batch["doc_id"].iloc[done : done + len(texts)].to_numpy())
                done += len(texts)
                yield part

    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInPandas(encode, f"doc_id {kind}, n_tokens long, {columns}")
