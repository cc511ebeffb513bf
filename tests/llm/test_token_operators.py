"""Token counts, byte-level BPE and packing against the tokenizer libraries. All texts are made up."""

import base64
import os
import random

import numpy as np
import pytest

from ratewise.llm import packing
from ratewise.llm.byte_bpe import encode_and_decode, load_bpe
from ratewise.llm.packing import JOINED_WORDS, _joined_encoder, best_fit_decreasing, cut_into_windows, pack, word_encoder
from ratewise.llm.token_counts import count_tokens, stretch_counter

SCHEMA = "doc_id long, text string, n_tokens long, ids string"
TEXTS = [
    "It's one o'clock; we'll see.  Two\n\n lines\t",
    "",
    None,
    "été ÉTÉ, straße. 123 456",
    "<|endoftext|> <|endoftext|>",
    "same text",
    "same text",
    "long word " * 6000,
]
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["'", "s", "ll", "re", "L", " ", "  ", "\n", "\t", "a", "é", "1", "!", ".", ",", "\x1c", "\xa0", "<|endoftext|>"]
PIECES += [chr(c) for c in (0x1F642, 0x3A3, 0x130, 0x301, 0x2003, 0x1D4B3, 0xFB01, 0x661)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(name):
    with open(path(name), "rb") as file:
        return file.read()


def odd_texts(count=4000):
    rng = random.Random(4)
    return ["", *("".join(rng.choice(PIECES) for _ in range(rng.randrange(25))) for _ in range(count))]


@pytest.fixture()
def documents(spark):
    return spark.createDataFrame([(i, t, -1, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None, None)], SCHEMA)


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path(name))


def test_stretches_are_counted_as_the_library_counts_whole_texts():
    texts = odd_texts()
    expected = [len(e.ids) for e in library("byte_bpe_50k.json").encode_batch(texts, add_special_tokens=False)]
    assert stretch_counter(read("byte_bpe_50k.json").decode())(texts) == expected


def test_words_are_encoded_as_the_library_encodes_whole_texts():
    texts = odd_texts()
    found = [np.frombuffer(ids, "<u4").tolist() for ids in word_encoder(read("word_bpe_49k.json").decode())(texts)]
    assert found == [e.ids for e in library("word_bpe_49k.json").encode_batch(texts, add_special_tokens=False)]


def test_slices_are_those_of_the_split_pattern():
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read("byte_bpe_50k.tiktoken").splitlines())}
    encoding = tiktoken.Encoding("whole", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    bpe, texts = load_bpe(read("byte_bpe_50k.tiktoken")), odd_texts()
    ids = bpe.encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == encoding.encode_ordinary_batch(texts)
    assert [bpe.decode(i).decode() for i in ids] == texts


def test_counts_come_from_the_store_and_misses_are_added(spark, documents, tmp_path):
    store = str(tmp_path / "counts")
    first = count_tokens(documents, path("byte_bpe_50k.json"), store).collect()
    tokenizer = library("byte_bpe_50k.json")
    expected = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in [*enumerate(TEXTS), (None, "no id")]}
    assert {r.doc_id: r.n_tokens for r in first} == expected and len(first) == len(TEXTS) + 1
    assert {r.doc_id: r.over_limit for r in first}[7] and {r.doc_id: r.n_bytes for r in first}[2] == 0
    assert spark.read.parquet(store).count() == len({t or "" for t in TEXTS}) + 1
    more = documents.union(spark.createDataFrame([(99, "a new one", 0, "")], SCHEMA))
    assert count_tokens(more, path("byte_bpe_50k.json"), store).count() == len(TEXTS) + 2
    assert spark.read.parquet(store).count() == len({t or "" for t in TEXTS}) + 2


def test_encoding_is_a_round_trip(documents):
    rows = encode_and_decode(documents, path("byte_bpe_50k.tiktoken")).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {**{i: t or "" for i, t in enumerate(TEXTS)}, None: "no id"}
    assert all(r.n_tokens == len(r.ids) // 4 for r in rows)


def test_every_id_is_packed_once(documents):
    pieces = cut_into_windows(documents, path("word_bpe_49k.json"), end_id=2, window=256)
    packed = pack(pieces, window=256).collect()
    tokenizer, windows = library("word_bpe_49k.json"), {}
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        ids = b"".join(bytes(r.ids) for r in sorted((r for r in packed if r.doc_id == i), key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    assert max(windows.values()) <= 256


def test_the_tightest_window_is_chosen():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 65, 500)
    windows, _ = best_fit_decreasing(lengths, 64)
    left, chosen = [], {}
    for piece in np.argsort(-lengths, kind="stable"):  # the same rule by search through all windows
        fits = [room for room in left if room >= lengths[piece]]
        room = min(fits, default=64)
        if fits:
            left.remove(room)
        left.append(room - lengths[piece])
        chosen[piece] = room
    assert len(set(windows)) == len(left)
    assert sorted(np.bincount(windows, lengths)) == sorted(64 - room for room in left)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert count_tokens(none, path("byte_bpe_50k.json")).count() == 0
    assert encode_and_decode(none, path("byte_bpe_50k.tiktoken")).count() == 0
    assert pack(cut_into_windows(none, path("word_bpe_49k.json"), end_id=2)).count() == 0


def test_another_encoder_frees_the_memory_of_the_last():
    import gc
    import weakref

    from ratewise.llm.workers import drop_kept, kept_between_tasks

    first = weakref.ref(kept_between_tasks(word_encoder, read("word_bpe_49k.json").decode()))
    assert kept_between_tasks(word_encoder, read("word_bpe_49k.json").decode()) is first()
    kept_between_tasks(stretch_counter, read("byte_bpe_50k.json").decode())
    gc.collect()
    assert first() is None
    drop_kept()


def test_many_new_words_are_encoded_in_bounded_steps():
    tokenizer, steps = library("word_bpe_49k.json"), []

    class Watched:
        get_vocab = tokenizer.get_vocab

        def encode_batch_fast(self, texts, **options):
            steps.append(sum(len(t.split()) for t in texts))
            return tokenizer.encode_batch_fast(texts, **options)

    words = ["".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(3 * JOINED_WORDS + 1)]
    encoded = list(_joined_encoder(Watched())(words))
    assert encoded == [np.array(tokenizer.encode(w, add_special_tokens=False).ids, dtype="<u4").tobytes() for w in words]
    assert max(steps) <= JOINED_WORDS


def test_a_word_that_comes_back_after_many_new_ones_is_not_encoded_anew(monkeypatch):
    learnt, joined_encoder = [], packing._joined_encoder

    def recording(tokenizer):
        encode = joined_encoder(tokenizer)
        return lambda words: (learnt.extend(words), encode(words))[1]

    monkeypatch.setattr(packing, "_joined_encoder", recording)
    monkeypatch.setattr(packing, "RECENT_WORDS", 2)
    encode = word_encoder(read("word_bpe_49k.json").decode())
    first = encode(["alpha beta gamma"])
    encode(["delta"])  # the first three are no longer the most recent ones
    assert encode(["alpha beta gamma"]) == first
    assert sorted(learnt) == ["alpha", "beta", "delta", "gamma"]
