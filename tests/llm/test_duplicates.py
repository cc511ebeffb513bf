"""Near duplicates, repeated lines and fingerprints against brute force. All texts are made up."""

import random

import numpy as np
import pytest

from ratewise.llm import near_duplicates
from ratewise.llm.components import connected_components
from ratewise.llm.fingerprints import simhash, within_radius
from ratewise.llm.near_duplicates import near_duplicate_groups
from ratewise.llm.repeated_lines import remove_repeated_lines

SCHEMA = "doc_id long, text string, key string, node long, removed string"


def made_up_texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeilnorst") for _ in range(rng.randrange(2, 9)))
    texts = [None, "", " \n ", "one", "One", "one two", "of of of of of of"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([5, 12, 60, 200]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def edited_copies(count, words, edits):
    """Copies of a text that is not among them, most of them less alike than the threshold."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(words)]
    copies = []
    for copy in range(count):
        places = set(rng.sample(range(words), edits))
        copies.append(" ".join(f"x{copy}y{i}" if i in places else word for i, word in enumerate(base)))
    return copies


@pytest.mark.parametrize(
    ("texts", "size", "percent"), [(made_up_texts(), 3, 85), (made_up_texts(), 5, 80), (edited_copies(400, 300, 5), 3, 85)]
)
def test_groups_are_those_of_all_pairs(spark, texts, size, percent):
    sets, group = [shingles(t, size) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and sets[i]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicate_groups(spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA), size, percent)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows.collect()}
    assert found == {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}


def test_groups_stay_the_same_when_buckets_are_cut_into_blocks(spark, monkeypatch):
    rows = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(edited_copies(150, 300, 5))], SCHEMA)
    groups = lambda: sorted(near_duplicate_groups(rows, 3, 85).collect())
    whole = groups()
    monkeypatch.setattr(near_duplicates, "TASK_RUNS", 20_000)
    assert groups() == whole


def test_tying_links_tie_what_all_links_tie():
    rng = np.random.default_rng(3)
    sets = [np.sort(rng.choice(60, rng.integers(1, 50), replace=False)) for _ in range(60)] + [np.arange(3000), np.arange(2900)]
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if 100 * len(set(a) & set(b)) >= 50 * len(set(a) | set(b))]
    start = np.arange(len(sets)) // 2

    def tied(pairs):
        group = start.copy()
        for i, j in pairs:
            group[group == group[i]] = group[j]
        return {frozenset(np.flatnonzero(group == g)) for g in group}

    pairs = near_duplicates.tying_links(sets, start, 50)
    assert {tuple(p) for p in pairs} <= set(linked) and len(pairs) < len(set(start))
    assert tied(pairs) == tied(linked)


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = [(3, "a b c d e f", "", 0, ""), (3, "a b c d e f", "", 0, ""), (None, "a b c d e f", "", 0, ""), (None, "x", "", 0, "")]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [(-1, -1, True), (-1, 3, False), (3, 3, True), (3, 3, True)]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(201, 200), (200, 201)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 31)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_only_the_first_of_each_long_line_stays(spark):
    line = " ".join(f"word{i}" for i in range(30))
    same = "  " + line.upper().replace(" ", "   ") + " "
    texts = {
        1: f"start\n{line}\nend",
        2: f"{same}\nend\n{line}",
        3: "end\nshort\nshort",
        4: f"{line} more\nend",
        5: None,
        6: "",
    }
    rows = [(i, t, "x", 1, "y") for i, t in texts.items()]
    result = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    assert {i: r.text for i, r in result.items()} == {**texts, 2: "end\n"}
    assert [i for i, r in result.items() if r.removed] == [2] and result[2].key == "x"
    cut, rest, end = result[2].removed, "", 0
    for start, length in cut:
        rest, end = rest + texts[2][end:start], start + length
    assert rest + texts[2][end:] == result[2].text
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_passage_within_longer_lines_goes_but_not_a_short_one(spark):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n)) + "."
    passage = f"{words('p', 30)} Short one. {words('q', 12)} {words('r', 9)}"
    texts = {
        1: f"{words('a', 15)} {passage}\n{words('b', 9)}",
        2: f"{words('c', 10)} {passage}\n{words('d', 9)}",
        3: f"{words('e', 11)} {passage} {words('f', 10)}",
        4: f"{words('g', 11)} {words('q', 12)} {words('h', 10)}",
        5: f"{passage}",
    }
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts.items()], SCHEMA)).collect()}
    assert found == {
        1: texts[1],
        2: f"{words('c', 10)} \n{words('d', 9)}",
        3: f"{words('e', 11)} {words('f', 10)}",
        4: texts[4],
        5: "",
    }


def test_passages_of_short_lines_and_with_blank_lines_go(spark):
    words = [f"p{i}" for i in range(60)]
    lines = lambda n: [" ".join(words[i : i + n]) for i in range(0, 60, n)]
    menu = ["home", "about us", "news", "all our shops", "help", "write to us", "jobs", "terms of use", "press", "your basket", "log in"]
    short, spaced = "\n".join(lines(6)), "\n\n".join(lines(15)).upper()
    texts = {1: f"one\n{short}\nend", 2: f"two\n{short}\nlast", 3: f"q\n{spaced}\nr", 4: f"s\n{spaced}\nt"}
    texts |= {5 + i: f"{item}\n{i}" for i, item in enumerate(menu)} | {20: "\n".join(menu)}
    rows = [(i, t, "x", 1, "y") for i, t in texts.items()]
    found = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {**texts, 2: "two\nlast", 4: "s\nt"}


def test_all_fingerprints_within_the_radius_are_found(spark):
    rng = np.random.default_rng(6)
    base = rng.integers(-(2**63), 2**63 - 1, (20, 2))
    rows = [base]
    for bits in (1, 2, 3, 4, 5, 8):
        changed = base.copy()
        for row in changed:
            for bit in rng.choice(128, bits, replace=False):
                row[bit // 64] ^= np.array(1 << (bit % 64), dtype=np.uint64).astype(np.int64)
        rows.append(changed)
    prints = np.unique(np.vstack(rows), axis=0)
    table = spark.createDataFrame([(p.tolist(),) for p in prints] + [(None,), (prints[0].tolist(),)], "fingerprint array<long>")
    apart = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)).sum(axis=2)
    for radius in (1, 3, 5):
        expected = {(tuple(prints[i]), tuple(prints[j]), apart[i, j]) for i, j in zip(*np.nonzero((apart > 0) & (apart <= radius)))}
        assert {(tuple(r["query"]), tuple(r["found"]), r["bits"]) for r in within_radius(table, table, radius).collect()} == expected


def test_fingerprints_follow_the_text():
    text = " ".join(f"w{i}" for i in range(300))
    apart = lambda a, b: int(np.bitwise_count((simhash(a) ^ simhash(b)).view(np.uint64)).sum())
    assert apart(text, text) == 0 and apart(None, "") == 0
    assert apart(text, text.replace("w7 ", "x ")) < 20 < apart(text, text.replace("w", "v"))
