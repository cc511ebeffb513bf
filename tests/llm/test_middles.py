"""The middle of texts moved to their end, against a plain split into units. All texts are made up."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from ratewise.llm.middles import UNIT, ChunkCounts, Template, chunk_ends, fill_in_middle, locate_cuts, middle_digests, restored
from ratewise.llm.queries import documents_with_middle_last
from ratewise.llm.middles import MIDDLE_DIGESTS_SQL
from tests.conftest import data_dir


def made_up(seed, words):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "année", "x1", "<P", "S>", "\n", "...", "\U0001f600", "longerword" * 9]) for _ in range(words))


def test_cuts_are_those_of_a_plain_split():
    shared = made_up(0, 3000)
    texts = [made_up(i, i * 7) for i in range(60)] + [shared, "x " + shared, "a" * 50_000, " " * 50_000, "1" * 9000 + "b" * 9000, "é", ""]
    for counts in (ChunkCounts(), ChunkCounts(remembered=1000)):
        for i, text in enumerate(texts):
            units = UNIT.findall(text)
            for draws in [(i * 31, i * 57 + 1), (0, len(units)), (len(units) // 2, len(units) // 2)]:
                first, second = sorted(d % (len(units) + 1) for d in draws)
                expected = len(units), len("".join(units[:first])), len("".join(units[:second]))
                assert locate_cuts(text, draws, counts) == expected


def test_shared_passages_give_the_same_chunks():
    shared = made_up(0, 3000)
    chunks = [{text[a:b] for a, b in zip([0, *ends], ends)} for text in (shared, made_up(1, 50) + shared) for ends in [chunk_ends(text)]]
    assert len(chunks[0] - chunks[1]) <= 2 < len(chunks[0])


def test_texts_are_restored(spark):
    texts = [made_up(i, 5 + i) for i in range(200)] + [None, "", "has <M> in it", "word", made_up(9, 60_000)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "no id at all", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = fill_in_middle(table)
    assert made.count() == len(rows) and fill_in_middle(table.limit(0)).count() == 0
    assert made.where(restored(F.col("output"), F.col("form")) != F.col("text")).count() == 0
    forms = {r.doc_id: r.form for r in made.collect()}
    assert set(forms.values()) == {"plain", "psm", "spm"} and {forms[200], forms[201], forms[202]} == {"plain"}
    other = Template("[[", "||", "]]", plain_percent=0, suffix_first_percent=50)
    assert fill_in_middle(table, other).where(restored(F.col("output"), F.col("form"), other) != F.col("text")).count() == 0
    for r in middle_digests(made).where("doc_id < 200").collect():
        assert r.restored_sha256 == sha256(texts[r.doc_id].encode()).hexdigest()


def test_whole_table_matches_sql(spark):
    import duckdb

    base = data_dir("sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{base}/documents.parquet')")
    found = documents_with_middle_last(spark, base)
    expected = con.execute(f"SELECT {', '.join(found.columns)} FROM ({MIDDLE_DIGESTS_SQL})").fetchall()
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
