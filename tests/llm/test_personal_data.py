"""Personal data, against a plain loop over the same forms. All people, addresses and numbers are made up."""

import random
import re
from hashlib import sha256

from ratewise.llm.personal_data import ContextSettings, find_personal_data, personal_data_report

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def doubled(place, digit):
    return sum(divmod(int(digit) * (1 + place % 2), 10))


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(doubled(i, d) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def by_form(text):
    places = [
        (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
        for order, (kind, form) in enumerate(FORMS.items())
        for m in re.finditer(form, text or "")
        if holds(kind, m.group())
    ]
    return [place for _, _, place in sorted(places)]


def test_forms_match_a_plain_loop(spark):
    rng = random.Random(3)
    pieces = ["a@b.c_d@e.f", "x@y", "1.2.3.4.5.6.7.8", "001.2.3.255", "256.1.1.1", "4111 1111-1111 1111", "é", "\n", " ", ".", "-", "@", "+", "_"]
    pieces += ["+1 (202) 555-0199", "+1((--", "79927398713", "49927398716000", "0", "12", "a.b-", "\U0001f600", "user%x@mail-1.example.com."]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [None, "", "a" * 3000, "1" * 3000, "a.b" * 900 + "@c" + ".d" * 900, "+1" * 900, "9 " * 900]
    rows = [(i, text, 0) for i, text in enumerate(texts)] + [(0, texts[0], 0), (None, texts[1], 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, found int")
    found = personal_data_report(find_personal_data(table)).collect()
    assert len(found) == len(rows)
    for r in found:
        places = by_form(texts[1 if r.doc_id is None else r.doc_id])
        assert r.base_sha256 == sha256(",".join(places).encode()).hexdigest(), r
        assert set(places) <= set(r.spans.split(",")) | {""}
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(p.startswith(k) for p in places) for k in FORMS]
    assert personal_data_report(find_personal_data(table.limit(0))).count() == 0


def test_long_runs_take_no_longer_than_their_length(spark):
    texts = ["a" * 300_000, "1" * 300_000, "a.b" * 90_000 + "@c" + ".d" * 90_000, "+1" * 90_000, "9 " * 90_000]
    found = personal_data_report(find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [r.spans for r in found.orderBy("doc_id").collect()] == ["", "", "email:0:450002", "", ""]


def test_words_before_known_numbers_find_others(spark):
    texts = [f"Please call Ann. Her phone: +1 (202) 555-01{i}0 is new" for i in range(10, 20)]
    texts += ["Write to us. phone: 5550142 thanks", "the extension 5550142 rings", "in 20240 the sales were 7311942 units"]
    # What only discovered numbers stand behind is found in a later round.
    texts += [f"Or try phone: 777010{i}." for i in range(4)] + [f"Mobile no. 777010{i}." for i in range(4)] + ["Mobile no. 8881234"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [texts[r.doc_id][p["start"] : p["end"]] for p in r.inferred] for r in find_personal_data(table).collect()}
    assert spans[10] == ["5550142"] and spans[11] == ["5550142"] and spans[12] == []
    assert spans[21] == ["8881234"]
    once = find_personal_data(table, ContextSettings(rounds=1)).collect()
    assert [r.inferred for r in once if r.doc_id == 21] == [[]]
