"""Personal data against Python's regular expressions; all values are made up for the test."""

import hashlib
import re

from farebox.llm.pii import find_personal_data, redact, run_personal_data


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _brute(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), k, m.end()) for k, (_, p, ok) in enumerate(rules) for m in re.finditer(p, text or "") if ok(m[0])]
    return [(rules[k][0], a, b) for a, k, b in sorted(found)]


TEXTS = [
    None, "", "no data", "é mail ann.b+c@mail.example.org, bob@x.y_d@e.f and @a.b a@b", "a@b.c@d.e",
    "hosts 10.0.0.1 1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.004 99999999999.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 5500000000000004 1 2", "call +1 (683) 555-0193 or +44 20.7946.0000 or +1-2",
    "x" * 60_000 + " " + "7" * 40_000 + " a@b.cd", "call 683 555-0193, id 078-05-1120", "😀 é a@b.cd 😀 1.1.1.1 +1 (683) 555-0193",
]


def test_confirmed_spans_equal_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        assert [(s.kind, s.start, s.end) for s in row.spans if s.confirmed] == _brute(TEXTS[row.doc_id]), row.doc_id


def test_redaction_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "é ann@mail.example.org, 10.0.0.1!", "a"), (2, None, "b"), (None, "plain", "c")], "doc_id long, text string, spans string")
    found = {r.doc_id: r.text for r in redact(docs).collect()}
    assert found == {1: "é <email>, <ip>!", 2: None, None: "plain"}
    assert redact(docs.limit(0)).count() == 0


def test_iban_with_a_short_last_group(spark):
    ibans = [
        "DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "FR1420041010050500013M02606",
        "NL91ABNA0417164300", "NO93 8601 1117 947", "AT61 1904 3002 3457 3201", "XX61 1904 3002 3457 3201 12",
    ]
    # Confirmed cards teach the trees that long grouped numbers after such words are personal.
    texts = [f"IBAN {iban}, BIC" for iban in ibans] + ["account AT61 1904 3002 3457 3201 12 EUR"] + [f"card {c}" for c in ("4111 1111 1111 1111", "5500000000000004") for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in redact(docs).collect()}
    assert [found[i] for i in range(len(ibans))] == ["IBAN <iban>, BIC"] * len(ibans)
    assert found[len(ibans)] == "account <iban> 12 EUR"


# One value of each added kind, and things of the same shape that are not personal.
ALONE = {
    "pay DE89 3704 0044 0532 0130 00 now": "pay <iban> now",
    "GB29NWBK60161331926819": "<iban>",
    "SSN 078-05-1120.": "SSN <national_id>.",
    "219-09-9999": "<national_id>",
    "Call 683 555-0193 or (683) 555-0194": "Call <local_phone> or <local_phone>",
    "ann(at)example.org, bob [at] mail.example.com!": "<masked_email>, <masked_email>!",
    "part no. 683-555-0193, serial DE11 3704 0044 0532 0130 00": None,
    "order 078-05-1120, version 1.2": None,
}


def test_added_kinds_do_not_depend_on_other_rows(spark, data_root):
    own = spark.createDataFrame([(-1 - i, text) for i, text in enumerate([*ALONE, *ALONE])], "doc_id long, text string")
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    for docs in (own, own.union(documents)):
        found = {r.doc_id: r.text for r in redact(docs).where("doc_id < 0").collect()}
        assert [found[-1 - i] for i in range(2 * len(ALONE))] == [new or text for text, new in ALONE.items()] * 2


def test_registered_columns_follow_from_the_spans(spark, tmp_dir):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_dir}/documents.parquet")
    for row in run_personal_data(spark, tmp_dir).collect():
        base = _brute(TEXTS[row.doc_id])
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(k == kind for k, *_ in base) for kind in ("email", "ip", "card", "phone"))
        shown = [":".join(map(str, span)) for span in base]
        assert row.base_sha256 == hashlib.sha256(",".join(shown).encode()).hexdigest()
        assert set(shown) <= set(row.spans.split(",")) | {""}
