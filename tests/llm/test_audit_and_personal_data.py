"""Filter audit and personal data against brute force on rows made up here."""

import hashlib
import random
import re
from fractions import Fraction
from itertools import permutations

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.filter_audit import shapley_values
from marquee.llm.jobs import document_personal_data, quality_filter_audit
from marquee.llm.personal_data import BASE_KINDS, find_personal_data

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fails(row, rows):
    text = row[1] or ""
    words = WORD.findall(text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": any((other[1] or "") == text and other[0] < row[0] for other in rows)}


def test_filter_audit_equals_running_every_order(spark, scratch):
    rng = random.Random(4)
    long = " ".join(f"word{n}" for n in range(210))
    texts = [None, "", " \t\n", long, long + " #", long.upper(), "one two " * 120, "ONE two " * 120 + "|", "ünd Ä " * 3, "\x0b" + long]
    rows = [(n, rng.choice(texts), rng.choice(["en", "de", None, ""])) for n in range(60)]
    rows.append(rows[7])  # a repeated row
    labels = [(n, rng.choice([0, 1, None]), rng.choice([0, 1])) for n in range(0, 60, 2)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in quality_filter_audit(spark, scratch).collect()}

    marks = {n: (q == 1, t == 1) for n, q, t in labels}
    expected, shares = {}, {}
    for part in {r[2] or "" for r in rows}:
        docs = [(_fails(r, rows), marks.get(r[0], (False, False))) for r in rows if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                failing = sum(d[0][name] for d in docs)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), failing - len(gone), sum(d[0][name] and sum(d[0].values()) == 1 for d in docs),
                    sum(d[1][0] for d in gone), sum(d[1][1] for d in gone))
                shares[part, name] = shares.get((part, name), 0) + len(gone)
    assert got == {key: (*row, shares[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}


def test_filter_audit_of_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert quality_filter_audit(spark, scratch).collect() == []


def test_shapley_values_of_known_games():
    assert shapley_values([0, 7]) == [7]
    # The first player and any one of the other two win together.
    assert shapley_values([0, 0, 0, 1, 0, 1, 0, 1]) == [Fraction(2, 3), Fraction(1, 6), Fraction(1, 6)]


def _luhn(digits):
    total = 0
    for at, d in enumerate(reversed(digits)):
        d = int(d) * (1 + at % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _expected_base(text):
    """The plain patterns, each tried over the whole text."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return ([("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
            + [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
               if all(int(x) <= 255 for x in m[0].split("."))]
            + [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
               if 16 <= len(digits(m)) <= 19 and _luhn(digits(m))]
            + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15])


# Made-up addresses and numbers, mixed with fragments that almost form one.
PARTS = ["a.b@c.de", "x@y", "@", ".", "+", "-", " ", "  ", "(", ")", "1", "22", "255", "256", "0001", "4111 1111 1111 1111",
         "4111-1111-1111-1111", "+1 (212) 555-0199", "10.0.0.1", "z", "É", "🙂", "\n", "%", "5500000000000004", "000"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_base_spans_equal_the_plain_patterns(text):
    assert [x[:3] for x in find_personal_data(text) if x.kind in BASE_KINDS] == _expected_base(text)


def test_checksums_and_context_decide_over_added_spans():
    # Made-up numbers; the account's check digits hold, the second one's do not.
    kinds = lambda text: [x.kind for x in find_personal_data(text)]
    assert kinds("pay to DE89 3704 0044 0532 0130 00 NOW") == ["iban"]
    assert kinds("pay to DE88 3704 0044 0532 0130 00 NOW") == []
    assert kinds("please call 212 555 0199 today") == ["local_phone"] and kinds("lot 212 555 0199 today") == []
    assert kinds("her ssn 123-45-6789") == ["national_id"] and kinds("part 123-45-6789") == []
    assert kinds("amex card 378282246310005") == ["short_card"] and kinds("no 378282246310005") == []
    assert find_personal_data("mail a@b.de")[0].score > find_personal_data("see a@b.de")[0].score


def test_very_long_texts_take_little_time():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "1 " * 1_000_000, "+1" * 1_000_000, "a@" * 1_000_000,
                 "AB12 " * 300_000, "a@b.de " * 100_000, "+1(" + "(" * 1_000_000):
        find_personal_data(text)


def test_personal_data_of_odd_documents(spark, scratch):
    texts = [None, "", "é🙂 a@b.de and 10.0.0.1", "no data"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_personal_data(spark, scratch).collect()}
    assert got[2].spans == "email:3:9,ip:14:22" and (got[2].n_email, got[2].n_ip, got[2].n_card, got[2].n_phone) == (1, 1, 0, 0)
    assert got[2].base_sha256 == hashlib.sha256(got[2].spans.encode()).hexdigest()
    assert all(got[n].spans == "" and got[n].base_sha256 == hashlib.sha256(b"").hexdigest() for n in (0, 1, 3))
