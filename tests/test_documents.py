"""Payment numbers in documents, against plain Python. All numbers are made up for the test, or the
published examples of their format."""

import random
import re

from pyspark.sql import functions as F

from quillon.functions.payments import payment_kinds
from quillon.plans import documents


def _luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(t - 9 * (t > 9) for t in twice) % 10 == 0


def _mod_97(number):
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _kinds(text):
    """Tries every stretch of the text."""
    text, found = text or "", set()
    word = lambda c: c.isascii() and c.isalnum()
    for i in range(len(text)):
        if not word(text[i]) or (i and word(text[i - 1])):
            continue
        for j in range(i + 13, min(len(text), i + 43) + 1):
            if j < len(text) and word(text[j]):
                continue
            part = text[i:j]
            if re.fullmatch(r"[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}", part) and _luhn(re.sub("[ -]", "", part)):
                found.add("card")
            plain = part.replace(" ", "")
            grouped = " ".join(plain[k : k + 4] for k in range(0, len(plain), 4))
            if part in (plain, grouped) and re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", plain) and _mod_97(plain):
                found.add("account")
    return sorted(found)


def _account(rng, length):
    body = "".join(rng.choice("0123456789ABCXYZ") for _ in range(length))
    rest = int("".join(str(int(c, 36)) for c in body + "DE00")) % 97
    return f"DE{98 - rest:02d}{body}"


def test_payment_numbers(spark):
    rng = random.Random(8)
    texts = [
        None, "", "4111 1111 1111 1111", "4111-1111-1111-1111", "4111 1111-1111 1111", "4111111111111111.", "x4111111111111111", "4111111111111112",
        "9999 4111 1111 1111 1111 9999", "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "gb82west12345698765432", "GB82 WEST 1234 5698 7654 33",
        "GB82 WEST 1234 5698 7654 32 1234", "GB82 WEST  1234 5698 7654 32", "to GB82 WEST 1234 5698 7654 32, or 4111111111111111", "é4111111111111111é",
    ]
    for length in range(11, 31):
        number = _account(rng, length)
        groups = " ".join(number[k : k + 4] for k in range(0, len(number), 4))
        texts += [number, groups, f"{groups} ABCD", f"AB12 {groups}", f"{groups}1", groups.replace(" ", "  ", 1)]
    for _ in range(300):
        texts.append("".join(rng.choice(["4111", "1111", "0000", " ", "-", "a", "GB82", "7"]) for _ in range(rng.randrange(3, 16))))
    texts.append("1234 " * 100_000)
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = dict(df.select("i", payment_kinds(F.col("t"))).collect())
    assert [(t and t[:60], got[i]) for i, t in enumerate(texts)] == [(t and t[:60], _kinds(t)) for t in texts]
    assert sum(map(bool, got.values())) > 60


def test_stored_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    got = {tuple([r.doc_id, r.held, tuple(r.kinds)]) for r in documents.document_payment_quarantine(spark, sf0001).collect()}
    assert got == {(r.doc_id, bool(_kinds(r.text)), tuple(_kinds(r.text))) for r in rows}


def test_held_and_clean_tables(spark, tmp_path):
    rows = spark.createDataFrame([(1, "4111111111111111"), (1, None), (None, "none")], "doc_id long, text string")
    held, clean = documents.quarantine_payments(rows, f"{tmp_path}/all")
    assert {tuple(r) for r in clean.drop("kinds").collect()} == {(1, None), (None, "none")}
    assert [tuple(r) for r in held.collect()] == [(1, "4111111111111111", ["card"])]
    assert spark.read.parquet(f"{tmp_path}/all/held=true").count() == 1
    assert [df.count() for df in documents.quarantine_payments(rows.limit(0), f"{tmp_path}/none")] == [0, 0]
