"""Pseudonyms: format and validity kept, equal values linked, exact round trip. All values are made up."""

import datetime as dt
import ipaddress
import re

import pytest

from cardseg.llm.pseudonyms import pseudonymise

KEY = "made-up key"


def changed(spark, texts, key=KEY, undo=False):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, text STRING")
    return [r["text"] for r in sorted(pseudonymise(frame, key, undo=undo).collect())]


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "5500-0000-0000-0004", "340000000000009", "3530111333300000", "6200000000000005", "30569309025904", "38520000023237"],
    "phone": ["+1 (407) 555-7710", "(407) 555-7710", "407-555-7710", "+33 1 23 45 67 89", "+44 (0)20 7946 0958", "+4930123456"],
    "ip": ["192.0.2.17", "255.255.255.0"],
    "date": ["1984-02-29", "31.12.1999", "01/02/2003"],
    "email": ["ann.lee+x7@mail.example.com", "Zoé.42@example.org"],
    "ipv6": ["2001:0db8:85a3:0000:0000:8a2e:0370:7334", "2001:db8::1"],
    "ssn": ["123-45-6789"],
    "iban": ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "BE68 5390 0754 7034"],
    "secret": ['token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"'],
}


@pytest.mark.parametrize("kind", VALUES)
def test_round_trip_within_the_format(spark, kind):
    texts = [f"{v} starts, then {v}, and ends {v}" for v in VALUES[kind]]
    new = changed(spark, texts)
    for value, text in zip(VALUES[kind], new):
        first, second, third = re.fullmatch(r"(.+) starts, then (.+), and ends (.+)", text).groups()
        assert first == second == third != value
        assert re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", first))) == re.sub(
            "[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value))
        ) or kind in ("ip", "ipv6", "secret")
        if kind == "card":
            assert luhn(first) and first[:4] == value[:4]
        if kind == "iban":
            digits = "".join(str(int(c, 36)) for c in first.replace(" ", "")[4:] + first[:4])
            assert int(digits) % 97 == 1 and first[:2] == value[:2]
        if kind in ("ip", "ipv6"):
            ipaddress.ip_address(first)
        if kind == "date":
            layout = "%Y-%m-%d" if "-" in value else "%d.%m.%Y" if "." in value else "%d/%m/%Y"
            assert dt.datetime.strptime(first, layout).year == dt.datetime.strptime(value, layout).year
        if kind == "secret":
            assert re.fullmatch('token = "[0-9a-f]{40}"', first)
    assert changed(spark, new, undo=True) == texts
    assert changed(spark, texts, key="another") != new


def test_names_of_secrets_in_any_case(spark):
    texts = ['TOKEN = "9233A8EC00B1F6D7"', 'Password: "Tr0ub4dor-x"', 'API_KEY="0a1b2c3d4e5f"']
    new = changed(spark, texts)
    assert re.fullmatch('TOKEN = "[0-9A-F]{16}"', new[0]) and all(a != b for a, b in zip(texts, new))
    assert changed(spark, new, undo=True) == texts


def test_secrets_without_double_quotes(spark):
    texts = ["api_key = sk-live-4eC39Hq, then", "password='ab'", '{"password": "hunter"}', "token: short1", "secret = undisclosed"]
    new = changed(spark, texts)
    assert [a == b for a, b in zip(texts, new)] == [False, False, False, True, True]
    assert re.fullmatch(r"api_key = [a-z]{2}-[a-z]{4}-\d[a-z][A-Z]\d{2}[A-Z][a-z], then", new[0])
    assert changed(spark, new, undo=True) == texts


def test_no_value_keeps_its_place_and_none_meet(spark):
    letters = [f"{a}{b}@example.org" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    for names in (letters, [f"{c}@example.org" for c in "abcdefghij"], [f"{i}x@example.org" for i in range(10)]):
        new = changed(spark, names)
        assert len(set(new)) == len(names) and all(a != b for a, b in zip(names, new))


def test_chosen_kinds_and_any_issuer(spark):
    texts = ["407-555-7710 on 1984-02-29", "+1 407 555 7710", "1000000000000008", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING")
    rows = sorted(pseudonymise(frame, KEY, kinds=["phone", "card"], issuers=False).collect())
    assert [r["n_replaced"] for r in rows] == [0, 1, 1, 0] and rows[0]["text"] == texts[0] and luhn(rows[2]["text"])
    assert changed(spark, texts)[2] == texts[2]


def test_one_card_in_two_layouts_stays_linked(spark):
    plain, spaced, phone, bare = changed(spark, ["4111111111111111", "4111 1111 1111 1111", "+1 (407) 555-7710", "(407) 555-7710"])
    assert plain == spaced.replace(" ", "") and phone == f"+1 {bare}"


def test_days_of_a_year_map_one_to_one(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(i)).isoformat() for i in range(366)]
    assert sorted(changed(spark, days)) == days


def test_invalid_values_and_plain_texts_stay(spark):
    texts = ["4111111111111112", "9807915762804490", "1999-02-30", "256.1.1.1", "1.2.3.4.5", "call 12345", "a@b", "v = 3.14159", ""]
    texts += ["version 10.20.30.40", "at 12:34:56", "std::vector::size", "DE88 3704 0044 0532 0130 00", "x192.0.2.17", "a1:b2"]
    assert changed(spark, texts + [None]) == texts + [None]


def test_counts_and_odd_columns(spark):
    rows = [(1, "192.0.2.17 x 192.0.2.17", "keep"), (1, None, None), (None, "w " * 200_000 + "192.0.2.17", "keep")]
    out = pseudonymise(spark.createDataFrame(rows, "doc_id INT, text STRING, n_replaced STRING"), KEY)
    assert out.columns == ["doc_id", "text", "n_replaced"]
    assert sorted((r["n_replaced"], len(r["text"] or "")) for r in out.collect())[0] == (0, 0)
    assert sorted(r["n_replaced"] for r in out.collect()) == [0, 1, 2]
    assert pseudonymise(spark.createDataFrame([], "text STRING"), KEY).count() == 0
