"""Replace personal numbers, dates and addresses in texts by keyed pseudonyms.

What looks like a card number, phone number, IP address, date, e-mail address or secret
is validated (check digit, ranges, calendar) and then permuted within its own format by
a Feistel network: a card number becomes another valid card number of the same issuer, a
date another day of its year. The permutation depends only on the value and a secret key,
so equal values get equal pseudonyms in all documents and stay linked, no table of
replacements is kept, and who has the key can undo it.

Everything is a column expression over the row's own text: no shuffle, no Python.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardseg.sources.tables import read_table

ROUNDS = 8
KEY_SETTING = "spark.cardseg.pseudonymKey"

# One pattern per kind; a text is searched for all of them at once. No letter or digit may
# touch a value, and numbers after the word "version" are left alone.
START = r"(?<![\p{L}\p{N}])"
END = r"(?![\p{L}\p{N}])"
NUMBER = START + r"(?<!\b(?i:version)[\s:=]{1,3})"
# A secret is what = or : assigns to one of these names: quoted (\x22 and \x27), or 8 or more characters with a digit.
SECRET_NAME = r"(?i:token|secret|password|api_key)[\x22\x27]?\s{0,3}[=:]\s{0,3}"
BARE = r"[^\s\x22\x27,;]"
# Countries by the length of their bank account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}" + END,
    "secret": rf"{START}{SECRET_NAME}(?:\x22[^\x22\r\n]+\x22|\x27[^\x27\r\n]+\x27|(?={BARE}*\d){BARE}{{7,}}[^\s\x22\x27,;.:!?)\]}}])",
    "iban": rf"{START}(?=[A-Za-z]{{2}}\d\d)(?:"
    + "|".join(rf"(?i:{names})\d\d(?: ?[A-Za-z0-9]){{{n - 4}}}" for n, names in IBAN_COUNTRIES.items())
    + f"){END}",
    "ipv6": r"(?<![\p{L}\p{N}:])(?:::)?(?:[0-9A-Fa-f]{1,4}::?){2,7}(?:[0-9A-Fa-f]{1,4}|(?<=::))(?![\p{L}\p{N}]|:[0-9A-Fa-f:])",
    "ip": rf"{NUMBER}(?<!\.)(?:{_BYTE}\.){{3}}{_BYTE}(?!\p{{L}}|\.?\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![./-]?\d)",
    "ssn": rf"{NUMBER}\d{{3}}-\d\d-\d{{4}}{END}",
    # A plus sign and the country's number, then digits in any groups.
    "phone": rf"(?<![\p{{L}}\p{{N}}+])\+[1-9](?:[ .()/-]{{0,2}}\d){{7,14}}{END}",
    "local_phone": rf"{NUMBER}(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}{END}",
    "card": rf"{NUMBER}(?<![.-])\d(?:[ -]?\d){{12,18}}(?!\p{{L}}|[.-]?\d)",
}
# Issuer prefixes of payment cards.
ISSUER = r"^(?:4|5[1-5]|2[2-7]|3[47]|30[0-5]|3095|3[689]|35(?:2[89]|[3-8])|6011|62|64[4-9]|65)"


# What each match goes through, step by step. ``m`` is the match: a struct that every
# step widens. Each step is one expression over the row's array of matches.
_FIRST = "(CASE WHEN c >= 97 THEN 97 WHEN c >= 65 THEN 65 WHEN c >= 48 THEN 48 ELSE 0 END)"
_LAYOUT = "(CASE WHEN m.old LIKE '%-%' THEN 'yyyy-MM-dd' WHEN m.old LIKE '%.%' THEN 'dd.MM.yyyy' ELSE 'dd/MM/yyyy' END)"
_DOUBLED = "(d, i) -> IF(i % 2 = {odd}, d * 2 - IF(d > 4, 9, 0), d)"


def _luhn_sum(digits: str, with_check_digit: bool) -> str:
    """The check sum of a card number, doubling every second digit from the right."""
    doubled = _DOUBLED.format(odd=int(with_check_digit))
    return f"aggregate(transform(cast(split(reverse({digits}), '') AS array<int>), {doubled}), 0, (a, d) -> a + d)"


def _rest_97(text: str) -> str:
    """The remainder by 97 of an account number, letters counting from 10."""
    value = "IF(c >= 'A', a * 100 + ascii(c) - 55, a * 10 + ascii(c) - 48) % 97"
    return f"aggregate(split(upper({text}), ''), 0, (a, c) -> {value})"


def _steps(key: str, undo: bool, issuers: bool) -> list[dict[str, str]]:
    """The fields that each step adds to a match."""
    moves = "((i * 2 < size(m.radices)) = (n % 2 = 0))"
    other = f"array_join(cast(filter(s, (v, i) -> NOT {moves}) AS array<string>), ',')"
    secret = key.encode().hex()
    digest = f"sha2(concat_ws('|', '{secret}', m.context, cast(n AS string), {other}), 256)"

    def rounds(start: str, numbers: str, sign: str) -> str:
        shift = f"{sign} cast(pmod(xxhash64(d, i), m.radices[i]) AS int)"
        # The digest stands in an array of its own so that it is computed once a round.
        moved = f"transform(s, (v, i) -> IF({moves}, pmod(v {shift}, m.radices[i]), v))"
        return f"IF(m.valid, aggregate({numbers}, {start}, (s, n) -> transform(array({digest}), d -> {moved})[0]), {start})"

    card = f"{_luhn_sum('m.digits', True)} % 10 = 0" + (f" AND m.digits RLIKE '{ISSUER}'" if issuers else "")
    groups = "size(filter(split(m.old, ':'), g -> g != ''))"
    return [
        {
            "digits": "regexp_replace(m.old, '[^0-9]', '')",
            "plain": "regexp_replace(m.old, '[^0-9A-Za-z]', '')",
            "named": f"regexp_extract(m.old, r'^{SECRET_NAME}', 0)",
        },
        {
            "kind": f"""CASE WHEN m.named != '' THEN 'secret' WHEN m.old LIKE '%@%' THEN 'email' WHEN m.old LIKE '%:%' THEN 'ipv6'
                WHEN m.old RLIKE '^[A-Za-z]' THEN 'iban' WHEN m.old RLIKE r'^(?:{PATTERNS["ip"]})$' THEN 'ip'
                WHEN m.old RLIKE r'^(?:{PATTERNS["date"]})$' THEN 'date' WHEN m.old RLIKE '^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' THEN 'ssn'
                WHEN m.old LIKE '+%' OR length(m.digits) = 10 THEN 'phone' ELSE 'card' END""",
            "quote": "IF(m.named != '' AND ascii(right(m.old, 1)) IN (34, 39), right(m.old, 1), '')",
        },
        {
            # Eight groups, or one gap and three to seven groups.
            "valid": f"""CASE m.kind WHEN 'date' THEN try_to_timestamp(m.old, {_LAYOUT}) IS NOT NULL WHEN 'card' THEN {card}
                WHEN 'iban' THEN {_rest_97("concat(substring(m.plain, 5), left(m.plain, 4))")} = 1
                WHEN 'ipv6' THEN IF(m.old LIKE '%::%', m.old NOT LIKE '%::%::%' AND {groups} BETWEEN 3 AND 7, {groups} = 8)
                ELSE true END""",
        },
        # The part that changes, and what stays and steers the permutation. Card: issuer and
        # length stay. Account: country. Phone: country and area. E-mail: the domain. Date: the year.
        {
            "part": """CASE m.kind WHEN 'card' THEN substring(m.digits, 7, length(m.digits) - 7) WHEN 'ssn' THEN m.digits
                WHEN 'phone' THEN substring(m.digits, -7, 7) WHEN 'email' THEN substring_index(m.old, '@', 1)
                WHEN 'iban' THEN substring(m.plain, 5) WHEN 'ipv6' THEN m.old
                WHEN 'secret' THEN substring(m.old, length(m.named) + 1 + length(m.quote), length(m.old) - length(m.named) - 2 * length(m.quote))
                ELSE '' END""",
            "stays": """CASE m.kind WHEN 'card' THEN substring(m.digits, 1, 6) WHEN 'iban' THEN left(m.plain, 2)
                WHEN 'phone' THEN substring(m.digits, -10, 3) WHEN 'email' THEN substring_index(m.old, '@', -1) ELSE '' END""",
            "day": f"IF(m.valid AND m.kind = 'date', cast(try_to_timestamp(m.old, {_LAYOUT}) AS date), NULL)",
        },
        {
            "code": "transform(split(m.part, ''), c -> IF(c RLIKE '^[0-9A-Za-z]$', ascii(c), 0))",
            # Long hexadecimal secrets stay hexadecimal. Short values of both sorts could meet in one pseudonym.
            "letters": "IF(m.kind = 'ipv6' OR m.kind = 'secret' AND m.part RLIKE '^([0-9a-f]{16,}|[0-9A-F]{16,})$', 6, 26)",
            "wide": "IF(dayofyear(make_date(year(m.day), 12, 31)) = 366, 61, 73)",
            "context": """concat_ws('|', m.kind, upper(m.stays), regexp_replace(m.part, '[0-9A-Za-z]', 'a'),
                cast(year(m.day) AS string))""",
        },
        # Symbols and how many values each may take: digits among digits, letters among
        # letters of one case, the four numbers of an address, a year's 5 x 73 or 6 x 61 days.
        {
            "symbols": f"""CASE WHEN m.kind = 'ip' THEN cast(split(m.old, '[.]') AS array<int>)
                WHEN m.day IS NOT NULL THEN array(cast((dayofyear(m.day) - 1) div m.wide AS int), (dayofyear(m.day) - 1) % m.wide)
                ELSE transform(m.code, c -> c - {_FIRST}) END""",
            "radices": """CASE WHEN m.kind = 'ip' THEN array_repeat(256, 4)
                WHEN m.day IS NOT NULL THEN array(IF(m.wide = 61, 6, 5), m.wide)
                ELSE transform(m.code, c -> CASE WHEN c >= 65 THEN m.letters WHEN c >= 48 THEN 10 ELSE 1 END) END""",
        },
        # A Feistel network: each round shifts one half of the symbols by amounts that depend
        # on the key, the context and the other half, so the whole can be undone. Between
        # the way there and back one symbol takes a keyed step, so no value stays as it is.
        {
            "mixed": rounds("m.symbols", f"sequence(1, {ROUNDS})", "+"),
            "first": "array_position(transform(m.radices, r -> r > 1), true) - 1",
            "step": f"xxhash64(sha2(concat_ws('|', '{secret}', m.context, 'step'), 256))",
        },
        {
            "stepped": f"""transform(m.mixed, (v, i) -> IF(m.valid AND i = m.first,
                cast(pmod(v {'-' if undo else '+'} (1 + pmod(m.step, m.radices[i] - 1)), m.radices[i]) AS int), v))""",
        },
        {"moved": rounds("m.stepped", f"sequence({ROUNDS}, 1, -1)", "-")},
        {
            "text": f"""array_join(zip_with(zip_with(m.moved, m.code, (v, c) -> IF(c > 0, char(v + {_FIRST}), NULL)),
                split(m.part, ''), (a, b) -> coalesce(a, b)), '')""",
        },
        {
            "number": f"""CASE m.kind WHEN 'phone' THEN concat(substring(m.digits, 1, length(m.digits) - 7), m.text)
                WHEN 'card' THEN concat(m.stays, m.text, cast(pmod(-{_luhn_sum("concat(m.stays, m.text)", False)}, 10) AS string))
                WHEN 'iban' THEN concat(m.stays, lpad(cast(98 - {_rest_97("concat(m.text, m.stays, '00')")} AS string), 2, '0'), m.text)
                ELSE m.text END""",
        },
        {
            "new": f"""CASE WHEN NOT m.valid THEN m.old
                WHEN m.kind = 'secret' THEN concat(m.named, m.quote, m.text, m.quote)
                WHEN m.kind = 'email' THEN concat(m.text, '@', m.stays)
                WHEN m.kind = 'ipv6' THEN m.text
                WHEN m.kind = 'ip' THEN array_join(cast(m.moved AS array<string>), '.')
                WHEN m.kind = 'date' THEN
                    date_format(date_add(make_date(year(m.day), 1, 1), m.moved[0] * m.wide + m.moved[1]), {_LAYOUT})
                ELSE array_join(transform(split(m.old, ''), (c, i) -> IF(c RLIKE '^[0-9A-Za-z]$',
                    substring(m.number, length(regexp_replace(substring(m.old, 1, i + 1), '[^0-9A-Za-z]', '')), 1), c)), '') END""",
        },
    ]


def pseudonymise(
    docs: DataFrame,
    key: str,
    text_col: str = "text",
    undo: bool = False,
    kinds: Sequence[str] = tuple(PATTERNS),
    issuers: bool = True,
) -> DataFrame:
    """``docs`` with personal values in the text replaced, plus ``n_replaced``.

    ``kinds`` names what to look for, of ``PATTERNS``: e-mail names; what is assigned to a password,
    secret, token or API key; bank accounts (IBAN) and payment cards with valid check digits; IPv4
    and IPv6 addresses; US social security numbers; phone numbers with a plus sign, or local ones of
    three, three and four digits; dates. With ``issuers``, only card numbers of known
    issuers count. Numbers that fail their check stay as they are, and so do letters outside
    A to Z in names and secrets. With ``undo`` and the same key, the original text comes back.

    A null text stays null and an empty one empty, both with 0 replaced. All other columns
    and repeated rows stay; a column named ``n_replaced`` is replaced. The key is part of
    the query plan: keep the plans and event logs of such jobs as safe as the key.
    """
    text = F.col(f"`{text_col}`")
    pattern = "|".join(PATTERNS[kind] for kind in PATTERNS if kind in kinds)
    others = [F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"]
    # Every kind has a digit, an @ or a quote; most texts are done after this one look.
    found = F.when(text.rlike("[0-9@\"']"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    first = F.transform(found, lambda m: F.struct(m.alias("old")))
    replaced = docs.select(*others, F.when(F.size(found) > 0, first).alias("n_replaced"))
    fields = ["old"]
    for step in _steps(key, undo, issuers):
        known = [f"'{f}', m.{f}" for f in fields]
        made = [f"'{f}', {expression}" for f, expression in step.items()]
        fields += step
        replaced = replaced.select(
            *others, F.expr(f"transform(n_replaced, m -> named_struct({', '.join(known + made)}))").alias("n_replaced")
        )
    between = F.when(F.col("n_replaced").isNotNull(), F.split(text, pattern, -1))
    joined = F.array_join(
        F.zip_with(between, "n_replaced", lambda b, pair: F.concat(b, F.coalesce(pair["new"], F.lit("")))), ""
    )
    changed = F.size(F.filter("n_replaced", lambda pair: pair["old"] != pair["new"]))
    return replaced.select(
        *[F.coalesce(joined, text).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "n_replaced"],
        F.when(F.col("n_replaced").isNull(), 0).otherwise(changed).cast("long").alias("n_replaced"),
    )


def session_key(spark: SparkSession) -> str:
    """The key in the session setting ``spark.cardseg.pseudonymKey``.

    Without one, a random key is drawn and kept for the session. Set a key of your own to get
    the same pseudonyms in later sessions, or to undo them.
    """
    if spark.conf.get(KEY_SETTING, None) is None:
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal values and dates replaced under the session's key."""
    return pseudonymise(read_table(spark, data_dir, "documents"), session_key(spark))


def shareable_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every document without its personal values, and how many were replaced.

    Dates and local phone numbers stay; card numbers of any issuer go.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kinds = [kind for kind in PATTERNS if kind not in ("date", "local_phone")]
    replaced = pseudonymise(docs, session_key(spark), kinds=kinds, issuers=False)
    return replaced.withColumnRenamed("n_replaced", "replaced")
