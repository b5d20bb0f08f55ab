"""Personal data in texts, found by expanding anchors.

One Aho-Corasick automaton finds all places where personal data may begin:
at-signs, digits, plus signs, schemes of web addresses and words that announce
an account number. A parser for each kind reads the text around the anchor and
decides on the exact boundaries.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone", "login", "account")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://([^\s/@:?#]+:[^\s/@?#]+)@[A-Za-z0-9.-]+")
# Characters of an international account number (IBAN) by country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = "|".join([
    *(f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in _IBAN_LENGTHS.items()),
    # Of other countries, as far as it goes.
    f"(?!{'|'.join(' '.join(_IBAN_LENGTHS.values()).split())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{1,4}}){{3,8}}"])
# "Number" and its short forms, in the languages of the cues.
_NUMBER = r"(?i:[ -]?(?:number|nummer|num[eé]ro|n[uú]mero|n[uú]m\.?|nr\.?|no\.?|n\.?[°º]|№))"
_ACCOUNT = re.compile(rf"(?:{_NUMBER}[ :#=]{{0,3}}|[ :#=]{{1,3}})({_IBAN}|[0-9]{{8,17}})(?![A-Za-z0-9])")
# Words that announce an account number, in the languages of the corpus.
_CUES = ("iban", "account", "konto", "compte", "cuenta")


@lru_cache(maxsize=1)
def _automaton():
    from ahocorasick import Automaton

    found = Automaton()
    for digit in _DIGITS:
        found.add_word(digit, ("digit", 0))
    for word, parser in (("@", "email"), ("+", "phone"), ("://", "login")):
        found.add_word(word, (parser, len(word) - 1))
    for cue in _CUES:
        for word in (cue, cue.capitalize(), cue.upper()):
            found.add_word(word, ("account", -1))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in text.split(".")))


def _is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and _luhn(digits)


def _is_account(text: str) -> bool:
    """Plain numbers count as they are; international ones hold a check number."""
    plain = text.replace(" ", "")
    return plain.isdigit() or 15 <= len(plain) <= 34 and int(
        "".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by start, then in the order of ``KINDS``.

    Offsets count code points, and the end is exclusive. Spans of one kind don't
    overlap, while those of different kinds may. A candidate that fails its
    check uses up its text.
    """
    if not text:
        return []
    found: list[tuple[str, int, int]] = []
    done = dict.fromkeys(KINDS, 0)

    def read(kind: str, match: re.Match | None, valid=None, group: int = 0) -> None:
        if match:
            done[kind] = match.end()
            if valid is None or valid(match[group]):
                found.append((kind, match.start(group), match.end(group)))

    for end, (anchor, back) in _automaton().iter(text):
        at = end - back
        if anchor == "digit":
            if at and text[at - 1] in _DIGITS:
                continue
            if at >= done["ip"]:
                read("ip", _IP.match(text, at), _is_ip)
            if at >= done["card"]:
                read("card", _CARD.match(text, at), _is_card)
        elif anchor == "email":
            domain = _DOMAIN.match(text, at)
            first = at
            while domain and first > done["email"] and text[first - 1] in _LOCAL_PART:
                first -= 1
            if first < at:
                found.append(("email", first, domain.end()))
                done["email"] = domain.end()
        elif at >= done[anchor]:
            if anchor == "phone":
                read("phone", _PHONE.match(text, at), lambda x: 9 <= sum(c in _DIGITS for c in x) <= 15)
            elif anchor == "login":
                read("login", _LOGIN.match(text, at), group=1)
            else:
                read("account", _ACCOUNT.match(text, at), _is_account, group=1)
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


_SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))


@F.pandas_udf(_SPANS)
def _find(texts: pd.Series) -> pd.Series:
    return pd.Series([find_personal_data(text) for text in texts], dtype=object)


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """Adds to ``docs`` (column text) a column ``personal`` with the spans of
    personal data: kind, start and end, ordered by start. A null or empty text
    has none. An existing column of that name is replaced."""
    return docs.withColumn("personal", _find("text"))


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
