"""Find personal data by anchors: cheap cues that small parsers expand.

An Aho-Corasick automaton finds all cues of a text in one pass: at-signs, plus
signs, digits, schemes of addresses and words that announce an identifier.  At
each cue a parser for that kind finds the exact bounds and checks the value.
Text without cues costs nothing more.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.common import with_result

#: All kinds, in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "login", "secret")

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGITS = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+(?=@)")
SECRET = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9+/_.~-]{8,})""")
KEY_ID = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")
IBAN = re.compile(r"[:\s]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")

#: Characters of an IBAN by country, blanks not counted.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
SHORTEST_IBAN = min(IBAN_LENGTHS.values())

#: Words that announce a secret value after a colon or an equals sign.
SECRET_CUES = ("password", "passwd", "token", "secret", "api_key", "apikey", "access_key")


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_byte(digits: str) -> bool:
    digits = digits.lstrip("0") or "0"
    return len(digits) <= 3 and int(digits) <= 255


def passes_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def iban_end(text: str) -> int:
    """Where the IBAN ends that ``text`` starts with; 0 if there is none.

    Capitals and digits of the next words may follow it.  The country tells its
    length; without a known one it is the most whole words that pass the checksum.
    """
    if length := IBAN_LENGTHS.get(text[:2]):
        ends = [i + 1 for i, c in enumerate(text) if c != " "][length - 1 : length]
    else:
        ends = [i for i in range(len(text), 0, -1) if text[i : i + 1] in ("", " ") and i - text.count(" ", 0, i) >= SHORTEST_IBAN]
    return next((end for end in ends if passes_iban(text[:end])), 0)


@cache
def automaton() -> ahocorasick.Automaton:
    """All cues; each leads to the name of its parser and its length."""
    cues = {c: "digit" for c in "0123456789"} | {"@": "at", "+": "plus", "://": "scheme", "AKIA": "key"}
    for word in SECRET_CUES:
        cues |= {w: "secret" for w in (word, word.capitalize(), word.upper())}
    cues |= {w: "iban" for w in ("IBAN", "Iban", "iban")}
    found = ahocorasick.Automaton()
    for cue, name in cues.items():
        found.add_word(cue, (name, len(cue)))
    found.make_automaton()
    return found


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` in characters, end exclusive, by start and then kind.

    Spans of one kind never overlap.  A candidate that fails its check (a part of
    an address above 255, a wrong checksum) is skipped whole.
    """
    spans = []
    done = dict.fromkeys(KINDS, 0)
    text = text or ""
    for last, (cue, size) in automaton().iter(text):
        at = last + 1 - size
        if cue == "digit":
            if at >= done["card"] and (m := CARD.match(text, at)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append(("card", at, m.end()))
            if at >= done["ip"]:
                m = IP.match(text, at)
                done["ip"] = (m or DIGITS.match(text, at)).end()
                if m and all(is_byte(part) for part in m[0].split(".")):
                    spans.append(("ip", at, m.end()))
        elif cue == "at":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                spans.append(("email", start, m.end()))
                done["email"] = m.end()
        elif cue == "plus":
            if m := PHONE.match(text, at):
                if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                    spans.append(("phone", at, m.end()))
        elif cue == "scheme":
            if at >= done["login"] and (m := LOGIN.match(text, at)):
                spans.append(("login", at + 3, m.end()))
                done["login"] = m.end()
        elif cue == "iban":
            if at >= done["iban"] and (m := IBAN.match(text, last + 1)) and (size := iban_end(m[1])):
                done["iban"] = m.start(1) + size
                spans.append(("iban", m.start(1), done["iban"]))
        elif at >= done["secret"]:
            m = KEY_ID.match(text, at) if cue == "key" else SECRET.match(text, last + 1)
            if m:
                spans.append(("secret", *m.span(m.re.groups)))
                done["secret"] = m.end()
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def masked(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
            at = end
    return text if text is None else "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, text_col: str = "text", result_col: str = "personal_data") -> DataFrame:
    """``docs`` with an array ``result_col`` of ``(kind, start, end)``, empty where nothing is found.

    Null and empty texts have no spans.  An input column of that name gives way.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t)] for t in texts]
        return pd.Series(rows, dtype=object)

    return with_result(docs, result_col, spans(F.col(text_col)))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind in brackets; nulls stay null."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t, find_spans(t)) for t in texts], dtype=object)

    return docs.withColumn(text_col, mask(F.col(text_col)))
