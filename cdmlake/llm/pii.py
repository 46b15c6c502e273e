"""Personal data: anchors found in one pass over the text, then grown by local parsers.

An Aho-Corasick automaton finds the characters and cues around which personal data
can lie: at-signs, digits, plus signs, URL schemes and words that announce an
account. A small parser for each kind reads outwards from its anchor, sets the span's
exact boundaries and validates it.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
from pyspark.sql import DataFrame

from cdmlake.llm.rows import add_columns

KINDS = ["email", "ip", "card", "phone", "url", "iban", "account"]
BASE_KINDS = KINDS[:4]
SCHEMES = ["http://", "https://", "ftp://"]
# Words that announce an account, an identity number or an access token.
CUES = ["account", "acct", "passport", "ssn", "iban", "konto", "compte", "cuenta", "token", "api_key", "secret"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL = re.compile(r"""[^\s"'<>]+""")
LEAD = re.compile(r"""(?:[ \t]*(?:no|nr|number|num)\b)?[ \t.:#="']{1,4}(?=[A-Za-z0-9])""")
# An account number or token, with the characters of Base64 and signed tokens inside it.
VALUE = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9_./+~-]*[A-Za-z0-9_])?(?:[+/-]*={1,2})?")
PRINTED_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30}(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def iban(value: str) -> bool:
    """Whether a value has an IBAN's shape and check digits."""
    return bool(re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", value)) and \
        int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def iban_end(text: str, start: int) -> int:
    """Where the longest IBAN from ``start`` ends, printed in groups or not; 0 if there is none."""
    m = PRINTED_IBAN.match(text, start)
    end = m.end() if m else 0
    while end > start and not iban(re.sub("[ -]", "", text[start:end])):
        end = max(text.rfind(" ", start, end), text.rfind("-", start, end))
    return max(end, 0)


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, kind in [("@", "email"), ("+", "phone"), *((str(d), "digit") for d in range(10)), *((s, "url") for s in SCHEMES)]:
        found.add_word(anchor, (kind, len(anchor)))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, ("account", len(form)))
    found.make_automaton()
    return found


def find(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by kind and start; within a kind they do not overlap.

    A candidate that fails validation is dropped and its characters are not tried again.
    """
    spans = []
    free = dict.fromkeys(KINDS, 0)  # where each kind may start again
    for last, (anchor, width) in anchors.iter(text):
        at = last - width + 1
        if anchor == "digit":
            if at >= free["card"]:
                m = CARD.match(text, at)
                free["card"] = m.end() if m else at + 1
                if m and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
                    spans.append(("card", at, m.end()))
            if at >= free["ip"]:
                m = IP.match(text, at)
                free["ip"] = m.end() if m else DIGITS.match(text, at).end()
                if m and all(len(part := p.lstrip("0")) <= 3 and int(part or 0) <= 255 for p in m.groups()):
                    spans.append(("ip", at, m.end()))
        elif anchor == "email":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            m = DOMAIN.match(text, at + 1) if start < at else None
            if m:
                free["email"] = m.end()
                spans.append(("email", start, m.end()))
        elif anchor == "phone":
            m = PHONE.match(text, at)
            if m and 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append(("phone", at, m.end()))
        elif anchor == "url":
            if at >= free["url"] and (m := URL.match(text, last + 1)):
                free["url"] = m.end()
                spans.append(("url", at, m.end()))
        elif (m := LEAD.match(text, last + 1)) and (start := m.end()) >= free["account"]:
            if end := iban_end(text, start):
                spans.append(("iban", start, end))
            else:
                end = VALUE.match(text, start).end()
                if end - start >= 6 and sum(c.isdigit() for c in text[start:end]) >= 5:
                    spans.append(("account", start, end))
            free["account"] = end
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind; of overlapping spans the one that starts first names the gap."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def detect(docs: DataFrame) -> DataFrame:
    """Add counts per base kind, a digest of the base spans, and all spans as text.

    A null or empty text holds no spans.
    """
    def start():
        anchors = automaton()

        def row(text):
            spans = find(text, anchors) if text else []
            base = [s for s in spans if s[0] in BASE_KINDS]
            kinds = [s[0] for s in base]
            return *map(kinds.count, BASE_KINDS), hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)

        return row

    return add_columns(docs, ["text"], "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", start)


def redacted(docs: DataFrame) -> DataFrame:
    """The same documents with personal data in ``text`` replaced by the name of its kind; null stays null."""
    def start():
        anchors = automaton()
        return lambda text: (text and redact(text, find(text, anchors)),)

    return add_columns(docs, ["text"], "text string", start).select(*docs.columns)
