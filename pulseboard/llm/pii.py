"""Personal data in texts, also where it is disguised.

Plain addresses and numbers are found as they stand. Then a rewriting pass undoes common
disguises: look-alike letters and digits of other scripts, invisible characters, numbers
spelled out in words, and "at" / "dot" written for the signs. It keeps the source place of
every character it emits, so that what is found in the rewritten text is reported, and
redacted, at its place in the source.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρυ",
                       "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXovpu"))
# Full-width forms repeat ASCII from "!" to "~" at a fixed distance; decimal digits of
# other scripts lie in runs of ten.
_fold = {ord(a): b for a, b in LOOK_ALIKES.items()}
_fold |= {0xFF01 + i: chr(0x21 + i) for i in range(94)}
_fold |= {zero + i: str(i) for zero in (0x0660, 0x06F0, 0x0966, 0x09E6, 0x1D7CE, 0x1D7D8, 0x1D7E2,
                                        0x1D7EC, 0x1D7F6) for i in range(10)}
_folded = re.compile("[" + "".join(map(chr, _fold)) + "]")

DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
               "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_word = "(?:" + "|".join(DIGIT_WORDS) + ")"
_run = rf"{_word}(?:[ ,-]{{1,2}}{_word})*"
_dot = r"(?:\s{0,2}[\[({<]\s?dot\s?[\])}>]\s{0,2}|\s{1,2}dot\s{1,2})"
_label = "[A-Za-z0-9-]{1,63}"
_disguise = re.compile(
    rf"(?P<at>\s{{0,2}}[\[({{<]\s?at\s?[\])}}>]\s{{0,2}}(?={_label}(?:\.|{_dot}){_label})"
    rf"|\s{{1,2}}at\s{{1,2}}(?={_label}{_dot}{_label}))"
    rf"|(?P<address>\b{_run}(?:{_dot}{_run}){{3}}\b)"
    rf"|(?P<dot>(?<=[A-Za-z0-9]){_dot}(?=[A-Za-z0-9]))"
    rf"|(?P<number>(?:\bplus\s)?\b{_word}(?:[ ,-]{{1,2}}{_word}){{2,}}\b)"
    "|(?P<nothing>[\u00ad\u200b-\u200d\u2060\ufeff])", re.IGNORECASE)
_part = re.compile(rf"(?P<digit>{_word})|(?P<plus>plus\s)|(?P<dot>{_dot})|[ ,-]", re.IGNORECASE)

_local = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_domain = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_ip = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_card = re.compile(r"[0-9](?:[ -]?[0-9])++")
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]     # start, place in KINDS, end


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses from left to right. Each search starts at an @ and looks back over the
    characters a mailbox may have, so long runs without an @ cost nothing."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        head = text[free:at]
        start = free + len(head.rstrip(_local))
        match = _domain.match(text, at) if start < at else None
        if match:
            found.append((start, 0, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def find_plain(text: str) -> list[Span]:
    """Undisguised addresses and numbers; matches that fail their check are dropped."""
    spans = _emails(text)
    spans += [(m.start(), 1, m.end()) for m in _ip.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                     for p in m[0].split("."))]
    for pattern, kind, least, most in ((_card, 2, 12, 19), (_phone, 3, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def undisguise(text: str) -> tuple[str, list[int], list[int]] | None:
    """The rewritten text with the source start and end of each of its characters, or None
    if nothing is disguised."""
    folded = text if text.isascii() or not _folded.search(text) else text.translate(_fold)
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []

    def copy(a: int, b: int) -> None:
        out.append(folded[a:b])
        starts.extend(range(a, b))
        ends.extend(range(a + 1, b + 1))

    def emit(char: str, a: int, b: int) -> None:
        out.append(char)
        starts.append(a)
        ends.append(b)

    last = 0
    for match in _disguise.finditer(folded):
        copy(last, match.start())
        last = match.end()
        if match["at"] or match["dot"]:
            emit("@" if match["at"] else ".", match.start(), last)
        elif not match["nothing"]:
            for part in _part.finditer(folded, match.start(), last):
                if part["digit"]:
                    emit(DIGIT_WORDS[part[0].lower()], part.start(), part.end())
                elif part["plus"] or part["dot"]:
                    emit("+" if part["plus"] else ".", part.start(), part.end())
    if last == 0 and folded is text:
        return None
    copy(last, len(folded))
    return "".join(out), starts, ends


def find_all(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and these together with the disguised ones, both sorted. A disguised
    span is added unless a plain one of its kind covers it."""
    plain = find_plain(text)
    rewritten = undisguise(text)
    if not rewritten:
        return plain, plain
    clean, starts, ends = rewritten
    added = {(starts[a], kind, ends[b - 1]) for a, kind, b in find_plain(clean)}
    added = {s for s in added
             if not any(p[1] == s[1] and p[0] <= s[0] and s[2] <= p[2] for p in plain)}
    return plain, sorted([*plain, *added])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def personal_data(text: str | Column = "text") -> Column:
    """A struct column describing the personal data in a text column.

    `n_email`, `n_ip`, `n_card` and `n_phone` count undisguised finds and `base_sha256` is
    the digest of their list; `spans` lists all finds, disguised ones too, as
    kind:start:end in code points, sorted by start. A null text is treated as empty.
    """
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            plain, every = find_all(text or "")
            counts = [sum(s[1] == kind for s in plain) for kind in range(len(KINDS))]
            digest = hashlib.sha256(_listed(plain).encode()).hexdigest()
            rows.append((*counts, digest, _listed(every), len(every) - len(plain)))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans",
                                           "n_disguised"])

    schema = (", ".join(f"n_{k} long" for k in KINDS)
              + ", base_sha256 string, spans string, n_disguised long")
    return F.pandas_udf(describe, schema).asNondeterministic()(text)


def redact_text(text: str) -> str:
    """`text` with each find replaced by its kind in brackets; overlapping finds become one."""
    out, last = [], 0
    for start, kind, end in find_all(text)[1]:
        if start >= last:
            out += [text[last:start], f"[{KINDS[kind].upper()}]"]
        last = max(last, end)
    return "".join(out) + text[last:]


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with personal data in `text_col` replaced; other columns and null texts stay."""
    # Without Arrow, texts come a hundred at a time, not by the ten thousand.
    udf = F.udf(lambda text: None if text is None else redact_text(text), "string", useArrow=False)
    return docs.withColumn(text_col, udf(F.col(text_col)))
