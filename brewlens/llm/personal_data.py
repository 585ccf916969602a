"""Personal data in texts, also where it is disguised.

Plain e-mail and IP addresses, card and phone numbers are found as they stand. Then small
transducers rewrite the disguised parts of a text: look-alike and full-width characters,
invisible ones, spelled-out digits, and "at" and "dot" written as words. Each rewritten stretch
remembers which source characters it came from, so what is found in the rewritten text is
reported by its place in the source. A plain find always stays; a disguised one is added when
it overlaps no plain find of its kind.

Spans are in code points, end exclusive. A null or empty text has none.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable

KINDS = ("email", "ip", "card", "phone")
COPIED = -1
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_GROUPED = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Cyrillic and Greek letters and the Latin ones that they look like.
_ALIKE = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν", "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXoav"))
_HIDDEN = "­​‌‍⁠﻿"
_DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_WORD = "|".join(_DIGITS)
_SPELLED = rf"\b(?:(?:plus[\x20-]+)?(?:{_WORD})(?:[\x20-]+(?:{_WORD}))+|(?<=\x20dot\x20)(?:{_WORD}))\b"
_OPEN, _CLOSE = r"\x20?[\[({<]\x20*", r"\x20*[\])}>]\x20?"
_AT_SIGN, _DOT_SIGN = rf"{_OPEN}(?:at|@){_CLOSE}", rf"{_OPEN}(?:dot|punkt|point|punto|\.){_CLOSE}"
#: Plain "at" counts only in "name at host dot domain".
_PLAIN_AT = r"(?<=[A-Za-z0-9])\x20+at\x20+(?=[A-Za-z0-9-]+(?:\x20+dot\x20+[A-Za-z0-9-]+)+)"
_PLAIN_DOT = r"(?<=[A-Za-z0-9])\x20+dot\x20+(?=[A-Za-z0-9])"
_CODED = "".join(_ALIKE) + _HIDDEN + "！-～"
_REWRITE = re.compile(
    rf"(?P<char>[{_CODED}])|(?P<at>{_AT_SIGN}|{_PLAIN_AT})|(?P<dot>{_DOT_SIGN}|{_PLAIN_DOT})|(?P<digits>{_SPELLED})", re.IGNORECASE | re.ASCII
)
_CUE = re.compile(rf"[{_CODED}]|[\[({{<]\x20*(?:at|@|dot|punkt|point|punto|\.)\x20*[\])}}>]|\x20dot\x20", re.IGNORECASE | re.ASCII)
_CUE_WORDS = tuple(w for w in _DIGITS if w != "oh")


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> list[tuple[str, int, int]]:
    out, reached, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > reached and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            out.append(("email", start, host.end()))
            reached = host.end()
        at = text.find("@", max(at + 1, reached))
    return out


def _numbers(text: str) -> list[tuple[str, int, int]]:
    out = []
    for m in _DOTTED.finditer(text):
        parts, at = m[0].split("."), m.start()
        while len(parts) >= 4:  # each four numbers of a dotted chain are one candidate
            end = at + sum(map(len, parts[:4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[:4]):
                out.append(("ip", at, end))
            parts, at = parts[4:], end + 1
    for m in _GROUPED.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    return _emails(text) + _numbers(text)


def rewrite(text: str) -> tuple[str, Callable[[int], tuple[int, int]]]:
    """The text without disguises, and a function that tells where in ``text`` one of its
    characters starts and ends. It keeps three numbers per copied or rewritten stretch."""
    out, length, at = [], 0, 0
    places, sources, ends = array("q"), array("q"), array("q")

    def put(s: str, a: int, b: int) -> None:
        nonlocal length
        if s:
            out.append(s)
            places.append(length)
            sources.append(a)
            ends.append(b)
            length += len(s)

    def source(i: int) -> tuple[int, int]:
        k = bisect_right(places, i) - 1
        if ends[k] != COPIED:
            return sources[k], ends[k]
        start = sources[k] + i - places[k]
        return start, start + 1

    for m in _REWRITE.finditer(text):
        put(text[at : m.start()], at, COPIED)
        a, at = m.span()
        if m["char"]:
            put("" if m[0] in _HIDDEN else _ALIKE.get(m[0]) or unicodedata.normalize("NFKC", m[0]), a, at)
        elif m["digits"]:
            for w in re.finditer(r"[a-z]+", m[0].lower()):
                put("+" if w[0] == "plus" else _DIGITS[w[0]], a + w.start(), a + w.end())
        else:
            put("@" if m["at"] else ".", a, at)
    put(text[at:], at, COPIED)
    return "".join(out), source


def _disguised(text: str) -> bool:
    if _CUE.search(text):
        return True
    lowered = text.lower()
    return any(f"{w} " in lowered or f"{w}-" in lowered for w in _CUE_WORDS)


def find_personal_data(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans and all spans, each by kind and then start."""
    text = text or ""
    order = lambda s: (KINDS.index(s[0]), s[1])
    plain = sorted(plain_spans(text), key=order)
    if not _disguised(text):
        return plain, plain
    changed, source = rewrite(text)
    more = []
    if changed != text:
        taken = {kind: [(a, b) for k, a, b in plain if k == kind] for kind in KINDS}
        for kind, a, b in plain_spans(changed):
            a, b = source(a)[0], source(b - 1)[1]
            # Plain spans of a kind don't overlap, so only the last one that starts before b can reach a.
            before = bisect_left(taken[kind], (b,)) - 1
            if before < 0 or taken[kind][before][1] <= a:
                more.append((kind, a, b))
    return plain, sorted(plain + more, key=order)
