"""Secrets in texts: an Aho-Corasick pass finds keywords, expressions look only beside them.

Credentials that carry a checksum are reported only when it is right. Kinds:

- ``assign``: a value of six or more characters given to a password, secret, token or API key
- ``access``: a cloud access key id, AKIA and 16 or more capitals or digits
- ``hex``: 24 or more hexadecimal digits; they have no keyword, so the whole text is searched for them
- ``checked``: an access token of a code host or package registry, whose last six characters
  encode the CRC-32 of the 30 before them

Spans are in code points, end exclusive. A match of a kind that is too short is dropped as a
whole and the search goes on behind it.
"""

from __future__ import annotations

import re
import zlib
from functools import cache

KINDS = ("assign", "access", "hex", "checked")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_HEX = re.compile(r"[0-9a-f]{24,}")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_CUES = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
_LOWER = {i: i + 32 for i in range(65, 91)}


@cache
def _keywords():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in _CUES.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum(body: str) -> str:
    """Six base-62 digits of the CRC-32 of ``body``."""
    n, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = _BASE62[digit] + out
    return out


def _match(kind: str, text: str, at: int) -> tuple[int, bool]:
    """Where a match at ``at`` ends (or ``at``) and whether it counts."""
    if kind == "assign":
        m = _ASSIGN.match(text, at)
        return (m.end(), len(m[1]) >= 6) if m else (at, False)
    if kind == "access":
        m = _ACCESS.match(text, at)
        return (m.end(), m.end() - at >= 20) if m else (at, False)
    m = _CHECKED.match(text, at)
    return (m.end(), checksum(m[1]) == m[2]) if m else (at, False)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by start, then by kind."""
    text = text or ""
    lowered = text.lower()
    if len(lowered) != len(text):  # some letters change their number in lower case
        lowered = text.translate(_LOWER)
    spans, reached = [], dict.fromkeys(KINDS, 0)
    for last, (kind, size) in _keywords().iter(lowered):
        start = last - size + 1
        if start >= reached[kind]:
            end, counts = _match(kind, text, start)
            reached[kind] = max(reached[kind], end)
            if counts:
                spans.append((kind, start, end))
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))
