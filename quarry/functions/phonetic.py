"""NYSIIS phonetic keys (Taft 1970): names that sound alike share a key.

A per-name helper; jobs key only the distinct names (in a pandas UDF) and
join the keys back.
"""

from __future__ import annotations

_VOWELS = "AEIOU"
# Leading and trailing letter groups rewritten before coding, in rule order.
_PREFIXES = (("MAC", "MCC"), ("KN", "NN"), ("K", "C"), ("PH", "FF"), ("PF", "FF"), ("SCH", "SSS"))
_SUFFIXES = (("EE", "Y"), ("IE", "Y"), ("DT", "D"), ("RT", "D"), ("RD", "D"), ("NT", "D"), ("ND", "D"))


def nysiis(name: str | None) -> str | None:
    if name is None:
        return None
    s = "".join(ch for ch in name.upper() if "A" <= ch <= "Z")
    if not s:
        return ""
    for old, new in _PREFIXES:
        if s.startswith(old):
            s = new + s[len(old):]
            break
    for old, new in _SUFFIXES:
        if s.endswith(old):
            s = s[: -len(old)] + new
            break
    chars = list(s)
    key = chars[0]
    i = 1
    while i < len(chars):
        c = chars[i]
        nxt = chars[i + 1] if i + 1 < len(chars) else ""
        if c == "E" and nxt == "V":
            chars[i], chars[i + 1] = "A", "F"
        elif c in _VOWELS:
            chars[i] = "A"
        elif c == "Q":
            chars[i] = "G"
        elif c == "Z":
            chars[i] = "S"
        elif c == "M":
            chars[i] = "N"
        elif c == "K":
            chars[i] = "N" if nxt == "N" else "C"
        elif c == "S" and chars[i + 1:i + 3] == ["C", "H"]:
            chars[i:i + 3] = ["S", "S", "S"]
        elif c == "P" and nxt == "H":
            chars[i:i + 2] = ["F", "F"]
        elif c == "H" and (chars[i - 1] not in _VOWELS or (nxt and nxt not in _VOWELS) or not nxt):
            chars[i] = chars[i - 1]
        elif c == "W" and chars[i - 1] in _VOWELS:
            chars[i] = chars[i - 1]
        if chars[i] != key[-1]:
            key += chars[i]
        i += 1
    if len(key) > 1 and key.endswith("S"):
        key = key[:-1]
    if key.endswith("AY"):
        key = key[:-2] + "Y"
    if len(key) > 1 and key.endswith("A"):
        key = key[:-1]
    return key
