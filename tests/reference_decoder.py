"""Brute-force reference for message acceptance, written from the rules alone.

A small hand-written parser for one relaxed JSON object (bare or
single-quoted keys, comments, text after the closing brace ignored), then the
number, time and reason rules applied in plain Python. Tests compare Spark's
column-expression implementation against it record by record.
"""

from __future__ import annotations

import math
import re

NUMERIC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|Infinity)$")
TIME = re.compile(r"^[ \t]*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) +([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?![0-9])")


class Bad(Exception):
    pass


class _Parser:
    def __init__(self, text: str):
        self.s, self.i = text, 0

    def ws(self):
        s = self.s
        while self.i < len(s):
            c = s[self.i]
            if c in " \t\r\n":
                self.i += 1
            elif s.startswith("/*", self.i):
                end = s.find("*/", self.i + 2)
                if end < 0:
                    raise Bad("comment")
                self.i = end + 2
            elif s.startswith("//", self.i):
                end = s.find("\n", self.i)
                self.i = len(s) if end < 0 else end + 1
            else:
                return

    def peek(self):
        return self.s[self.i] if self.i < len(self.s) else ""

    def string(self, quote):
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("cut string")
            c = self.s[self.i]
            if c == quote:
                self.i += 1
                return "".join(out)
            if c == "\\":
                nxt = self.s[self.i + 1: self.i + 2]
                table = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}
                if nxt in table:
                    out.append(table[nxt])
                    self.i += 2
                elif nxt == "u":
                    out.append(chr(int(self.s[self.i + 2: self.i + 6], 16)))
                    self.i += 6
                else:
                    raise Bad("escape")
            elif ord(c) < 32:
                raise Bad("control char")
            else:
                out.append(c)
                self.i += 1

    def number(self):
        m = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?").match(self.s, self.i)
        if not m or not m.group(0):
            raise Bad("number")
        self.i = m.end()
        if self.peek().isdigit():
            raise Bad("leading zero")
        return ("num", m.group(0))

    def value(self):
        self.ws()
        c = self.peek()
        if c == "{":
            return ("raw", self.obj())
        if c == "[":
            self.i += 1
            self.ws()
            if self.peek() == "]":
                self.i += 1
                return ("raw", [])
            while True:
                self.value()
                self.ws()
                c = self.peek()
                self.i += 1
                if c == "]":
                    return ("raw", [])
                if c != ",":
                    raise Bad("array")
        if c in "\"'":
            return ("str", self.string(c))
        for word, val in (("true", ("raw", True)), ("false", ("raw", False)), ("null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return val
        return self.number()

    def key(self):
        c = self.peek()
        if c in "\"'":
            return self.string(c)
        m = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*").match(self.s, self.i)
        if not m:
            raise Bad("key")
        self.i = m.end()
        return m.group(0)

    def obj(self):
        if self.peek() != "{":
            raise Bad("not an object")
        self.i += 1
        out = {}
        self.ws()
        if self.peek() == "}":
            self.i += 1
            return out
        while True:
            self.ws()
            k = self.key()
            self.ws()
            if self.peek() != ":":
                raise Bad("colon")
            self.i += 1
            out[k] = self.value()
            self.ws()
            c = self.peek()
            self.i += 1
            if c == "}":
                return out
            if c != ",":
                raise Bad("member separator")


def parse_object(text):
    """The top-level object's members as {key: (kind, text) or None}, or raise Bad."""
    if text is None or text.strip() == "":
        raise Bad("blank")
    p = _Parser(text)
    p.ws()
    return p.obj()


def _num_state(v):
    """('absent'|'null'|'ok'|'bad', float or None)."""
    if v is None:
        return "null", None
    kind, text = v
    if kind == "num":
        return "ok", float(text)
    if kind == "str":
        t = text.replace(",", "")
        if t in ("", "null", "NULL"):
            return "null", None
        if NUMERIC.match(t):
            return "ok", float(t)
        return "bad", None
    return "bad", None


def days_from_civil(y, m, d):
    """Days since 1970-01-01 of a proleptic Gregorian date, for any year."""
    y -= m <= 2
    era = (y if y >= 0 else y - 399) // 400
    yoe = y - era * 400
    doy = (153 * (m + (-3 if m > 2 else 9)) + 2) // 5 + d - 1
    doe = yoe * 365 + yoe // 4 - yoe // 100 + doy
    return era * 146097 + doe - 719468


def wall_millis(text):
    m = TIME.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    # Roll months over first, then days and time of day, like a lenient calendar.
    y += (mo - 1) // 12
    mo = (mo - 1) % 12 + 1
    days = days_from_civil(y, mo, 1) + d - 1
    return (days * 86400 + h * 3600 + mi * 60 + s) * 1000


def decode(text, fields, numeric, time_field, default_nulls):
    """(reason or None, {column: value}) for one message."""
    try:
        members = parse_object(text)
    except (Bad, ValueError, IndexError):
        return "malformed_json", None
    states = {}
    for f in numeric:
        if f in members:
            states[f] = _num_state(members[f])
        else:
            states[f] = ("absent", None)
    if any(st == "bad" for st, _ in states.values()):
        return "bad_number", None
    tv = members.get(time_field)
    if tv is None:
        return "missing_time", None
    ts = wall_millis(tv[1]) if tv[0] == "str" else None
    if ts is None:
        return "bad_time", None
    row = {}
    for f in fields:
        if f in numeric:
            val = states[f][1]
            row[f] = 0.0 if (val is None and default_nulls) else val
        else:
            v = members.get(f)
            row[f] = None if v is None else (v[1] if v[0] in ("str", "num") else "<json>")
    row["ts"] = ts
    row["date"] = tv[1].split(" ")[0] if " " in tv[1] else tv[1]
    return None, row


def same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= 1e-12 * max(abs(a), abs(b))
