"""Personal data replaced by pseudonyms of the same format.

Numbers are checked first (card checksums, calendar dates), then permuted inside their
own format by a keyed Feistel network. The permutation is one to one: equal values get equal
pseudonyms in every document, different ones stay different, and the key holder can undo it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from supplystar.llm.words import slices

ROUNDS = 8
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049

PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+",
    "access_key": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "secret": r"(?i:password|passwd|secret|token|api_?key)[ \t]*[=:][ \t]*[\"']?[^\s\"']{6,}",
    "ip_address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "date": r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?!\d)",
    "phone": r"(?<!\w)(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "social_security": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,}(?![\d-])",
}
ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: What else may lie in a run of digit groups, beside a card or instead of one.
OTHERS = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items() if kind != "card"))
#: Groups of digits as cards show them. They come first when several runs of groups pass the checksum.
CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (16,), (15,)}
#: Characters that a value may reach beyond the run of digits it begins in.
REACH = 300
#: No value lies across lines, and every value has one of these characters.
SIGN = re.compile("[0-9@=:]")
SECRET_VALUE = re.compile(r"[=:]\s*[\"']?")
ALPHABETS = [string.digits, string.ascii_lowercase, string.ascii_uppercase]


def permute(value: int, size: int, key: bytes, back: bool = False) -> int:
    """Moves ``value`` to another place among 0..size-1, one to one under the key; ``back`` undoes it."""
    low = math.isqrt(size - 1) + 1 if size > 1 else 1
    sides = (low, -(-size // low))

    def part(i: int, other: int) -> int:
        digest = hashlib.blake2b(b"%d %d %d" % (size, i, other), key=key[:64], digest_size=32).digest()
        return int.from_bytes(digest) % sides[i % 2]

    while True:  # the square holds a few values more than the range; those are permuted again
        pair = list(divmod(value, sides[1]))
        for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
            pair[i % 2] = (pair[i % 2] + (-1 if back else 1) * part(i, pair[1 - i % 2])) % sides[i % 2]
        value = pair[0] * sides[1] + pair[1]
        if value < size:
            return value


def characters(text: str, key: bytes, back: bool = False, valid: Callable[[str], bool] = lambda _: True) -> str:
    """Permutes ASCII digits and letters, each within its kind; ``valid`` results only."""
    kinds = [next((a for a in ALPHABETS if c in a), None) for c in text]
    size = math.prod(len(kind) for kind in kinds if kind)
    while True:
        value = 0
        for c, kind in zip(text, kinds):
            value = value * len(kind) + kind.index(c) if kind else value
        value, out = permute(value, size, key, back), []
        for c, kind in zip(reversed(text), reversed(kinds)):
            if kind:
                value, at = divmod(value, len(kind))
            out.append(kind[at] if kind else c)
        text = "".join(reversed(out))
        if valid(text):
            return text


def check_digit(digits: str) -> str:
    """The last digit that makes a card number pass its (Luhn) checksum."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _date(text: str) -> tuple[dt.date, str] | None:
    for form in ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y"):
        try:
            day = dt.datetime.strptime(text, form).date()
        except ValueError:
            continue
        return (day, form) if 0 <= day.toordinal() - FIRST_DAY < DAYS else None
    return None


def _digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _phone(text: str) -> bool:
    """Whether area code and exchange begin as they usually do."""
    digits = _digits(text)[-10:]
    return digits[0] in "23456789" and digits[3] in "23456789"


def _social_security(text: str) -> bool:
    return text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000"


def _address(text: str) -> bool:
    return all(int(part) < 256 and str(int(part)) == part for part in text.split("."))


def pseudonym(kind: str, text: str, key: bytes, back: bool = False) -> str | None:
    """The pseudonym of a value, or None if it is not a valid value of its kind."""
    if kind == "date":
        if not (found := _date(text)):
            return None
        day, form = found
        # Days up to the twelfth read both ways round; they keep to such days, so that undoing finds them.
        moved = day
        while moved == day or (form != "%Y-%m-%d" and _date(moved.strftime(form)) != (moved, form)):
            moved = dt.date.fromordinal(FIRST_DAY + permute(moved.toordinal() - FIRST_DAY, DAYS, key, back))
            if moved == day:
                break
        return moved.strftime(form)
    if kind == "card":
        digits = _digits(text)
        if check_digit(digits[:-1]) != digits[-1]:
            return None
        body = characters(digits[:-1], key, back)
        new = iter(body + check_digit(body))
        return re.sub(r"\d", lambda _: next(new), text)
    if kind == "email":
        name, at, host = text.rpartition("@")
        return characters(name, key, back) + at + host
    if kind == "access_key":
        return text[:4] + characters(text[4:], key, back)
    if kind == "secret":
        start = SECRET_VALUE.search(text).end()
        return text[:start] + characters(text[start:], key, back)
    if kind == "phone":
        # Numbers with unusual codes are replaced too, by others of that sort.
        start, usual = 2 if text.startswith("+1") else 0, _phone(text)
        return text[:start] + characters(text[start:], key, back, lambda new: _phone(new) == usual)
    valid = {"social_security": _social_security, "ip_address": _address}[kind]
    return characters(text, key, back, valid) if valid(text) else None


def _cards(line: str, start: int, end: int) -> list[tuple[int, int]]:
    """Where cards lie in a run of digit groups: whole groups of 13 to 19 digits that pass the checksum."""
    groups = [match.span() for match in re.compile(r"\d+").finditer(line, start, end)]
    runs = []
    for i in range(len(groups)):
        sizes: tuple[int, ...] = ()
        for k in range(i, len(groups)):
            sizes += (groups[k][1] - groups[k][0],)
            if sum(sizes) > 19:
                break
            if sum(sizes) >= 13:
                runs.append((sizes not in CARD_GROUPS, -sum(sizes), i, k))
    taken, found = set(), []
    for _, _, i, k in sorted(runs):
        digits = _digits(line[groups[i][0] : groups[k][1]])
        if taken.isdisjoint(range(i, k + 1)) and check_digit(digits[:-1]) == digits[-1]:
            taken.update(range(i, k + 1))
            found.append((groups[i][0], groups[k][1]))
    return sorted(found)


def _values(line: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of everything in a line that looks like a value."""
    at = 0
    while match := ANY.search(line, at):
        if match.lastgroup != "card":
            yield match.lastgroup, *match.span()
            at = match.end()
            continue
        at = match.start()
        for start, end in _cards(line, *match.span()):
            yield from ((other.lastgroup, *other.span()) for other in OTHERS.finditer(line, at, start))
            yield "card", start, end
            at = end
        while (other := OTHERS.search(line, at, match.end() + REACH)) and other.start() < match.end():
            yield other.lastgroup, *other.span()
            at = other.end()
        at = max(at, match.end())


def mask(text: str, key: bytes, back: bool = False) -> tuple[str, list[dict]]:
    """The text with pseudonyms, and where they lie in it: kind, start and length in characters."""
    if not SIGN.search(text):
        return text, []
    lines, spans, at = text.split("\n"), [], 0
    for i, line in enumerate(lines):
        if SIGN.search(line):
            out, done, length = [], 0, at
            for kind, start, end in _values(line):
                new = pseudonym(kind, line[start:end], key, back)
                if new is not None:
                    out += [line[done:start], new]
                    length += start - done
                    spans.append({"kind": kind, "start": length, "length": len(new)})
                    length, done = length + len(new), end
            lines[i] = "".join([*out, line[done:]])
        at += len(lines[i]) + 1
    return "\n".join(lines), spans


def pseudonymised(documents: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text with pseudonyms, n_found, and spans (kind, start, length) of every document.

    Covered are e-mail addresses, access keys, passwords and tokens, IPv4 addresses, dates, North
    American phone and social security numbers, and payment cards. Numbers that fail their check stay,
    but whatever is written as a phone number is replaced.
    A null text stays null and an empty one empty, with no spans. Repeated rows and null ids give a row
    each, other columns are not read, and an empty table gives an empty result.
    """
    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
        for batch in slices(batches):
            found = [(None, []) if text is None else mask(text, key) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([text for text, _ in found], pa.string()), pa.array([len(s) for _, s in found], pa.int32()), pa.array([s for _, s in found], kind)],
                names=["doc_id", "text", "n_found", "spans"])

    return documents.select("doc_id", "text").mapInArrow(masked, "doc_id bigint, text string, n_found int, spans array<struct<kind: string, start: int, length: int>>")
