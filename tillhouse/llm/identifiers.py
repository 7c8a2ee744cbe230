"""Extract format-validated identifiers and unvalidated candidates from text, with their context."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AT_WORD_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
# The regex for each kind of numeric identifier, and the validator its matches must pass.
_NUMERIC_FORMATS = {
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])+"), _is_card_number),
    "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone_number),
}
VALIDATED_KINDS = ("email", *_NUMERIC_FORMATS)

_IDENTIFIER_PREFILTER = re.compile("[0-9@]")
# Groups of digits, as in "(020) 555-0100", or one word with inner punctuation, as in "AB-1234/5".
_CANDIDATE = re.compile(
    r"[+(]?[0-9]+(?:[\x20().-]{1,2}[0-9]+)+(?!\w)|@?\w+(?:[.@/+-]\w+)*"
)
_MIN_LENGTH, _MIN_DIGITS = 6, 4
_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 48


def find_validated_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost non-overlapping matches that validate."""
    end = 0
    # Trying only word starts and the end of the last match keeps the search linear.
    while match := _EMAIL.match(text, end) or _EMAIL_AT_WORD_START.search(text, end):
        end = match.end()
        yield "email", match.start(), end
    for kind, (pattern, is_valid) in _NUMERIC_FORMATS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def extract_mentions(text: str) -> list[dict]:
    """Return validated identifiers, plus all other candidate tokens with a null kind."""
    if not _IDENTIFIER_PREFILTER.search(text):
        return []
    spans = sorted(find_validated_spans(text), key=lambda span: span[1])
    starts = [start for _, start, _ in spans]
    running_max_end = list(accumulate((end for _, _, end in spans), max, initial=0))
    for match in _CANDIDATE.finditer(text):
        token = match[0]
        if len(token) < _MIN_LENGTH or token.isalpha():
            continue
        is_disjoint = running_max_end[bisect_left(starts, match.end())] <= match.start()
        if is_disjoint and (
            "@" in token or sum(map(str.isdigit, token)) >= _MIN_DIGITS
        ):
            spans.append((None, *match.span()))
    return [
        {
            "kind": kind,
            "start": start,
            "end": end,
            "entity": text[start:end],
            "patterns": _extract_context_patterns(text, start, end),
        }
        for kind, start, end in spans
    ]


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return the lexical context patterns around a mention, such as ``call me <number>``.

    Each also has an ``<any>`` variant, which lets confidence propagate across identifier types.
    """
    entity = text[start:end]
    typed_slot = (
        "<address>"
        if "@" in entity
        else "<code>" if _WORD.search(entity) else "<number>"
    )
    before = _WORD.findall(text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower())
    after = _WORD.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    return [
        " ".join([*before[len(before) - left :], slot, *after[:right]])
        for slot in (typed_slot, "<any>")
        for left, right in ((1, 0), (2, 0), (1, 1), (0, 2))
        if left <= len(before) and right <= len(after)
    ]
