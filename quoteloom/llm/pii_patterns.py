"""Base regex patterns for PII. Their matches are reported regardless of the model's predictions."""

from __future__ import annotations

import regex


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return each kind's leftmost non-overlapping matches that pass validation, sorted by start."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: str) -> bool:
    return 14 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


# The lookbehinds do not change what matches. They stop the search from restarting inside a run that
# has already failed, which would take quadratic time on a long word.
BASE_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        bool,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
