"""PII span detection: strict format matches, plus high-recall candidates for a classifier to score.

Offsets are in code points, and end offsets are exclusive. Every pattern runs in time linear in the text length.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "ssn", "iban", "secret")

# Context keywords that suggest each kind of PII, and keywords that suggest a non-PII value.
_CUES = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip|host|address|client|server|login",
    "card": "card|visa|amex|pay|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|cell|fax",
    "ssn": "ssn|social|tax",
    "iban": "iban|bank|account|konto|transfer",
    "secret": "token|secret|key|passw|bearer|auth",
}
_NON_PII_CUES = r"order|invoice|tracking|serial|isbn|sku|version|build|commit|checksum|sha|ticket|total|date|\bref"

_CONTEXT_CHARS = 32
_MAX_DIGIT_GROUPS = 6
_SEPARATORS = " -.(:/_@,"


class Span(NamedTuple):
    """A character range in a text and the kind of PII it may contain."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ipv4(value: str) -> bool:
    return all(
        re.fullmatch("0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])", octet)
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 13 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


# (pattern, validator) pairs for the formats that need no classifier. The email pattern consumes the whole local part
# even without a domain, so that a long word is not rescanned from each of its characters.
_STRICT_FORMATS = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda value: "@" in value,
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}
_VALIDATORS = {"ip": _is_ipv4, "card": _is_card, "iban": _is_iban}


def _make_strict_finder(kind: str) -> Callable[[str], Iterator[Span]]:
    pattern, is_valid = _STRICT_FORMATS[kind]
    return lambda text: (
        Span(kind, *match.span())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def _make_regex_finder(kind: str, pattern: str) -> Callable[[str], Iterator[Span]]:
    return lambda text: (
        Span(kind, *match.span(match.lastindex or 0))
        for match in re.finditer(pattern, text)
    )


def _find_numeric_spans(text: str) -> Iterator[Span]:
    """Yield every short sequence of adjacent digit groups, once for each PII kind that its digit count allows."""
    for run in re.finditer(r"\+?\(?[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+", text):
        groups = [*re.finditer(r"\+?\(?([0-9]+)", run[0])]
        for i, first_group in enumerate(groups):
            n_digits = 0
            for last_group in groups[i : i + _MAX_DIGIT_GROUPS]:
                n_digits += len(last_group[1])
                for kind, min_digits, max_digits in (
                    ("card", 13, 19),
                    ("phone", 7, 15),
                    ("ssn", 9, 9),
                ):
                    if min_digits <= n_digits <= max_digits:
                        yield Span(
                            kind,
                            run.start() + first_group.start(),
                            run.start() + last_group.end(),
                        )


_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_OBFUSCATED_EMAIL_PATTERN = (
    rf"[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}"
)

# Each finder is paired with a cheap, vectorized prefilter regex that rules out most texts in a batch.
_STRICT_FINDERS = (
    ("@", _make_strict_finder("email")),
    (r"[0-9]\.[0-9]", _make_strict_finder("ip")),
    ("[0-9][ -]?[0-9]", _make_strict_finder("card")),
    (r"\+[0-9]", _make_strict_finder("phone")),
)
_CANDIDATE_FINDERS = (
    ("[0-9]", _find_numeric_spans),
    (
        r"[0-9]\.[0-9]",
        _make_regex_finder(
            "ip", r"(?<![0-9])(?=([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]))"
        ),
    ),
    (
        ":[0-9A-Fa-f]*:",
        _make_regex_finder(
            "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b"
        ),
    ),
    (
        "[A-Z]{2}[0-9]{2}",
        _make_regex_finder(
            "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
        ),
    ),
    (
        "[0-9]",
        _make_regex_finder(
            "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}"
        ),
    ),
    ("[=:]", _make_regex_finder("secret", r"""[=:] ?["']?([^\s"',;]{8,}+)""")),
    (
        r"(?i)@|[\[(]at[\])]|[ \[(]dot[ \])]",
        _make_regex_finder(
            "email", rf"(?i)(?<![\w.+-])(?=({_OBFUSCATED_EMAIL_PATTERN}))"
        ),
    ),
)


def _run_finders(texts: pa.Array, finders: tuple) -> Iterator[tuple[int, str, Span]]:
    for prefilter, finder in finders:
        for row_index in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            text = texts[row_index].as_py()
            for span in finder(text):
                yield row_index, text, span


def find_strict_spans(texts: pa.Array) -> Iterator[tuple[int, str, Span]]:
    """Yield (row index, text, span) for each valid strict-format match, leftmost and non-overlapping per kind."""
    return _run_finders(texts, _STRICT_FINDERS)


def find_candidate_spans(texts: pa.Array) -> Iterator[tuple[int, str, Span]]:
    """Yield (row index, text, span) for each PII candidate. Candidates may overlap."""
    return _run_finders(texts, _CANDIDATE_FINDERS)


def _cue_distance(cue_pattern: str, context: str) -> int:
    return min(
        (len(context) - match.end() for match in re.finditer(cue_pattern, context)),
        default=_CONTEXT_CHARS,
    )


def extract_span_features(text: str, span: Span) -> dict[str, float]:
    """Extract classifier features from a candidate span and its surrounding context."""
    value = text[span.start : span.end]
    digits = _extract_digits(text[span.start : span.end])
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    after = text[span.end : span.end + 3]
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    cue_distance = _cue_distance(_CUES[span.kind], before)
    non_pii_cue_distance = _cue_distance(_NON_PII_CUES, before)
    return {
        **{f"is_{kind}": span.kind == kind for kind in KINDS},
        **{
            f"count_{ord(separator)}": value.count(separator)
            for separator in _SEPARATORS
        },
        "length": len(value),
        "digits": len(digits),
        "letters": sum(map(str.isalpha, value)),
        "mixed_case": value not in (value.lower(), value.upper()),
        "entropy": -sum(freq * math.log2(freq) for freq in char_freqs),
        "groups": len(group_lengths),
        "first_group": group_lengths[0],
        "last_group": group_lengths[-1],
        "shortest_group": min(group_lengths),
        "longest_group": max(group_lengths),
        "dialling_prefix": value[0] in "+(0",
        "passes_check": span.kind in _VALIDATORS and _VALIDATORS[span.kind](value),
        "cut_from_word": bool(
            re.search(r"(\w|[0-9][./:-]|[0-9]\) ?)\Z", before)
            or re.match(r"\w|[./:-][0-9]", after)
        ),
        "beside_number": bool(
            re.search(r"[0-9] \Z", before) or re.match(r"\)? \(?[0-9]", after)
        ),
        "assigned": bool(re.search(r"""[=:] ?["']?\Z""", before)),
        "cue_distance": cue_distance,
        "impersonal_cue_distance": non_pii_cue_distance,
        "cue_lead": non_pii_cue_distance - cue_distance,
    }


FEATURES = tuple(extract_span_features("0", Span("secret", 0, 1)))
