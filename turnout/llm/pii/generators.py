"""Regex patterns that generate candidate PII spans, and the features used to classify ambiguous ones.

Everything here is an expression over one row's ``text``, so no text is shuffled. Quantifiers are possessive and only
match from the start of a character run, which keeps matching linear and avoids stack overflows on long texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from turnout.functions.expressions import let, literal

_CONTEXT_CHARS = 32


def _matches(value: str, pattern: str) -> str:
    return f"({value} RLIKE {literal(pattern)})"


def _keep_chars(value: str, char_class: str) -> str:
    return f"regexp_replace({value}, {literal(f'[^{char_class}]+')}, '')"


_DIGITS = _keep_chars("hit.value", "0-9")
_DIGIT_COUNT = f"length({_DIGITS})"
_LUHN_TERMS = (
    f"transform(split(reverse({_DIGITS}), ''), (digit, place) -> "
    "ascii(IF(place % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))) - 48)"
)
_PASSES_LUHN = f"(aggregate({_LUHN_TERMS}, 0L, (total, term) -> total + term) % 10 = 0)"


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII, run only on texts matching the ``clue`` prefilter; matches must pass ``check``."""

    kind: str
    pattern: str
    check: str = "true"
    clue: str = "[0-9]"


# Formats that are PII regardless of context.
UNAMBIGUOUS_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(hit.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"{_DIGIT_COUNT} >= 12 AND {_DIGIT_COUNT} <= 19 AND {_PASSES_LUHN}",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"{_DIGIT_COUNT} >= 9 AND {_DIGIT_COUNT} <= 15",
    ),
)

# Formats that PII shares with non-PII numbers and codes. Their matches may overlap.
AMBIGUOUS_GENERATORS = (
    CandidateGenerator(
        "mailbox",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[a-z][\w-]*+)++",
        clue=r"(?i)[\[(]at[\])]|dot[\]) ]| at [\w-]++\.[a-z]",
    ),
    CandidateGenerator(
        "host",
        r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){1,6}:\p{XDigit}{1,4}(?!\w)",
    ),
    CandidateGenerator(
        "account",
        r"(?<!\d)(?:\d{12,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\d)",
    ),
    CandidateGenerator(
        "account", r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4})(?: ?\d{4}){1,6}(?: ?\d{1,3})?\b"
    ),
    CandidateGenerator(
        "telephone", r"(?:\+\d{1,3} ?)?\(\d{2,4}\) ?\d{3,4}[ .-]?\d{4}(?!\d)"
    ),
    CandidateGenerator(
        "telephone", r"(?<!\d)(?=(?:[ .-]?\d){7})\d{2,5}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
    ),
    CandidateGenerator("identity", r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)"),
    CandidateGenerator("birthdate", r"(?<!\d)\d{1,4}([./-])\d{1,2}\1\d{2,4}(?!\d)"),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]{16,}+=*",
    ),
)

PII_KINDS = tuple(
    dict.fromkeys(
        generator.kind for generator in UNAMBIGUOUS_GENERATORS + AMBIGUOUS_GENERATORS
    )
)

# Context words that indicate each kind of PII, and words that indicate a non-PII value.
PII_CUES = {
    "mailbox": ("mail", "email", "write", "contact", "correo", "courriel"),
    "host": ("ip", "ipv6", "mac", "client", "device", "address"),
    "account": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "iban",
        "account",
        "konto",
        "carte",
        "tarjeta",
    ),
    "telephone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "identity": ("ssn", "social security", "passport", "bsn", "taxpayer", "patient"),
    "birthdate": (
        "born",
        "dob",
        "birth",
        "birthday",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "token",
        "key",
        "apikey",
        "secret",
        "password",
        "bearer",
        "auth",
        "passwort",
    ),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "serial",
    "tracking",
    "part",
    "item",
    "version",
    "build",
    "commit",
    "sha",
    "checksum",
    "total",
    "pages",
    "released",
    "updated",
    "timestamp",
)


def _is_preceded_by_cue(words: Sequence[str]) -> str:
    return _matches(
        "hit.before", rf"(?iu)(?<!\pL)(?:{'|'.join(words)})(?!\pL)\D{{0,12}}\z"
    )


_KIND_CUE_CASES = " ".join(
    f"WHEN {PII_KINDS.index(kind)} THEN {_is_preceded_by_cue(words)}"
    for kind, words in PII_CUES.items()
)

FEATURES = {
    **{f"is_{kind}": f"hit.kind = {PII_KINDS.index(kind)}" for kind in PII_CUES},
    "length": "length(hit.value)",
    "digits": _DIGIT_COUNT,
    "capitals": f"length({_keep_chars('hit.value', 'A-Z')})",
    "letters_beyond_hex": f"length({_keep_chars('hit.value', 'g-zG-Z')})",
    "spaces": f"length({_keep_chars('hit.value', ' ')})",
    "hyphens": f"length({_keep_chars('hit.value', '-')})",
    "dots": f"length({_keep_chars('hit.value', '.')})",
    "colons": f"length({_keep_chars('hit.value', ':')})",
    "slashes": f"length({_keep_chars('hit.value', '/')})",
    "first_group": f"length(regexp_extract(hit.value, {literal('^[0-9]*')}, 0))",
    "dialling_prefix": _matches("hit.value", r"^[0+(]"),
    "passes_luhn": _PASSES_LUHN,
    "continues_left": _matches("hit.before", r"(?:\w|\d[.,:/-])\z"),
    "continues_right": _matches("hit.after", r"^(?:\w|[.,:/-]\d)"),
    "assigned": _matches("hit.before", r"""[=:] ?["']?\z"""),
    "own_cue": f"CASE hit.kind {_KIND_CUE_CASES} END",
    "harmless_cue": _is_preceded_by_cue(NON_PII_CUES),
}
FEATURE_VECTOR = (
    f"array({', '.join(f'int({feature})' for feature in FEATURES.values())})"
)


def prefix_scan(values: str, combine: Callable[[str, str], str]) -> str:
    """Build SQL for an inclusive scan of non-negative integers, using recursive doubling as appending is quadratic."""
    lagged_value = "coalesce(get(scanned, spot - shiftleft(1, pass)), 0)"
    step = f"transform(scanned, (own, spot) -> {combine('own', lagged_value)})"
    passes = "sequence(0, length(bin(size(unscanned))) - 1)"
    return let(
        "unscanned",
        values,
        f"aggregate({passes}, unscanned, (scanned, pass) -> {step})",
    )


def _regex_matches_expr(generator: CandidateGenerator) -> str:
    pattern = literal(generator.pattern)
    end_offsets = prefix_scan(
        "transform(found, (value, n) -> length(gaps[n]) + length(value))",
        "{} + {}".format,
    )
    match_struct = (
        f"named_struct('start', ends[n] - length(value), 'end', ends[n], 'kind', {PII_KINDS.index(generator.kind)}, "
        f"'value', value, 'before', right(gaps[n], {_CONTEXT_CHARS}), 'after', left(gaps[n + 1], {_CONTEXT_CHARS}))"
    )
    matches = let(
        "gaps",
        f"split(text, {pattern})",
        let("ends", end_offsets, f"transform(found, (value, n) -> {match_struct})"),
    )
    valid_matches = (
        f"IF(size(found) > 0, filter({matches}, hit -> {generator.check}), array())"
    )
    return let("found", f"regexp_extract_all(text, {pattern}, 0)", valid_matches)


def candidate_spans_expr(generators: Sequence[CandidateGenerator]) -> str:
    """Build SQL for each generator's leftmost non-overlapping matches, with their code point offsets and context."""
    parts = []
    for prefilter in dict.fromkeys(generator.clue for generator in generators):
        matches = ", ".join(
            _regex_matches_expr(generator)
            for generator in generators
            if generator.clue == prefilter
        )
        parts.append(f"IF({_matches('text', prefilter)}, concat({matches}), array())")
    return f"concat({', '.join(parts)})"
