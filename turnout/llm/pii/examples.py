"""Synthetic labeled sentences for bootstrapping a PII detector. All values are randomly generated."""

from __future__ import annotations

import json
import random
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.pii.generators import PII_CUES, NON_PII_CUES

EXAMPLES_SCHEMA = "text string, spans array<struct<start: int, end: int, kind: string>>"

# Each placeholder in a format is replaced with one random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "!": string.digits[2:],
    "%": string.digits + "abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}


class _Formats(NamedTuple):
    """Formats for one kind: ``telling`` ones are PII except after a non-PII cue, ``ambiguous`` ones need a PII cue."""

    telling: tuple[str, ...]
    ambiguous: tuple[str, ...] = ()


_PII_FORMATS = {
    "mailbox": _Formats(
        (
            "~~~~~ at ~~~~~~ dot com",
            "~.~~~~~~ [at] ~~~~ [dot] org",
            "~~~~##(at)~~~~~~~.net",
            "~~~[at]~~~~~[dot]de",
        ),
        ("~~~~~ at ~~~~~~.com",),
    ),
    "host": _Formats(
        (
            "2001:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
            "2a0#:%%%:%%::%%%%:%",
            "%%:%%:%%:%%:%%:%%",
        )
    ),
    "account": _Formats(
        (
            "#" * 16,
            "#" * 16,
            "3" + "#" * 14,
            "#### #### #### ####",
            "####-####-####-####",
            "3### ###### #####",
        )
        + ("NL## ^^^^ #### #### ##", "DE" + "#" * 20, "GB##^^^^" + "#" * 14),
        ("!" + "#" * 11, "1" + "#" * 12, "#" * 19),
    ),
    "telephone": _Formats(
        (
            "(###) ###-####",
            "+# (###) ###-####",
            "(0#) #### ####",
            "!##-###-####",
            "!##.###.####",
            "0## #### ####",
        )
        + ("0# ## ## ## ##", "0#-########", "0### #######"),
        ("!#########", "!##-####", "!## ### ###"),
    ),
    "identity": _Formats(("###-##-####",), ("!########", "!## ## ####")),
    "birthdate": _Formats((), ("19##-0#-1#", "2#/0#/19##", "1#.0#.20##", "#/1#/##")),
    "secret": _Formats(
        ("~~_~~~~_#" + "*" * 23, "~~~_#" + "*" * 35),
        ("%" * 32, "%" * 40, "%" * 64, "#" + "*" * 21),
    ),
}
_NON_PII_FORMATS = (
    "1#:##:##",
    "19##-20##",
    "19## 19## 20##",
    "!## !## !## !##",
    "!# !# !# !#",
    "!######",
    "!#######",
    "!####.####",
    "#.############",
    "#.################",
    "978-#-###-#####-#",
    "978##########",
    "#.##.####",
    "!##.###.###",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "~~~/~~~~~/20##/~~~~~-~~~~",
    "~~~~~~_~~~~~~_v#_~~~~",
    "~~~~-~~~~~~-~~~-20##",
    "!####-####",
    "!##.##.###.##",
)
_CUE_SEPARATORS = (" ", " ", ": ", " is ", " no. ", " = ", "=", ' = "', ': "')


def _fill_format(template: str, rng: random.Random) -> str:
    return "".join(
        rng.choice(_PLACEHOLDER_ALPHABETS.get(symbol, symbol)) for symbol in template
    )


def _generate_example(rng: random.Random) -> dict:
    kind = rng.choice(list(_PII_FORMATS))
    distinctive, ambiguous = _PII_FORMATS[kind]
    template = rng.choice(
        _NON_PII_FORMATS if rng.random() < 0.25 else distinctive + ambiguous
    )
    cue = rng.choice(rng.choice([PII_CUES[kind], NON_PII_CUES, [""], [""]]))
    is_pii = (
        cue not in NON_PII_CUES
        if template in distinctive
        else template in ambiguous and cue in PII_CUES[kind]
    )
    prefix = _fill_format(
        rng.choice(("", "~~~~ ~~ ", "^~~~~~~ ~~~, ", "~~~: ")), rng
    ) + (cue and cue + rng.choice(_CUE_SEPARATORS))
    value = _fill_format(template, rng)
    suffix = '"' * prefix.endswith('"') + _fill_format(
        rng.choice(("", ".", ", ~~~", " ~~~~~ ~~")), rng
    )
    spans = (
        [{"start": len(prefix), "end": len(prefix) + len(value), "kind": kind}]
        if is_pii
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def made_up_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate synthetic sentences containing PII or a non-PII look-alike, with or without a preceding cue word."""
    rng = random.Random(seed)
    examples_json = F.lit(json.dumps([_generate_example(rng) for _ in range(count)]))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(examples_json, f"array<struct<{EXAMPLES_SCHEMA}>>"))
    )
