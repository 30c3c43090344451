"""Synthetic labelled examples for training the PII detector when no real annotations are available.

All values are generated randomly from templates; none come from real people.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession

from ferryline.llm.expressions import nested_literal

# The characters that each template placeholder is sampled from. ``~`` expands to a short random word.
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "!": "123456789",
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "^": string.ascii_uppercase,
}

_CARD_FORMATS = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "3### ###### #####",
)
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+! (###) ###-####",
    "+!# ## #### ####",
    "0## #### ####",
)
_DIGEST_FORMATS = ("%" * 32, "%" * 40, "%" * 64)
_DATE_AND_COUNT_FORMATS = (
    "20##-0!-1#",
    "1#.0!.19##",
    "0!/2#/20##",
    "19##-20##",
    "19##",
    "!####",
    "!######",
    "!##-!###",
)
_AMOUNT_FORMATS = (
    "!#.##",
    "! ### ###",
    "!#.###.###",
    "!# !# !# !#",
    "0.################",
    "!##",
    "!#-!#",
)
_IP_ADDRESS_FORMATS = ("1##.!#.1##.!#", "!#.!.!#.1##", "!.!.!#.!")

# Each entry is (PII kind or None for a hard negative, value templates, context prefixes).
EXAMPLE_TEMPLATES = (
    (
        "email",
        (
            "~ [at] ~ [dot] com",
            "~.~(at)~.org",
            "~ at ~ dot net",
            "~## @ ~.de",
            "~.##@~#.~.com",
        ),
        ("", "mail "),
    ),
    (
        "ip",
        (*_IP_ADDRESS_FORMATS, "1##[.]!#[.]!#[.]1##"),
        ("", "", "host ", "login from "),
    ),
    (
        "ip",
        (
            "2%%%:%%%:%%%%:%%:%%%%:%%%%:%%%:%%%%",
            "2%%%:%%%::%%%%:%",
            "fe80::%%%:%%%%:%%%%",
        ),
        ("", "host "),
    ),
    ("card", _CARD_FORMATS, ("", "", "card ", "Visa: ", "card number ", "paid with ")),
    (
        "phone",
        (*_PHONE_FORMATS, "0! ## ## ## ##"),
        ("", "", "call ", "Tel. ", "phone: ", "reach me "),
    ),
    (
        "phone",
        ("##########", "###-####", "0###/######"),
        ("call ", "Tel. ", "mobile number ", "fax: ", "dial "),
    ),
    ("ssn", ("###-##-####",), ("", "SSN ", "social security number ")),
    (
        "ssn",
        ("#########", "### ## ####"),
        ("SSN: ", "social security number ", "taxpayer id "),
    ),
    (
        "iban",
        (
            "^^## #### #### #### #### ##",
            "^^##^^^^##############",
            "^^####################",
        ),
        ("", "IBAN "),
    ),
    (
        "secret",
        (*_DIGEST_FORMATS, "*" * 20 + "#"),
        ('token = "', "api_key=", "password: ", "Bearer ", "secret is "),
    ),
    ("secret", ("~_#" + "*" * 30, "#" + "*" * 39), ("", "key ")),
    (
        None,
        (*_CARD_FORMATS, "###-###-####", "###-##-####", "^^##############^^"),
        ("order ", "tracking number ", "part no. "),
    ),
    (
        None,
        ("#########", "##########", "1############", "978##########", "############"),
        ("", "ISBN ", "ticket #"),
    ),
    (None, _DATE_AND_COUNT_FORMATS, ("", "in ")),
    (None, _AMOUNT_FORMATS, ("", "$", "total ")),
    (None, ("1#:2#:3#", "!:1#:4#", "!##.3##.4##.9##", "7##.!#.5##.!"), ("", "at ")),
    (None, _IP_ADDRESS_FORMATS, ("version ", "release ", "build ", "section ", "v")),
    (
        None,
        (*_DIGEST_FORMATS, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
        ("", "commit ", "sha256: ", "checksum ", "uuid "),
    ),
    (
        None,
        ("~-~-~-~-20##", "~_~_~_~_v#", "~ at ~.com", "~ at ~.##", "~ at !.##"),
        ("",),
    ),
)

SUFFIX_TEMPLATES = ("", " ~ ~", " ~ ~", ". ~", ", ~", "\n~", '" ~', "? ~", ") ~")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate short texts, each containing one PII value or hard negative, with ground-truth ``spans``."""
    rng = random.Random(seed)

    def fill_template(template: str) -> str:
        def expand_placeholder(char: str) -> str:
            if char == "~":
                return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            return rng.choice(PLACEHOLDER_ALPHABETS.get(char, char))

        return "".join(map(expand_placeholder, template))

    def make_example() -> dict:
        kind, templates, prefixes = rng.choice(EXAMPLE_TEMPLATES)
        prefix = fill_template("~ " * rng.randrange(4)) + rng.choice(prefixes)
        value = fill_template(rng.choice(templates))
        spans = (
            [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
            if kind
            else []
        )
        return {
            "text": prefix + value + fill_template(rng.choice(SUFFIX_TEMPLATES)),
            "spans": spans,
        }

    fields = "text:string, spans:array<struct<kind:string, start:int, end:int>>"
    return spark.tvf.inline(
        nested_literal(
            [make_example() for _ in range(count)], f"array<struct<{fields}>>"
        )
    )
