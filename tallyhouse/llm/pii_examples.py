"""Synthetic training data for the PII tagger, for users without a labelled dataset of their own.

All names, numbers and keys are random values in common formats. They are inserted into sentence templates and
surrounded by filler text containing hard negatives such as dates, prices, versions and checksums.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LABELLED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)

# Placeholders: # is a digit, ^ an uppercase letter, % a hex digit, ~ an alphanumeric, and * 1-12 lowercase letters.
_PII_TEMPLATES = {
    "name": ["^* ^*", "^* ^*", "^* ^. ^*", "^* ^*-^*", "^*"],
    "address": [
        f"{number} {name} {street_type}"
        for number in ("#", "##", "###", "####")
        for name in ("^*", "^* ^*")
        for street_type in ("Street", "Avenue", "Road", "Lane", "Drive", "Boulevard")
    ],
    "birth_date": [
        "##/##/19##",
        "19##-##-##",
        "##.##.19##",
        "#/##/19##",
        "## ^* 19##",
        "^* ##, 19##",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "DE## #### #### #### #### ##",
        "GB## ^^^^ #### #### #### ##",
        "FR" + "#" * 25,
        "NL##^^^^" + "#" * 10,
    ],
    "local_phone": ["(###) ###-####", "###-###-####", "###.###.####"],
    "ipv6": [
        "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:db8::%%%%:%%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ],
    "secret": [
        "%" * 24,
        "%" * 32,
        "%" * 40,
        "~" * 20,
        "~" * 36,
        "sk_" + "~" * 24,
        "^*##*#",
    ],
}
_SENTENCE_TEMPLATES = {
    "name": [
        f"{prefix} {{}}{suffix}"
        for prefix in (
            "Mr.",
            "Mrs.",
            "Ms.",
            "Dr.",
            "Prof.",
            "Herr",
            "Dear",
            "my name is",
            "Name:",
        )
        for suffix in (",", ".", " and", " wrote")
    ],
    "address": ["lives at {}", "Address: {}", "send it to {},", "{}", "at {}."],
    "birth_date": [
        "born on {}",
        "born {}",
        "date of birth: {}",
        "DOB: {}",
        "Birthday: {}",
        "was born on {}.",
    ],
    "national_id": ["SSN: {}", "social security number {}", "{}", "ssn is {}."],
    "iban": ["IBAN: {}", "IBAN {}", "to account {}.", "{}"],
    "local_phone": [
        "call {}",
        "Phone: {}",
        "Tel. {}",
        "fax {},",
        "{}",
        "reach me at {}.",
    ],
    "ipv6": ["from {}", "host {}", "{}", "IP: {}"],
    "secret": [
        f"{name}{assignment}"
        for name in (
            "token",
            "password",
            "secret",
            "api_key",
            "API_KEY",
            "access_token",
        )
        for assignment in (' = "{}"', ": {}", " = {}", " = '{}'", " is {}")
    ],
}
# Word templates for prose, headings, short notes, all-caps text, tables and noise.
_FILLER_STYLES = [
    *[["*", "*", "*", "*", "the", "is", "at", "on", "*,", "*. ^*"]] * 5,
    ["^*", "^*", "^*", "^*,", "^*.", "of"],
    ["^*.", "^*.", "^.", "^* *.", "^*, *"],
    [
        "^",
        "^^",
        "^^^",
        "^^^^",
        "^^^^.",
        "^^^^^^^^",
        "^^^^,",
        "^^!!",
        "^^^^!!",
        "^^^^^^.!",
    ],
    ["* |", "^* |", "## |", "#### |"],
    ["*&&&", "^*$$$", "*.&&", "*!?"],
]
_HARD_NEGATIVE_TEMPLATES = [
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#" * 16,
        "#### #### #### ####",
        "#.#",
        "#.#.",
        "$#,###.##",
        "v#.##.#",
    ),
    *(
        "on 20##-##-##",
        "on ##/##/20##",
        "^* ##, 20##",
        "## ^* 20##",
        "##:##:##",
        "###-###",
        "####-####",
        "(19##)",
    ),
    *(
        "commit " + "%" * 40,
        "checksum: " + "%" * 32,
        "* " + "%" * 32,
        "%" * 24,
        "%" * 64,
        '* = "*"',
        "* = ##",
    ),
    *(
        "^* ^*",
        "the ^* ^* ^*,",
        "^^^ ^*",
        "^^ ^^-^^ #.#",
        "^^^^^ ^^^! ^^^^^^^!!",
        "^* | ^* | *",
        "## ^* *",
        "^*. ^*.",
    ),
    *(
        "*.##@*#.example",
        "*@*.example",
        "##.###.#.##",
        "+# (###) ###-####",
        "+## ## ### ####",
        "https://*.example/*/##",
    ),
    *(
        "^",
        "^.",
        "^ *",
        "^*. | ^* |",
        "| ^*. |",
        "^^! ^!!",
        "*&&&",
        "^*.$$$ ^*&&&",
        "- ^*",
        "^*: ^*",
        "(^*)",
        "^*, ^*",
    ),
    *(
        "^* ^*, version #.",
        "^*, Version #.#.",
        "^* ^* #.#. ^*",
        "Chapter #. ^* ^*",
        "in 19## ^* ^*",
        "^^ #.#. ^*.",
    ),
    *(
        "the token is *",
        "a secret *",
        "password *",
        "the name of *",
        "born in ^*",
        "call *",
        "the road *",
        "dear *",
    ),
]
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "~": string.ascii_letters + string.digits,
}


def create_examples_df(
    spark: SparkSession, n_rows: int = 2000, seed: int = 0
) -> DataFrame:
    """Create a DataFrame with `LABELLED_SCHEMA` and one synthetic PII span per row."""
    rows = [
        {"text": text, "spans": spans}
        for text, spans in generate_examples(n_rows, seed)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, LABELLED_SCHEMA))


def generate_examples(
    n_rows: int, seed: int
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    rng, rows = random.Random(seed), []
    for _ in range(n_rows):
        kind = rng.choice(list(_PII_TEMPLATES))
        prefix, _, suffix = rng.choice(_SENTENCE_TEMPLATES[kind]).partition("{}")
        before = " ".join([*_generate_filler(rng), prefix])
        value = _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
        rows.append(
            (
                " ".join([before + value + suffix, *_generate_filler(rng)]),
                [(kind, len(before), len(before + value))],
            )
        )
    return rows


def _generate_filler(rng: random.Random) -> list[str]:
    style = rng.choice(_FILLER_STYLES)
    templates = (
        rng.choice(_HARD_NEGATIVE_TEMPLATES if rng.random() < 0.25 else style)
        for _ in range(rng.randint(0, 14))
    )
    return [_fill_template(template, rng) for template in templates]


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "*":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 12)))
        return rng.choice(_ALPHABETS[match[0]])

    return re.sub(r"[#^%~*]", fill_placeholder, template)
