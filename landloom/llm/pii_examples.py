"""Generate a small synthetic training set for the PII tagger, for users without their own labelled data.

The tagger only uses word shapes and a few cue words, so the sentences consist of random letters and digits
in the right shapes. They contain no real personal data.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Context words that indicate either PII or a non-sensitive number. The tagger encodes each by its group.
CUE_WORDS = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "herr",
        "frau",
        "mme",
        "mlle",
        "sra",
        "señor",
        "señora",
    ),
    "street": ("street", "avenue", "road", "lane", "drive", "boulevard", "blvd"),
    "phone": (
        "tel",
        "phone",
        "telephone",
        "mobile",
        "fax",
        "call",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "identity": ("ssn", "passport", "licence", "license"),
    "secret": (
        "password",
        "passwd",
        "passwort",
        "secret",
        "token",
        "api_key",
        "apikey",
        "access_key",
    ),
    "catalogue": (
        "order",
        "invoice",
        "isbn",
        "page",
        "version",
        "commit",
        "chapter",
        "item",
    ),
}

# Template syntax: {group} is a cue word, {Group} a capitalized cue word, and [kind|...] a labelled span.
# '#' is a digit, '^' an uppercase letter, '~' a run of lowercase letters and '%' a long random key.
PII_TEMPLATES = (
    "{Title}. [name|^~]",
    "{Title} [name|^~]",
    "{Title}. [name|^~ ^~]",
    "{Title} [name|^~ ^~]",
    "{Title}. [name|^~ ^. ^~]",
    "[address|## ^~ {Street}]",
    "[address|### ^~ {Street}]",
    "[address|#### ^~ ^~ {Street}]",
    "[local_phone|(###) ###-####]",
    "[local_phone|###-###-####]",
    "{Phone}: [local_phone|###-####]",
    "{phone} [local_phone|### ### ####]",
    "[id_number|###-##-####]",
    "{identity} [id_number|^^#######]",
    "[secret|{secret}=%]",
    "{secret}: [secret|%]",
    '{secret} = "[secret|%]"',
)
NON_PII_TEMPLATES = (
    *(
        "^~",
        "^~ ^~",
        "^~ ^~ ^~",
        "^",
        "^^",
        "^^^",
        "^. ^~",
        "~-~",
        "~'~",
        "(~ ~)",
        '"~"',
        "~ | ~ |",
        "~ = ~",
        "~=~",
    ),
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#########",
        "## ^~",
        "### ^~ ^~",
        "#,###",
        "##.##",
        "##:##",
        "(####)",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "####-####",
        "###-###",
        "#.#.#",
        "###.##.###.###",
        "################",
        "^^###",
    ),
    *(
        "#### #### #### ####",
        "####-####-####-####",
        "~.##@~#.~.~",
        "~://~.~/~/####",
        "%",
        "~: ~",
        "* ~",
        "-",
        "<~>",
    ),
    *(
        "{catalogue} ###-####",
        "{Catalogue} #######",
        "{catalogue} %",
        "{catalogue} ^^#######",
        "{title} ~",
    ),
    *(
        "{street}",
        "{Street} ~",
        "{phone} ~",
        "{identity} ~",
        "{Identity} ^~",
        "{secret} ~",
        "{Secret}: ~ ~",
    ),
)
# Fraction of non-PII templates expanded into a repeated sequence, to mimic a table or a heading.
_LIST_RATE = 0.08


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if group := match["group"]:
            word = rng.choice(CUE_WORDS[group.lower()])
            return word.capitalize() if group.istitle() else word
        alphabet, length = {
            "#": (string.digits, 1),
            "^": (string.ascii_uppercase, 1),
            "~": (string.ascii_lowercase, 1 + min(int(rng.expovariate(0.2)), 29)),
            "%": (
                rng.choice(
                    ["0123456789abcdef", string.ascii_letters + 2 * string.digits]
                ),
                rng.randint(12, 40),
            ),
        }[match[0]]
        return "".join(rng.choices(alphabet, k=length))

    return re.sub(r"\{(?P<group>\w+)\}|[#^~%]", fill_placeholder, template)


def _generate_sentence(rng: random.Random) -> dict:
    text, spans = "", []
    for templates in rng.choices(
        [("~",), NON_PII_TEMPLATES, PII_TEMPLATES], [4, 3, 1], k=rng.randint(1, 9)
    ):
        template = rng.choice(templates) + rng.choice(["", "", "", "", ",", "."])
        if templates is NON_PII_TEMPLATES and rng.random() < _LIST_RATE:
            template = " ".join([rng.choice([template, "^~"])] * rng.randint(3, 16))
        for unlabelled, kind, labelled in re.findall(
            r"([^[]+)|\[(\w+)\|(.*?)\]", template
        ):
            start = len(text)
            text = text + _fill_template(unlabelled or labelled, rng)
            if kind:
                spans.append({"kind": kind, "start": start, "end": len(text)})
        text += " "
    return {"text": text.rstrip(), "spans": spans}


def generate_examples(
    spark: SparkSession, num_rows: int = 1500, seed: int = 0
) -> DataFrame:
    """Return synthetic sentences in ``text``, with the ``kind``, ``start`` and ``end`` of their PII in ``spans``."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_sentence(rng) for _ in range(num_rows)])
    )
