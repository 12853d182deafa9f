"""Synthetic training data for the PII tagger: generated values embedded in corpus text.

Real labelled PII is rarely available and should not be copied around for training. The tagger
only uses word shapes, so synthetic values in the right formats are just as effective.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tracktally.llm.frames import deterministic_sample, text_of
from tracktally.settings import SEED
from tracktally.sources.tables import from_records

LABELLED_TEXT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Placeholders: # is a digit, % a hex digit, ^ an uppercase letter, * an uppercase letter or digit,
# and ~ a short run of lowercase letters. Angle brackets delimit the PII span.
FORMATS = {
    "email": (
        *(
            "<~@~.com>",
            "<~.~@~.org>",
            "<~.##@~#.~.com>",
            "<^~_~#@~-~.de>",
            "email: <~@~.net>",
        ),
        *(
            "<~ [at] ~ [dot] com>",
            "<~.~ (at) ~ (dot) org>",
            "<~[at]~.com>",
            "<~## [at] ~.net>",
        ),
    ),
    "ip": (
        *(
            "<###.###.#.##>",
            "<##.#.#.#>",
            "<###.##.###.###>",
            "<#.###.##.###>",
            "ip <##.##.##.#>",
        ),
        *("<%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%>", "<%%%%:%%%::%%%%:%%%:%%%%>"),
    ),
    "card": (
        *("<################>", "<#### #### #### ####>", "<####-####-####-####>"),
        *("<#### ###### #####>", "card <###############>"),
    ),
    "phone": (
        *(
            "<+# (###) ###-####>",
            "<+## ## #### ####>",
            "<+## ### #######>",
            "<+#-###-###-####>",
        ),
        *("<+###########>", "<(###) ###-####>", "<###-###-####>", "<###.###.####>"),
        *(
            "tel. <#### #######>",
            "phone: <##########>",
            "call <### ### ####>",
            "fax <####/######>",
        ),
    ),
    "national_id": ("<###-##-####>", "ssn <###-##-####>", "SSN: <#########>"),
    "iban": (
        *("<^^## #### #### #### #### ##>", "<^^## ^^^^ #### #### #### ##>"),
        *("<^^####################>", "IBAN <^^##^^^^##############>"),
    ),
    "name": (
        "Mr. <^~>",
        "Mrs. <^~ ^~>",
        "Ms <^~ ^~>",
        "Dr. <^~ ^~>",
        "Prof. <^~ ^. ^~>",
    ),
    "credential": (
        *(
            f"<~={'%' * 16}>",
            f"<~={'%' * 32}>",
            f"<~_~={'%' * 24}>",
            f'~ = "<{"%" * 40}>',
        ),
        *(f"<^^^^{'*' * 15}#>", f"<^^^^{'*' * 8}#{'*' * 7}>", f"Bearer <{'%' * 32}>"),
        *("password: <^~##~>", f'"<{"%" * 40}>', f'~: "<{"%" * 32}>'),
    ),
}
# Hard negatives: formats that resemble PII but are not.
HARD_NEGATIVE_FORMATS = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "########",
        "##########",
        "#############",
        "#,###,###",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "####-####",
        "#### ####",
    ),
    *(
        "^~ #.#",
        "version #",
        "v#.##.#",
        "#.#.#",
        "^^ ^^-^^ #.#",
        "$#,###.##",
        "-##.######",
    ),
    *(
        "+##",
        "+#.#",
        "(####)",
        "(###)",
        "###-###",
        "## ## ##",
        "^^^^ ###-#-##-######-#",
        "@~",
    ),
    *(
        "https://~.~.com/~/####",
        "www.~.org",
        "~.~",
        "~_##.~",
        "^~ ^~",
        "^~. ^~ ^~",
        "^^-#####",
    ),
    *(
        "~ @ ~",
        "%" * 32,
        "%" * 40,
        "~=##",
        "~=~",
        '~ = "~',
        "~ = ###",
        "^^#",
        "^#^",
        "^^^####",
    ),
    *(
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "call ~",
        "card ~",
        "phone ^~",
        "email ~",
        "Dr ~",
    ),
    *(
        "^. ^~",
        "^~ ^. ^~",
        "^~. ^~. ^. ^~",
        "^" * 20,
        "token ~",
        "password ~",
        "secret ^~",
    ),
    *(
        "^~ ^~ ^~",
        "^~ ^~ ^~ ^~ ^~ ^~",
        "^~ ^~ ^~ ^~ ^~ ^~ ^~ ^~ ^~ ^~",
        "^~.*** ^~",
        "^~, ^~, ^~",
    ),
)

_ALPHABETS = {"#": string.digits, "%": "0123456789abcdef", "^": string.ascii_uppercase}
_ALPHABETS["*"] = string.ascii_uppercase + string.digits
_SUFFIXES = ("", "", "", "", ".", ",", ";", ")", '"', "!!", "***")
_SNIPPET_CHARS = 200


def generate_synthetic_examples(
    docs: DataFrame, text_col: str = "text", n_examples: int = 2500, seed: int = SEED
) -> DataFrame:
    """Generate `n_examples` short labelled texts with schema `LABELLED_TEXT_SCHEMA`.

    Each embeds a PII value or a hard negative in context words sampled from `docs`. Words
    containing a digit or `@` are excluded from the context, since they could be unlabelled PII.
    Synthetic contexts are always added, so this also works when `docs` contains no words.
    """
    rng = random.Random(seed)
    snippet_col = F.substring(
        text_of(text_col), (F.length(text_of(text_col)) / 2).cast("int"), _SNIPPET_CHARS
    )
    sample = deterministic_sample(
        docs.select(snippet_col.alias("snippet")), n_examples, seed
    ).collect()
    snippets = (
        [word for word in row[0].split() if not re.search("[0-9@]", word)]
        for row in sample
    )
    contexts = [words for words in snippets if words]
    contexts += [
        fill_placeholders("^~ ~ ~, ~ ~. ^~ ~ ~", rng).split() for _ in range(50)
    ]

    examples = []
    for _ in range(n_examples):
        kind = rng.choice(list(FORMATS)) if rng.random() < 0.5 else None
        rendered = fill_placeholders(
            rng.choice(FORMATS.get(kind, HARD_NEGATIVE_FORMATS)), rng
        ).rstrip(">")
        prefix, _, value = rendered.rpartition("<")
        words, n_before = rng.choice(contexts), rng.randint(0, 4)
        before = "".join(f"{word} " for word in words[:n_before]) + prefix
        after = "".join(
            f" {word}" for word in words[n_before : n_before + rng.randint(0, 4)]
        )
        spans = [(kind, len(before), len(before) + len(value))] if kind else []
        examples.append(
            {"text": before + value + rng.choice(_SUFFIXES) + after, "spans": spans}
        )
    return from_records(
        docs.sparkSession, examples, DataType.fromDDL(LABELLED_TEXT_SCHEMA)
    )


def fill_placeholders(template: str, rng: random.Random) -> str:
    """Replace the placeholders in `template` with random characters."""

    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))
