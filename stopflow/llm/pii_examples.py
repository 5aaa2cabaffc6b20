"""Synthetic labelled texts for training the PII tagger without real personal data.

Each text embeds random PII values in common formats, or hard negatives, in random filler words.
"""

import re
import string
from random import Random

from stopflow.llm.semi_crf import Span, luhn_checksum

# Template syntax: # is a digit, % a digit from 2 to 9, and ^ an uppercase letter. {name} is filled
# by ``_fill_placeholder``.
# « and » delimit the entity; without them, the whole template is the entity.
FORMATS = {
    "email": [
        "{user}@{host}.{word}",
        "{user}@{host}.{word}.{word}",
        "{user} [at] {host} [dot] {word}",
        "{user}[at]{host}.{word}",
        "{user} (at) {host} (dot) {word}",
        "{user}(at){host}.{word}",
        "{user} at {host} dot {word}",
        "{user} at {host} dot {word} dot {word}",
    ],
    "ip": [
        "{octet}.{octet}.{octet}.{octet}",
        "2001:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}",
        "2001:db8::{hex4}",
        "fe80::{hex4}:{hex4}:{hex4}:{hex4}",
    ],
    "card": [
        "%##############{check}",
        "%###########{check}",
        "%### #### #### ###{check}",
        "%###-####-####-###{check}",
        "%###.####.####.###{check}",
        "3### ###### ####{check}",
    ],
    "phone": [
        "+1 (%##) %##-####",
        "+%# ## #### ####",
        "+%# ### #######",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-8##-%##-####",
        "0%# #### ####",
        "0% ## ## ## ##",
        "{call} «%#########»",
        "{call} «%##-####»",
    ],
    "ssn": ["###-##-####"],
    "iban": ["^^## #### #### #### #### ##", "^^## ^^^^ #### #### #### ##"],
    "secret": [
        "{credential}=«{password}»",
        "{credential}: «{password}»",
        '{credential} = "«{password}»"',
        "Bearer «{hex40}»",
        "AKIA{key16}",
    ],
    "address": ["{octet} {name} {street}", "%### {name} {name} {street}"],
    "name": ["{title} {name}", "{title} {name} {name}"],
}

HARD_NEGATIVE_FORMATS = [
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "########",
    "##########",
    "#############",
    "#.#",
    "##.##",
    "v#.#.#",
    "#.##.#",
    "Version #.#",
    "version #",
    "^^ ^^-^^ #.#",
    "^^^-#.#",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "1#:##",
    "1#:##:##",
    "19##-20##",
    "##-###",
    "(20##)",
    "$##.##",
    "#,###,###",
    "## ## ##",
    "### ### ###",
    "[##]",
    "## {name}",
    "{word}#",
    "{word}=###",
    "{word}={word}#",
    "{hex40}",
    "{word}: {hex40}",
    "@{word}",
    "{word} dot {word}",
    "at 1#:##",
    "{credential} ##",
    "ISBN 978-#-###-#####-#",
    "9##.{octet}.{octet}.{octet}",
    "+##",
    "+#.#",
    "{octet}.{octet}.4##.{octet}",
    "%##############{wrong}",
    "%### #### #### ###{wrong}",
    "%###-####-####-###{wrong}",
]

_CHOICES = {
    "call": ["phone", "Phone:", "tel:", "Tel.", "call", "mobile", "fax"],
    "credential": [
        "password",
        "Password",
        "passwd",
        "pwd",
        "token",
        "secret",
        "api_key",
        "apikey",
    ],
    "street": ["Street", "Avenue", "Ave", "Road", "Rd", "Lane", "Drive", "Boulevard"],
    "title": [
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Mr",
        "Mrs",
        "Herr",
        "Mme",
        "Señora",
    ],
}
_SEPARATORS = [" "] * 9 + [", ", ". ", ".\n", "\n", ": ", " | ", "; "]
_PLACEHOLDER_PATTERN = re.compile(r"[#%^]|\{\w+\}|.")
_HEX = "0123456789abcdef"


def _fill_placeholder(placeholder: str, prefix: str, rng: Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def random_word() -> str:
        return random_string(string.ascii_lowercase, 2, 9)

    match placeholder.strip("{}"):
        case "#":
            return rng.choice(string.digits)
        case "%":
            return rng.choice(string.digits[2:])
        case "^":
            return rng.choice(string.ascii_uppercase)
        case "word":
            return random_word()
        case "name":
            return random_word().capitalize()
        case "host":
            return random_word() + random_string(string.digits, 0, 1)
        case "user":
            return random_word() + rng.choice(
                ["", "", f".{random_word()}", f"_{random_word()}", "7", ".4", ".42"]
            )
        case "octet":
            return str(
                rng.choice([rng.randrange(10), rng.randrange(256), rng.randrange(256)])
            )
        case "hex4":
            return random_string(_HEX, 3, 4)
        case "hex40":
            return random_string(_HEX, 30, 62) + "a1"
        case "key16":
            return random_string(string.ascii_uppercase + "234567", 15, 15) + "7"
        case "password":
            alphabet = rng.choice([_HEX, string.ascii_letters + string.digits])
            return random_string(alphabet, 4, rng.choice([10, 20, 46])) + "e1"
        case "check" | "wrong" as checksum_mode:
            error = rng.randint(1, 9) if checksum_mode == "wrong" else 0
            return str((error - luhn_checksum(re.sub(r"\D", "", prefix) + "0")) % 10)
        case name if name in _CHOICES:
            return rng.choice(_CHOICES[name])
    return placeholder


def _render_template(template: str, rng: Random) -> str:
    text = ""
    for placeholder in _PLACEHOLDER_PATTERN.findall(template):
        text += _fill_placeholder(placeholder, text, rng)
    return text


def _generate_filler_text(rng: Random) -> str:
    """Generate up to three random words, with a separator on either side."""
    text = rng.choice(_SEPARATORS)
    for _ in range(rng.choice([0, 1, 1, 2, 3])):
        capitalize = rng.random() < (0.9 if "." in text[-2:] else 0.05)
        text += _render_template(
            "{name}" if capitalize else "{word}", rng
        ) + rng.choice(_SEPARATORS)
    return text


def generate_synthetic_examples(
    n_examples: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate texts with one or two values each, labelled with the spans of those that are PII."""
    rng, examples = Random(seed), []
    pii_templates = [
        (template, kind)
        for kind, templates in FORMATS.items()
        for template in templates
    ]
    templates = 2 * pii_templates + [
        (template, None) for template in HARD_NEGATIVE_FORMATS
    ]
    for _ in range(n_examples):
        text = _generate_filler_text(rng).lstrip(string.punctuation)
        spans = []
        for template, kind in rng.choices(templates, k=rng.randint(1, 2)):
            delimited = template if "«" in template else f"«{template}»"
            prefix, value, suffix = re.split("[«»]", _render_template(delimited, rng))
            if kind:
                spans.append((len(text + prefix), len(text + prefix + value), kind))
            text += prefix + value + suffix + _generate_filler_text(rng)
        examples.append((text, spans))
    return examples
