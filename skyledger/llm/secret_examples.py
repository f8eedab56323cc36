"""Synthetic training examples for the secret tagger, for corpora without labelled secrets.

Real credentials must not be collected for training. Instead, random credentials and similar-looking non-secret values
are injected into corpus excerpts and small config files. None of the generated values is a working credential.
"""

import random
import string
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from skyledger.llm.secret_features import KEY_PREFIXES

ALPHANUMERIC = string.ascii_letters + string.digits
HEXADECIMAL = "0123456789abcdef"
SECRET_NAMES = (
    "password passwd pwd db_pass passphrase DB_PASSWORD secret client_secret token authToken ACCESS_TOKEN auth "
    "credentials api_key apiKey private_key SECRET_KEY x-api-key"
).split()
NON_SECRET_NAMES = "id request_id name user host url path log_file version date type port timeout color title level".split()
ASSIGNMENT_TEMPLATES = (
    '{name} = "{value}"',
    "{name} = '{value}'",
    "{name} = {value}",
    "{name}={value}",
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    'connect({name}="{value}");',
    "--{name} {value}",
    "the {name} is {value}",
)
KEY_TEMPLATES = (
    "{value}",
    '"{value}"',
    "{value}.",
    "{value},",
    "Authorization: Bearer {value}",
)
CONNECTION_URL_TEMPLATE = "postgres://admin:{value}@db.example.com/main"
PLACEHOLDERS = (
    "None",
    "null",
    "true",
    "required",
    "********",
    "<your-key>",
    "${TOKEN}",
    "os.environ",
    "get_token()",
)
SENTENCES = (
    "The password must be changed every year, and the key is kept at the front desk.",
    "A token of thanks was given to the bearer of the news: nobody could keep it secret for long.",
    "Basic training takes 12 weeks (see page 3), and internationalization is the key objective of 2024.",
)


class Example(NamedTuple):
    """A text and the `start, end` offsets of its secrets, in code points."""

    text: str
    secrets: Sequence[tuple[int, int]]


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Alternately yield prose with a few injected values and config files. The excerpts must be free of secrets."""
    rng = random.Random(seed)
    for i in range(count):
        background = (
            excerpts[i // 2 % len(excerpts)]
            if excerpts and i % 10
            else rng.choice(SENTENCES)
        )
        words = background.split(" ")
        if i % 2:
            yield _concat_examples(
                [_random_statement(rng, words) for _ in range(rng.randint(1, 6))], "\n"
            )
            continue
        parts = [Example(word, ()) for word in words]
        for _ in range(rng.randint(1, 3)):
            parts.insert(rng.randint(0, len(parts)), _random_statement(rng, words))
        yield _concat_examples(parts, " ")


def _concat_examples(parts: Sequence[Example], separator: str) -> Example:
    secrets, offset = [], 0
    for part in parts:
        secrets += [(offset + start, offset + end) for start, end in part.secrets]
        offset += len(part.text) + len(separator)
    return Example(separator.join(part.text for part in parts), secrets)


def _random_statement(rng: random.Random, words: Sequence[str]) -> Example:
    assignment_template = rng.choice(ASSIGNMENT_TEMPLATES)
    bare_template = rng.choice(KEY_TEMPLATES[:-1])
    secret_name = rng.choice(SECRET_NAMES)
    non_secret_name = rng.choice(NON_SECRET_NAMES)
    key = _random_key(rng)
    password = _random_password(rng)
    non_secret = _random_non_secret(rng, words)
    weighted_choices = {
        (assignment_template, secret_name, key, True): 2,
        (assignment_template, secret_name, password, True): 3,
        (rng.choice(KEY_TEMPLATES), "", key, True): 3,
        (CONNECTION_URL_TEMPLATE, "", password, True): 1,
        (assignment_template, secret_name, rng.choice(PLACEHOLDERS), False): 1,
        (assignment_template, non_secret_name, non_secret, False): 4,
        (bare_template, "", non_secret, False): 5,
    }
    ((template, name, value, is_secret),) = rng.choices(
        list(weighted_choices), list(weighted_choices.values())
    )
    prefix, suffix = template.replace("{name}", name).split("{value}")
    return Example(
        prefix + value + suffix,
        [(len(prefix), len(prefix) + len(value))] if is_secret else [],
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int | None = None
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _random_key(rng: random.Random) -> str:
    match rng.randrange(6):
        case 0:
            return _random_string(
                rng, rng.choice([HEXADECIMAL, HEXADECIMAL.upper()]), 24, 64
            )
        case 1:
            return _random_string(rng, ALPHANUMERIC + "+/", 24, 76) + _random_string(
                rng, "=", 0, 2
            )
        case 2:
            return ".".join(
                prefix + _random_string(rng, ALPHANUMERIC + "_-", 17, 60)
                for prefix in ("eyJ", "eyJ", "")
            )
        case 3:
            return rng.choice(KEY_PREFIXES[:2]) + _random_string(
                rng, string.ascii_uppercase + string.digits, 16
            )
        case 4:
            return rng.choice(KEY_PREFIXES[2:]) + _random_string(
                rng, ALPHANUMERIC, 20, 48
            )
        case _:
            return _random_string(rng, ALPHANUMERIC, 20, 64)


def _random_password(rng: random.Random) -> str:
    stem = _random_string(rng, string.ascii_lowercase, 4, 10)
    digits = _random_string(rng, string.digits, 1, 4)
    with_symbol = rng.choice("!#$%&*").join(
        _random_string(rng, ALPHANUMERIC, 4, 9) for _ in range(2)
    )
    return rng.choice(
        [
            stem + digits,
            stem.title() + digits,
            with_symbol,
            _random_string(rng, ALPHANUMERIC, 8, 19),
        ]
    )


def _random_non_secret(rng: random.Random, words: Sequence[str]) -> str:
    def digits(min_length: int, max_length: int | None = None) -> str:
        return _random_string(rng, string.digits, min_length, max_length)

    names = [
        "".join(filter(str.isalpha, word)).lower() or "item"
        for word in rng.choices(words, k=8)
    ]
    name_parts = names[: rng.randint(2, 8)]
    return rng.choice(
        [
            digits(1, 20),
            ".".join(digits(1, 3) for _ in range(rng.randint(2, 4))),
            f"20{digits(2)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}:{digits(2)}Z",
            f"+{digits(1, 2)} ({digits(3)}) {digits(3)}-{digits(4)}",
            f"{names[0]}.{digits(2)}@{names[1]}{digits(0, 2)}.example.com",
            f"https://example.org/{'/'.join(name_parts)}/{digits(0, 5)}",
            str(uuid.UUID(int=rng.getrandbits(128))),
            f"#{_random_string(rng, HEXADECIMAL, 6)}",
            rng.choice([str.lower, str.upper, str.title])(names[0] + digits(1, 4)),
            rng.choice([str.lower, str.upper, str.capitalize])("".join(name_parts)),
            rng.choice([str.lower, str.upper, str.capitalize])("".join(names)),
            rng.choice([str.lower, str.upper, str.title])(
                rng.choice("_-/").join(name_parts)
            ),
            "".join(name.title() for name in name_parts if len(name) > 3) or names[0],
        ]
    )
