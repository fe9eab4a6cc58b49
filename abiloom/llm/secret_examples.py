"""Labelled examples for the secret tagger: synthetic credentials and hard negatives in real prose.

The corpus has no secret annotations, and training on rule matches alone would only teach the tagger
to reproduce the rules. All values are randomly generated; none is a real credential.
"""

import random
import string

Span = tuple[int, int]

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"
_HEX = "0123456789abcdef"
# API key prefixes of widely used services.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "ASIA",
)
_PASSWORD_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "db_password",
    "DB_PASS",
    "secret",
)
_KEY_NAMES = (
    "token",
    "api_key",
    "apiKey",
    "access_key",
    "client_secret",
    "auth",
    "credentials",
)
_NON_SECRET_NAMES = (
    "name",
    "user",
    "host",
    "path",
    "title",
    "version",
    "timeout",
    "id",
    "note",
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "{} = '{}'",
    "--{} {}",
    "{} is {}",
)
_KEY_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    '"{}"',
    "Authorization: Bearer {}",
    "https://example.com/?key={}",
)
_URL_SCHEMES = ("postgres", "mysql", "https")
_PEM_TEMPLATE = "-----BEGIN {0}PRIVATE KEY-----\n{{}}\n-----END {0}PRIVATE KEY-----"


def inject_synthetic_example(
    text: str, spans: list[Span], rng: random.Random
) -> tuple[str, list[Span]]:
    """Insert a synthetic credential or a hard negative at a word boundary in ``text``.

    ``spans`` locates the existing secrets. Returns the new text and its updated secret spans.
    """
    words = [word for word in text.split() if word.isalpha()] or ["example"]
    template, secret = (
        _generate_credential(words, rng)
        if rng.random() < 0.5
        else (_generate_hard_negative(words, rng), "")
    )
    prefix, _, suffix = template.partition("{}")
    insert_pos = rng.choice(
        [0, *(i + 1 for i, char in enumerate(text) if char.isspace())]
    )
    snippet = prefix + secret + suffix + rng.choice([" ", " ", " ", ". ", ", ", "\n"])
    new_spans = [
        (a, b) if a < insert_pos else (a + len(snippet), b + len(snippet))
        for a, b in spans
    ]
    if secret:
        new_spans.append(
            (insert_pos + len(prefix), insert_pos + len(prefix) + len(secret))
        )
    return text[:insert_pos] + snippet + text[insert_pos:], new_spans


def _random_string(
    alphabet: str, min_length: int, max_length: int, rng: random.Random
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _generate_credential(words: list[str], rng: random.Random) -> tuple[str, str]:
    """Return a template with a ``{}`` placeholder and a random secret to substitute into it."""
    draw = rng.random()
    if draw < 0.3:
        password = rng.choice(
            [
                _random_string(_ALPHANUMERIC, 8, 16, rng),
                rng.choice("!#$%&*@").join(
                    _random_string(_ALPHANUMERIC, 3, 6, rng) for _ in range(3)
                ),
                rng.choice(words).title()
                + _random_string(string.digits, 2, 4, rng)
                + _random_string("!", 0, 1, rng),
            ]
        )
        assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
            rng.choice(_PASSWORD_NAMES), "{}"
        )
        url = f"{rng.choice(_URL_SCHEMES)}://{rng.choice(words)}:{{}}@example.com"
        return url if draw < 0.06 else assignment, password
    if draw < 0.36:
        lines = [_random_string(_BASE64, 64, 64, rng) for _ in range(rng.randint(1, 4))]
        body = "\n".join(
            [
                *lines,
                _random_string(_BASE64, 12, 60, rng) + _random_string("=", 0, 2, rng),
            ]
        )
        return _PEM_TEMPLATE.format(rng.choice(["", "RSA ", "EC "])), body
    key = rng.choice(
        [
            rng.choice(_TOKEN_PREFIXES) + _random_string(_ALPHANUMERIC, 20, 48, rng),
            rng.choice(_TOKEN_PREFIXES) + _random_string(_URL_SAFE, 20, 48, rng),
            _random_string(_ALPHANUMERIC, 20, 64, rng),
            _random_string(string.ascii_uppercase + string.digits, 20, 32, rng),
            _random_string(_BASE64, 24, 88, rng) + _random_string("=", 0, 2, rng),
            _random_string(rng.choice([_HEX, _HEX.upper()]), 32, 64, rng),
            "eyJ" + ".".join(_random_string(_URL_SAFE, 16, 60, rng) for _ in range(3)),
        ]
    )
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice(_KEY_NAMES + _PASSWORD_NAMES), "{}"
    )
    return rng.choice([assignment, rng.choice(_KEY_TEMPLATES)]), key


def _generate_hard_negative(words: list[str], rng: random.Random) -> str:
    """Return a non-secret string that looks unlike prose or contains a credential keyword."""
    sampled_words = rng.choices(words, k=rng.randint(2, 6))
    numbers = [_random_string(string.digits, 1, 4, rng) for _ in range(4)]
    name = rng.choice(_KEY_NAMES + _PASSWORD_NAMES)
    return rng.choice(
        [
            f"{_random_string(string.ascii_lowercase, 4, 10, rng)}.{numbers[0]}@m{numbers[1]}.example.com",
            f"+1 ({numbers[0]}) {numbers[1]}-{numbers[2]}",
            _random_string(string.digits, 8, 19, rng),
            rng.choice(".-:/").join(numbers),
            "-".join(
                _random_string(_HEX, size, size, rng) for size in (8, 4, 4, 4, 12)
            ),
            f"https://example.com/{'/'.join(sampled_words)}{rng.choice(['', '-' + numbers[0]])}",
            rng.choice("_-/").join(sampled_words),
            "_".join(sampled_words).upper(),
            "".join(word.title() for word in sampled_words),
            " ".join(
                word + rng.choice("!#$%&*|") * rng.randint(1, 3)
                for word in sampled_words
            ),
            rng.choice("-=_*") * rng.randint(10, 70),
            rng.choice(_ASSIGNMENT_TEMPLATES).format(
                rng.choice(_NON_SECRET_NAMES), sampled_words[0] + numbers[0]
            ),
            rng.choice(
                [
                    name,
                    f"{name} is",
                    f"{name} = None",
                    f'{name} = ""',
                    f"{name}: <{name}>",
                ]
            ),
            rng.choice([name, f"{name} is", f"{name}.", f"{name},"]),
        ]
    )
