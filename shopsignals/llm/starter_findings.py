"""Synthetic labelled findings for training the secret model, for teams with no reviewed findings of their own yet.

Real credentials cannot be distributed, so the examples are randomly generated in the formats of credentials
and common false positives. None of them is a real credential or derived from one.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopsignals.llm.secrets import DICTIONARY, find_candidates

_HEX = "0123456789abcdef"
_UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

_SECRET_KEY_NAMES = (
    "password",
    "PASSWORD",
    "db_passwd",
    "token",
    "TOKEN",
    "auth_token",
    "client_secret",
    "api_key",
    "apiKey",
)
_BENIGN_KEY_NAMES = (
    "commit",
    "sha256",
    "checksum",
    "request_id",
    "etag",
    "revision",
    "build",
    "order",
    "see",
    "image",
)
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    '{} = "{}"',
    '"{}": "{}",',
    "{}: {}",
    "export {}='{}'",
    "{} => '{}'",
)
_SERVICE_PREFIXES = (
    "ghp_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "AIza",
    "npm_",
    "hf_",
)
_SECRET_PATHS = (
    "",
    "",
    "",
    "config/production.yml",
    ".env",
    "src/client.py",
    "deploy/run.sh",
    "tests/login.py",
)
_BENIGN_PATHS = (
    "",
    "",
    "",
    "docs/setup.md",
    "tests/fixtures/user.json",
    "poetry.lock",
    "src/client.py",
    "app.ini",
)


def generate_starter_findings(
    spark: SparkSession, num_rounds: int = 300, seed: int = 0
) -> DataFrame:
    """Generate about twenty labelled findings per round for ``train_secret_model``, deterministically per seed."""
    generator = _ExampleGenerator(seed)
    class_specs = (generator.secrets, _SECRET_PATHS, True), (
        generator.false_alarms,
        _BENIGN_PATHS,
        False,
    )
    examples = [
        {
            "text": f"{generator.prose()} {snippet} {generator.prose()}",
            "path": generator.choice(paths),
            "is_secret": is_secret,
        }
        for _ in range(num_rounds)
        for generate_snippets, paths, is_secret in class_specs
        for snippet in generate_snippets()
    ]
    return find_candidates(spark.createDataFrame(pa.Table.from_pylist(examples)))


class _ExampleGenerator(random.Random):
    def noise(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def words(self, min_count: int, max_count: int) -> list[str]:
        return self.sample(DICTIONARY, self.randint(min_count, max_count))

    def prose(self) -> str:
        random_words = [
            self.noise(string.ascii_lowercase, 2, 9) for _ in range(self.randint(0, 8))
        ]
        return " ".join(self.sample(random_words + self.words(1, 1), len(random_words)))

    def assigned(
        self, value: str, key_names: tuple[str, ...] = _SECRET_KEY_NAMES
    ) -> str:
        return self.choice(_ASSIGNMENT_TEMPLATES).format(self.choice(key_names), value)

    def placeholder(self) -> str:
        name = self.choice(["_", "-", "", "."]).join(self.words(1, 4))
        variants = (
            name,
            name.upper(),
            f"<{name}>",
            f"${{{name.upper()}}}",
            f"{name}()",
            f"os.environ[{name}]",
        )
        return self.choice(
            [
                *variants,
                self.choice("x*X0") * self.randint(6, 32),
                "1234567890abcdef"[: self.randint(6, 16)],
            ]
        )

    def secrets(self) -> Iterator[str]:
        yield self.choice(["AKIA", "ASIA"]) + self.noise(
            self.choice([_UPPER_ALPHANUMERIC, string.ascii_uppercase]), 16
        )
        yield self.choice(_SERVICE_PREFIXES) + self.noise(_ALPHANUMERIC, 24, 60)
        yield "eyJ" + ".".join(
            self.noise(_ALPHANUMERIC + "_-", 20, 90) for _ in range(3)
        )
        yield "-----BEGIN PRIVATE KEY-----\n" + "\n".join(
            self.noise(_BASE64, 64) for _ in range(self.randint(1, 5))
        )
        yield f"postgres://app:{self.noise(_ALPHANUMERIC, 8, 24)}@db.example.com"
        yield f"Authorization: Bearer {self.noise(self.choice([_HEX, _BASE64]), 20, 64)}"
        yield self.assigned(self.noise(self.choice([_HEX, _HEX.upper()]), 24, 64))
        yield self.assigned(
            self.noise(self.choice([_HEX, _HEX.upper(), string.digits]), 10, 24)
        )
        yield self.assigned(self.noise(self.choice([_ALPHANUMERIC, _BASE64]), 12, 64))
        yield self.assigned(
            self.noise(_ALPHANUMERIC, 6, 20) + self.noise("!#$%&*@?", 0, 3)
        )
        yield f"the {self.choice(_SECRET_KEY_NAMES)} is {self.noise(self.choice([_HEX, _ALPHANUMERIC]), 24, 48)}"

    def false_alarms(self) -> Iterator[str]:
        yield "AKIA" + self.choice(
            [self.noise(_UPPER_ALPHANUMERIC, 9) + "EXAMPLE", self.choice("X0") * 16]
        )
        yield self.choice(_SERVICE_PREFIXES) + self.choice(
            ["x" * self.randint(20, 40), "_".join(self.words(4, 6))]
        )
        yield f"postgres://app:{self.placeholder()}@db.example.com"
        yield f"Authorization: Bearer {'_'.join(self.words(3, 5)).upper()}"
        yield from (self.assigned(self.placeholder()) for _ in range(3))
        yield self.assigned(self.noise(_HEX, 32, 64), _BENIGN_KEY_NAMES)
        yield self.choice(
            [
                self.noise(_HEX, 20, 64),
                str(uuid.UUID(int=self.getrandbits(128))),
                self.noise(string.digits, 20, 30),
            ]
        )
        yield self.choice(["base64,", ""]) + self.noise(_BASE64, 20, 200)
        yield self.choice("/_-").join([*self.words(3, 6), str(self.randint(1, 2030))])
