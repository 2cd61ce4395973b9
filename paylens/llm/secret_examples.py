"""Synthetic labelled findings for teams that do not yet have their own training data.

All values are generated. Positives are random keys in public formats and human-style passwords.
Negatives are typical false positives of pattern matching: placeholders, config references,
checksums, names, URLs, encoded data and public identifiers.
"""

from __future__ import annotations

import base64
import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paylens.llm.secret_candidates import extract_candidates

_HEX = string.digits + "abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits

# Vocabularies for credential names, non-secret random values, placeholders and prose.
_SECRET_NAMES = """
    password passwd pwd secret token api_key access_key auth_token client_secret
""".split()
_SECRET_KEYWORDS = "key secret credential login auth private".split()
_DIGEST_KEYWORDS = (
    "commit sha256 md5 checksum etag revision digest build trace uuid integrity".split()
)
_PLACEHOLDER_WORDS = """
    your my example sample dummy test fake changeme replace insert enter here value placeholder
    default none null required optional hidden redacted string password token secret key
""".split()
_PROSE_WORDS = """
    the and with for this that from use set then when server client user account service request
    file report version release table index data page handler manager response update config
""".split()
_CODE_WORDS = """
    self this env environ process settings config options args params request form data input vault
""".split()
_ID_KEYWORDS = """
    order invoice tracking parcel shipment booking ticket serial reference receipt transaction
    customer product catalog batch case record document device job event number code
""".split()
_URL_SEGMENTS = """
    www docs drive video watch channel playlist share view edit item post album track static images
""".split()
_PRODUCTION_PATHS = "deploy/.env config/production.yml src/settings.py infra/main.tf home/.netrc".split()
_SAMPLE_PATHS = (
    "docs/guide.md README.md tests/fixtures.json examples/demo.py yarn.lock".split()
)

# Provider key formats as (prefix, alphabet, length after the prefix).
_PROVIDER_KEY_FORMATS = [
    ("AKIA", _BASE32, 16),
    ("AKIA", string.ascii_uppercase, 16),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("ghp_", _BASE62, 36),
    ("xoxb-", _BASE62, 40),
    ("sk_live_", _BASE62, 24),
    ("AIza", _BASE62, 35),
]
_SNIPPET_TEMPLATES = [
    "{name}={value}",
    '{name} = "{value}"',
    "{name}: {value}",
    '"{name}": "{value}"',
    "{scheme}://{user}:{value}@{host}/main",
    "Authorization: Bearer {value}",
]


def generate_synthetic_findings(
    spark: SparkSession, snippet_count: int = 6000, seed: int = 0
) -> DataFrame:
    """Return candidates with an ``is_secret`` label from synthetic snippets, half with secrets."""
    generator, rows = _SnippetGenerator(seed), []
    for i in range(snippet_count):
        is_secret = i % 2 == 0
        for candidate in extract_candidates(*generator.snippet(is_secret)):
            rows.append({**candidate._asdict(), "is_secret": is_secret})
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _SnippetGenerator(random.Random):
    def snippet(self, is_secret: bool) -> tuple[str, str]:
        """Generate a text containing one finding, and a file path.

        The path correlates with the label but does not determine it.
        """
        positive_generators = [self._provider_key, self._loose_key, self._block]
        positive_generators += [self._credential, self._password] * 2
        negative_generators = [
            self._sample_key,
            self._pointer,
            self._digest,
            self._name,
            self._encoded,
        ]
        negative_generators += [self._placeholder, self._link, self._public_id] * 2
        finding = self.choice(
            positive_generators if is_secret else negative_generators
        )()
        paths = (
            _PRODUCTION_PATHS if is_secret == (self.random() < 0.75) else _SAMPLE_PATHS
        )
        path = self.choice(["", self.choice(paths)])
        return f"{self._prose()} {finding} {self._prose()}", path

    def _draw(self, alphabet: str, min_length: int, max_length: int = 0) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def _prose(self) -> str:
        """Generate filler from known words, or random words that simulate an unseen language."""
        random_words = [self._draw(string.ascii_lowercase, 4, 9) for _ in range(4)]
        return " ".join(
            self.choices(
                self.choice([_PROSE_WORDS, random_words]), k=self.randint(0, 4)
            )
        )

    def _carried(self, value: str) -> str:
        name = self.choice([str.lower, str.upper])(self.choice(_SECRET_NAMES))
        return self.choice(_SNIPPET_TEMPLATES).format(
            name=self.choice(["", "", f"{self._word()}_"]) + name,
            value=value,
            scheme=self.choice(
                ["postgres", "mysql", "redis", "mongodb", "amqp", "ftp"]
            ),
            user=self.choice(["app", "admin", "root", "user", self._word()]),
            host=self.choice(["db", "localhost", "db.example.com", self._word()]),
        )

    def _word(self) -> str:
        """Generate a pronounceable pseudoword to simulate a word in any language."""
        syllable_specs = ("bcdfghlmnprstw", 1, 2), ("aeiouy", 1), ("lnrst", 0, 1)
        return "".join(
            self._draw(*spec) for spec in syllable_specs * self.randint(1, 3)
        )

    def _password(self) -> str:
        case_fn = self.choice([str.lower, str.title])
        separator = self.choice(["", "", "", "-", "_"])
        words = separator.join(
            case_fn(self._word()) for _ in range(self.choice([1, 1, 2, 3, 4]))
        )
        leetspeak = words.translate(str.maketrans("aeios", "@310$"))
        suffix = self.choice(["", "123", self._draw(string.digits, 1, 4)]) + self._draw(
            "!#*", 0, 1
        )
        return self._carried(self.choice([words, words, words, leetspeak]) + suffix)

    def _pointer(self) -> str:
        name = self.choice([str.lower, str.upper])(self.choice(_SECRET_NAMES))
        namespace = ".".join(self.sample(_CODE_WORDS, self.randint(1, 2)))
        variants = [
            f"{namespace}.{name}",
            f"{namespace}.get(",
            f"{namespace}[",
            f"${name}",
            f"{{{{{name}}}}}",
        ]
        return self._carried(
            self.choice([*variants, f"${{{self._word()}_{name}}}".upper()])
        )

    def _link(self) -> str:
        host = f"{self.choice(_URL_SEGMENTS)}.{self._word()}.{self.choice(['com', 'org', 'net'])}"
        path = "/".join(
            self.sample([*_URL_SEGMENTS, *"dpsv", self._word()], self.randint(1, 3))
        )
        resource_id = self._draw(self.choice([_HEX, _BASE62, _BASE62 + "-_"]), 16, 48)
        suffix = self.choice(["", "", ".png", f"/{self.choice(_URL_SEGMENTS)}"])
        return f"https://{host}/{path}{self.choice(['/', '/', '?id=', '?list='])}{resource_id}{suffix}"

    def _encoded(self) -> str:
        data = base64.b64encode(self.randbytes(self.randint(24, 400))).decode()
        mime_type = self.choice(
            ["image/png", "image/jpeg", "font/woff", "application/pdf"]
        )
        return (
            self.choice(
                [f"data:{mime_type};base64,", "base64 ", "content: ", "sha512-"]
            )
            + data
        )

    def _public_id(self) -> str:
        alphabet = self.choice(
            [_BASE62, _BASE32, string.digits * 6 + string.ascii_uppercase]
        )
        keyword = self.choice([*_ID_KEYWORDS, self._word(), self._word(), self._word()])
        separator = self.choice(
            [" ", " id ", " number: ", "_id=", f" {keyword[:3]}_", " #", " is "]
        )
        return keyword + separator + self._draw(alphabet, 20, 32)

    def _provider_key(self) -> str:
        prefix, alphabet, length = self.choice(_PROVIDER_KEY_FORMATS)
        return self.choice([str, self._carried])(prefix + self._draw(alphabet, length))

    def _credential(self) -> str:
        alphabet = self.choice([_HEX, _BASE62, _BASE62 + "+/", _BASE62 + "!#%&*"])
        return self._carried(self._draw(alphabet, 8, self.choice([20, 64])))

    def _loose_key(self) -> str:
        return f"{self.choice(_SECRET_KEYWORDS)} {self._draw(self.choice([_HEX, _BASE62]), 24, 64)}"

    def _block(self) -> str:
        body = "\n".join(
            self._draw(_BASE62 + "+/", 64) for _ in range(self.randint(1, 6))
        )
        pem_key = f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"
        return self.choice(
            [pem_key, "eyJ" + ".".join(self._draw(_BASE62, 20, 60) for _ in range(3))]
        )

    def _sample_key(self) -> str:
        prefix, alphabet, length = self.choice(_PROVIDER_KEY_FORMATS)
        filler = self.choice(
            ["X", "0", "1234567890", string.ascii_uppercase, "YOURKEYHERE"]
        )
        example_body = self._draw(alphabet, length - 7) + "EXAMPLE"
        body = self.choice([(filler * length)[:length], example_body])
        return self.choice([str, self._carried])(prefix + body)

    def _placeholder(self) -> str:
        words = self.choice(["_", "-", ""]).join(
            self.sample(_PLACEHOLDER_WORDS, self.randint(1, 3))
        )
        name = self.choice(_SECRET_NAMES)
        variants = [
            words,
            words.upper(),
            f"<{words}>",
            f"{words}123",
            f"${{{name.upper()}}}",
        ]
        variants += [
            f"config.{name}",
            f"get_{name}()",
            self.choice("x*X0") * self.randint(6, 40),
        ]
        return self._carried(
            self.choice([*variants, f"[{words.upper()}]", self.choice(_PROSE_WORDS)])
        )

    def _digest(self) -> str:
        uuid = "-".join(self._draw(_HEX, length) for length in (8, 4, 4, 4, 12))
        variants = [self._draw(_HEX, self.choice([32, 40, 64])), uuid]
        if self.random() < 0.3:
            return self.choice(variants)
        return f"{self.choice(_DIGEST_KEYWORDS)} {self.choice([*variants, self._draw(_BASE62, 24, 44)])}"

    def _name(self) -> str:
        words = [
            *self.sample(_PROSE_WORDS, self.randint(3, 6)),
            f"v{self.randint(1, 2030)}",
        ]
        return self.choice(
            [*(sep.join(words) for sep in "_-/"), "".join(map(str.title, words))]
        )
