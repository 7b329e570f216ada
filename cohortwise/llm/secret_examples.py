"""Synthetic, rule-labelled findings to bootstrap the scanner until hand-labelled data exists.

Every value is derived from a hash or built from dictionary words. None is a real credential.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.frames import choose_by_hash
from cohortwise.llm.secret_features import DICTIONARY, TOKEN_PREFIXES

# Text that precedes a candidate, grouped by context type.
CONTEXTS = {
    "credential": [
        'api_key = "',
        "SECRET_KEY=",
        '"access_token": "',
        "db.password: ",
        "export AUTH_TOKEN='",
        "Authorization: Bearer ",
        "postgres://app:",
        "log in with the token ",
    ],
    "assignment": ['value = "', "signing: ", "CONN='"],
    "digest": [
        "commit ",
        "sha256: ",
        'checksum = "',
        '"integrity": "',
        "request_id=",
        'ETag: "',
    ],
    "prose": ["", "and then ", "it printed ", "see ("],
}
# Source paths for candidates, grouped by file type.
PATHS = {
    "unknown": ["", "web", "src/client.py", "notes.txt"],
    "settings": [".env", "deploy/values.yaml", "app/settings.py"],
    "example": ["tests/test_login.py", "docs/setup.md", "examples/demo.js"],
    "lock": ["package-lock.json", "go.sum"],
}
ENDINGS = ["", '"', "',", " and so on", " # rotate monthly", '" # for example']
ALPHANUMERIC = string.ascii_letters + string.digits


def _draw(salt: str) -> Column:
    return F.xxhash64(F.lit(salt), "id")


def _random_string(alphabet: str, min_length: int, max_length: int) -> Column:
    length = F.pmod(_draw("length"), F.lit(max_length - min_length + 1)) + min_length
    positions = F.sequence(F.lit(1), length)
    return F.array_join(
        F.transform(positions, lambda i: choose_by_hash(alphabet, F.xxhash64("id", i))),
        "",
    )


def _candidate_values() -> dict[str, Column]:
    """Return an expression that generates a synthetic value for each candidate family."""
    words = [choose_by_hash(DICTIONARY, _draw(f"word {n}")) for n in range(5)]
    number = _random_string(string.digits, 1, 4)
    hexadecimal = _random_string("0123456789abcdef", 24, 64)
    base64_chars = ALPHANUMERIC + "+/"
    pem_template = "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----"
    uuid = _random_string("0123456789abcdef", 32, 32)
    return {
        "issued": F.concat(
            choose_by_hash(TOKEN_PREFIXES, _draw("prefix")),
            _random_string(ALPHANUMERIC, 20, 90),
        ),
        "key id": F.concat(
            F.lit("AKIA"), _random_string(string.ascii_uppercase + "234567", 16, 16)
        ),
        "key file": F.format_string(
            pem_template, _random_string(base64_chars, 64, 400)
        ),
        "random": _random_string(ALPHANUMERIC, 20, 64),
        "base64": F.concat(_random_string(base64_chars, 22, 88), F.lit("=")),
        "hex": hexadecimal,
        "upper hex": F.upper(hexadecimal),
        "uuid": F.regexp_replace(uuid, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        "strong password": _random_string(ALPHANUMERIC + "!#%&*@", 8, 20),
        "weak password": F.concat(_random_string(string.ascii_lowercase, 5, 9), number),
        "placeholder": F.concat_ws("_", *words[:3]),
        "reference": F.format_string("${%s}", F.upper(F.concat_ws("_", *words[:2]))),
        "expression": F.format_string("%s.%s_%s(", *words[:3]),
        "word": F.concat(*words[:2]),
        "identifier": F.concat(*map(F.initcap, words), number),
        "file name": F.concat_ws("/", *words, number),
        "filler": F.concat(
            choose_by_hash(["", *TOKEN_PREFIXES], _draw("prefix")),
            _random_string("x", 16, 40),
        ),
        "mask": _random_string("*", 6, 24),
        "counting": F.left(
            F.lit("1234567890abcdef" * 4), F.length(_random_string("x", 8, 48))
        ),
    }


def _case_when(column_name: str, cases: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col(column_name) == key, value) for key, value in cases.items())
    )


def generate_starter_findings(spark: SparkSession, count: int = 6_000) -> DataFrame:
    """Generate ``count`` rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Issued tokens and key files are always labelled as secrets. Random strings are secrets in a
    credential context or outside digest contexts and lock files; hex strings also require a
    credential or assignment context. Weak passwords are secrets in a credential context, except in
    examples. Placeholders, references and identifiers are never secrets.
    """
    values = _candidate_values()
    samples = spark.range(count, numPartitions=1).withColumns(
        {
            "family": choose_by_hash(list(values), _draw("family")),
            "context": choose_by_hash(["credential", *CONTEXTS], _draw("context")),
            "place": choose_by_hash(["unknown", *PATHS], _draw("place")),
            "after": choose_by_hash(ENDINGS, _draw("after")),
        }
    )
    family = F.col("family")
    context = F.col("context")
    path_type = F.col("place")
    is_credential = context == "credential"
    not_hash = (context != "digest") & (path_type != "lock")
    in_example = (path_type == "example") | F.col("after").contains("example")
    is_secret = (
        F.when(family.isin("issued", "key id", "key file"), True)
        .when(family.isin("random", "base64"), is_credential | not_hash)
        .when(
            family.isin("hex", "upper hex"),
            is_credential | not_hash & (context == "assignment"),
        )
        .when(family.isin("uuid", "strong password"), is_credential)
        .when(family == "weak password", is_credential & ~in_example)
        .otherwise(False)
    )
    before = {
        name: choose_by_hash(options, _draw("before"))
        for name, options in CONTEXTS.items()
    }
    paths = {
        name: choose_by_hash(options, _draw("path")) for name, options in PATHS.items()
    }
    return samples.select(
        _case_when("family", values).alias("value"),
        _case_when("context", before).alias("before"),
        "after",
        _case_when("place", paths).alias("path"),
        is_secret.alias("is_secret"),
    )
