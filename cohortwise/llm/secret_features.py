"""Patterns that match candidate secrets, and the features used to classify each candidate."""

import string
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size of the context window on each side of a candidate, in characters.
CONTEXT_CHARS = 48
# Words that are common in identifiers and placeholders, and rare in random strings.
DICTIONARY = """
    access account admin api app auth base bearer build cache change class client code config
    connect content create credential data default demo dev dummy env error example factory fake
    field file first form get handler hash here host index input insert item java key list load
    local login main manager model module name new none null object old option pass path placeholder
    private prod provider public read redacted replace request response sample secret self server
    service session set settings string system temp test text this todo token type update user util
    value version word write your
""".split()
# Published prefixes of access tokens and key files.
TOKEN_PREFIXES = """
    AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp- eyJ
""".split()
# Keyword patterns matched against a candidate's context and path.
CREDENTIAL_WORDS = (
    "password|passwd|passphrase|pwd|secret|token|credential|auth|(?:api|access).?key"
)
DIGEST_WORDS = (
    r"commit|checksum|digest|integrity|revision|etag|hash\b|sha-?\d|md5|uuid|[\W_]id\b"
)
EXAMPLE_WORDS = r"example\b(?!\.)|sample|dummy|placeholder|fake|e\.g\."
EXAMPLE_PATHS = (
    r"(?<![a-z])(?:tests?|fixtures?|examples?|samples?|docs?|readme)(?![a-z])"
)
SETTINGS_PATHS = (
    r"\.env|config|settings|deploy|credential|secret|\.(?:ya?ml|ini|pem|properties)$"
)
LOCK_PATHS = r"lock\b|\.sum$|checksums"

_ASSIGNMENT = r"[:=][=>]?[ \t]{0,8}[\"']?(?:Bearer |Basic )?"
_URL_USER = r"://[^\s:/@]{1,64}+:"
_KEY_FILE_LINE = r"-----{} [A-Z ]{{0,20}}PRIVATE KEY-----"
# A candidate match may start with a prefix that is not part of the secret.
CANDIDATE_PREFIX_PATTERN = rf"^(?:{_URL_USER}|{_ASSIGNMENT})"
CANDIDATE_PATTERN = "|".join(
    [
        rf"{_KEY_FILE_LINE.format('BEGIN')}(?:[^-]++|-(?!----))*+{_KEY_FILE_LINE.format('END')}",
        rf"{_URL_USER}[^\s@/]{{3,}}+(?=@)",
        rf"(?=[:=])(?<=(?i:{CREDENTIAL_WORDS})[\w-]{{0,16}}[\"']?[ \t]{{0,8}})"
        rf"{_ASSIGNMENT}[^\s\"'`,;]{{6,}}+",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+\d|AKIA|ASIA)(?=[\d_+/-]*+[A-Za-z])"
        r"[\w+/-]++(?:\.[\w+/-]{8,}+){0,2}(?:==?(?![\w\"']))?",
    ]
)


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build the feature array: length, character transitions, dictionary coverage, path, context.

    Context is limited to the candidate's own line. Nulls are treated as empty strings.
    """
    value, before, after, path = (
        F.coalesce(c, F.lit("")) for c in (value, before, after, path)
    )
    before = F.substring_index(F.right(before, F.lit(CONTEXT_CHARS)), "\n", -1)
    after = F.substring_index(F.left(after, F.lit(CONTEXT_CHARS)), "\n", 1)
    length = F.greatest(F.length(value), F.lit(1))
    alphabets = (string.ascii_lowercase, string.digits)
    ascending = "|".join(
        f"{a}(?={b})" for alphabet in alphabets for a, b in pairwise(alphabet)
    )
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    feature_columns = [
        length,
        match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_rate(r"[^\W_](?=[\W_])|[\W_](?=[^\W_])"),
        match_rate(r"(.)(?=\1)"),
        match_rate(f"(?i){ascending}"),
        match_rate(r"\d"),
        1 - F.length(F.regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        value.rlike(r"^[\p{XDigit}-]+$"),
        value.rlike(f"^(?:{'|'.join(TOKEN_PREFIXES)}|-----BEGIN)"),
        *(
            path.rlike(f"(?i){pattern}")
            for pattern in (EXAMPLE_PATHS, SETTINGS_PATHS, LOCK_PATHS)
        ),
        before.rlike(
            rf"(?i)(?:{CREDENTIAL_WORDS}|bearer|basic)[\w-]*\W*$|{_URL_USER}$"
        ),
        before.rlike(rf"(?i)(?:{DIGEST_WORDS})\w*\W*$"),
        before.rlike(r"[:=>]\s*[\"']?$"),
        F.concat_ws(" ", before, after).rlike(f"(?i){EXAMPLE_WORDS}"),
    ]
    return F.array(*(feature.cast("double") for feature in feature_columns))
