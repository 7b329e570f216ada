"""Keyed surrogates for PII that preserve its entity type, format, script and gender."""

import hashlib
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.llm.frames import constant, interleave, let, choose_by_hash
from cohortwise.llm.pii_patterns import (
    CALLING_CODE,
    FEMALE_NAMES,
    MALE_NAMES,
    STREET_PARTICLES,
    STREET_WORDS,
    has_layout_separators,
)

# The first and last character of a contiguous range of basic letters in each script.
LETTERS = {
    "Latin": "az",
    "Greek": "αρ",
    "Cyrillic": "ащ",
    "Hebrew": "אי",
    "Arabic": "تغ",
    "Devanagari": "कन",
    "Hiragana": "かも",
    "Katakana": "カモ",
    "Hangul": "가갛",
    "Han": "一乙",
}
# Syllables for synthetic names, by script: prefixes, middle syllables and suffixes per name type.
NAME_PARTS = {
    "Cyrillic": {
        "first": "бел вер гал дан зар ким лар мир нел рад сав тих",
        "middle": "ав ел ен им ин ол ор ос ук яр",
        "female given": "ина ана ея ита",
        "male given": "ий ислав имир ан",
        "female family": "ова ева ская",
        "family": "ов ев ский",
    },
    "Greek": {
        "first": "αλκ βαρ γαλ δαμ ζαφ θαλ καλ λαμπ μελ νικ παρ στεφ",
        "middle": "αλ αν ελ ερ ιδ ικ ολ ον οπ υρ",
        "female given": "ίνα ία ώνη ούλα",
        "male given": "ίνος ίας ώνης έας",
        "female family": "άκη ίδου οπούλου",
        "family": "άκης ίδης όπουλος",
    },
    "Latin": {
        "first": "al bel bran cal cor dar del el fer gal hal jul kel lor mar nor ros sel tam val",
        "middle": "ad al am an ar av el em en er id il im in ir is ol on or ul",
        "female given": "ina ella etta issa ia ena ita ora",
        "male given": "ino bert mund ius ard io win ander",
        "female family": "ova ska",
        "family": "son ton ley man ford wood ez ini berg well",
    },
}
# Suffixes specific to female surnames.
FEMALE_SURNAME_SUFFIX = "(?:ova|ová|ska|[ая]|[αάηή]|ο[υύ])$"
# After this many collisions, each retry adds a digit to the surrogate until it is unique.
FORMAT_PRESERVING_ATTEMPTS = 8


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, inner_hash), 256)


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _random_string(choices: str | list[str], count: Column, seed: Column) -> Column:
    seeds = F.array_repeat(seed, count.cast("int"))
    return F.array_join(
        F.transform(seeds, lambda s, i: choose_by_hash(choices, F.xxhash64(i, s))), ""
    )


def _randomise_characters(
    text: Column, seed: Column, alphabets: dict[str, str]
) -> Column:
    """Replace each character matching a pattern with a random one from that pattern's alphabet."""

    def replace_character(character: Column, index: Column) -> Column:
        char_seed = F.xxhash64(seed, index)
        cases = (
            F.when(character.rlike(p), choose_by_hash(alphabet, char_seed))
            for p, alphabet in alphabets.items()
        )
        return F.coalesce(*cases, character)

    return F.array_join(F.transform(_split_characters(text), replace_character), "")


def _email_surrogate(value: Column, seed: Column, key: bytes) -> Column:
    """Generate an email address with the same top-level domain.

    Addresses that share a domain map to the same surrogate domain.
    """
    alphabets = {
        rf"\p{{Is{script}}}": "".join(map(chr, range(ord(first), ord(last) + 1)))
        for script, (first, last) in LETTERS.items()
    } | {r"\p{L}": string.ascii_lowercase, r"\p{N}": string.digits}
    local_part, domain, tld = (
        F.regexp_extract(value, r"(.*)(@.*)(\..*)", group) for group in (1, 2, 3)
    )
    parts = F.zip_with(
        F.array(local_part, domain),
        F.array(seed, hmac_sha256(key, domain)),
        lambda text, part_seed: _randomise_characters(text, part_seed, alphabets),
    )
    return F.concat(F.array_join(parts, ""), tld)


def _card_surrogate(value: Column, seed: Column) -> Column:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""

    def with_check_digit(payload: Column) -> Column:
        digits = _split_characters(F.reverse(payload)).cast("array<int>")
        terms = F.transform(
            digits, lambda d, i: F.when((i % 2 == 0) & (d < 9), d * 2 % 9).otherwise(d)
        )
        total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    middle = _random_string(string.digits, F.length(value) - 2, seed)
    return let(F.concat(F.substring(value, 1, 1), middle), with_check_digit)


def _iban_surrogate(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = F.substring(value, 1, 2)

    def with_check_digits(account: Column) -> Column:
        characters = _split_characters(F.concat(account, country, F.lit("00")))
        numbers = F.transform(characters, lambda char: F.conv(char, 36, 10).cast("int"))
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    alphabets = {r"\d": string.digits, "[A-Z]": string.ascii_uppercase}
    return let(
        _randomise_characters(F.substr(value, F.lit(5)), seed, alphabets),
        with_check_digits,
    )


def _street_tokens(address: Column) -> Column:
    return F.regexp_extract_all(address, F.lit(r"\d+|[\p{L}\p{M}']+|."), 0)


def _street_surrogate(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate a synthetic street address with the same street type and house number length."""
    preserved_pattern = "|".join(
        [".", STREET_PARTICLES, *STREET_WORDS.values()]
    ).lower()
    first, middle = (NAME_PARTS["Latin"][part].split() for part in ("first", "middle"))

    def replace_token(token: Column, index: Column) -> Column:
        token_seed = F.xxhash64(seed, index)
        house_number = F.concat(
            choose_by_hash("123456789", token_seed),
            _random_string(string.digits, F.length(token) - 1, token_seed),
        )
        suffix = F.regexp_extract(token, f"(?:{STREET_WORDS['German']})$", 0)
        return (
            F.when(token.rlike(r"^\d"), house_number)
            .when(token.rlike(f"^(?:{preserved_pattern})$"), token)
            .otherwise(
                F.concat(
                    choose_by_hash(first, token_seed),
                    _random_string(middle, attempt + 1, token_seed),
                    suffix,
                )
            )
        )

    return F.array_join(F.transform(_street_tokens(value), replace_token), "")


def _name_surrogate(
    value: Column, seed: Column, attempt: Column, gender: Column
) -> Column:
    """Generate a name with the same script, type (given or family) and gender.

    Each retry adds a syllable.
    """

    def is_in(names: list[str]) -> Column:
        return F.array_contains(
            constant([name.lower() for name in names], "array<string>"), value
        )

    def build_name(parts: dict[str, str], name_type: Column) -> Column:
        parts = {name: choices.split() for name, choices in parts.items()}
        suffixes = constant(parts, "map<string,array<string>>")[name_type]
        return F.concat(
            choose_by_hash(parts["first"], F.xxhash64(seed, F.lit("first"))),
            _random_string(parts["middle"], attempt + 1, seed),
            suffixes[F.pmod(F.xxhash64(seed, F.lit("last")), F.size(suffixes))],
        )

    def build_name_in_script(name_type: Column) -> Column:
        cases = [
            F.when(value.rlike(rf"^\p{{Is{script}}}"), build_name(parts, name_type))
            for script, parts in NAME_PARTS.items()
            if script != "Latin"
        ]
        return F.coalesce(*cases, build_name(NAME_PARTS["Latin"], name_type))

    name_type = (
        F.when(is_in(FEMALE_NAMES), "female given")
        .when(is_in(MALE_NAMES), "male given")
        .when(gender > 0, "female given")
        .when(gender < 0, "male given")
        .when(value.rlike(FEMALE_SURNAME_SUFFIX), "female family")
        .otherwise("family")
    )
    return let(name_type, build_name_in_script)


def generate_surrogate(
    key: bytes, kind: Column, value: Column, attempt: Column, gender: Column | int = 0
) -> Column:
    """Generate an entity's surrogate for this attempt, in the form `normalise_entity` returns.

    For a name in neither name list, a ``gender`` of 1 marks it as a female given name and -1 as a
    male given name.
    """

    def generate_from_seed(seed: Column) -> Column:
        octets = [F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254)) + 1 for i in range(4)]
        extra_digits = _random_string(
            string.digits, attempt - (FORMAT_PRESERVING_ATTEMPTS - 1), F.reverse(seed)
        )
        digits = F.concat(
            choose_by_hash("2345678", F.xxhash64(seed)),
            _random_string(string.digits, F.length(value) - 1, seed),
        )
        number = (
            F.when(kind == "card", _card_surrogate(value, seed))
            .when(kind == "iban", _iban_surrogate(value, seed))
            .when(kind == "ipv4", F.concat_ws(".", *octets))
            .when(
                kind == "ipv6",
                _randomise_characters(value, seed, {r"\w": "0123456789abcdef"}),
            )
            .otherwise(digits)
        )
        return (
            F.when(kind == "name", _name_surrogate(value, seed, attempt, F.lit(gender)))
            .when(kind == "street", _street_surrogate(value, seed, attempt))
            .when(
                kind == "email",
                F.concat(extra_digits, _email_surrogate(value, seed, key)),
            )
            .otherwise(F.concat(number, extra_digits))
        )

    return let(
        hmac_sha256(key, F.concat_ws("\n", kind, value, attempt)), generate_from_seed
    )


def apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the original mention's calling code, separators and letter case to the surrogate."""
    separators = F.split(F.regexp_replace(mention, CALLING_CODE, ""), r"[A-Z\d]")
    calling_code = F.regexp_extract(mention, CALLING_CODE, 0)
    case_matched = F.zip_with(
        _split_characters(surrogate),
        _split_characters(mention),
        lambda new, old: F.when(old.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new),
    )
    capitalised = F.zip_with(
        _street_tokens(surrogate),
        _street_tokens(mention),
        lambda new, old: F.when(old.rlike(r"^\p{Lu}"), F.initcap(new)).otherwise(new),
    )
    return (
        F.when(
            has_layout_separators(kind),
            F.concat(
                calling_code, interleave(separators, _split_characters(surrogate))
            ),
        )
        .when(kind == "street", F.array_join(capitalised, ""))
        .when((kind == "name") & (mention == F.upper(mention)), F.upper(surrogate))
        .when(kind == "name", F.initcap(surrogate))
        .otherwise(F.array_join(case_matched, ""))
    )
