"""Regular expressions and column functions to detect, classify and normalise PII mentions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.llm.frames import let

# Common given names that are not also everyday words, in Latin, Cyrillic and Greek script.
FEMALE_NAMES = """
    Alice Amanda Anna Barbara Carmen Catherine Charlotte Claire Claudia Elena Elizabeth Emily Emma
    Fatima Hannah Helen Isabel Isabelle Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía
    Margaret Maria Marie Mary María Michelle Monika Nancy Nathalie Olivia Patricia Priya Sabine
    Sandra Sarah Sofia Sophie Susan Ursula
    Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
    Αικατερίνη Βασιλική Ελένη Μαρία Σοφία
""".split()
MALE_NAMES = """
    Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel
    David Edward Francisco François George Hans Jacques James Javier John Joseph José Juan Jürgen
    Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Paul Peter Philippe Richard
    Robert Stefan Steven Thomas William Wolfgang
    Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей
    Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος
""".split()
# Honorifics that precede a name.
FEMALE_TITLES = "Mrs Ms Frau Mme Mlle Señora госпожа κυρία".split()
MALE_TITLES = "Mr Herr Señor господин κύριος".split()
TITLES = [*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof"]
# Street types by language, and the particles that may follow them.
STREET_WORDS = {
    "English": "Street|Avenue|Road|Lane|Drive|Boulevard|Ave|Blvd|Rd",
    "French": "rue|avenue|boulevard|impasse|quai",
    "German": "straße|strasse|gasse|allee|platz|weg",
    "Spanish": "Calle|Avenida|Paseo|Plaza",
}
STREET_PARTICLES = "de|del|des|du|la|las|le|los"
# Supported IBAN country codes.
IBAN_COUNTRIES = (
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE TR UA".split()
)

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NAME_WORD = r"(?:Mc|Mac|O')?\p{Lu}\p{Ll}{1,30}+"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
_GIVEN_NAME = f"(?:{'|'.join(FEMALE_NAMES + MALE_NAMES)})"
_FULL_NAME = (
    rf"(?=[\p{{Lu}}гκ]\p{{Ll}}{{1,30}}+(?:\.? |-)\p{{Lu}}){_START}"
    rf"(?:(?:{_TITLE}){{1,3}}|{_GIVEN_NAME}[ -]){_NAME_WORD}(?:[ -]{_NAME_WORD}){{0,2}}{_END}"
)
_EMAIL = (
    r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,254}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+"
)
# Patterns for the mostly numeric entity types, in order of precedence.
_NUMBERS = {
    "iban": rf"(?:{'|'.join(IBAN_COUNTRIES)})\d\d(?: ?[A-Z\d]{{4}}){{3,7}}(?: ?\d{{1,3}})?",
    "ipv6": r"(?:\p{XDigit}{1,4}+:){7}\p{XDigit}{1,4}"
    r"|(?:[23]\p{XDigit}{3}|(?i:fe80))(?::\p{XDigit}{1,4}+){0,5}:(?::\p{XDigit}{1,4}+){1,6}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"(?<!\d\.)(?:\d{16}|\d{4}(?:-\d{4}){3}|[3-6]\d{3}(?: \d{4}){3}"
    r"|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    "ssn": r"\d{3}-\d\d-\d{4}(?!-\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?|\d{3}[.-]\d{3}[.-])\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\d){7,11}",
}
_NUMBER = rf"(?=[\d+(]|[A-Z]{{2}}\d|\p{{XDigit}}{{1,4}}+:){_START}(?:{'|'.join(_NUMBERS.values())})"
# A house number must not match the start of a longer number, such as an IP address or card number.
_HOUSE_NUMBER = r"[1-9]\d{0,4}+(?![ .-]\d)[A-Za-z]?"
_STREET_NAME = rf"(?: (?:{STREET_PARTICLES})){{0,2}}(?:[ -]{_NAME_WORD}){{1,3}}"
_ADDRESS_FORMS = (
    rf"{_HOUSE_NUMBER}(?: {_NAME_WORD}){{1,3}} (?:{STREET_WORDS['English']})",
    rf"{_HOUSE_NUMBER},? (?i:{STREET_WORDS['French']}){_STREET_NAME}",
    rf"\p{{Lu}}\p{{Ll}}{{4,40}}+(?<={STREET_WORDS['German']}) {_HOUSE_NUMBER}",
    rf"(?:{STREET_WORDS['Spanish']}){_STREET_NAME},? {_HOUSE_NUMBER}",
)
_ADDRESS = rf"(?=[\d\p{{Lu}}]){_START}(?:{'|'.join(_ADDRESS_FORMS)}){_END}"
_WITH_DIGITS = f"{_NUMBER}{_END}|{_ADDRESS}"
_STRUCTURED = f"{_START}{_EMAIL}|{_WITH_DIGITS}"
# Country calling code. It ends at a separator; without one, its first digit determines its length.
CALLING_CODE = r"^\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)"


def has_mentions(text: Column) -> Column:
    """Return whether `mention_pattern` matches anywhere in the text, or false for null text."""
    has_email = text.contains("@") & text.rlike(_START + _EMAIL)
    has_number = text.rlike(r"[\d:]") & text.rlike(_WITH_DIGITS)
    return F.coalesce(has_email | has_number | text.rlike(_FULL_NAME), F.lit(False))


def mention_pattern(text: Column) -> Column:
    """Build a per-row regular expression that matches all PII mentions in the text.

    A name is one to three capitalised words after a title or a known given name. Each name token
    is then matched anywhere in the text, so standalone surnames are detected, also in upper case.
    """
    without_addresses = F.regexp_replace(text, _ADDRESS, "\n")
    names = F.array_join(
        F.regexp_extract_all(without_addresses, F.lit(_FULL_NAME), 0), " "
    )
    without_titles = F.regexp_replace(names, _START + _TITLE, "")
    name_tokens = F.array_distinct(
        F.regexp_extract_all(without_titles, F.lit(_NAME_WORD), 0)
    )

    def build_pattern(tokens: Column) -> Column:
        joined = F.array_join(tokens, "|")
        pattern = F.format_string(
            rf"(?=\p{{Lu}}){_START}(?:%s|%s){_END}", joined, F.upper(joined)
        )
        return F.concat_ws("|", F.lit(_STRUCTURED), F.when(F.size(tokens) > 0, pattern))

    return let(name_tokens, build_pattern)


def gender_votes(gaps: Column, mentions: Column) -> Column:
    """Infer a gender vote for each mention from the surrounding text in ``gaps``.

    The first token of a multi-word name votes 1 after a female title and -1 after a male title.
    The last token of a name is not a given name, so it votes 0. The vote is null without evidence.
    """

    def infer_vote(_: Column, i: Column) -> Column:
        def follows_title(titles: list[str]) -> Column:
            title_pattern = rf"{_START}(?:{'|'.join(titles)})\.? (?:{_TITLE}){{0,2}}\z"
            return F.right(gaps[i], F.lit(40)).rlike(title_pattern)

        name_continues = (gaps[i + 1] == " ") & F.get(mentions, i + 1).rlike(
            f"^{_NAME_WORD}$"
        )
        title_vote = F.when(follows_title(FEMALE_TITLES), 1).when(
            follows_title(MALE_TITLES), -1
        )
        return F.when(name_continues, title_vote).when(
            (gaps[i] == " ") | follows_title(TITLES), 0
        )

    return F.transform(mentions, infer_vote)


def classify_mention(mention: Column) -> Column:
    """Return the entity type: email, iban, ipv6, ipv4, card, ssn, phone, street or name."""
    entity_type = F.when(mention.contains("@"), "email")
    for name, pattern in _NUMBERS.items():
        entity_type = entity_type.when(mention.rlike(f"^(?:{pattern})$"), name)
    return entity_type.when(mention.contains(" "), "street").otherwise("name")


def has_layout_separators(entity_type: Column) -> Column:
    """Return whether this entity type uses separators only for formatting."""
    return entity_type.isin("iban", "card", "ssn", "phone")


def normalise_entity(entity_type: Column, mention: Column) -> Column:
    """Return a mention's canonical form, ignoring case, formatting and calling code."""
    stripped = F.regexp_replace(mention, rf"{CALLING_CODE}|[^A-Z\d]", "")
    return F.when(has_layout_separators(entity_type), stripped).otherwise(
        F.lower(mention)
    )
