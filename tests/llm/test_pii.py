"""Test PII replacement with surrogates. All names, addresses and numbers here are synthetic."""

import hmac
import re

import pytest
from pyspark.sql import functions as F

from cohortwise.llm import pii, queries, surrogates
from cohortwise.runtime import create_literal_df
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    preserves_conflicting_columns,
    prose,
    with_conflicting_columns,
)

KEY = b"made-up key"
PII_FREE_TEXT = (
    "Version 1.2.3.4.5 of 2024-01-15 costs 3.1415926535897932. The Herr is @home 😀"
)
TEXTS = [
    "Anna Schmidt met Dr. Peter Schmidt. Later Anna wrote to Ms Schmidt, not to Annabel.",
    "Ольга Иванова и Иван Петров",
    "Ελένη Παππά και Γεώργιος Παππάς",
    "😀 Write to Jo.Doe7@mail.example.org, jo.doe7@mail.example.org or иван@mail.example.org.",
    "Call +1 (202) 555-0143, 202.555.0143 or +44 20 7946 0958!",
    "Cards 4111 1111 1111 1111 and 4111111111111111; SSN 000-12-3456",
    "Hosts 192.0.2.1 and 2001:0DB8:0:0:0:0:0:1; account GB82 WEST 1234 5698 7654 32.",
    prose(1, 30_000) + " 192.0.2.1 " + "a" * 50_000,
    "192.0.2.1\n" * 3000,
    PII_FREE_TEXT,
    "",
    None,
]


def get_entity_texts(row) -> list[str]:
    return [
        row.text[entity.start : entity.start + entity.length] for entity in row.entities
    ]


def get_name_suffixes(script: str, role: str) -> tuple[str, ...]:
    return tuple(surrogates.NAME_PARTS[script][role].split())


@pytest.fixture(scope="module")
def replaced(spark):
    rows = [*enumerate(TEXTS), (None, TEXTS[0]), (None, TEXTS[0])]
    docs_df = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "1 AS entities")
    )
    result_df = pii.replace_personal_data(docs_df, KEY)
    assert_native_plan(result_df)
    assert result_df.columns == docs_df.columns
    return result_df.orderBy(F.asc_nulls_last("doc_id")).collect()


def test_preserves_all_rows_and_leaves_pii_free_text_unchanged(replaced):
    assert len(replaced) == len(TEXTS) + 2 and preserves_conflicting_columns(replaced)
    assert [(row.text, row.entities) for row in replaced[9:12]] == [
        (t, []) for t in TEXTS[9:]
    ]
    assert replaced[0].text == replaced[-1].text == replaced[-2].text


def test_names_preserve_coreference_gender_and_script(replaced):
    anna, surname, peter, *later_mentions = get_entity_texts(replaced[0])
    assert (
        later_mentions == [surname, anna, surname] and len({anna, surname, peter}) == 3
    )
    expected = f"{anna} {surname} met Dr. {peter} {surname}. Later {anna} wrote to Ms {surname}"
    assert replaced[0].text == expected + ", not to Annabel."
    assert anna.endswith(get_name_suffixes("Latin", "female given")) and anna.istitle()
    assert peter.endswith(get_name_suffixes("Latin", "male given"))
    roles = ["female given", "female family", "male given", "family"]
    for row, script in ((replaced[1], "Cyrillic"), (replaced[2], "Greek")):
        for name, role in zip(get_entity_texts(row), roles, strict=True):
            assert name.endswith(get_name_suffixes(script, role)) and name.istitle()


def test_emails_preserve_format_case_and_shared_domain(replaced):
    mixed_case, lowercase, cyrillic = get_entity_texts(replaced[3])
    assert re.fullmatch(
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.org", mixed_case
    )
    assert mixed_case.lower() == lowercase and "example" not in lowercase
    assert re.fullmatch("[а-я]{4}@" + lowercase.partition("@")[2], cyrillic)


def test_numbers_preserve_format_and_valid_check_digits(replaced):
    us_phone, dotted_phone, uk_phone = get_entity_texts(replaced[4])
    assert (
        us_phone == "+1 ({}) {}-{}".format(*dotted_phone.split("."))
        and dotted_phone != "202.555.0143"
    )
    assert re.fullmatch(r"\+44 \d\d \d{4} \d{4}", uk_phone)
    spaced_card, card, ssn = get_entity_texts(replaced[5])
    luhn_digits = [
        sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(card)
    ]
    assert (
        spaced_card.split() == re.findall("....", card)
        and card[0] == "4"
        and sum(luhn_digits) % 10 == 0
    )
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", ssn)
    _, ipv6, iban = get_entity_texts(replaced[6])
    assert [entity.kind for entity in replaced[6].entities] == ["ipv4", "ipv6", "iban"]
    assert re.fullmatch(r"(\w{4}:){2}(\w:){5}\w", ipv6) and re.match(
        r"GB\d\d [A-Z]{4} ", iban
    )
    assert (
        int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97 == 1
    )


def test_long_texts_are_fully_scanned_with_consistent_surrogates(replaced):
    surrogate_ip = get_entity_texts(replaced[6])[0]
    assert surrogate_ip != "192.0.2.1" and all(
        0 < int(octet) < 255 for octet in surrogate_ip.split(".")
    )
    for doc_id in (7, 8):
        assert replaced[doc_id].text == TEXTS[doc_id].replace("192.0.2.1", surrogate_ip)
    assert get_entity_texts(replaced[8]) == [surrogate_ip] * 3000


def test_retries_collisions_until_surrogates_are_unique_and_disjoint_from_originals(
    spark,
):
    values = [str(number) for number in range(200, 260)]
    rows = [("phone", value) for value in values]
    entities_df = create_literal_df(spark, rows, "kind string, value string")
    first_attempt_df = entities_df.select(
        surrogates.generate_surrogate(
            KEY, entities_df.kind, entities_df.value, F.lit(0)
        )
    )
    assert len({row[0] for row in first_attempt_df.collect()} - set(values)) < len(
        values
    )
    assigned = pii.assign_surrogates(entities_df, KEY).collect()
    assert sorted(row.value for row in assigned) == values
    assert len({row.surrogate for row in assigned} - set(values)) == len(values)


@pytest.mark.parametrize("key", [KEY, KEY * 9])
def test_hmac_sha256_matches_stdlib(spark, key):
    (digest,) = spark.range(1).select(surrogates.hmac_sha256(key, F.lit("é"))).first()
    assert digest == hmac.new(key, "é".encode(), "sha256").hexdigest()


def test_empty_input_returns_no_rows(spark):
    assert pii.replace_personal_data(documents(spark, []), KEY).isEmpty()


def test_query_replaces_all_pii_and_nothing_else(spark, tables):
    original_texts = dict(
        queries.read_table(spark, tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    pattern = r"[\w.]+@[\w.]+\w|\(\d{3}\)\S* \d{3}-\d{4}|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    result = queries.personal_data_surrogates(spark, tables).collect()
    assert len(result) == len(original_texts) and any(row.n_entities for row in result)
    for row in result:
        pii_values = re.findall(pattern, original_texts[row.doc_id])
        assert row.n_entities == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_values or row.text == original_texts[row.doc_id]


@pytest.fixture(scope="module")
def by_topic(spark):
    texts = {
        "streets": "At 221B Paul Baker Street, 12 rue de la Paix, Lindenstraße 5a, Calle Mayor, 7. "
        "Street parties are at 221b Paul Baker Street.",
        "numbers after streets": "Holzweg 192.0.2.7 and Holzweg 4111 1111 1111 1111, 2001:db8::7",
        "titles": "Mrs Zelda Quill and Herr Dr. Ottokar Quill. Signed: ZELDA QUILL, Mr Quill ",
        "outvoted": "Mrs Quill Brook wrote to Dr. Zelda Brook.",
        "clean": "In 2024 the Road ahead, 12 Angry Men, a Holzweg, face::add and 12:30:45",
    }
    result_df = pii.replace_personal_data(
        documents(spark, enumerate(texts.values())), KEY
    )
    rows = dict(zip(texts, result_df.orderBy("doc_id").collect(), strict=True))
    assert (rows["clean"].text, rows["clean"].entities) == (texts["clean"], [])
    return rows


def test_street_addresses_preserve_language_and_format(by_topic):
    english, french, german, spanish, english_repeat = get_entity_texts(
        by_topic["streets"]
    )
    assert re.fullmatch(r"[1-9]\d\dB [A-Z][a-z]+ [A-Z][a-z]+ Street", english)
    assert re.fullmatch(r"[1-9]\d rue de la [A-Z][a-z]+", french)
    assert re.fullmatch(r"[A-Z][a-z]+straße [1-9]a", german)
    assert re.fullmatch(r"Calle [A-Z][a-z]+, [1-9]", spanish)
    assert english_repeat == english.replace("B ", "b ", 1)
    assert not re.search("Paul|Baker|Paix|Linden|Mayor", by_topic["streets"].text)
    assert ". Street parties" in by_topic["streets"].text


def test_street_pattern_does_not_consume_following_ip_or_card_number(by_topic):
    row = by_topic["numbers after streets"]
    assert [entity.kind for entity in row.entities] == ["ipv4", "card", "ipv6"]
    assert re.fullmatch(r"\w{4}:\w{3}::\w", get_entity_texts(row)[2])


def test_infers_gender_of_unknown_names_from_titles_across_documents(by_topic):
    zelda, quill, ottokar, *later_mentions = get_entity_texts(by_topic["titles"])
    assert zelda.endswith(get_name_suffixes("Latin", "female given"))
    assert ottokar.endswith(get_name_suffixes("Latin", "male given"))
    assert quill.endswith(get_name_suffixes("Latin", "family"))
    assert later_mentions == [quill, zelda.upper(), quill.upper(), quill]
    assert get_entity_texts(by_topic["outvoted"])[::2] == [quill, zelda]
