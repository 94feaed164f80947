"""All names, addresses, numbers and keys in this file are synthetic test data."""

import ipaddress
import re
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import documents, generate_text, with_conflicting_columns
from txrisk.llm import queries
from txrisk.llm.personal_data import (
    GIVEN_NAMES,
    PiiDetector,
    iban_remainder,
    generate_surrogate,
    luhn_remainder,
    apply_original_format,
)
from txrisk.llm.surrogates import birthday_swaps, replace_personal_data

KEY = b"a key for tests"
FRAGMENTS = (
    "Mr. |John |İß|Ⅷ²|語|Ա|a@b.cd|_|.|-| |+49|(555) |555-0142|1.2.3|4111|٣".split("|")
)
FRAGMENTS += "fe80:|:a|:0|:0Db8|030 |12 Baker |Street|王|先生|السيد |أحمد ".split("|")
FRAGMENTS += (
    "born |1984-03-17|3/7/2001|o'| [at] |(dot)|Tel |Calle |JOHN |12 rue ".split("|")
)
TEXTS = [
    "Mary Smith met Dr. Smith and John Miller-Jones. Mary left; Miller stayed.",
    "Ольга Иванова и Сергей Иванов",
    "Write to Jo.Doe42@mail.example.com or call +1 (555) 555-0142 from 192.0.2.17.",
    "JO.DOE42@MAIL.EXAMPLE.COM, 555-555-0142, Mr. Smith",
    "Card 4111 1111 1111 1111, account DE89 3704 0044 0532 0130 00, number 078-05-1120",
    "Γεώργιος Παπαδόπουλος",
    "Version 4.0 of 2024-05-17 costs 1,234.50; see section 3.2.1.",
    "",
    None,
    generate_text(1, 100_000) + " 192.0.2.17",
    "2001:db8::8a2e:370:7334 is 2001:0DB8:0:0:0:8A2E:0370:7334.",
    "00:00:5E:00:53:AF is 00-00-5e-00-53-af",
    "Ring 020 7946 0958 or +44 20 7946 0958 at 221 Old Baker Street.",
    "قال السيد أحمد منصور إن السيدة فاطمة منصور هنا",
    "王伟先生和王女士, 田中さん",
    "ann@example.org, bob@example.org, ann@elsewhere.example",
    "Born on 1984-03-17, DOB: 03/17/1984, geboren am 17.03.1984, born March 17, 1984.",
    "Tel: 5555550142, SSN 078 05 1120, passport no. X1234567",
    "Musterstraße 12; 12 rue de la Fiction; Calle Falsa, 123",
    "pat.o'neil@example.org or pat.o'neil [at] example [dot] org",
    "My name is Priya Raman. Ask Mr. Marco Raman or MARY SMITH TODAY.",
]


@pytest.fixture(scope="module")
def rewritten(spark):
    docs = documents(spark, [*TEXTS, TEXTS[0]], [*range(len(TEXTS)), None])
    docs = with_conflicting_columns(docs.union(docs.filter("doc_id = 2")))
    result = replace_personal_data(docs, KEY)
    assert sorted(result.columns) == sorted(docs.columns)
    rows = result.collect()
    assert (
        len(rows) == len(TEXTS) + 2
        and len({(r.doc_id, r.text) for r in rows}) == len(TEXTS) + 1
    )
    return {row.doc_id: row for row in rows}


def surrogates(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.replaced]


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def test_names_preserve_gender_and_coreference(rewritten):
    mary, smith, dr_smith, john, miller, jones, mary_again, miller_again = surrogates(
        rewritten[0]
    )
    assert (
        mary == mary_again != "Mary" and mary in GIVEN_NAMES["latin", "female"].split()
    )
    assert john != "John" and john in GIVEN_NAMES["latin", "male"].split()
    assert smith == dr_smith == surrogates(rewritten[3])[2] and miller == miller_again
    assert len({smith, miller, jones, "Smith", "Miller", "Jones"}) == 6
    assert rewritten[None].text == rewritten[0].text


def test_names_preserve_script_and_gendered_suffixes(rewritten):
    female, female_surname, _, male, male_surname = rewritten[1].text.split()
    assert (
        female in GIVEN_NAMES["cyrillic", "female"]
        and male in GIVEN_NAMES["cyrillic", "male"]
    )
    assert re.fullmatch("[А-Я][а-я]{3}ов", male_surname) and male_surname != "Иванов"
    assert female_surname == male_surname + "а"
    given_name, surname = rewritten[5].text.split()
    assert given_name in GIVEN_NAMES["greek", "male"] and re.fullmatch(
        "[Α-Ω][α-ω]{9}ος", surname
    )


@pytest.mark.parametrize("at", [2, 3, 4, 17])
def test_replaces_values_and_preserves_format(rewritten, at):
    assert shape(rewritten[at].text) == shape(TEXTS[at])
    assert len(rewritten[at].replaced) == 3
    assert not any(surrogate in TEXTS[at] for surrogate in surrogates(rewritten[at]))


def test_surrogates_are_consistent_across_formats_and_documents(rewritten):
    email, phone, address = surrogates(rewritten[2])
    uppercase_email, dashed_phone, _ = surrogates(rewritten[3])
    assert email.upper() == uppercase_email and email.endswith(".com")
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", dashed_phone)
    assert rewritten[9].text == TEXTS[9].replace("192.0.2.17", address)


def test_equivalent_network_addresses_share_a_surrogate(rewritten):
    short, long = surrogates(rewritten[10])
    assert re.fullmatch("2001:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}", short)
    assert re.fullmatch("2001:0[0-9A-F]{3}:0:0:0(:[0-9A-F]{4}){3}", long)
    assert (
        ipaddress.ip_address(short) == ipaddress.ip_address(long)
        and short not in TEXTS[10]
    )
    colon_mac, dashed_mac = surrogates(rewritten[11])
    assert (
        re.fullmatch("[0-9A-F]{2}(:[0-9A-F]{2}){5}", colon_mac)
        and colon_mac not in TEXTS[11]
    )
    assert dashed_mac == colon_mac.lower().replace(":", "-")


def test_replaces_national_phone_numbers_and_street_addresses(rewritten):
    national, international, street = surrogates(rewritten[12])
    assert shape(rewritten[12].text) == shape(TEXTS[12]) and rewritten[
        12
    ].text.endswith("Street.")
    assert (
        national == international
        and national not in TEXTS[12]
        and street not in TEXTS[12]
    )


def test_replaces_names_in_caseless_scripts(rewritten):
    male, male_surname, female, female_surname = surrogates(rewritten[13])
    assert (
        male in GIVEN_NAMES["arabic", "male"]
        and female in GIVEN_NAMES["arabic", "female"]
    )
    assert male_surname == female_surname and not {male, female, male_surname} & set(
        TEXTS[13].split()
    )
    assert all(unicodedata.name(char).startswith("ARABIC") for char in male_surname)
    surname, given_name, same_surname, other_surname = surrogates(rewritten[14])
    assert (
        rewritten[14].text
        == f"{surname}{given_name}先生和{surname}女士, {other_surname}さん"
    )
    assert surname == same_surname != "王" and other_surname != "田中"
    assert all(
        unicodedata.name(char).startswith("CJK")
        for char in surname + given_name + other_surname
    )


def test_emails_with_same_domain_share_a_surrogate_domain(rewritten):
    first, second, other = (
        address.partition("@")[2] for address in surrogates(rewritten[15])
    )
    assert (
        first == second and len({first, other, "example.org", "elsewhere.example"}) == 4
    )


def test_birth_date_surrogate_is_valid_and_consistent_across_formats(rewritten):
    iso, *other_formats = surrogates(rewritten[16])
    dob = date.fromisoformat(iso)
    assert iso != "1984-03-17" and dob.year // 10 == 198
    assert other_formats == [f"{dob:%m/%d/%Y}", f"{dob:%d.%m.%Y}", f"{dob:%B %d, %Y}"]
    assert apply_original_format("3/7/2001", "birth", "2004-01-02") == "1/2/2004"


def test_birth_date_mapping_is_a_permutation_without_fixed_points():
    mapping = birthday_swaps(KEY, 1980)
    assert len(mapping) == 3_653 and set(mapping.values()) == set(mapping)
    assert all(original != surrogate for original, surrogate in mapping.items())


def test_labelled_numbers_share_surrogates_with_standard_formats(rewritten):
    phone, ssn, _ = (re.sub(r"\D", "", value) for value in surrogates(rewritten[17]))
    assert phone == surrogates(rewritten[3])[1].replace("-", "")
    assert ssn == surrogates(rewritten[4])[2].replace("-", "")


def test_street_addresses_preserve_locale_format(rewritten):
    name, number = "[A-Z][a-z]+", "[1-9][0-9]+"
    pattern = (
        f"{name}straße {number}; {number} rue de la {name}; Calle {name}, {number}"
    )
    assert re.fullmatch(pattern, rewritten[18].text)
    assert not re.search("Muster|Fiction|Falsa", rewritten[18].text)


def test_obfuscated_email_preserves_format(rewritten):
    plain, obfuscated = surrogates(rewritten[19])
    assert shape(rewritten[19].text) == shape(TEXTS[19]) and not plain.startswith("pat")
    assert (
        obfuscated.replace(" [at] ", "@").replace(" [dot] ", ".") == plain != obfuscated
    )


def test_unlisted_names_preserve_suffix_and_entities_are_case_insensitive(rewritten):
    female, female_surname, male, male_surname, *uppercase_names = surrogates(
        rewritten[20]
    )
    assert female[-1] + male[-1] == "ao" and not {female, male, female_surname} & {
        "Priya",
        "Marco",
        "Raman",
    }
    assert female_surname == male_surname and rewritten[20].text.endswith(" TODAY.")
    assert uppercase_names == [name.upper() for name in surrogates(rewritten[0])[:2]]


def test_check_digits_stay_valid(rewritten):
    card, iban, _ = (value.replace(" ", "") for value in surrogates(rewritten[4]))
    assert (
        card[0] == "4"
        and luhn_remainder(card) == luhn_remainder("4111111111111111") == 0
    )
    assert iban[:2] == "DE" and iban_remainder(iban) == 1


@pytest.mark.parametrize("at", [6, 7, 8])
def test_text_without_pii_is_unchanged(rewritten, at):
    assert (rewritten[at].text, rewritten[at].replaced) == (TEXTS[at], [])


def test_retries_collisions_until_surrogates_are_unique_and_disjoint_from_originals(
    spark,
):
    originals = [".".join(f"{number:04d}") for number in range(0, 10_000, 16)]
    first_candidates = {
        generate_surrogate(KEY, f"ip:{address}", 0) for address in originals
    }
    assert len(first_candidates) < len(originals)
    docs = documents(
        spark, [" ".join(originals[offset::5]) for offset in (0, 1, 2, 3, 4, 0)]
    )
    texts = dict(replace_personal_data(docs, KEY).select("doc_id", "text").collect())
    generated = {address for text in texts.values() for address in text.split()}
    assert (
        len(generated) == len(originals)
        and generated.isdisjoint(originals)
        and texts[0] == texts[5]
    )


def test_surrogates_depend_on_key_and_lengthen_with_retries():
    assert generate_surrogate(KEY, "phone:5555550142", 0) != generate_surrogate(
        b"other", "phone:5555550142", 0
    )
    assert [
        len(generate_surrogate(KEY, "surname:li", attempt)) - 8 for attempt in (0, 4, 8)
    ] == [2, 3, 4]


@pytest.mark.parametrize(
    "text",
    [
        "1.2.3.4.5",
        "256.1.1.1",
        "x4111111111111111",
        "DE00123456789012",
        "RoseMary Lane",
        "@",
        "01.02.2024 12:30:45",
        "2024:12:30",
        "face::add:: 1",
        "3 lanes of Baker Street",
        "皆さん, 王国",
        "born 1984-02-30, born on 27 January 1756",
        "a hotel 5555550142 and passport CONTROL",
        "MS WORD",
    ],
)
def test_detector_avoids_false_positives(text):
    assert PiiDetector().mentions(text) == []


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("Prof. Dr. Zoltan Kovacs spoke", ["Zoltan", "Kovacs"]),
        (
            "Mary Ann O'Neil and Peter J. van Dijk",
            ["Mary", "Ann", "O'Neil", "Peter", "Dijk"],
        ),
        ("Mark my words, said Paul.", []),
    ],
)
def test_detects_each_name_token(text, names):
    assert [
        text[start:end] for start, end, _, _ in PiiDetector().mentions(text)
    ] == names


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    st.sampled_from([0, 5]),
)
def test_every_mention_gets_a_formatted_surrogate(text, attempt):
    for mention in PiiDetector().mentions(text):
        kind, _, value = generate_surrogate(KEY, mention.entity, attempt).partition(":")
        assert apply_original_format(
            text[mention.start : mention.end], kind, value
        ).encode()


def test_accepts_empty_table_and_rejects_empty_key(spark):
    assert (
        replace_personal_data(documents(spark, []).select("text"), KEY).collect() == []
    )
    with pytest.raises(ValueError, match="key"):
        replace_personal_data(documents(spark, []), b"")


def test_surrogate_texts_query_replaces_only_pii(spark, small_data):
    pii_pattern = re.compile(
        r"\S+@\S+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    texts = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    rows = queries.surrogate_texts(spark, small_data).collect()
    assert len(rows) == len(texts) and any(row.n_replaced for row in rows)
    for row in rows:
        values = pii_pattern.findall(texts[row.doc_id])
        assert row.n_replaced == len(values) and not any(
            value in row.text for value in values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", texts[row.doc_id])
