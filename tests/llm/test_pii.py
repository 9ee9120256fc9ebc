"""Surrogates preserve entity type, format, gender and script, and map one-to-one to entities.

All names, addresses, numbers and keys are synthetic test data.
"""

import hmac
import ipaddress
import re

import pytest
from pyspark.sql.functions import lit, trim

from tests.helpers import assert_rows_equal
from tests.llm.helpers import frame, add_conflicting_columns
from tillmark.llm import queries
from tillmark.llm.entities import EntityType
from tillmark.llm.names import FEMALE, GIVEN_NAMES, MALE
from tillmark.llm.pii import hmac_sha256, replace_personal_data, assign_surrogates
from tillmark.llm.runtime import read_table

KEY = b"a key for the tests"

# Mentions are delimited by " | ".
PII_SAMPLES = {
    "email": "Jo.81@Mail7.example.com | jo.81@mail7.example.com | ира@почта.example | 😀 x@y.test.",
    "phone": "+1 (988) 555-0185 | 988-555-0185 | +44 20 7946 0958 | +7 (912) 555-01-85",
    "card": "4111 1111 1111 1111 | 4111111111111111 | 3782-822463-10005",
    "iban": "DE89 3704 0044 0532 0130 00 | DE89370400440532013000 | GB82WEST12345698765432",
    "ip": "192.0.2.17 | 198.51.100.4 | 192.0.2.17",
    "ipv6": "2001:db8::a0:1 | 2001:0DB8:0:0000:0:0:00A0:0001 | 2001:db8:a0::1 | [3fff::7]:443",
    "street": "221B Quince Street | 7 Old Mill Lane | 221B Quince Street | 222 Quince Street",
    "social": "000-12-3456",
    "latin": "Anna Berger | Ms. Berger | Anna | John F. Berger | Herr Dr. Quirin Moos | The End",
    "cyrillic": "Ольга Соколова | Иван Соколов | Ελένη Μαύρου",
    "elsewhere": "jo.81@mail7.example.com | Anna Berger",
    "clean": "Order 4111111111111112 of 2024-01-05, v1.2.3.4.5, 300.1.1.1, a@b, Apache License 2.0",
    "no_hosts": "2024:01:05 12:30:45, 2001:db8::/32, 2001::1::2, fe80::2001:1, std::vector",
    "no_homes": "The 2019 Wall Street Journal, 5 Main Streets, Abbey Road",
}


def shape(text: str) -> str:
    for pattern, placeholder in [
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
        ("[0-9]", "0"),
    ]:
        text = re.sub(pattern, placeholder, text)
    return text


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def pseudonymize_texts(spark, texts: dict, key: bytes = KEY) -> dict:
    docs = frame(spark, texts.items(), "name string, text string")
    return {row.name: row.text for row in replace_personal_data(docs, key).collect()}


@pytest.fixture(scope="module")
def new(spark) -> dict[str, list[str]]:
    return {
        name: text.split(" | ")
        for name, text in pseudonymize_texts(spark, PII_SAMPLES).items()
    }


@pytest.mark.parametrize(
    "kind", ["email", "phone", "card", "iban", "ipv6", "street", "social"]
)
def test_replaces_every_mention_and_preserves_format(new, kind):
    for original, surrogate in zip(
        PII_SAMPLES[kind].split(" | "), new[kind], strict=True
    ):
        assert surrogate != original and shape(surrogate) == shape(original)


def test_entity_variants_share_surrogate_across_documents(new):
    assert new["email"][0].lower() == new["email"][1] == new["elsewhere"][0]
    assert digits(new["phone"][0]) == "1" + digits(new["phone"][1])
    assert digits(new["card"][0]) == new["card"][1]
    assert new["iban"][0].replace(" ", "") == new["iban"][1]
    assert new["ip"][0] == new["ip"][2] != new["ip"][1]
    assert new["street"][0] == new["street"][2] != new["street"][3]
    assert new["latin"][0] == new["elsewhere"][1]


def test_compressed_and_expanded_ipv6_map_to_same_global_address(new):
    compressed, expanded, other = map(ipaddress.IPv6Address, new["ipv6"][:3])
    assert compressed == expanded != other
    assert compressed in ipaddress.IPv6Network("2000::/3") and new["ipv6"][3].endswith(
        "]:443"
    )


def test_surrogates_are_valid_for_entity_type(new):
    for card in map(digits, new["card"]):
        luhn_terms = (
            sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(card))
        )
        assert sum(luhn_terms) % 10 == 0 and card[:2] in ("41", "37")
    for iban in new["iban"][1:]:
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(
        ipaddress.IPv4Address(ip) and ip not in PII_SAMPLES["ip"] for ip in new["ip"]
    )
    assert new["phone"][2].startswith("+44 ") and new["email"][1].endswith(".com")
    assert new["street"][0].endswith(" Street") and new["street"][1].endswith(" Lane")


def test_names_preserve_gender_script_and_shared_surnames(new):
    full_name, titled, given_only, male_name, unlisted, non_name = new["latin"]
    given, surname = full_name.split()
    assert given in GIVEN_NAMES[FEMALE] and given != "Anna" and surname != "Berger"
    assert (titled, given_only, non_name) == (
        f"Ms. {surname}",
        given,
        "The End",
    ) and full_name.isascii()
    assert male_name.split()[0] in GIVEN_NAMES[MALE] and male_name.endswith(
        f" F. {surname}"
    )
    assert re.fullmatch(
        r"Herr Dr\. (?!Quirin)[A-Z][a-z]+ (?!Moos)[A-Z][a-z]+", unlisted
    )

    female_name, male_name, greek_name = (name.split() for name in new["cyrillic"])
    assert (
        female_name[0][-1] in "ая"
        and female_name[1] == male_name[1] + "а" != "Соколова"
    )
    assert all(re.fullmatch("[А-Я][а-яё]+", word) for word in female_name + male_name)
    assert all(re.fullmatch("[Α-Ω][ά-ώ]+", word) for word in greek_name)


@pytest.mark.parametrize("name", ["clean", "no_hosts", "no_homes"])
def test_pii_lookalikes_are_unchanged(new, name):
    assert new[name] == [PII_SAMPLES[name]]


def test_surrogates_are_deterministic_per_key(spark, new):
    same, other = (
        pseudonymize_texts(spark, {"ip": PII_SAMPLES["ip"]}, key)["ip"]
        for key in (KEY, b"another")
    )
    assert same == " | ".join(new["ip"]) != other


@pytest.mark.parametrize("key", [KEY, KEY * 9])
def test_hmac_sha256_matches_stdlib(spark, key):
    digest = spark.range(1).select(hmac_sha256(lit("Ёж"), key)).first()[0]
    assert digest == hmac.new(key, "Ёж".encode(), "sha256").hexdigest()


def test_surrogates_stay_unique_when_value_space_is_exhausted(spark):
    pin_type = EntityType("pin", trim, lambda _, rng: rng.digits(2), lambda _, pin: pin)
    originals = [f"{n:02d}" for n in range(60)]
    entities = frame(
        spark, [("pin", pin) for pin in originals], "kind string, identity string"
    )
    surrogates = [
        row.surrogate for row in assign_surrogates(entities, KEY, [pin_type]).collect()
    ]
    assert (
        len({*surrogates, *originals}) == 120
        and sum(len(pin) == 2 for pin in surrogates) > 30
    )


def test_handles_edge_case_rows(spark, assert_native):
    long_text = "Word 192.0.2.1 " * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, "plain"),
        *[(None, "192.0.2.1")] * 2,
        (4, long_text),
    ]
    docs = add_conflicting_columns(
        frame(spark, rows), "row", "doc", "kind", "n_replaced"
    )
    actual = replace_personal_data(docs, KEY)
    assert_native(actual)
    assert actual.columns == docs.columns
    actual = [tuple(row) for row in actual.drop("doc", "kind").collect()]
    ip = next(row[1] for row in actual if row[0] is None)
    expected = [(*row, "clash", 0) for row in rows[:3]] + [(None, ip, "clash", 1)] * 2
    assert_rows_equal(actual, [*expected, (4, f"Word {ip} " * 20_000, "clash", 20_000)])


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(frame(spark, []), KEY).count() == 0


def test_replaces_only_pii_in_sample_data(spark, sample):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\.\w+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    originals = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    actual = queries.pii_surrogates(spark, sample).collect()
    assert len(actual) == len(originals) and sum(row.n_replaced for row in actual) > 50
    for row in actual:
        assert pii_pattern.split(row.text) == pii_pattern.split(originals[row.doc_id])
        unchanged = set(pii_pattern.findall(row.text)) & set(
            pii_pattern.findall(originals[row.doc_id])
        )
        assert all(value.isdigit() for value in unchanged)
