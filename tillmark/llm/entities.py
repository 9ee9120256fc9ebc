"""PII entity types and their rules for detection, normalization, surrogates and formatting.

Every rule is implemented as a Spark expression.
"""

import string
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    conv,
    format_string,
    initcap,
    left,
    length,
    lit,
    lower,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    right,
    sequence,
    split,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillmark.llm.expressions import case_when, interleave, let
from tillmark.llm.names import FEMININE_ENDING, SCRIPTS, SURNAME, Script

# After this many collisions, a format's values are nearly exhausted and longer surrogates are used.
MAX_FORMAT_PRESERVING_ATTEMPTS = 12


@dataclass(frozen=True)
class SurrogateRng:
    """Deterministic random generator for one attempt at generating an entity's surrogate."""

    seed: Column
    attempt: int

    def below(self, bound: int | Column, salt: int | Column) -> Column:
        """Return an integer in ``[0, bound)``. Each ``salt`` gives an independent value."""
        return pmod(xxhash64(self.seed, lit(salt)), lit(bound)).cast("int")

    def letter(self, alphabet: str | Column, salt: int | Column) -> Column:
        """Return a random character from ``alphabet``."""
        letters = lit(alphabet)
        return substring(letters, self.below(length(letters), salt) + 1, 1)

    def choice(self, options: Sequence[str], salt: int) -> Column:
        """Return a random word from ``options``."""
        return split(lit(" ".join(options)), " ")[self.below(len(options), salt)]

    def digits(self, count: int | Column) -> Column:
        """Return a string of ``count`` random digits. ``count`` must be at least 1."""
        salts = sequence(lit(1), lit(count))
        return array_join(transform(salts, lambda n: self.letter(string.digits, n)), "")


@dataclass(frozen=True)
class EntityType:
    """Detection and pseudonymization rules for one type of entity.

    ``identity`` normalizes a mention to the entity's canonical form. ``draw`` generates a surrogate
    in the same format, and ``write`` formats that surrogate to match the original mention.
    """

    name: str
    identity: Callable[[Column], Column]
    draw: Callable[[Column, SurrogateRng], Column]
    write: Callable[[Column, Column], Column]
    pattern: str = ""
    is_valid: Callable[[Column], Column] = lambda mention: lit(True)


def _extract_digits(mention: Column) -> Column:
    return regexp_replace(mention, r"\D", "")


def _apply_layout(mention: Column, symbols: Column, slot: str = r"\d") -> Column:
    """Replace the characters matching ``slot`` with ``symbols``, preserving punctuation."""
    return interleave(split(mention, slot), split(symbols, ""))


def _match_case(mention: Column, text: Column) -> Column:
    """Uppercase ``text`` at each position where ``mention`` is uppercase."""

    def copy_case(new_char: Column, old_char: Column) -> Column:
        return when(old_char != lower(old_char), upper(new_char)).otherwise(new_char)

    return array_join(zip_with(split(text, ""), split(mention, ""), copy_case), "")


def _contains_script(text: Column, script: Script) -> Column:
    return text.rlike(rf"\p{{Is{script.name}}}")


def _generate_email(address: Column, dice: SurrogateRng) -> Column:
    """Randomize letters and digits, preserving scripts, punctuation and the top-level domain."""

    def replace_char(char: Column, index: Column) -> Column:
        alphabet = case_when(
            [
                *(
                    (_contains_script(char, s), lit(s.consonants + s.vowels * 2))
                    for s in SCRIPTS[1:]
                ),
                (char.rlike(r"\p{L}"), lit(string.ascii_lowercase)),
                (char.rlike(r"\p{N}"), lit(string.digits)),
            ],
            char,
        )
        return let(alphabet, lambda letters: dice.letter(letters, index))

    body = split(regexp_replace(address, r"[^.]+$", ""), "")
    top_level_domain = substring_index(address, ".", -1)
    return concat(array_join(transform(body, replace_char), ""), top_level_domain)


def _extract_national_number(mention: Column) -> Column:
    """Return the last ten digits after any country code, which is not PII and is left unmasked."""
    return right(
        _extract_digits(regexp_replace(mention, r"^\+\d{1,3}(?=\D)|^\+\d", "")), lit(10)
    )


def _generate_phone(number: Column, dice: SurrogateRng) -> Column:
    """Generate a phone number whose area code and exchange do not start with 0 or 1."""
    digits = dice.digits(length(number))
    for position in (1, 4):
        digits = overlay(digits, dice.letter("23456789", -position), position)
    return digits


def _format_phone(mention: Column, number: Column) -> Column:
    prefix_length = length(_extract_digits(mention)) - length(
        _extract_national_number(mention)
    )
    return _apply_layout(
        mention, concat(left(_extract_digits(mention), prefix_length), number)
    )


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10


def _generate_card_number(number: Column, dice: SurrogateRng) -> Column:
    """Generate a Luhn-valid card number with the same length and two-digit network prefix."""

    def append_check_digit(payload: Column) -> Column:
        check_digit = (10 - _luhn_remainder(concat(payload, lit("0")))) % 10
        return concat(payload, check_digit.cast("string"))

    return let(
        concat(left(number, lit(2)), dice.digits(length(number) - 3)),
        append_check_digit,
    )


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rearranged = regexp_replace(iban, "^(.{4})(.*)", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_remainder)


def _remove_spaces(mention: Column) -> Column:
    return replace(mention, lit(" "))


def _generate_iban(iban: Column, dice: SurrogateRng) -> Column:
    """Generate an IBAN with valid check digits and the same country and letter/digit pattern."""

    def replace_char(char: Column, index: Column) -> Column:
        alphabet = when(char <= "9", string.digits).otherwise(string.ascii_uppercase)
        random_char = dice.letter(alphabet, index)
        return when(index < 2, char).when(index < 4, "0").otherwise(random_char)

    def set_check_digits(candidate: Column) -> Column:
        return overlay(
            candidate, format_string("%02d", 98 - _iban_remainder(candidate)), 3
        )

    return let(
        array_join(transform(split(iban, ""), replace_char), ""), set_check_digits
    )


def _generate_ssn(_: Column, dice: SurrogateRng) -> Column:
    area, group, serial = (dice.below(bound, bound) + 1 for bound in (665, 99, 9999))
    return format_string("%03d-%02d-%04d", area, group, serial)


def _generate_ipv4(_: Column, dice: SurrogateRng) -> Column:
    """Generate a unicast host address outside the loopback range."""
    first_octet = dice.below(222, 0) + 1
    network = (
        first_octet + (first_octet >= 127).cast("int"),
        dice.below(256, 1),
        dice.below(256, 2),
    )
    return format_string("%d.%d.%d.%d", *network, dice.below(254, 3) + 1)


def _count_ipv6_groups(mention: Column) -> Column:
    return regexp_count(mention, lit(r"\w+"))


def _is_ipv6(mention: Column) -> Column:
    """Check for either eight groups, or fewer groups with exactly one ``::``."""
    num_double_colons = regexp_count(mention, lit("::"))
    num_groups = _count_ipv6_groups(mention)
    return when(num_double_colons == 0, num_groups == 8).otherwise(
        (num_double_colons == 1) & (num_groups < 8)
    )


def _normalize_ipv6(mention: Column) -> Column:
    """Expand to eight lowercase groups and strip leading zeros, leaving zero groups empty."""
    colons = repeat(lit(":"), 9 - _count_ipv6_groups(mention))
    return regexp_replace(replace(lower(mention), lit("::"), colons), ":0+", ":")


def _generate_ipv6(address: Column, dice: SurrogateRng) -> Column:
    """Generate a global address with the same zero groups, so any notation keeps its layout."""

    def replace_char(char: Column, index: Column) -> Column:
        random_char = dice.letter(
            when(char <= "9", "123456789").otherwise("abcdef"), index
        )
        return when((index == 0) | (char == ":"), char).otherwise(random_char)

    return array_join(transform(split(address, ""), replace_char), "")


def _format_ipv6(mention: Column, address: Column) -> Column:
    significant_digit = "(?i)[1-9a-f]|(?<=[1-9a-f]0{0,2})0"
    return _match_case(
        mention, _apply_layout(mention, replace(address, lit(":")), significant_digit)
    )


def _generate_street_address(address: Column, dice: SurrogateRng) -> Column:
    """Generate an address with the same house number length, vowel positions and street suffix."""
    latin = SCRIPTS[0]

    def replace_char(char: Column, index: Column) -> Column:
        alphabet = case_when(
            [
                (index == 0, lit("123456789")),
                (char.rlike(r"\d"), lit(string.digits)),
                (char.rlike(f"[{latin.vowels}]"), lit(latin.vowels)),
                (char.rlike(r"\p{L}"), lit(latin.consonants)),
            ],
            char,
        )
        return let(alphabet, lambda letters: dice.letter(letters, index))

    body = split(regexp_replace(address, r"\w+$", ""), "")
    street_suffix = substring_index(address, " ", -1)
    return concat(array_join(transform(body, replace_char), ""), street_suffix)


def _normalize_noop(mention: Column) -> Column:
    return mention


def _format_noop(_: Column, surrogate: Column) -> Column:
    return surrogate


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ROAD = "(?:Avenue|Boulevard|Lane|Road|Street)"

# If two patterns match at the same position, the one listed first takes precedence.
FORMATTED_ENTITY_TYPES = (
    EntityType(
        "email",
        lower,
        _generate_email,
        _match_case,
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,254}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,10}\p{L}{2,63}+",
    ),
    EntityType(
        "iban",
        _remove_spaces,
        _generate_iban,
        lambda mention, iban: _apply_layout(mention, iban, r"\w"),
        r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}\d)?)",
        lambda mention: _iban_remainder(_remove_spaces(mention)) == 1,
    ),
    EntityType(
        "card",
        _extract_digits,
        _generate_card_number,
        _apply_layout,
        r"(?<!\d\.)[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        lambda mention: _luhn_remainder(_extract_digits(mention)) == 0,
    ),
    EntityType(
        "ip",
        _normalize_noop,
        _generate_ipv4,
        _format_noop,
        rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    ),
    EntityType(
        "ipv6",
        _normalize_ipv6,
        _generate_ipv6,
        _format_ipv6,
        r"(?<!::|\b\p{XDigit}{1,4}:)[23]\p{XDigit}{3}(?:::?\p{XDigit}{1,4}){1,7}+(?!::|[:.]\w)",
        _is_ipv6,
    ),
    EntityType(
        "street",
        lower,
        _generate_street_address,
        _match_case,
        rf"[1-9]\d{{0,4}}[A-Z]? (?:[A-Z][a-z]{{1,30}}+ ){{1,3}}{_ROAD}(?! \p{{Lu}}\p{{Ll}})",
    ),
    EntityType(
        "social_security",
        _normalize_noop,
        _generate_ssn,
        _format_noop,
        r"\d{3}-\d{2}-\d{4}",
    ),
    EntityType(
        "phone",
        _extract_national_number,
        _generate_phone,
        _format_phone,
        r"(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
    ),
)


def build_name_entity_type(
    name_type: str, given_names: Mapping[str, Sequence[str]]
) -> EntityType:
    """Build the entity type for female, male or other given names, or for surnames.

    The first attempt for a gendered name samples a name of the same gender and script from
    ``given_names``. Other attempts generate syllables in that script with a suffix for the name
    type. The masculine and feminine forms of a Russian surname map to one entity, and each mention
    keeps its own inflection.
    """

    def generate_for_script(script: Script, dice: SurrogateRng) -> Column:
        known_names = [
            name.lower()
            for name in given_names.get(name_type, ())
            if unicodedata.name(name[0]).startswith(script.name.upper())
        ]
        if known_names and dice.attempt == 0:
            return dice.choice(known_names, 0)
        alphabets = [script.consonants, script.vowels] * (2 + dice.attempt // 2)
        letters = (dice.letter(alphabet, n) for n, alphabet in enumerate(alphabets, 1))
        return concat(*letters, dice.choice(script.endings[name_type].split(), 0))

    def generate_name(name: Column, dice: SurrogateRng) -> Column:
        non_latin_cases = (
            (_contains_script(name, s), generate_for_script(s, dice))
            for s in SCRIPTS[1:]
            if s.endings
        )
        return case_when(non_latin_cases, generate_for_script(SCRIPTS[0], dice))

    inflection = FEMININE_ENDING if name_type == SURNAME else "$"
    return EntityType(
        name_type,
        lambda mention: regexp_replace(lower(mention), inflection, ""),
        generate_name,
        lambda mention, name: concat(
            initcap(name), regexp_extract(mention, inflection, 0)
        ),
    )
