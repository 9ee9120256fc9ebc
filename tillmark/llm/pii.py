"""PII pseudonymisation with keyed surrogates, using only built-in Spark functions.

Each entity in the corpus maps to one synthetic value of the same type and format, so the text
stays readable and undetected entities are hard to tell from surrogates. Different spellings of an
entity share a surrogate (coreference). Surrogates are unique per entity and never collide with a
real value in the corpus (distinctness). Only documents that match a PII pattern are shuffled.
"""

import hashlib
import re
from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tillmark.functions.columns import project, union_by_name, aggregate_by
from tillmark.llm.entities import (
    MAX_FORMAT_PRESERVING_ATTEMPTS,
    FORMATTED_ENTITY_TYPES,
    SurrogateRng,
    EntityType,
    build_name_entity_type,
)
from tillmark.llm.expressions import case_when, interleave, let
from tillmark.llm.names import (
    FEMALE,
    GIVEN,
    GIVEN_NAMES,
    MALE,
    PATRONYMIC,
    SURNAME,
    TITLES,
)
from tillmark.llm.runtime import stage_with_row_ids, materialize
from tillmark.plans.joins import skew_aware_join

GivenNames = Mapping[str, Sequence[str]]

_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
# Only an email address can start with a lowercase letter, so most words skip the other patterns.
_NOT_A_PLAIN_WORD = r"(?![a-z])"
_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_ENTITY_KEY = ["kind", "identity"]


def replace_personal_data(
    docs: DataFrame, key: bytes, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and count the replaced mentions in ``n_replaced``.

    Detects email addresses, phone numbers, IPv4 and global IPv6 addresses, English street
    addresses, US social security numbers, card numbers and IBANs with valid check digits, and
    person names: a name after a title, or a surname after one of ``given_names``. Standalone
    occurrences of those names in the same document are also replaced. The output is deterministic
    for a given key and corpus. The key is embedded in the query plan, so Spark event logs are as
    sensitive as the key itself.

    - Null and empty texts, and texts without PII, are unchanged.
    - Long texts are not truncated. Null ids and duplicate rows are preserved.
    - On a surrogate collision, the entity that sorts first keeps the value and the others retry.
    - Other columns pass through; an existing ``n_replaced`` column is overwritten.
    """
    entity_types = [
        *FORMATTED_ENTITY_TYPES,
        *(
            build_name_entity_type(k, given_names)
            for k in (FEMALE, MALE, GIVEN, SURNAME)
        ),
    ]
    wrapped_docs = docs.select(struct("*").alias("doc"))
    text = col("doc.text").cast("string")
    has_pii = coalesce(
        text.rlike(_pii_pattern(_person_pattern(given_names))), lit(False)
    )
    pii_docs = stage_with_row_ids(wrapped_docs.filter(has_pii))

    mention_pattern = _pii_pattern(_NAME_WORD)
    mentions = materialize(
        _extract_mentions(pii_docs, mention_pattern, entity_types, given_names)
    )
    surrogates = assign_surrogates(
        mentions.select(*_ENTITY_KEY).distinct(), key, entity_types
    )
    replacements = skew_aware_join(mentions, surrogates, _ENTITY_KEY).withColumn(
        "written",
        _dispatch_by_kind(
            entity_types,
            lambda entity_type: entity_type.write(col("mention"), col("surrogate")),
        ),
    )
    edits = aggregate_by(
        replacements, ["row"], edits="sort_array(collect_list(struct(place, written)))"
    )

    edited_text = when(isnull("edits"), text).otherwise(
        _apply_edits(text, mention_pattern, col("edits"))
    )
    edited_docs = pii_docs.join(edits, "row", "left").select(
        col("doc")
        .withField("text", edited_text)
        .withField("n_replaced", coalesce(array_size("edits"), lit(0)))
        .alias("doc")
    )
    unchanged_docs = wrapped_docs.filter(~has_pii).select(
        col("doc").withField("n_replaced", lit(0))
    )
    return edited_docs.union(unchanged_docs).select("doc.*")


def assign_surrogates(
    entities: DataFrame, key: bytes, entity_types: Sequence[EntityType]
) -> DataFrame:
    """Add a unique ``surrogate`` to distinct ``(kind, identity)`` rows, avoiding real identities.

    Each attempt retries only the unassigned entities, so the work shrinks geometrically.
    """
    pending = materialize(entities)
    reserved = project(pending, surrogate="identity")
    assigned_batches = []
    for attempt in count():
        seed = hmac_sha256(concat_ws(":", lit(attempt), *_ENTITY_KEY), key)
        candidates = pending.withColumn(
            "surrogate", _generate_surrogate(entity_types, seed, attempt)
        )
        deduplicated = aggregate_by(
            candidates, ["surrogate"], entity="min(struct(kind, identity))"
        )
        assigned = materialize(
            deduplicated.join(reserved, "surrogate", "left_anti").select(
                "entity.*", "surrogate"
            )
        )
        assigned_batches.append(assigned)
        pending = materialize(pending.join(assigned, _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return union_by_name(assigned_batches)
        reserved = reserved.union(assigned.select("surrogate"))


def hmac_sha256(message: Column, key: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104) of ``message``."""
    if not key:
        raise ValueError("The key must not be empty")
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def _regex_alternation(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words)) or '(?!)'})"


def _title_pattern(*kinds: str) -> str:
    return rf"{_regex_alternation([title for kind in kinds or TITLES for title in TITLES[kind]])}\.? "


def _person_pattern(given_names: GivenNames) -> str:
    given_name = _regex_alternation(list(chain(*given_names.values())))
    middle_name = rf"(?:(?:{given_name}|{PATRONYMIC}|\p{{Lu}}\.) )?"
    title_prefix = f"(?:{_title_pattern()}){{1,3}}+(?:{_NAME_WORD} )?"
    return f"(?:{title_prefix}|{given_name} ){middle_name}{_NAME_WORD}"


def _pii_pattern(name_pattern: str) -> str:
    email, *others = (entity_type.pattern for entity_type in FORMATTED_ENTITY_TYPES)
    return f"{_START}(?:{email}|{_NOT_A_PLAIN_WORD}(?:{'|'.join(others)}|{name_pattern})){_END}"


def _dispatch_by_kind(entity_types: Sequence[EntityType], build_expr) -> Column:
    return case_when(
        (col("kind") == entity_type.name, build_expr(entity_type))
        for entity_type in entity_types
    )


def _extract_mentions(
    pii_docs: DataFrame,
    pattern: str,
    entity_types: Sequence[EntityType],
    given_names: GivenNames,
) -> DataFrame:
    """Return the matches of ``pattern`` that are entities, with their match index as ``place``.

    Every capitalised word matches, but is an entity only if it is part of a person's name in the
    same document.
    """
    text = col("doc.text").cast("string")
    mention = col("mention")
    formatted_kind = case_when(
        (
            mention.rlike(f"^(?:{entity_type.pattern})$"),
            when(entity_type.is_valid(mention), entity_type.name),
        )
        for entity_type in FORMATTED_ENTITY_TYPES
    )
    person_regex = lit(
        f"{_START}{_NOT_A_PLAIN_WORD}{_person_pattern(given_names)}{_END}"
    )
    with_people = pii_docs.withColumn(
        "people", regexp_extract_all(text, person_regex, 0)
    )
    matches = with_people.withColumn("has_people", size("people") > 0).select(
        "row",
        "has_people",
        posexplode(regexp_extract_all(text, lit(pattern), 0)).alias("place", "mention"),
    )
    candidates = matches.withColumn("kind", formatted_kind).filter(
        "has_people OR kind IS NOT NULL"
    )
    people = with_people.select(
        "row", explode(array_distinct("people")).alias("person")
    )
    name_parts = people.select(
        "row", inline(_parse_name_parts(col("person"), given_names))
    )
    combined = union_by_name([candidates.drop("has_people"), name_parts])
    classified = combined.withColumn(
        "kind", F.min("kind").over(Window.partitionBy("row", "mention"))
    )
    return classified.filter("place IS NOT NULL AND kind IS NOT NULL").withColumn(
        "identity",
        _dispatch_by_kind(
            entity_types, lambda entity_type: entity_type.identity(mention)
        ),
    )


def _parse_name_parts(full_name: Column, given_names: GivenNames) -> Column:
    """Split a name into ``(mention, kind)`` structs.

    Gender is looked up in ``given_names``, falling back to the title.
    """
    without_titles = regexp_replace(full_name, f"^(?:{_title_pattern()})+", "")
    words = regexp_extract_all(without_titles, lit(_NAME_WORD), 0)
    genders = (FEMALE, MALE)

    def is_given_name(word: Column, gender: str) -> Column:
        return word.rlike(f"^{_regex_alternation(given_names.get(gender, ()))}$")

    def classify_part(words: Column, word: Column, index: Column) -> Column:
        kind = case_when(
            [
                (index == size(words) - 1, lit(SURNAME)),
                *((is_given_name(word, gender), lit(gender)) for gender in genders),
                *((is_given_name(words[0], gender), lit(gender)) for gender in genders),
                *(
                    (full_name.rlike(f"^{_title_pattern(gender)}"), lit(gender))
                    for gender in genders
                ),
            ],
            lit(GIVEN),
        )
        return struct(word.alias("mention"), kind.alias("kind"))

    return let(
        words,
        lambda parts: transform(parts, lambda word, i: classify_part(parts, word, i)),
    )


def _generate_surrogate(
    entity_types: Sequence[EntityType], seed: Column, attempt: int
) -> Column:
    def generate(rng: SurrogateRng) -> Column:
        value = _dispatch_by_kind(
            entity_types, lambda entity_type: entity_type.draw(col("identity"), rng)
        )
        extra_digits = attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1
        return concat(value, rng.digits(extra_digits)) if extra_digits > 0 else value

    return let(seed, lambda digest: generate(SurrogateRng(digest, attempt)))


def _apply_edits(text: Column, pattern: str, edits: Column) -> Column:
    """Replace matches of ``pattern`` using ``(place, written)`` edits sorted by match index."""

    def replace_matches(matches: Column) -> Column:
        def matches_between(after: Column, before: Column) -> Column:
            return F.slice(matches, after + 2, before - after - 1)

        def build_segment(edit: Column, index: Column) -> Column:
            prev_match_index = coalesce(get(edits, index - 1).place, lit(-1))
            return array_append(
                matches_between(prev_match_index, edit.place), edit.written
            )

        trailing_matches = matches_between(element_at(edits, -1).place, size(matches))
        return concat(flatten(transform(edits, build_segment)), trailing_matches)

    matches = regexp_extract_all(text, lit(pattern), 0)
    return interleave(split(text, pattern), let(matches, replace_matches))
