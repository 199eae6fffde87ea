"""Format-preserving pseudonymization of personal data (PII), using only built-in Spark functions.

Mentions are deduplicated into entities. Each entity gets a surrogate of the same kind and format,
generated from a keyed hash and regenerated until it collides with neither a real entity nor another
surrogate. The resulting one-to-one mapping is joined back to the mentions, so across the corpus the
same entity always gets the same surrogate and different entities get different ones.
"""

from __future__ import annotations

import hashlib
import hmac
import string
from collections.abc import Iterable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.llm.entities import (
    canonical_value,
    parse_mention,
    is_numeric_kind,
    mention_pattern,
    extract_mentions,
    extract_names,
)
from hourbook.llm.names import GENDERED_ENDINGS, GIVEN_NAMES, LETTERS
from hourbook.llm.rows import keyed_rows, keyed_texts
from hourbook.sources.scratch import Workspace

# After this many collisions, each retry adds one character to enlarge the value space.
MAX_FORMAT_PRESERVING_ATTEMPTS = 12

# The minimum value and the number of values for octets with one, two and three digits.
_OCTET_RANGES = ([0, 10, 100], [10, 90, 156])

# Code point ranges of scripts without case: Hebrew, Arabic, Devanagari, Thai, kana, Han and Hangul.
_UNCASED_SCRIPTS = (
    (0x05D0, 0x05EA),
    (0x0621, 0x064A),
    (0x0905, 0x0939),
    (0x0E01, 0x0E2E),
    (0x3041, 0x3096),
    (0x30A1, 0x30FA),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)


def replace_personal_data(docs: DataFrame, secret_key: str) -> DataFrame:
    """Replace personal data in `text` with surrogates, keeping all rows and columns.

    Covers email addresses, phone, card, IBAN and social security numbers, IPv4 addresses, labelled
    secrets, and people identified by a title or a known given name, including every other mention
    of their names in the same text. Null texts and texts without mentions are unchanged.

    Surrogates preserve the mention's length, punctuation, case and script, a phone's country code,
    a card's first digit and checksum validity, and a name's gender. Given names are permuted within
    their list. All other surrogates differ from every entity found in the corpus.

    Args:
        secret_key: The key used to generate surrogates. Anyone who has it can test guesses of the
            original values. It can be recovered from query plans and event logs, so protect those too.
    """
    if not secret_key:
        raise ValueError("the key must not be empty")
    with Workspace(docs.sparkSession) as workspace:
        doc_mentions = workspace.table(_find_mentions(docs))
        mentions = workspace.table(_explode_mentions(doc_mentions))
        entities = workspace.table(mentions.select("kind", "value").distinct())
        mentions = mentions.join(
            _assign_surrogates(workspace, entities, secret_key), ["kind", "value"]
        )
        sorted_replacements = F.sort_array(
            F.collect_list(F.struct("place", _render_surrogate().alias("text")))
        )
        edits = mentions.groupBy("key").agg(
            sorted_replacements["text"].alias("replacements"),
            F.max("names").alias("names"),
        )
        edits = workspace.result(edits)
    segments = F.split("row.text", mention_pattern(F.col("names")), -1)
    parts = F.zip_with(
        segments,
        "replacements",
        lambda segment, surrogate: F.concat_ws("", segment, surrogate),
    )
    text = F.when(F.isnull("replacements"), F.col("row.text")).otherwise(
        F.array_join(parts, "")
    )
    # Use a sort-merge join: the edits grow with the corpus, so they must not be broadcast.
    joined = keyed_rows(docs).join(edits.hint("merge"), "key", "left")
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_mentions(docs: DataFrame) -> DataFrame:
    texts_with_names = keyed_texts(docs).withColumn(
        "names", extract_names(F.col("text"))
    )
    mentions = extract_mentions(F.col("text"), F.col("names"))
    return texts_with_names.select("key", "names", mentions.alias("mentions"))


def _explode_mentions(doc_mentions: DataFrame) -> DataFrame:
    """Return one row per mention, indexed by `place`. Only a text's first row keeps `names`."""
    return (
        doc_mentions.where(F.size("mentions") > 0)
        .distinct()
        .select("key", "names", F.posexplode("mentions").alias("place", "mention"))
        .withColumn("names", F.when(F.col("place") == 0, F.col("names")))
        .select(
            "key", "names", "place", F.inline(F.array(parse_mention(F.col("mention"))))
        )
        .withColumn("value", canonical_value(F.col("kind"), F.col("body")))
    )


def _assign_surrogates(
    workspace: Workspace, entities: DataFrame, secret_key: str
) -> DataFrame:
    """Assign each (`kind`, `value`) pair a `surrogate` that is unique within its kind."""
    given_names = entities.where("kind = 'given'")
    assignments = [
        given_names.withColumn(
            "surrogate", _build_given_name_map(secret_key)[F.col("value")]
        )
    ]
    reserved = entities.toDF("kind", "surrogate")
    pending = entities.where("kind != 'given'")
    for attempt in count():
        seed = _hmac(secret_key, F.concat_ws(":", F.lit(attempt), "kind", "value"))
        candidates = pending.withColumn("seed", seed)
        candidates = workspace.table(
            candidates.select(
                "kind", "value", _generate_surrogate(attempt).alias("surrogate")
            )
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "anti").where(
            ~_is_given_name("surrogate")
        )
        accepted = workspace.table(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assignments.append(accepted)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = workspace.table(
            candidates.join(accepted, ["kind", "value"], "anti").select("kind", "value")
        )
        workspace.free(candidates)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)


def _hmac(secret_key: str, message: Column) -> Column:
    """Return the hex HMAC-SHA256 of `message`, keyed with the SHA-256 digest of `secret_key`."""
    padded_key = hashlib.sha256(secret_key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
    return F.sha2(F.concat(outer_key, digest), 256)


def _build_given_name_map(secret_key: str) -> Column:
    """Map each given name to the next one of the same script and gender, in keyed-hash order."""
    originals, replacements = [], []
    for names in GIVEN_NAMES.values():
        shuffled = names.lower().split()
        shuffled.sort(
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256")
        )
        originals += shuffled
        replacements += [*shuffled[1:], shuffled[0]]
    return F.map_from_arrays(
        _word_array_literal(originals), _word_array_literal(replacements)
    )


def _is_given_name(column: str) -> Column:
    return F.array_contains(
        _word_array_literal(GIVEN_NAMES.values()), F.initcap(column)
    )


def _word_array_literal(words: Iterable[str]) -> Column:
    """Build an array from a single string literal, avoiding one literal per word in the plan."""
    return F.split(F.lit(" ".join(words)), " ")


def _generate_surrogate(attempt: int) -> Column:
    """Generate a surrogate from the row's `seed` that matches its `kind` and `value` format."""
    kind, value = F.col("kind"), F.col("value")
    extra_length = max(attempt + 1 - MAX_FORMAT_PRESERVING_ATTEMPTS, 0)
    template = F.concat(F.repeat(F.left(value, F.lit(1)), extra_length), value)
    return (
        F.when(kind == "ip", _generate_ip_address(value, extra_length))
        .when(kind == "card", _generate_card_number(template))
        .when(kind == "surname", _generate_surname(template))
        .otherwise(
            _scramble(template, (kind == "secret") & value.rlike(r"^\p{XDigit}+$"))
        )
    )


def _seeded_random_int(index: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", index), num_choices).cast("int")


def _scramble(text: Column, is_hex: Column) -> Column:
    """Randomize digits and letters, preserving script and case and replacing vowels with vowels."""

    def replace_character(character: Column, index: Column) -> Column:
        lowercase = F.lower(character)

        def choose_from(alphabet: str) -> Column:
            return F.substring(
                F.lit(alphabet), _seeded_random_int(index, len(alphabet)) + 1, F.lit(1)
            )

        replacement = F.when(character.rlike(r"\p{N}"), choose_from(string.digits))
        replacement = replacement.when(~character.rlike(r"\p{L}"), character).when(
            is_hex, choose_from("abcdef")
        )
        for first, last in _UNCASED_SCRIPTS:
            code_point = F.unhex(
                F.lpad(
                    F.hex(_seeded_random_int(index, last - first + 1) + first), 4, "0"
                )
            )
            replacement = replacement.when(
                character.between(chr(first), chr(last)),
                F.decode(code_point, "UTF-16BE"),
            )
        for script, (vowels, consonants) in LETTERS.items():
            replacement = replacement.when(
                F.contains(F.lit(vowels), lowercase), choose_from(vowels)
            )
            replacement = replacement.when(
                character.rlike(rf"\p{{Is{script}}}"), choose_from(consonants)
            )
        return replacement.otherwise(choose_from(string.ascii_lowercase))

    characters = F.split(text, "")
    return F.array_join(
        F.zip_with(characters, F.transform(characters, replace_character), _match_case),
        "",
    )


def _match_case(model: Column, character: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(character)).otherwise(character)


def _generate_surname(name: Column) -> Column:
    suffix_pattern = f"(?<=..)(?:{'|'.join(GENDERED_ENDINGS.split())})$"
    stem = _scramble(F.regexp_replace(name, suffix_pattern, ""), F.lit(False))
    return F.concat(stem, F.regexp_extract(name, suffix_pattern, 0))


def _generate_ip_address(address: Column, extra_length: int) -> Column:
    """Generate valid octets of the same length, falling back to any length, then to values over 255."""

    def generate_octet(original: Column, index: Column) -> Column:
        if extra_length:
            return _seeded_random_int(index, 255 + extra_length).cast("string")
        min_value, num_choices = (
            F.lit(by_length)[F.length(original) - 1] for by_length in _OCTET_RANGES
        )
        return (min_value + _seeded_random_int(index, num_choices)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _generate_card_number(number: Column) -> Column:
    """Randomize digits after the first, choosing a check digit that preserves the Luhn remainder."""
    indices = F.sequence(F.lit(2), F.length(number) - 1)
    digits = F.array_join(
        F.transform(
            indices, lambda index: _seeded_random_int(index, 10).cast("string")
        ),
        "",
    )
    prefix = F.concat(F.left(number, F.lit(1)), digits)
    check_digit = F.pmod(
        _luhn_sum(number) - _luhn_sum(F.concat(prefix, F.lit("0"))), 10
    )
    return F.concat(prefix, check_digit.cast("string"))


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = F.transform(F.split(F.reverse(number), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)


def _render_surrogate() -> Column:
    """Format `surrogate` with the separators or case of `body`, between `label` and `tail`."""
    kind = F.col("kind")
    body = F.col("body")
    surrogate = F.col("surrogate")
    characters = F.split(surrogate, "")
    with_separators = F.zip_with(
        F.split(body, "[A-Z0-9]"), characters, lambda a, b: F.concat_ws("", a, b)
    )
    formatted = (
        F.when(is_numeric_kind(kind), F.array_join(with_separators, ""))
        .when(kind == "secret", surrogate)
        .when(body == F.upper(body), F.upper(surrogate))
        .otherwise(
            F.array_join(F.zip_with(F.split(body, ""), characters, _match_case), "")
        )
    )
    return F.concat("label", formatted, "tail")
