"""Column expressions that detect PII in text and normalize each mention to a canonical value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourbook.llm.names import GIVEN_NAMES, TITLES

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMBER_START_BOUNDARY = r"(?<!\d[.,])"
_NUMBER_END_BOUNDARY = r"(?![.,]?\d)"
_KEY_PREFIXES = "AKIA|ASIA|gh[oprsu]_|sk-|sk_live_|xox[abp]-"

# Three patterns per entity kind: a preserved prefix (label), the entity itself (body) and a
# preserved suffix (tail). The first matching kind takes precedence.
ENTITY_PATTERNS = {
    "email": (
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,254}+@[\p{L}\p{N}][\p{L}\p{N}.-]{0,254}",
        r"\.\p{L}{2,63}",
    ),
    "secret": (
        rf"(?:{_KEY_PREFIXES}|(?i:token|secret|password|(?:api)?key)[\"']? ?[=:] ?[\"']?)",
        r"(?=[A-Za-z_+/-]{0,255}\d|(?<=AKIA))[\w+/-]{12,}+",
        "",
    ),
    "iban": (
        r"[A-Z]{2}",
        r"\d\d(?: ?[A-Z\d]{4})(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?\b",
        "",
    ),
    "ip": (_NUMBER_START_BOUNDARY, rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)", ""),
    "card": (
        _NUMBER_START_BOUNDARY,
        rf"(?:\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}){_NUMBER_END_BOUNDARY}",
        "",
    ),
    "ssn": (_NUMBER_START_BOUNDARY, r"\d{3}-\d\d-\d{4}(?!\d)", ""),
    "phone": (
        rf"{_NUMBER_START_BOUNDARY}(?:\+\d{{1,3}}(?=[ .(-])[ .-]?|\+[17]|\+\d\d)?+",
        r"(?:(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|(?<=\+\d{1,3}[ .-]?)\(?\d(?:[ .()-]{0,2}\d){6,11})(?!\d)",
        "",
    ),
}

_WORD_START_BOUNDARY = r"(?<![\p{L}\p{N}&&[^\p{Lo}]])"
_WORD_END_BOUNDARY = r"(?![\p{L}\p{N}&&[^\p{Lo}]])"
_ANY_ENTITY_PATTERN = "|".join("".join(parts) for parts in ENTITY_PATTERNS.values())

_GIVEN_NAME_PATTERN = "|".join(" ".join(GIVEN_NAMES.values()).split())
_TITLE_PATTERN = "|".join(TITLES.split())
_SURNAME_PATTERN = r"(?:Mc|Mac|O')?\p{Lu}\p{Ll}{1,40}+(?:-\p{Lu}\p{Ll}{1,40}+)?"
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,12}}+\.? \p{{Lu}}){_WORD_START_BOUNDARY}"
    rf"(?:(?:{_TITLE_PATTERN})\.? |(?:{_GIVEN_NAME_PATTERN}) ){{1,5}}(?:\p{{Lu}}\. )?{_SURNAME_PATTERN}{_WORD_END_BOUNDARY}"
)


def extract_names(text: Column) -> Column:
    """Extract the given names and surnames of people mentioned by full name or with a title."""
    full_names = F.array_join(
        F.regexp_extract_all(text, F.lit(_PERSON_PATTERN), 0), " "
    )
    return F.array_except(
        F.regexp_extract_all(full_names, F.lit(_SURNAME_PATTERN), 0),
        F.lit(TITLES.split()),
    )


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches any entity or any of `names`, as given or in uppercase."""
    alternation = F.array_join(F.reverse(F.sort_array(names)), "|")
    names_pattern = F.concat(
        F.lit(r"|(?=\p{Lu})(?:"),
        alternation,
        F.lit("|"),
        F.upper(alternation),
        F.lit(f"){_WORD_END_BOUNDARY}"),
    )
    names_pattern = F.when(F.size(names) > 0, names_pattern).otherwise("")
    return F.concat(
        F.lit(f"{_WORD_START_BOUNDARY}(?:{_ANY_ENTITY_PATTERN}"),
        names_pattern,
        F.lit(")"),
    )


def extract_mentions(text: Column, names: Column) -> Column:
    """Extract all matches of `mention_pattern`, or return null if a prefilter rules out any."""
    may_contain_pii = (F.size(names) > 0) | text.rlike("[0-9@]") | text.contains("AKIA")
    return F.when(
        may_contain_pii, F.regexp_extract_all(text, mention_pattern(names), 0)
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of `kind`, `label`, `body` and `tail`."""

    def build_struct(kind: str, label: Column, body: Column, tail: Column) -> Column:
        fields = {"kind": F.lit(kind), "label": label, "body": body, "tail": tail}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def add_case(cases, kind: str):
        anchored_pattern = "^({})({})({})$".format(*ENTITY_PATTERNS[kind])
        groups = (
            F.regexp_extract(mention, anchored_pattern, group) for group in (1, 2, 3)
        )
        return cases.when(mention.rlike(anchored_pattern), build_struct(kind, *groups))

    empty = F.lit("")
    return (
        reduce(add_case, ENTITY_PATTERNS, F)
        .when(
            mention.rlike(f"(?iu)^(?:{_GIVEN_NAME_PATTERN})$"),
            build_struct("given", empty, mention, empty),
        )
        .otherwise(build_struct("surname", empty, mention, empty))
    )


def is_numeric_kind(kind: Column) -> Column:
    """Return whether `kind` is a numeric identifier whose separators are not significant."""
    return kind.isin("iban", "card", "ssn", "phone")


def canonical_value(kind: Column, body: Column) -> Column:
    """Normalize case and separators so that all mentions of an entity share one value."""
    alphanumeric = F.regexp_replace(body, "[^A-Z0-9]", "")
    return (
        F.when(is_numeric_kind(kind), alphanumeric)
        .when(kind == "secret", body)
        .otherwise(F.lower(body))
    )
