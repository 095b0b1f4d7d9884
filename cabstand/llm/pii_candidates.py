"""Candidate PII spans, with format and context features.

The generators favour recall and their matches may overlap. Patterns use possessive quantifiers and
match only from the start of a character run, to avoid quadratic time and deep recursion on long
texts.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    flatten,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from cabstand.llm.columns import bind_once, prefix_scan, total

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")
CONTEXT_CHARS = 32


@dataclass(frozen=True)
class CandidateGenerator:
    """Emits the leftmost non-overlapping matches of ``pattern`` as candidates of a given ``kind``.

    ``hint`` is a cheaper prefilter regex found in every match, which lets most texts skip the full
    search. A candidate that fully matches ``certain`` (and, for cards, passes the Luhn check) is
    treated as PII regardless of its classifier score.
    """

    kind: str
    hint: str
    pattern: str
    certain: str | None = None


_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_OBFUSCATED_AT = r"[(\[{](?i:at)[)\]}]"
_OBFUSCATED_DOT = r"(?: ?[(\[{](?i:dot)[)\]}] ?| (?i:dot) |\.)"
_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)"

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        ".++",
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    ),
    CandidateGenerator(
        "card", _DIGIT, "[0-9](?:[ -]?[0-9])++", "(?:[ -]?[0-9]){13,19}"
    ),
    CandidateGenerator(
        "phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", "(?:[^0-9]*+[0-9]){9,15}"
    ),
    CandidateGenerator(
        "email",
        rf"{_OBFUSCATED_AT}| (?:dot|DOT) ",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?: ?{_OBFUSCATED_AT} ?| (?i:at) (?={_DOMAIN_LABEL} (?:dot|DOT) ))"
        rf"{_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "email", "@", r"(?U)(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)*+"
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?!\w)"
    ),
    CandidateGenerator(
        "card", _DIGIT, r"(?<!\w)[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?<!\w)(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)"
        r"[0-9]{3,4}[ .-]?[0-9]{3,4}(?!\w)",
    ),
    CandidateGenerator("phone", _DIGIT, r"(?<!\w)0[0-9](?:[ .-][0-9]{2}){4}(?!\w)"),
    CandidateGenerator(
        "national_id", _DIGIT, r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator("secret", _DIGIT, r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"),
)

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "mail|email|contact|write|kontakt|courriel|correo",
    "ip": "ip|host|server|client|address",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|taxpayer",
    "iban": "iban|account|konto|compte|cuenta",
    "secret": "token|key|secret|password|bearer",
}
NON_PII_KEYWORDS = (
    "order|invoice|tracking|serial|isbn|version|part|ticket|total|commit|checksum|id"
)


def generate_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators for a full, non-null text.

    Each candidate has a ``kind``, ``start`` and exclusive ``end`` in code points, a ``certain``
    flag and a ``features`` array.
    """
    ids_by_hint = defaultdict(list)
    for generator_id, generator in enumerate(GENERATORS):
        ids_by_hint[generator.hint].append(generator_id)
    prefiltered_ids = (
        when(text.rlike(hint), lit(ids)) for hint, ids in ids_by_hint.items()
    )
    generator_ids = flatten(array_compact(array(*prefiltered_ids)))
    return flatten(
        transform(generator_ids, lambda generator_id: _find_matches(text, generator_id))
    )


def _dispatch_by_generator(
    generator_id: Column,
    build_expr: Callable[[CandidateGenerator], Column | str | bool],
) -> Column:
    """Select ``build_expr`` by generator ID, with one branch each so patterns compile only once."""
    branches = (
        when(generator_id == index, build_expr(generator))
        for index, generator in enumerate(GENERATORS)
    )
    return coalesce(*branches)


def _find_matches(text: Column, generator_id: Column) -> Column:
    """Return one generator's candidates, deriving offsets from cumulative match and gap lengths."""

    def build_candidates(values: Column, gaps: Column, ends: Column) -> Column:
        return transform(
            values,
            lambda value, i: _build_candidate(
                generator_id, value, ends[i], gaps[i], gaps[i + 1]
            ),
        )

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return bind_once(
            prefix_scan(lengths, operator.add), partial(build_candidates, values, gaps)
        )

    matches = _dispatch_by_generator(
        generator_id, lambda gen: regexp_extract_all(text, lit(gen.pattern), 0)
    )
    match_gaps = _dispatch_by_generator(
        generator_id, lambda gen: split(text, gen.pattern)
    )
    return bind_once(
        matches,
        lambda values: bind_once(
            when(size(values) > 0, match_gaps), partial(locate_matches, values)
        ),
    )


def _build_candidate(
    generator_id: Column,
    value: Column,
    end: Column,
    gap_before: Column,
    gap_after: Column,
) -> Column:
    kind = _dispatch_by_generator(generator_id, lambda gen: gen.kind)
    digits = regexp_replace(value, "[^0-9]+", "")
    is_card_number = bind_once(digits, _is_card_number)
    matches_strict_format = _dispatch_by_generator(
        generator_id,
        lambda gen: value.rlike(f"^{gen.certain}$") if gen.certain else False,
    )
    left_context = lower(right(gap_before, lit(CONTEXT_CHARS)))
    right_context = left(gap_after, lit(CONTEXT_CHARS))

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(keywords: str) -> Column:
        return left_context.rlike(
            rf"(?<!\p{{L}})(?:{keywords})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$"
        )

    format_features = [
        generator_id,
        array_position(lit(list(PII_KINDS)), kind),
        length(value),
        length(digits),
        count_matches("[0-9]+"),
        count_matches("[a-z]"),
        count_matches("[A-Z]"),
        count_matches(r"\."),
        count_matches("-"),
        count_matches(" "),
        count_matches(":"),
        regexp_instr(value, lit("[^0-9]")),
        value.rlike("^[+(0]"),
        value.contains("::"),
        value.rlike(r"\W\p{L}{2,}$"),
        matches_strict_format,
        is_card_number,
    ]
    context_features = [
        _dispatch_by_generator(
            generator_id, lambda gen: is_preceded_by(CONTEXT_KEYWORDS[gen.kind])
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        left_context.rlike(r"(?:[\w+/#$€£]|[0-9][.,:-]|^[.,:-])\z"),
        right_context.rlike(r"^(?:\w|[.,:/-][0-9])"),
    ]
    features = [feature.cast("int") for feature in format_features + context_features]
    return struct(
        kind.alias("kind"),
        (end - length(value)).alias("start"),
        end.alias("end"),
        (matches_strict_format & ((kind != "card") | is_card_number)).alias("certain"),
        array(*features).alias("features"),
    )


def _is_card_number(digits: Column) -> Column:
    """Return whether there are 13 to 19 digits and they pass the Luhn check."""

    def luhn_term(position: Column) -> Column:
        weighted = digits.substr(-position, lit(1)).cast("int") * (2 - position % 2)
        return weighted - when(weighted > 9, 9).otherwise(0)

    checksum = total(transform(sequence(lit(1), length(digits)), luhn_term))
    return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)
