"""Synthetic training sentences for the PII model, for teams that have no annotated texts.

Each sentence contains one random value: either PII or a similar-looking hard negative. Every random
choice is derived from a hash of the row ID, so task retries produce the same sentences.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cabstand.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, PII_KINDS

# Placeholders: # is a digit, % a hex digit, ^ an uppercase letter, * an alphanumeric, ~ a word.
PII_FORMATS = {
    "email": [
        "~.~##@~.~.com",
        "~é~@~.org",
        "~ [at] ~ [dot] com",
        "~(at)~.de",
        "~ at ~ dot net",
    ],
    "ip": [
        "1##.##.#.1##",
        "2001:db8::%%%%",
        "fe80::%%%:%%%%:%%",
        ":".join(["%%%%"] * 8),
    ],
    "card": [
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ],
    "phone": [
        "+1 (###) ###-####",
        "+4# ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0###/######",
        "0# ## ## ## ##",
    ],
    "national_id": ["###-##-####"],
    "iban": [
        "^^## #### #### #### #### ##",
        "^^##^^^^##############",
        "^^######################",
    ],
    "secret": ["sk-" + "*" * 32, "AKIA^^#^^^#^^^^#^^^^", "ghp_" + "*" * 36],
}
# These formats are labelled as PII only when preceded by a context keyword for their kind.
AMBIGUOUS_FORMATS = {
    "card": ["#" * 14, "#" * 15, "#" * 19],
    "phone": ["##########", "### ### ###"],
    "national_id": ["### ## ####"],
    "secret": ["%" * 32, "%" * 40, "%" * 64, "*" * 24],
}
NON_PII_FORMATS = [
    "20##-0#-1#",
    "20##-0#-1# 1#:##:##",
    "##.##.20##",
    "19##-20##",
    "#.############",
    "# ### ###",
    "+##.##",
    "## ## ## ## ## ## ##",
    "#############",
    "#.#.3###.###",
    "978-#-###-#####-#",
    "~-~-~-~-20##",
    "~_~_~_~_#",
    "~@~",
    "~@#.##",
    "##",
    "#####",
]

_PREFIXES = ["", "~ ~ ", "~ ~ ~ ~ ~, ", "~ ~.\n", "~ ## ~ ", "~ ("]
_CONNECTORS = [" ", ": ", ' = "', " is ", " no. "]
_SUFFIXES = ["", " ~ ~", ". ~", ", ~ ~", '" ~', ")\n~", " ###.## ~"]
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` sentences as ``text``, each annotated with its PII ``spans``."""
    kind = col("kind")
    keywords = col("cues")
    template = col("form")
    pii_keywords = _to_map_literal(CONTEXT_KEYWORDS)[kind]
    pii_formats = _to_map_literal(PII_FORMATS)[kind]
    ambiguous_formats = _to_map_literal(AMBIGUOUS_FORMATS)[kind]
    kind_formats = coalesce(concat(pii_formats, ambiguous_formats), pii_formats)
    templates = when(_random_int(4, "harmless") == 0, lit(NON_PII_FORMATS)).otherwise(
        kind_formats
    )
    choices_df = (
        spark.range(count)
        .select(xxhash64(lit(seed), "id").alias("draw"))
        .withColumn("kind", _random_choice(list(PII_KINDS), "kind"))
        .withColumn(
            "cues", _random_choice(["", "", pii_keywords, NON_PII_KEYWORDS], "cues")
        )
        .withColumn("form", _random_choice(templates, "form"))
    )

    context_allows_pii = (
        (keywords != NON_PII_KEYWORDS) | (kind == "email") | template.startswith("+")
    )
    is_contextual_pii = array_contains(ambiguous_formats, template) & (
        keywords == pii_keywords
    )
    is_pii = when(array_contains(pii_formats, template), context_allows_pii).otherwise(
        is_contextual_pii
    )
    keyword_phrase = when(
        keywords != "",
        concat(
            _random_choice(split(keywords, "[|]"), "cue"),
            _random_choice(_CONNECTORS, "link"),
        ),
    )
    parts_df = choices_df.select(
        "kind",
        is_pii.alias("is_personal"),
        concat_ws(
            "",
            _fill_template(_random_choice(_PREFIXES, "lead"), "lead"),
            keyword_phrase,
        ).alias("lead"),
        _fill_template(template, "value").alias("value"),
        _fill_template(_random_choice(_SUFFIXES, "trail"), "trail").alias("trail"),
    )
    start = length("lead")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts_df.select(
        concat("lead", "value", "trail").alias("text"),
        when(col("is_personal"), array(span)).otherwise(array()).alias("spans"),
    )


def _to_map_literal(mapping: Mapping[str, str | list[str]]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))


def _random_int(upper_bound: Column | int, *salts: Column | str) -> Column:
    """Return a hash-based integer in ``[0, upper_bound)``, independent per row and ``salts``."""
    return pmod(xxhash64("draw", *map(lit, salts)), lit(upper_bound)).cast("int")


def _random_choice(options: Column | list, salt: str) -> Column:
    options = array(*map(lit, options)) if isinstance(options, list) else options
    return options[_random_int(size(options), salt)]


def _fill_template(template: Column, salt: str) -> Column:
    def random_char(alphabet: Column, *indices: Column) -> Column:
        return alphabet.substr(
            _random_int(length(alphabet), salt, *indices) + 1, lit(1)
        )

    def expand_placeholder(symbol: Column, i: Column) -> Column:
        positions = sequence(lit(1), 3 + _random_int(6, salt, i))
        word = transform(
            positions,
            lambda position: random_char(lit(string.ascii_lowercase), i, position),
        )
        char = random_char(
            coalesce(_to_map_literal(_PLACEHOLDER_ALPHABETS)[symbol], symbol), i
        )
        return when(symbol == "~", array_join(word, "")).otherwise(char)

    return array_join(
        transform(regexp_extract_all(template, lit("(?s)."), 0), expand_placeholder), ""
    )
