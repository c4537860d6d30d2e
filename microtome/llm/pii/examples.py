"""Generates synthetic labelled examples for an unannotated corpus.

Synthetic PII values and hard negatives are embedded in text sampled from the corpus. A detector
trained on them learns the formats and context keywords used below, and how often those keywords
occur by chance. Annotated documents, if available, can replace or supplement these examples.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microtome.functions.draws import seeded_uniform
from microtome.llm.frames import identity, sanitize_text
from microtome.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    extract_digits,
    luhn_sum,
)
from microtome.workspace import checkpoint_with_metrics

# The alphabet for each template placeholder. Underscores are dropped, L is a Luhn check digit, text
# before ">" or after "|" lies outside the labelled value, and all other characters are literal.
_PLACEHOLDERS = {
    "#": "0123456789",
    "?": "0123456789__________",
    "%": "23456789",
    "^": "012",
    "~": "0123456789abcdef",
    "*": "abcdefghijklmnopqrstuvwxyz",
    "!": "aeioulnrst__________",
    "&": "ABCDEFGHIJKMNOPQRSTUVWXYZ",
}

# Templates that are PII in any context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "*!!!!!.?#@*!!!?.example.com",
        "*!!!!!!!????@*!!!!?.example",
        "*!!é!!.*ü!!!@example.net",
        "*!!!!!?? [at] example [dot] com",
        "*!!!.*!!!!(at)*!!.example.org",
        "*!!!!!?? {at} **!!!! {dot} example",
    ),
    "ip": (
        "2001:db8:~~~~:~~~:~~~~:~~~~:~~:~~~~",
        "2001:0db8:~~~~:~~~~:0000:~~~~:~~~~:~~~~",
        "2001:db8::~~~:~",
        "fe80::~~~~:~~~~:~~~~:~~~~",
    ),
    "card": (
        "%##############L",
        "%##############L| #???",
        "4### #### #### ###L",
        "5###-####-####-###L",
        "4###.####.####.###L",
        "37## ###### ####L",
    ),
    "phone": (
        "+1 (%##) %##-####",
        "+#? ##? ######??",
        "+%##########",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "0%#? ###? ####",
        "0% ## ## ## ##",
        "0%#??/#####???",
        "(0%##) ######",
        "%##-%##-####| %#???",
        "(%##) %##-####| 20^#-0%-^%",
        "%???? >%##-%##-####",
        "%#??? >(%##) %##-####",
    ),
    "ssn": ("###-##-####", "### ## ####"),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB## &&&& #### #### #### ##",
        "FR## #### #### #### #### #### ###",
        "ES######################",
        "NO## #### #### ###",
    ),
}
# Templates that are PII after a context keyword of their kind, and negatives otherwise.
_AMBIGUOUS_TEMPLATES = {
    "card": ("################", "####-####-####-####", "#### #### #### ####"),
    "phone": ("%#########", "%##-####", "%## ### ###", "%## ### ####"),
    "ssn": ("#########",),
}
# Dates, times, amounts, versions, product codes and digests.
_HARD_NEGATIVE_TEMPLATES = (
    "20^#-0%-^%",
    "^%.0%.19##",
    "0%/^%/20^#",
    "20^#-0%-^% 1#:^#:^#",
    "19##-20^#",
    "(18##-19##)",
    "1#:^#:^#",
    "~~:~~:~~:~~:~~:~~",
    "1#########",
    "1############",
    "%######",
    "%#######",
    "% ### ###",
    "%#.###.###",
    "%###???.##",
    "#?.#####?????",
    "+%#.######",
    "$%## ### ###",
    "#?.#.###??.#???",
    "#??.#?.####.#??",
    "%##.%##.%##.%##",
    "%# %# %# %# %#",
    "978-#-###-#####-#",
    "978##########",
    "#####-####",
    "&&&-####-######",
    "&&##&&&&####",
    "~~~~~~~~-####-####-####-~~~~~~~~~~~~",
    "~~a#######????????e~~~~~~~~~~~~~~~~~~",
    "~~~~~~~~~~~~e0######????????f~~",
    "#######????????c~~~~~~~~~~~~~~~~~",
    "0######????????d~~~~~~~~~~~~~~~~~",
    "**!!!!!!@#?.#?.#?",
    "**!!-**!!!@#?.#?",
    "%# @ %#.##",
)
_KEYWORD_SUFFIXES = (" ", ": ", " no. ", " number is ", " #", " me on ")
_CONTEXT_CHARACTERS = 40


def generate_synthetic_examples(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    n_examples: int = 12_000,
    max_contexts: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Generate about ``n_examples`` rows of ``text`` and labelled ``spans`` for ``fit_detector``.

    The context around each value comes from one of at most ``max_contexts`` documents, sampled by
    hash, with digits and at signs removed. An empty context is always included, so empty input
    still produces examples.
    """
    contexts, n_contexts = _sample_contexts(docs, id_column, text, max_contexts)
    repeats = F.explode(F.sequence(F.lit(1), F.lit(-(-n_examples // n_contexts))))
    cases = F.from_json(
        F.lit(json.dumps(_build_example_cases())), "array<array<string>>"
    )
    sampled_cases = (
        contexts.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .withColumn("repeat", repeats)
        .select("context", F.xxhash64(F.lit(seed), "context", "repeat").alias("key"))
        .withColumn("case", _pick_by_hash(cases, 0))
    )
    kind, template, keyword_kind = (F.col("case")[index] for index in range(3))
    prefix = F.concat(
        F.left("context", F.lit(_CONTEXT_CHARACTERS)),
        F.lit(" "),
        _pick_context_keyword(keyword_kind),
    )
    separator = _pick_by_hash(F.lit([" ", ". ", ", ", "\n"]), 1)
    suffix = F.concat(separator, F.substr("context", F.lit(_CONTEXT_CHARACTERS + 1)))
    parts = sampled_cases.withColumn("filled", _fill_template(template)).select(
        kind.alias("kind"),
        F.concat(F.ltrim(prefix), F.regexp_extract("filled", "(.*)>", 1)).alias(
            "opening"
        ),
        F.substring_index("filled", ">", -1).alias("filled"),
        F.rtrim(suffix).alias("closing"),
    )
    start = F.length("opening")
    value, trailing_text = (
        F.split_part("filled", F.lit("|"), F.lit(part)) for part in (1, 2)
    )
    span = F.struct(
        "kind", start.alias("start"), (start + F.length(value)).alias("end")
    )
    check_digit = -luhn_sum(extract_digits(F.translate(value, "L", "0")))
    value = F.replace(
        value, F.lit("L"), F.concat_ws("", F.pmod(check_digit, F.lit(10)))
    )
    return parts.select(
        F.concat("opening", value, trailing_text, "closing").alias("text"),
        F.filter(F.array(span), lambda s: s["kind"] != "").alias("spans"),
    )


def _build_example_cases() -> list[tuple[str, str, str]]:
    """Return (PII kind, template, preceding keyword kind) tuples. Negatives have an empty kind."""

    def flatten(templates_by_kind: dict[str, Sequence[str]]) -> list[tuple[str, str]]:
        return [
            (kind, template)
            for kind, templates in templates_by_kind.items()
            for template in templates
        ]

    return [
        *(
            (kind, template, keyword_kind)
            for kind, template in flatten(_UNAMBIGUOUS_TEMPLATES)
            for keyword_kind in ("", "", kind)
        ),
        *(
            (kind, template, kind)
            for kind, template in flatten(_AMBIGUOUS_TEMPLATES)
            for _ in range(2)
        ),
        *(
            ("", template, keyword_kind)
            for _, template in flatten(_AMBIGUOUS_TEMPLATES)
            for keyword_kind in ("", "", "other")
        ),
        *(
            ("", template, keyword_kind)
            for template in _HARD_NEGATIVE_TEMPLATES
            for keyword_kind in ("", "", "other")
        ),
    ]


def _sample_contexts(
    docs: DataFrame, id_column: str, text: str, limit: int
) -> tuple[DataFrame, int]:
    doc_hash = identity(id_column, text)
    width = 2 * _CONTEXT_CHARACTERS
    start = (
        F.pmod(doc_hash, F.greatest(F.length(text) - width, F.lit(1))).cast("int") + 1
    )
    snippets = docs.select(
        doc_hash.alias("draw"), F.substr(text, start, F.lit(width)).alias("text")
    )
    context = F.regexp_replace(sanitize_text("text"), "[0-9@]", "").alias("context")
    sampled = snippets.orderBy("draw", "text").limit(limit).select(context)
    empty_context = docs.sparkSession.range(1, numPartitions=1).select(F.lit(""))
    contexts, metrics = checkpoint_with_metrics(
        sampled.distinct().union(empty_context), n=F.count("*")
    )
    return contexts, metrics["n"]


def _pick_by_hash(choices: Column, salt: Column | int) -> Column:
    """Pick an array element deterministically from a hash of the row's key and ``salt``."""
    return choices[
        (seeded_uniform(0, "key", F.lit(salt)) * F.size(choices)).cast("int")
    ]


def _pick_context_keyword(keyword_kind: Column) -> Column:
    keywords_by_kind = {**CONTEXT_KEYWORDS, "other": NON_PII_KEYWORDS}
    keyword_map = F.create_map(
        *(
            F.lit(x)
            for name, keywords in keywords_by_kind.items()
            for x in (name, list(keywords))
        )
    )
    phrase = F.concat(
        _pick_by_hash(keyword_map[keyword_kind], 2),
        _pick_by_hash(F.lit(list(_KEYWORD_SUFFIXES)), 3),
    )
    return F.coalesce(phrase, F.lit(""))


def _fill_template(template: Column) -> Column:
    alphabets = F.create_map(
        *(F.lit(x) for pair in _PLACEHOLDERS.items() for x in pair)
    )

    def fill_placeholder(character: Column, index: Column) -> Column:
        return F.coalesce(
            _pick_by_hash(F.split(alphabets[character], ""), -1 - index), character
        )

    return F.translate(
        F.array_join(F.transform(F.split(template, ""), fill_placeholder), ""), "_", ""
    )
