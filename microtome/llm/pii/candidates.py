"""Extracts validated PII spans, candidate spans, and the features used to classify candidates.

Patterns never backtrack into a repetition and never restart inside a run that has already failed
to match, so on any input they take linear time and do not need a deep stack in Java's regex engine.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from microtome.llm.spans import let, matches


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum of a digit string, which is a multiple of ten for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, digit).otherwise(doubled).try_cast("int")

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit), F.lit(0), F.try_add
    )


def _is_card(value: Column) -> Column:
    digits = extract_digits(value)
    return F.length(digits).between(12, 19) & (luhn_sum(digits) % 10 == 0)


def _is_iban(value: Column) -> Column:
    """Check that the value is 1 mod 97, with its first four characters last and A-Z as 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(
        F.regexp_replace(value, "[^A-Z0-9]", ""), "^(.{4})(.*)", "$2$1"
    )
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Strict formats: a pattern and a validator. A match that passes validation is treated as certain.
FORMATS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(9, 15),
    ),
}

_AT = r"(?:@|[\[({](?i:at)[\])}])"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?)"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"
# Three digit groups joined by punctuation form a complete value: a date, an IP address or a phone
# number. An adjacent space ends a phone number, unless it follows a country code.
_PUNCTUATED = r"\(?[0-9]{1,5}(?:[./-]|\) ?)[0-9]{1,8}[./-][0-9]{1,8}"
_INNER_SPACE = rf" (?<!{_PUNCTUATED} )(?:(?<=\+[0-9]{{1,3}} )|(?!{_PUNCTUATED}))"

# High-recall patterns. They also match dates, order numbers, versions and times, and can overlap.
CANDIDATE_PATTERNS = {
    "email": rf"(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]{{1,64}}+ ?{_AT} ?"
    rf"{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL}){{1,8}}+",
    "ip": r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?<!:)",
    "card": r"[0-9](?<![0-9]{2})[0-9]{3}([ .-]?)[0-9]{4,6}(?:\1[0-9]{4,5}){1,2}(?![0-9])",
    "phone": r"[+(0-9](?<![0-9].)(?=(?:[ ()./-]{0,2}+[0-9]){6})"
    rf"[0-9]{{0,14}}+(?:(?>\) ?|[(./-]|{_INNER_SPACE}\(?)[0-9]{{1,8}}+){{0,5}}(?![0-9])",
    "ssn": r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
    "iban": r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?+(?!\w)",
}
KINDS = tuple(CANDIDATE_PATTERNS)

# Keywords that typically precede each kind of PII, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "client", "address", "login from"),
    "card": (
        "card",
        "credit card",
        "visa",
        "mastercard",
        "amex",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "transfer to", "konto", "compte", "cuenta"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "part",
    "isbn",
    "ticket",
    "version",
    "build",
    "total",
    "timestamp",
)

_DATE = r"^(?:(?:19|20)\d\d([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2(?:19|20)\d\d)(?!\d)"
_YEARS = r"^\(?[12]\d{3}(?:[ /-][12]\d{3})+$"


def validated_spans(text: Column) -> Column:
    """Return the matches of ``FORMATS`` that pass validation, ordered by kind."""

    def find_valid_matches(kind: str, search_text: Column) -> Column:
        pattern, validator = FORMATS[kind]
        return F.filter(
            matches(search_text, kind, pattern), lambda span: validator(span["value"])
        )

    return _concat_spans_by_kind(text, tuple(FORMATS), find_valid_matches)


def candidate_spans(text: Column) -> Column:
    """Return all matches of ``CANDIDATE_PATTERNS`` with their ``features``, ordered by kind."""
    return F.transform(
        _concat_spans_by_kind(
            text,
            KINDS,
            lambda kind, search_text: matches(
                search_text, kind, CANDIDATE_PATTERNS[kind]
            ),
        ),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")),
            F.array(
                *(feature.cast("double") for feature in features(span).values())
            ).alias("features"),
        ),
    )


def features(span: Column) -> dict[str, Column]:
    """Build the classifier's features from a span's kind, format and surrounding text."""
    kind, value, before, after = (
        span[name] for name in ("kind", "value", "before", "after")
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern))

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})[^0-9\n]{{0,16}}\z"
        )

    return {
        **{f"is_{name}": kind == name for name in KINDS},
        "length": F.length(value),
        "digits": count_matches("[0-9]"),
        "letters": count_matches(r"\p{L}"),
        "digit_groups": count_matches("[0-9]+"),
        "first_group": F.length(F.regexp_extract(value, "[0-9]+", 0)),
        "last_group": F.length(F.regexp_extract(value, r"[0-9]*\z", 0)),
        "lone_digits": count_matches("(?<=[^0-9+(])[0-9](?![0-9])"),
        "ends_in_letters": value.rlike(r"\p{L}{2}\z"),
        "spaces": count_matches(" "),
        "dots": count_matches(r"\."),
        "dashes": count_matches("-"),
        "colons": count_matches(":"),
        "shortened": value.contains("::"),
        "bracketed": value.rlike(r"[\])}]"),
        "leading_plus": value.startswith("+"),
        "leading_zero": value.rlike(r"^\(?0"),
        "like_a_date": value.rlike(f"{_DATE}|{_YEARS}"),
        "checksum_holds": F.when(kind == "iban", _is_iban(value)).otherwise(
            _is_card(value)
        ),
        "own_cue": F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(CONTEXT_KEYWORDS[name]))
                for name in KINDS
            )
        ),
        "other_cue": is_preceded_by(NON_PII_KEYWORDS),
        "joined_before": before.rlike(r"(?:[\p{L}\p{N}][./:_-]?|[+$€£#])\z"),
        "joined_after": after.rlike(r"^[./:_-]?[\p{L}\p{N}@]"),
        "amid_hex": before.rlike(r"[A-Fa-f]\z") | after.rlike("^[A-Fa-f]"),
        "amid_numbers": before.rlike(r"[0-9]\)? \z") | after.rlike("^ [0-9]"),
    }


def _concat_spans_by_kind(
    text: Column, kinds: tuple[str, ...], find_spans: Callable[[str, Column], Column]
) -> Column:
    """Concatenate each kind's spans, skipping kinds that need an at sign or digit the text lacks."""

    def select_search_text(
        kind: str, full_text: Column, text_with_digits: Column
    ) -> Column:
        if kind == "email":
            return F.when(
                full_text.rlike(r"[@\[({](?:(?<=@)|(?i:at))"), full_text
            ).otherwise("")
        return text_with_digits

    def concat_spans(full_text: Column, text_with_digits: Column) -> Column:
        return F.concat(
            *(
                let(
                    select_search_text(k, full_text, text_with_digits),
                    lambda search_text: find_spans(k, search_text),
                )
                for k in kinds
            )
        )

    def prefilter_and_search(full_text: Column) -> Column:
        text_with_digits = F.when(full_text.rlike("[0-9]"), full_text).otherwise("")
        return let(
            text_with_digits, lambda bound_text: concat_spans(full_text, bound_text)
        )

    return let(text, prefilter_and_search)
