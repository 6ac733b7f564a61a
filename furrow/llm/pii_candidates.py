"""SQL expressions that generate candidate PII spans and extract their features.

Patterns use possessive quantifiers and match only from token boundaries, so they run in linear
time and constant stack space on texts of any length.
"""

from typing import NamedTuple

from furrow.llm.span_sql import let, matches

KINDS = ("email", "ip", "card", "phone")


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII. If ``certain``, its well-formed matches are always accepted."""

    kind: str
    pattern: str
    certain: bool = False


_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL = r"[A-Za-z0-9-]++"
_OBFUSCATED_AT = r"(?: ?[\[({](?i:at|@)[\])}] ?| @ )"
_OBFUSCATED_DOT = r"(?: ?[\[({](?i:dot|\.)[\])}] ?| (?i:dot) )"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        certain=True,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", certain=True),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", certain=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", certain=True),
    # Addresses that are defanged or obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        rf"{_EMAIL_LOCAL_PART}{_OBFUSCATED_AT}{_DOMAIN_LABEL}(?:(?:{_OBFUSCATED_DOT}|\.){_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "email",
        rf"{_EMAIL_LOCAL_PART}(?: (?i:at) |@){_DOMAIN_LABEL}(?:{_OBFUSCATED_DOT}{_DOMAIN_LABEL})++",
    ),
    CandidateGenerator(
        "ip",
        rf"[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{0,2}}(?:{_OBFUSCATED_DOT}[0-9]{{1,3}}){{1,3}}",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+"
    ),
    # Numbers that the strict patterns miss or merge with adjacent digits.
    CandidateGenerator("card", r"(?<!\d)\d{13,19}+(?!\d)"),
    CandidateGenerator(
        "card", r"(?<!\d)\d{4}([ ./-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)"
    ),
    CandidateGenerator(
        "phone",
        r"(?<!\d)(?:\+?\d[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "phone", r"(?<!\d)\d{2,11}+(?!\d)(?:[ ./-]\d{2,8}+(?!\d)){0,4}+"
    ),
)

# Every pattern requires one of these, so texts without any can be skipped.
_PREFILTER_PATTERN = r"[0-9@:\[({]|(?i: dot )"

# Context keywords that indicate PII, and keywords that indicate a non-PII number.
_PII_KEYWORDS = "call|phone|tel|mobile|cell|fax|contact|mail|write|card|visa|amex|paid|ip|host|login"
_NON_PII_KEYWORDS = "order|invoice|isbn|serial|sku|ref|ticket|total|version|build|page|year|date|time|score"
_DATE = r"(?:19|20)\d\d[./-][01]\d[./-][0-3]\d|[0-3]\d[./-][0-3]\d[./-](?:19|20)\d\d"

# SQL for each feature of a candidate ``c``: format features first, then context features.
FEATURES = {
    **{f"is_{kind}": f"c.kind = '{kind}'" for kind in KINDS},
    "well_formed": "c.well_formed",
    "length": "length(c.value)",
    "n_digits": "regexp_count(c.value, '[0-9]')",
    "n_groups": "regexp_count(c.value, '[0-9A-Za-z]+')",
    "first_group": "length(regexp_extract(c.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(c.value), '[0-9]+', 0))",
    "dialling_prefix": "c.value RLIKE '^[+(0]'",
    "like_a_date": f"c.value RLIKE r'{_DATE}'",
    "glued_before": r"c.before RLIKE r'(?:[\w$#/+=-]|[0-9][.,)] ?)\z'",
    "glued_after": r"c.after RLIKE r'^(?:[\w%/]|[.,-][0-9])'",
    "personal_cue": rf"c.before RLIKE r'(?i)\b(?:{_PII_KEYWORDS})\b'",
    "other_cue": rf"c.before RLIKE r'(?i)\b(?:{_NON_PII_KEYWORDS})\b'",
}


def luhn_remainder_sql(digits: str) -> str:
    """Return SQL for the Luhn checksum of a digit string, modulo 10."""
    doubled = "get(array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9), ascii(digit) - 48)"
    term = f"IF(place % 2 = 0, ascii(digit) - 48, {doubled})"
    terms = f"transform(split(reverse({digits}), ''), (digit, place) -> {term})"
    return f"aggregate({terms}, 0, (total, term) -> (total + term) % 10)"


_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Per-kind SQL predicates that validate the format of a match ``m``.
_WELL_FORMED = {
    "email": "true",
    "ip": f"""m.value RLIKE '^{_OCTET}(?:[^0-9:]+{_OCTET}){{3}}$'
        OR regexp_count(m.value, '::') = 1 OR regexp_count(m.value, ':+') = 7""",
    "card": let(
        "d",
        _DIGITS,
        f"length(d) >= 12 AND length(d) <= 19 AND {luhn_remainder_sql('d')} = 0",
    ),
    "phone": f"{_DIGITS} RLIKE '^.{{9,15}}$'",
}


def candidates_sql(text: str) -> str:
    """Return SQL for all candidate spans in a text. They may overlap; a null text has none."""
    candidate_arrays = [
        f"""transform({matches(text, generator.pattern)}, m -> struct(
            '{generator.kind}' AS kind, {generator.certain} AS certain,
            ({_WELL_FORMED[generator.kind]}) AS well_formed, m.start AS start, m.end AS end,
            m.value AS value, m.before AS before, m.after AS after))"""
        for generator in GENERATORS
    ]
    return f"IF({text} RLIKE r'{_PREFILTER_PATTERN}', concat({', '.join(candidate_arrays)}), array())"


def feature_array_sql() -> str:
    """Return SQL for the ``FEATURES`` of a candidate ``c`` as an array of doubles."""
    return f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
