"""SQL expressions for trimming raw strings and parsing numbers, labels and JSON fields."""

from __future__ import annotations

from stayscore.functions.sql import literal, full_match

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted values for the binary label, matched case-insensitively.
POSITIVE_WORDS = ("yes", "true", "1")
NEGATIVE_WORDS = ("no", "false", "0")
LABEL_MAPPING = dict.fromkeys(NEGATIVE_WORDS, 0) | dict.fromkeys(POSITIVE_WORDS, 1)

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
NUMBER = DECIMAL + r"|[+-]?(?i:inf|infinity)"
BOOLEAN = r"(?i:true|false)"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace.

    ``btrim`` scans its character list for every value, so a fast path skips it for the common case
    of ASCII text with visible first and last characters. The check relies on byte length equalling
    character length only for ASCII text.
    """
    is_trimmed_ascii = f"least({text}, substr({text}, octet_length({text}))) >= '!'"
    return f"IF({is_trimmed_ascii}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def count_occurrences(text: str, character: str) -> str:
    """Count the occurrences of an ASCII character in the text."""
    return f"(octet_length({text}) - octet_length(replace({text}, {literal(character)}, '')))"


def matches_trimmed(text: str, pattern: str) -> str:
    """Check whether the entire text matches the pattern, ignoring surrounding whitespace."""
    padding = r"\p{IsWhite_Space}*+"
    return full_match(text, f"{padding}(?:{pattern}){padding}")


def parse_number(text: str) -> str:
    """Parse a decimal number or infinity as a double, returning null for anything else.

    A plain cast would also accept ``12d``, ``0x1p3`` and ``NaN``.
    """
    return f"IF({matches_trimmed(text, NUMBER)}, double({strip(text)}), NULL)"


def is_finite(number: str) -> str:
    """Check that the number is neither NaN nor infinite. Null input returns null."""
    return f"(abs(double({number})) < double('inf'))"


def finite_or_null(number: str) -> str:
    """Cast the number to a double, returning null if it is not finite."""
    return f"IF({is_finite(number)}, double({number}), NULL)"


def parse_label(text: str) -> str:
    """Parse a binary label as 1 or 0, returning null for unrecognised values."""
    is_positive = matches_trimmed(text, f"(?i:{'|'.join(POSITIVE_WORDS)})")
    is_negative = matches_trimmed(text, f"(?i:{'|'.join(NEGATIVE_WORDS)})")
    return (
        f"CASE WHEN {text} = 'No' THEN 0L WHEN {text} = 'Yes' OR {is_positive} THEN 1L"
        f" WHEN {is_negative} THEN 0L END"
    )


def json_field(json_text: str, path: str) -> str:
    """Extract the variant at a dotted path, or null if it is missing or the JSON is malformed.

    The parser ignores trailing content after a complete value. To detect it, the text is wrapped in
    an array with a trailing sentinel and accepted only if the sentinel is the second element.
    """
    sentinel_suffix = literal(', "end"]')
    parsed = f"try_parse_json(concat('[', {json_text}, {sentinel_suffix}))"
    is_valid = f"try_variant_get({parsed}, '$[1]', 'string') = 'end'"
    return f"IF({is_valid}, try_variant_get({parsed}, '$[0].{path}', 'variant'), NULL)"


def json_number(field: str) -> str:
    """Convert a JSON number to a double. Other types, including numeric strings, return null."""
    return parse_number(f"to_json({field})")


def week_start(timestamp: str) -> str:
    """Truncate a timestamp to the Monday of its week."""
    return f"trunc(to_date({timestamp}), 'week')"
