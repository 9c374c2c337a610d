"""Expressions for parsing the raw string cells of an export.

A cell is *blank* if it is null, or empty or ``NA`` after trimming. It is *unanswered* if it is exactly ``-1``:
the question was seen but skipped. None of these expressions raises on malformed input, even in ANSI mode.
"""

from string import digits

from ratingshift.functions.sql import array, literal

MISSING = "NA"
UNANSWERED = "-1"

_PADDING_CHARS = " \t"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_MONTH_FIRST_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def trim_cell(cell: str) -> str:
    """Strip leading and trailing spaces and tabs, preserving line breaks."""
    return f"btrim({cell}, {literal(_PADDING_CHARS)})"


def text(cell: str) -> str:
    """Return the trimmed cell, or null if it is blank."""
    return _trim_and_nullify(cell, "", MISSING)


def answer_text(cell: str) -> str:
    """Return the trimmed cell, or null if it is blank or unanswered."""
    return _trim_and_nullify(cell, "", MISSING, UNANSWERED)


def number(cell: str) -> str:
    """Parse ASCII digits with an optional sign and decimal point as a double; anything else is null."""
    return _parse_number_matching(cell, _NUMBER_PATTERN)


def answer_number(cell: str) -> str:
    """Parse a cell as a double, or return null if it is non-numeric or unanswered."""
    return _parse_number_matching(
        cell, rf"(?!{UNANSWERED}[{_PADDING_CHARS}]*+\z){_NUMBER_PATTERN}"
    )


def leading_number(cell: str) -> str:
    """Extract the leading number from a labelled answer, such as the 4 in ``4 - In between``."""
    pattern = literal(rf"\A[{_PADDING_CHARS}]*+([0-9]++\.?+[0-9]*+|\.[0-9]++)(?!\.)")
    return f"try_cast(nullif(regexp_extract({cell}, {pattern}, 1), '') AS DOUBLE)"


def leading_date(cell: str) -> str:
    """Parse the text before the first space as month/day/year or year-month-day; invalid dates are null."""
    first_token = f"substring_index({trim_cell(cell)}, ' ', 1)"
    year_first = f"regexp_replace({first_token}, {literal(_MONTH_FIRST_PATTERN)}, {literal('$3-$1-$2')})"
    return (
        f"try_cast(regexp_substr({year_first}, {literal(_YEAR_FIRST_PATTERN)}) AS DATE)"
    )


def _trim_and_nullify(cell: str, *null_values: str) -> str:
    return f"IF({trim_cell(cell)} IN ({', '.join(map(literal, null_values))}), NULL, {trim_cell(cell)})"


def _parse_number_matching(cell: str, pattern: str) -> str:
    padded_pattern = literal(rf"\A[{_PADDING_CHARS}]*+{pattern}[{_PADDING_CHARS}]*+\z")
    # Fast path only: looking up single digits avoids a regex match and a cast in the common case.
    digit_values = array(["NULL", *(f"{digit}D" for digit in digits)])
    digit_lookup = f"{digit_values}[find_in_set({cell}, {literal(','.join(digits))})]"
    return f"coalesce({digit_lookup}, IF({cell} RLIKE {padded_pattern}, try_cast({cell} AS DOUBLE), NULL))"
