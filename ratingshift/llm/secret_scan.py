"""Detect and redact credentials: known formats by regex, unknown ones by sliding-window Shannon entropy.

The scan is a single projection of built-in Spark functions, so it needs no shuffle or Python worker.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, digits, hexdigits

from pyspark.sql import DataFrame

from ratingshift.functions.sql import array, with_columns, literal, quoted, struct
from ratingshift.llm.expressions import let, replace_spans, running_sum

# Fixed-point scale for sums of count * log2(count), so rounding error does not accumulate along a string.
_UNITS_PER_BIT = 10**12


@dataclass(frozen=True)
class SecretPattern:
    """A known credential format. Matches are leftmost and non-overlapping; those that are too short are dropped.

    Attributes:
        kind: The label for matching spans.
        pattern: A Java regular expression.
        shortest: The minimum secret length in characters.
        group: The capture group containing the secret. It must end where the match ends.
    """

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used by generated keys. Any run of at least ``window`` of its characters is a candidate.

    Attributes:
        kind: The label for matching spans.
        alphabet: The characters in the class.
        window: The sliding window size in characters.
        bits: The entropy threshold, in bits per character, that at least one window must reach.
    """

    kind: str
    alphabet: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=6,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# A random window averages about 3.5 bits per character for hex and 4.0 for base64.
CHARACTER_CLASSES = (
    CharacterClass("hex_entropy", hexdigits, window=24, bits=3.0),
    CharacterClass(
        "base64_entropy", ascii_letters + digits + "+/_-", window=20, bits=3.7
    ),
)

# High-entropy false positives: UUIDs; alphabet or digit sequences; and words, identifiers and paths in which
# consecutive capitals appear only at the start of a segment and digits only at its end.
ALLOWLIST_PATTERNS = (
    r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    r"(?i)abcdefghij|0123456789",
    r"\A(?:[A-Z]?[a-z]++|(?<!\p{Alnum})[A-Z]++|[0-9]++(?!\p{Alnum})|[+/_-])++\z",
)


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``, an array of ``kind``, ``start`` and ``end`` spans (zero-based code points, end exclusive).

    Spans are sorted by start, with ties in the order of ``SECRET_PATTERNS`` and then ``char_classes``. Spans of
    different kinds may overlap. Null or empty text has no spans, and long texts are scanned in full. Rows are scanned
    independently, so duplicates are preserved and empty input gives empty output. An existing ``secrets`` column is
    replaced; all other columns are kept.

    Args:
        docs: The input DataFrame.
        text_col: The name of the column to scan.
        char_classes: The alphabets for entropy detection. A candidate with any high-entropy window is reported in full.
        allowed: An allowlist of Java regular expressions. Entropy candidates containing a match are suppressed.
            Known-pattern matches are never suppressed.
        whole_matches: Whether known-pattern spans cover the full match, such as an assignment starting at its
            keyword, instead of only the secret.
    """
    return with_columns(
        docs,
        secrets=let(
            _secret_spans(char_classes, allowed, whole_matches),
            content=f"coalesce({quoted(text_col)}, '')",
        ),
    )


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans from ``find_secrets`` with a marker, merging overlaps. Nulls and all rows are preserved."""
    redacted = replace_spans("content", _secret_spans(char_classes, allowed), marker)
    return with_columns(
        docs, **{text_col: let(redacted, content=f"string({quoted(text_col)})")}
    )


def max_window_entropy(candidate: str, char_class: CharacterClass) -> str:
    """Return a SQL expression for a candidate's maximum sliding-window entropy, in bits per character.

    With counts c over a window of w characters, the entropy is log2(w) - sum(c log2 c) / w. Each step adds one
    character and removes another, updating only their two terms of the sum. The window is initially all padding.
    """
    window = char_class.window
    terms = array(
        f"{round(count * math.log2(count or 1) * _UNITS_PER_BIT)}L"
        for count in range(window + 1)
    )
    max_total = f"terms[{window}]"
    initial_state = struct(
        counts=f"array_prepend(array_repeat(0, {len(char_class.alphabet)}), {window})",
        total=max_total,
        low=max_total,
    )
    next_state = let(
        struct(
            counts="transform(state.counts, (n, symbol) -> n + int(symbol = entering) - int(symbol = leaving))",
            total="total",
            low=f"IF(i + 1 < {window}, state.low, least(state.low, total))",
        ),
        entering="symbols[i]",
        leaving=f"IF(i < {window}, 0, symbols[i - {window}])",
        falling="state.counts[leaving]",
        rising="state.counts[entering] - int(entering = leaving)",
        total="state.total - terms[falling] + terms[falling - 1] - terms[rising] + terms[rising + 1]",
    )
    entropy = f"log2({window}) - state.low / {window * _UNITS_PER_BIT}D"
    return let(
        f"aggregate(sequence(0, size(symbols) - 1), {initial_state}, (state, i) -> {next_state}, state -> {entropy})",
        symbols=f"transform(split({candidate}, ''), letter -> instr({literal(char_class.alphabet)}, letter))",
        terms=terms,
    )


def _secret_spans(
    char_classes: Sequence[CharacterClass],
    allowed: Sequence[str],
    whole_matches: bool = False,
) -> str:
    """Return a SQL expression for all secret spans in ``content``."""
    searches = [
        (spec.kind, spec.pattern, spec.group, f"length(found) >= {spec.shortest}")
        for spec in SECRET_PATTERNS
    ]
    is_allowlisted = " OR ".join(
        ["false", *(f"found RLIKE {literal(pattern)}" for pattern in allowed)]
    )
    for char_class in char_classes:
        char_pattern = f"[{re.escape(char_class.alphabet)}]"
        is_high_entropy = (
            f"{max_window_entropy('found', char_class)} >= {literal(char_class.bits)}"
        )
        run_pattern = f"(?<!{char_pattern}){char_pattern}{{{char_class.window},}}"
        searches.append(
            (
                char_class.kind,
                run_pattern,
                0,
                f"NOT ({is_allowlisted}) AND {is_high_entropy}",
            )
        )
    spans_by_kind = array(
        _match_spans(rank, *search, whole_matches)
        for rank, search in enumerate(searches)
    )
    sorted_spans = f"sort_array(flatten({spans_by_kind}))"
    return f"transform({sorted_spans}, span -> {struct(kind='span.kind', start='span.start', end='span.end')})"


def _match_spans(
    rank: int, kind: str, pattern: str, group: int, condition: str, whole_matches: bool
) -> str:
    """Return a SQL expression for the match spans in ``content`` whose capture group, ``found``, meets a condition.

    Spark returns the text of each match but not its offset, so offsets are derived from match and gap lengths.
    """
    regex = literal(pattern)
    span_text = "whole[place]" if whole_matches else "found"
    span = struct(
        start=f"ends[place] - length({span_text})",
        rank=str(rank),
        end="ends[place]",
        kind=literal(kind),
    )
    spans = let(
        f"array_compact(transform(secrets, (found, place) -> IF(wanted[place], {span}, NULL)))",
        whole=f"regexp_extract_all(content, {regex}, 0)" if group else "secrets",
        gaps=f"split(content, {regex})",
        ends=running_sum(
            "transform(whole, (hit, place) -> length(gaps[place]) + length(hit))"
        ),
    )
    return let(
        f"IF(array_contains(wanted, true), {spans}, array())",
        secrets=f"regexp_extract_all(content, {regex}, {group})",
        wanted=f"transform(secrets, found -> {condition})",
    )
