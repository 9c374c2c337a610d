"""Expression text for work on arrays within a row."""

from collections.abc import Callable

from ratingshift.functions.sql import array, literal, struct

_POWERS_OF_TWO = array(str(2**exponent) for exponent in range(31))


def let(body: str, /, **values: str) -> str:
    """Evaluate each value once and name it for ``body`` and for the values after it. The names hide columns."""
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def running_sum(values: str) -> str:
    """Return the cumulative sums of an array."""
    return _prefix_scan(values, "{} + {}".format)


def running_max(values: str) -> str:
    """Return the cumulative maxima of an array."""
    return _prefix_scan(values, "greatest({}, {})".format)


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Put ``replacement`` in the place of some spans of a text, once for spans that overlap or touch.

    The spans are sorted structs with ``start`` and ``end``: code points from 0, the end exclusive.
    """
    # Slices of an array cost only their length, while every substring walks the text from its start.
    kept = "array_join(slice(characters, resume[i] + 1, span.start - resume[i]), '')"
    part = f"IF(i = 0 OR span.start > resume[i], {kept} || {literal(replacement)}, '')"
    rest = "substr(given.text, element_at(resume, -1) + 1)"
    replaced = let(
        f"array_join(transform(given.spans, (span, i) -> {part}), '') || {rest}",
        characters="split(given.text, '')",
        resume=f"array_prepend({running_max('given.spans.end')}, 0)",
    )
    return let(
        f"IF(size(given.spans) > 0, {replaced}, given.text)",
        given=struct(text=text, spans=spans),
    )


def _prefix_scan(values: str, combine: Callable[[str, str], str]) -> str:
    """Combine each element of an array with all those before it.

    The reach doubles with every pass. Appending to an accumulator instead would copy it once per element.
    """
    one_pass = f"transform(totals, (total, i) -> IF(i < gap, total, {combine('totals[i - gap]', 'total')}))"
    gaps = f"filter({_POWERS_OF_TWO}, gap -> gap < size(elements))"
    return let(
        f"aggregate({gaps}, elements, (totals, gap) -> {one_pass})", elements=values
    )
