"""Decode the randomiser's flow ids and derive the presentation order of the dimensions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ratingshift.design import Design
from ratingshift.functions.cells import UNANSWERED, text
from ratingshift.functions.sql import (
    array,
    with_columns,
    literal,
    aliased_columns,
    is_in,
    quoted,
    recode,
    relabel,
)

Codebook = Mapping[str, str | None]

LONGEST_CODEBOOK = 10_000


def codebook_entries(codebook_df: DataFrame) -> DataFrame:
    """Return one row per flow id with its first label, its line count and whether its labels conflict."""
    cleaned_df = with_columns(
        codebook_df, flow_id=text("flow_id"), flow_key=text("flow_key")
    ).filter("flow_id IS NOT NULL")
    return cleaned_df.groupBy("flow_id").agg(
        *aliased_columns(
            flow_key="min_by(flow_key, line_no)",
            n_lines="count(*)",
            conflicting="min(struct(flow_key)) <> max(struct(flow_key))",
        )
    )


def load_codebook(codebook_df: DataFrame) -> Codebook:
    """Return a mapping from flow id to label, keeping the first line for duplicate ids.

    A codebook describes the questionnaire, not the responses, and is also used to rename columns. It is therefore
    collected to the driver while the query plan is built.

    Raises:
        ValueError: If it has more than ``LONGEST_CODEBOOK`` ids, which no questionnaire's flow needs.
    """
    entries = (
        codebook_entries(codebook_df)
        .select("flow_id", "flow_key")
        .take(LONGEST_CODEBOOK + 1)
    )
    if len(entries) > LONGEST_CODEBOOK:
        raise ValueError(f"A flow codebook may have at most {LONGEST_CODEBOOK} ids")
    return dict(entries)


def decoded(value: str, codebook: Codebook, keep_unknown: bool = True) -> str:
    """Return an expression that maps a flow id to its label.

    With ``keep_unknown``, unknown values other than ``UNANSWERED`` pass through. Otherwise they become null.
    """
    if not keep_unknown:
        return recode(value, codebook, otherwise="string(NULL)")
    labels = {
        flow_id: None if label == UNANSWERED else label
        for flow_id, label in codebook.items()
    }
    return relabel(value, {UNANSWERED: None, **labels})


def decode_cells(
    responses: DataFrame, columns: Sequence[str], codebook: Codebook
) -> DataFrame:
    """Trim and decode columns that hold one flow id each."""
    cleaned_df = with_columns(
        responses, **{column: text(quoted(column)) for column in columns}
    )
    return with_columns(
        cleaned_df, **{column: decoded(quoted(column), codebook) for column in columns}
    )


def decode_column_names(
    responses: DataFrame,
    columns: Sequence[str],
    codebook: Codebook,
    reserved: Iterable[str] = (),
) -> DataFrame:
    """Rename columns to their codebook labels, skipping labels that are missing, blank, in use or reserved."""
    used_names = {column.lower() for column in (*responses.columns, *reserved)}
    renames = {}
    for column in columns:
        label = codebook.get(column)
        if label and label.lower() not in used_names:
            renames[column] = label
            used_names.add(label.lower())
    return responses.withColumnsRenamed(renames)


def list_decoded_cells(
    responses: DataFrame, columns: Sequence[str], codebook: Codebook, key: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` for each distinct response and decode the column names and values."""
    cells_df = (
        responses.select(*key, *columns)
        .distinct()
        .unpivot(list(key), list(columns), "column_name", "cell")
    )
    decoded_cols = aliased_columns(
        decoded_name=relabel("column_name", codebook),
        decoded_value=decoded("cell", codebook),
    )
    return with_columns(cells_df, cell=text("cell")).select(
        *key, "column_name", *decoded_cols
    )


def branch_sequences(design: Design, codebook: Codebook) -> dict[str, str]:
    """Return an expression per branch that parses its order string into an array of decoded flow ids."""

    def parse_sequence(column: str) -> str:
        tokens = f"coalesce(split({text(quoted(column))}, '[|]'), array())"
        label_expr = decoded("piece", codebook, design.keep_unknown_flow_ids)
        return f"transform(slice({tokens}, 1, {len(design.letters)}), piece -> {label_expr})"

    return {
        branch: parse_sequence(column) for branch, column in design.branches.items()
    }


def shown_sequence(design: Design, codebook: Codebook) -> str:
    """Return an array expression for the presentation order, using the first non-null branch at each position."""

    def coalesce_arrays(preferred: str, fallback: str) -> str:
        return f"zip_with({preferred}, {fallback}, (preferred, other) -> coalesce(preferred, other))"

    return reduce(coalesce_arrays, branch_sequences(design, codebook).values())


def order_as_columns(design: Design) -> dict[str, str]:
    """Return expressions that flatten the ``branches`` struct and the ``shown`` sequence into columns.

    Each branch gets a column per position, such as ``up_1``. Each letter gets a column with its ordinal label.
    """
    indices = range(len(design.letters))
    branch_exprs = {
        f"{branch}_{i + 1}": f"get(branches.{branch}, {i})"
        for branch in design.branches
        for i in indices
    }
    ordinal_exprs = {
        letter.lower(): position_word(design, shown_position("shown", literal(letter)))
        for letter in design.letters
    }
    return {**branch_exprs, **ordinal_exprs}


def shown_letters(design: Design, shown: str) -> str:
    """Return an expression that concatenates the distinct dimension letters in order of first appearance."""
    return f"array_join(array_distinct(filter({shown}, piece -> {is_in('piece', design.letters)})), '')"


def shown_position(shown: str, letter: str) -> str:
    """Return an expression for the first 1-based position of ``letter`` in ``shown``, or null if it is absent."""
    return f"int(nullif(array_position({shown}, {letter}), 0))"


def position_word(design: Design, position: str) -> str:
    """Return an expression that maps a position to its ordinal label, such as ``first`` or ``second``."""
    return f"try_element_at({array(map(literal, design.positions))}, {position})"


def presentation_order(
    responses: DataFrame, design: Design, codebook: Codebook, key: Sequence[str]
) -> DataFrame:
    """Return one row per distinct response and letter, with the position at which it was shown."""
    order_strings_df = responses.select(*key, *design.order_columns).distinct()
    sequences_df = order_strings_df.select(
        *key, *aliased_columns(shown=shown_sequence(design, codebook))
    )
    exploded_df = sequences_df.selectExpr(
        "*", f"explode({array(map(literal, design.letters))}) AS scenario"
    )
    positions_df = with_columns(
        exploded_df, position=shown_position("shown", "scenario")
    ).drop("shown")
    return with_columns(positions_df, scenario_order=position_word(design, "position"))
