"""Chat formatting by prefix-target expansion: one training example per assistant turn.

A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Roles and texts are
escaped by inserting a backslash after every ``<`` that precedes ``|`` or a backslash. This prevents special token
injection, and removing those backslashes restores the original. Only built-in Spark functions are used.
"""

from pyspark.sql import DataFrame

from ratingshift.functions.sql import with_columns, literal, aliased_columns, struct
from ratingshift.llm.expressions import let, running_sum

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ASSISTANT = "assistant"

# Output size is quadratic in conversation length, so longer conversations are split across tasks to avoid skew.
TURNS_PER_TASK = 64

_LINE_BREAK = "\n"
_ESCAPED_LINE_BREAK = "<\\n"


def expand_prefix_targets(
    turns_df: DataFrame, train_end_marker: bool = True, keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per assistant turn, with all earlier turns as context and loss on that reply only.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows are kept as separate
    turns. Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Other
    columns are ignored, and empty input produces no examples. Texts are never truncated. Each conversation must fit
    in a single row, since its last example contains all of it.

    Args:
        turns_df: One row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``.
        train_end_marker: Whether the loss span includes the reply's end marker, which teaches the model to stop.
        keep_unanswered: Whether to emit a final example with an empty loss span for conversations that do not end
            with a reply, so that every turn appears in the output.

    Returns:
        ``conv_id``, ``n_turns`` (number of turns in the example), ``complete`` (whether it covers the whole
        conversation), ``text``, and the loss span as ``loss_start`` and ``loss_end`` (zero-based code point offsets,
        end exclusive). ``spread`` flags conversations that were split across tasks. The remaining examples can be
        grouped by ``conv_id`` without a shuffle.
    """
    turn = struct(
        unnumbered="turn IS NULL",
        turn="turn",
        role="coalesce(role, '')",
        text="coalesce(text, '')",
    )
    conversations_df = turns_df.groupBy("conv_id").agg(
        *aliased_columns(turns=f"sort_array(collect_list({turn}))")
    )

    turn_span = struct(
        n_turns="bigint(i + 1)",
        start="ends[i] - lengths[i]",
        end="ends[i]",
        reply=f"turn.role = {literal(ASSISTANT)}",
    )
    is_target = (
        "place.reply OR place.n_turns = size(turns)"
        if keep_unanswered
        else "place.reply"
    )
    targets = let(
        f"filter(transform(turns, (turn, i) -> {turn_span}), place -> {is_target})",
        lengths="transform(written, turn -> length(turn))",
        ends=running_sum("lengths"),
    )
    formatted_df = with_columns(
        conversations_df,
        written=f"transform(turns, turn -> {_format_turn('turn.role', 'turn.text')})",
    )
    transcripts_df = formatted_df.select(
        "conv_id",
        *aliased_columns(
            length="size(turns)", transcript="array_join(written, '')", targets=targets
        ),
    )

    prefix_length = len(TURN_START + ASSISTANT + _LINE_BREAK)
    suffix_length = len(_LINE_BREAK if train_end_marker else TURN_END + _LINE_BREAK)
    examples_df = _split_long_conversations(transcripts_df).selectExpr(
        "* EXCEPT (targets)", "explode(targets) AS target"
    )
    return examples_df.select(
        "conv_id",
        "target.n_turns",
        *aliased_columns(
            complete="target.n_turns = length",
            text="left(transcript, target.end)",
            loss_start=f"IF(target.reply, target.start + {prefix_length}, target.end)",
            loss_end=f"IF(target.reply, target.end - {suffix_length}, target.end)",
        ),
        "spread",
    )


def parse_turns(text: str) -> str:
    """Return an expression that parses a formatted example into an array of ``role`` and ``text`` structs."""
    bodies = f"filter(split({text}, {_quote_regex(TURN_END + _LINE_BREAK)}), body -> body != '')"
    role_and_text = (
        f"split(substr(body, {len(TURN_START) + 1}), {_quote_regex(_LINE_BREAK)}, 2)"
    )
    role = unescape(_replace("parts[0]", _ESCAPED_LINE_BREAK, _LINE_BREAK))
    return f"transform({bodies}, body -> {let(struct(role=role, text=unescape('parts[1]')), parts=role_and_text)})"


def unescape(text: str) -> str:
    """Return an expression that reverses the escaping applied to text in an example."""
    return _replace(text, "<\\", "<")


def _split_long_conversations(transcripts_df: DataFrame) -> DataFrame:
    """Split the targets of long conversations into chunks and repartition them. Short ones are not shuffled."""
    long_df = transcripts_df.filter(f"length > {TURNS_PER_TASK}")
    chunks_df = with_columns(
        long_df, run=f"explode(sequence(0, size(targets), {TURNS_PER_TASK}))"
    )
    chunks_df = with_columns(
        chunks_df, targets=f"slice(targets, run + 1, {TURNS_PER_TASK})"
    )
    # Chunks are small but expensive to expand. Without an explicit partition count, AQE would coalesce them again.
    shuffled_df = chunks_df.repartition(
        int(chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "conv_id",
        "run",
    )
    short_df = transcripts_df.filter(f"length <= {TURNS_PER_TASK}")
    # The flag is a literal in each branch of the union, so filtering on it prunes the other branch from the plan.
    return with_columns(short_df, spread="false").unionByName(
        with_columns(shuffled_df.drop("run"), spread="true")
    )


def _format_turn(role: str, text: str) -> str:
    escaped_role = _replace(_escape(role), _LINE_BREAK, _ESCAPED_LINE_BREAK)
    parts = [
        literal(TURN_START),
        escaped_role,
        literal(_LINE_BREAK),
        _escape(text),
        literal(TURN_END + _LINE_BREAK),
    ]
    return f"concat({', '.join(parts)})"


def _escape(text: str) -> str:
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def _replace(text: str, old: str, new: str) -> str:
    return f"replace({text}, {literal(old)}, {literal(new)})"


def _quote_regex(text: str) -> str:
    return literal(rf"\Q{text}\E")
