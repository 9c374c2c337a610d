"""Detect and remove benchmark contamination in a training corpus.

Texts are tokenised into words: runs of ASCII digits, ASCII letters (case-insensitive) and non-ASCII characters. Each
task builds a suffix automaton of the benchmark items and streams documents through it, so the corpus is not shuffled.
"""

import math
import re
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingshift.functions.sql import with_columns, quoted, unique_column_name, struct
from ratingshift.llm.batches import TextFunction, sanitize_text, with_text_columns
from ratingshift.llm.expressions import let, replace_spans, running_max
from ratingshift.llm.suffix_automaton import SuffixAutomaton
from ratingshift.llm.window_filter import build_window_filter
from ratingshift.operators.joins import join_lookup
from ratingshift.operators.reshape import union_all
from ratingshift.sources.scratch import checkpoint_table

REMOVAL_MARKER = "…"

# Benchmark items are split into blocks of about this size. The automaton for one block needs roughly 100 MB.
BLOCK_BYTES = 1024 * 1024

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_FINDINGS_SCHEMA = (
    "STRUCT<n_words BIGINT, item_ids ARRAY<STRING>,"
    " spans ARRAY<STRUCT<start INT, end INT, start_word INT, end_word INT>>>"
)


@dataclass(frozen=True)
class OverlapThreshold:
    """The minimum contiguous overlap with a benchmark item that counts as a match. Either threshold is sufficient.

    Attributes:
        words: The minimum number of consecutive matching words.
        item_coverage: The minimum fraction of the item's words. At 1, a short item must match in full.
    """

    words: int = 10
    item_coverage: float = 1.0

    def window(self, item_word_count: int) -> int:
        """Return the number of consecutive words required to match an item of the given length."""
        return max(
            1,
            min(self.words, math.ceil(round(self.item_coverage * item_word_count, 9))),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThreshold = OverlapThreshold(),
    text: str = "text",
) -> DataFrame:
    """Annotate each document with its matches in ``benchmark``, which has ``item_id`` and ``text`` columns.

    Adds ``n_words``; ``n_hit``, the number of matched words; ``item_ids``, sorted as strings; and ``spans``, the
    maximal runs of matched words as code point (``start``, ``end``) and word (``start_word``, ``end_word``) offsets.
    Offsets are zero-based and end-exclusive. Existing columns with these names are replaced; all others are preserved.

    A null or empty text has no words, and an item with such a text never matches. Long texts are not truncated. Item
    ids are deduplicated, and a null id becomes the empty string. Documents are processed independently, so duplicate
    rows are preserved. An empty benchmark produces no matches, and an empty corpus produces an empty result.
    """
    findings_col = unique_column_name(docs, "found")
    return with_columns(
        _with_findings(docs, benchmark, overlap, text, findings_col),
        n_words=f"{findings_col}.n_words",
        n_hit=_count_matched_words(findings_col),
        item_ids=f"{findings_col}.item_ids",
        spans=f"{findings_col}.spans",
    ).drop(findings_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThreshold = OverlapThreshold(),
    max_coverage: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Remove the spans detected by ``find_contamination`` from each text. Clean rows are returned unchanged.

    A document is dropped if its fraction of matched words exceeds ``max_coverage``. Each span is replaced with
    ``REMOVAL_MARKER``, which counts as a word, so the words on either side cannot combine into a new match.
    """
    findings_col = unique_column_name(docs, "found")
    scanned = _with_findings(docs, benchmark, overlap, text, findings_col)
    retained = scanned.filter(
        f"{_count_matched_words(findings_col)} <= {max_coverage} * {findings_col}.n_words"
    )
    cleaned_text = replace_spans(
        f"make_valid_utf8({quoted(text)})", f"{findings_col}.spans", REMOVAL_MARKER
    )
    return with_columns(
        retained,
        **{text: f"IF(size({findings_col}.spans) > 0, {cleaned_text}, {quoted(text)})"},
    ).drop(findings_col)


def _with_findings(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThreshold,
    text: str,
    name: str,
) -> DataFrame:
    """Add the contamination findings as a struct column called ``name``.

    Every document is matched against the first block of items. The remaining blocks only scan the few texts that pass
    a prefilter built from all items' windows, so the corpus is read twice regardless of benchmark size.
    """
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text("text").alias("text")
    )
    total_bytes = items.selectExpr(
        "sum(octet_length(item_id) + octet_length(text) + 1)"
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)

    def search_block(df: DataFrame, block: int) -> DataFrame:
        block_items = items.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
        ).distinct()
        searcher_factory = partial(
            _build_searcher, [tuple(item) for item in block_items.collect()], overlap
        )
        return with_text_columns(
            df, text, f"{name} {_FINDINGS_SCHEMA}", searcher_factory
        )

    scanned = search_block(docs, 0)
    if num_blocks == 1:
        return scanned
    digest_col = unique_column_name(scanned, "digest")
    extra_findings_col = unique_column_name(scanned, "others")
    text_digest = F.sha2(sanitize_text(text), 256)
    candidates = checkpoint_table(
        _find_candidate_texts(
            docs.select(sanitize_text(text).alias("text")), items, overlap
        ).toDF(text)
    )
    block_matches = (
        search_block(candidates, block).filter(f"size({name}.spans) > 0")
        for block in range(1, num_blocks)
    )
    checkpointed = [
        checkpoint_table(df.select(text_digest.alias(digest_col), name))
        for df in block_matches
    ]
    findings_by_digest = (
        union_all(checkpointed)
        .groupBy(digest_col)
        .agg(F.collect_list(name).alias(extra_findings_col))
    )
    joined = join_lookup(
        scanned.withColumn(digest_col, text_digest),
        findings_by_digest,
        [digest_col],
        "left",
    )
    merged = struct(
        n_words="parts[0].n_words",
        item_ids="sort_array(array_distinct(flatten(parts.item_ids)))",
        spans=_merge_spans("sort_array(flatten(parts.spans))"),
    )
    all_findings = f"array_prepend(coalesce({extra_findings_col}, array()), {name})"
    return with_columns(joined, **{name: let(merged, parts=all_findings)}).drop(
        digest_col, extra_findings_col
    )


def _find_candidate_texts(
    texts: DataFrame, items: DataFrame, overlap: OverlapThreshold
) -> DataFrame:
    window_filter = build_window_filter(items, _tokenise, overlap.window)

    def flag_candidates(batch: pa.Array) -> list[list[bool]]:
        return [
            [
                window_filter.may_share(_tokenise(content))
                for content in batch.cast(pa.binary()).to_pylist()
            ]
        ]

    flagged = with_text_columns(
        texts, "text", "suspect BOOLEAN", lambda: flag_candidates
    )
    return flagged.filter("suspect").select("text").distinct()


def _merge_spans(spans: str) -> str:
    """Merge sorted spans whose word ranges overlap or are adjacent."""
    span_end = "reach[coalesce(get(heads, i + 1), size(spans)) - 1]"
    merged_span = struct(
        start="spans[head].start",
        end=f"{span_end}.end",
        start_word="spans[head].start_word",
        end_word=f"{span_end}.end_word",
    )
    starts_new_span = "i = 0 OR span.start_word > get(reach, i - 1).end_word"
    return let(
        f"transform(heads, (head, i) -> {merged_span})",
        spans=spans,
        reach=running_max(
            f"transform(spans, span -> {struct(end='span.end', end_word='span.end_word')})"
        ),
        heads=f"array_compact(transform(spans, (span, i) -> IF({starts_new_span}, i, NULL)))",
    )


def _count_matched_words(findings_col: str) -> str:
    return f"aggregate({findings_col}.spans, 0L, (total, span) -> total + span.end_word - span.start_word)"


def _build_searcher(
    items: list[tuple[str, str]], overlap: OverlapThreshold
) -> TextFunction:
    automaton = SuffixAutomaton(
        [(item_id, _tokenise(text.encode())) for item_id, text in items], overlap.window
    )

    def find_matches(content: bytes) -> tuple:
        words = _tokenise(content)
        word_spans, item_ids = automaton.search(words)
        offsets = (
            [match.span() for match in _WORD_PATTERN.finditer(content.decode())]
            if word_spans
            else []
        )
        return (
            len(words),
            sorted(item_ids),
            [
                (offsets[start][0], offsets[end - 1][1], start, end)
                for start, end in word_spans
            ],
        )

    return lambda texts: [
        [find_matches(content) for content in texts.cast(pa.binary()).to_pylist()]
    ]


def _tokenise(content: bytes) -> list[bytes]:
    return content.translate(_NORMALISATION_TABLE).split()
