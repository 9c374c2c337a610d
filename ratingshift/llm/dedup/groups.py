"""Group near-duplicate documents and deduplicate them to one row per group."""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingshift.functions.sql import aliased_columns, quoted, unique_column_name
from ratingshift.llm.batches import sanitize_text, with_text_columns
from ratingshift.llm.dedup.linking import IDENTITY_COLUMNS, find_similar_components
from ratingshift.llm.dedup.similarity import SKETCH_SCHEMA, Similarity, sketch_texts
from ratingshift.operators.joins import join_lookup
from ratingshift.sources.scratch import checkpoint_table, staged

_KEEPER_SORT_KEY = "struct(id IS NULL AS nameless, id, text_hash)"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its key, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key in the document's connected component, and ``kept`` is true if that is the
    row's own key. Every link is verified against the full shingle sets; long texts are not truncated.

    A text that is null or has no words has an empty shingle set and never matches. Null keys sort last, so
    ``component_id`` is null only if the component has no other key. Rows sharing a key are evaluated by their own
    texts, and duplicate rows get the same result. Empty input produces an empty result. No other columns are read.
    """
    return _group_duplicates(docs, similarity, key, text).select(
        F.col("id").alias(key),
        "n_shingles",
        *aliased_columns(component_id="keeper.id", kept="id <=> keeper.id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group found by ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest key is kept. Ties are broken by text hash, then arbitrarily.
    Rows without words belong to no group and are always kept.
    """
    grouped_docs = _group_duplicates(docs, similarity, key, text).filter(
        "n_shingles > 0"
    )
    decisions = grouped_docs.groupBy(*IDENTITY_COLUMNS).agg(
        *aliased_columns(copies="count(*)", stays=f"any(keeper = {_KEEPER_SORT_KEY})")
    )
    join_keys = [unique_column_name(docs, name) for name in IDENTITY_COLUMNS]
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, _identity_columns(key, text), strict=True))
    )

    def join_decisions(condition: str, how: str) -> DataFrame:
        return join_lookup(
            keyed_docs,
            decisions.filter(condition).select(IDENTITY_COLUMNS).toDF(*join_keys),
            join_keys,
            how,
        )

    deduplicated = join_decisions("NOT stays OR copies > 1", "left_anti")
    if decisions.filter("stays AND copies > 1").count():
        deduplicated = deduplicated.unionByName(
            join_decisions("stays AND copies > 1", "left_semi").dropDuplicates(
                join_keys
            )
        )
    return deduplicated.drop(*join_keys)


def _group_duplicates(
    docs: DataFrame, similarity: Similarity, key: str, text: str
) -> DataFrame:
    """Return each document's ``IDENTITY_COLUMNS``, ``n_shingles`` and ``keeper``, the first document in its group."""
    texts = docs.select(*_identity_columns(key, text), sanitize_text(text)).toDF(
        *IDENTITY_COLUMNS, "text"
    )
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        sketched = with_text_columns(
            texts, "text", SKETCH_SCHEMA, lambda: partial(sketch_texts, similarity)
        )
        sketches = materialize(sketched.drop("text"))
        by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles"
        )
        distinct_sets = by_fingerprint.agg(
            *aliased_columns(
                first=f"min({_KEEPER_SORT_KEY})", registers="any_value(registers)"
            )
        )
        # Materialize the generated node ids so they stay stable if a downstream task is retried.
        distinct_sets = materialize(
            distinct_sets.selectExpr(
                "*",
                "first.id",
                "first.text_hash",
                "monotonically_increasing_id() AS node",
            )
        )

        components = find_similar_components(
            distinct_sets, texts, similarity, materialize
        )
        linked_sets = checkpoint_table(
            distinct_sets.select("node", "first").join(components, "node")
        )
        component_keepers = checkpoint_table(
            linked_sets.groupBy("component").agg(*aliased_columns(keeper="min(first)"))
        )
        set_keepers = distinct_sets.join(
            linked_sets.join(component_keepers, "component").select("node", "keeper"),
            "node",
            "left",
        )
        all_docs = sketches.join(
            set_keepers.select("fingerprint", "first", "keeper"), "fingerprint", "left"
        )
        return checkpoint_table(
            all_docs.select(
                *IDENTITY_COLUMNS,
                "n_shingles",
                *aliased_columns(keeper=f"coalesce(keeper, first, {_KEEPER_SORT_KEY})"),
            )
        )


def _identity_columns(key: str, text: str) -> list[Column]:
    return [F.col(quoted(key)), F.xxhash64(sanitize_text(text))]
