"""Predefined queries that run each operator on a data directory and return digests for comparing runs."""

from pyspark.sql import DataFrame, SparkSession

from ratingshift.functions.sql import with_columns, literal, aliased_columns, is_in
from ratingshift.llm.chat_examples import expand_prefix_targets, parse_turns, unescape
from ratingshift.llm.decontamination import find_contamination
from ratingshift.llm.dedup import Similarity, near_duplicate_groups
from ratingshift.llm.language_id import fit_language_model, identify_languages
from ratingshift.llm.pieces import count_tokens, read_model, round_trip_pieces
from ratingshift.llm.quality import score_quality
from ratingshift.llm.secret_scan import SECRET_PATTERNS, find_secrets
from ratingshift.llm.sharding import assign_shards, even_layout, shard_for_key
from ratingshift.llm.warc import read_warc, write_warc
from ratingshift.llm.warc.records import PAGE_ID, REFERS_TO_PAGE_ID, REVISIT
from ratingshift.sources.scratch import new_scratch_path

NUM_SHARDS = 24
ID_BYTES = 8

_FOLD = "crc32(string(doc_id)) % 4"
_HELD_OUT_FOLD = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``pages`` or ``conversations`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def chat_example_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, then parse those to hash each conversation's turns and training targets.

    ``formatted_chars`` is the total length of a conversation's examples.
    """
    examples = expand_prefix_targets(
        turns, train_end_marker=False, keep_unanswered=True
    )
    # Only conversations that were split across tasks need a shuffle to regroup them.
    return _compute_digests(examples.filter("NOT spread")).unionByName(
        _compute_digests(examples.filter("spread"))
    )


def _compute_digests(examples: DataFrame) -> DataFrame:
    newline = literal("\n")
    serialised_turns = (
        f"transform(turns, turn -> concat(turn.role, {newline}, turn.text, {newline}))"
    )
    parsed_df = with_columns(
        examples, turns=f"IF(complete, {parse_turns('text')}, NULL)"
    ).select(
        "conv_id",
        "n_turns",
        *aliased_columns(
            turns_read="bigint(array_size(turns))",
            turns_sha256=f"sha2(array_join({serialised_turns}, ''), 256)",
            trained=unescape("substr(text, loss_start + 1, loss_end - loss_start)"),
            chars="length(text)",
        ),
    )
    loss_text = (
        "array_join(sort_array(collect_list(struct(n_turns, trained))).trained, '')"
    )
    return parsed_df.groupBy("conv_id").agg(
        *aliased_columns(
            n_turns="max(turns_read)",
            turns_sha256="max(turns_sha256)",
            loss_chars=f"bigint(length({loss_text}))",
            loss_sha256=f"sha2({loss_text}, 256)",
            formatted_chars="sum(chars)",
            n_examples="count(*)",
        )
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, using the default vocabulary's pieces and scores as a unigram model."""
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), read_model(spark)
    )
    return counts_df.select("doc_id", "n_tokens")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files in the shared scratch directory and summarise each page's archived record."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    is_revisit = f"record_type = {literal(REVISIT)}"
    return read_warc(spark, archive_dir).select(
        *aliased_columns(
            page_id=f"bigint(fields[{literal(PAGE_ID.lower())}])",
            payload_bytes=f"IF({is_revisit}, bigint(http_fields['content-length']), length(payload))",
            payload_digest=f"IF({is_revisit}, split_part(fields['warc-payload-digest'], ':', 2), sha2(payload, 256))",
            record_type="record_type",
            refers_to=f"bigint(fields[{literal(REFERS_TO_PAGE_ID.lower())}])",
        )
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to ``NUM_SHARDS`` equal shards by id, and also report the assignment after adding a shard."""
    text_bytes = "binary(coalesce(text, ''))"
    sizes_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        *aliased_columns(
            size=f"length({text_bytes}) + {ID_BYTES}L",
            text_crc32=f"crc32({text_bytes})",
            law="'key'",
        ),
    )
    return with_columns(
        assign_shards(sizes_df, even_layout(NUM_SHARDS)),
        grown_shard=shard_for_key("doc_id", even_layout(NUM_SHARDS + 1)),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the known-pattern matches.

    Spans cover the full match, so an assignment's span starts at its keyword.
    """

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    def filter_by_kind(*kinds: str) -> str:
        return f"filter(secrets, span -> {is_in('span.kind', kinds)})"

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *aliased_columns(
            **{f"n_{kind}": f"bigint(size({filter_by_kind(kind)}))" for kind in kinds}
        ),
        *aliased_columns(
            base_sha256=f"sha2({format_spans(filter_by_kind(*kinds))}, 256)",
            spans=format_spans("secrets"),
        ),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with at least 85% similarity on five-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), Similarity(percent=85)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the default quality rules and return the result with its main text statistics."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored_df = score_quality(read_corpus_table(spark, data_dir, "documents"))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "p_good")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        *aliased_columns(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
            contaminated="n_hit > 0",
        ),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language identifier on three quarters of the documents, split by id, and predict on all of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(f"{_FOLD} != {_HELD_OUT_FOLD}"))
    held_out = aliased_columns(held_out=f"{_FOLD} <=> {_HELD_OUT_FOLD}")
    return identify_languages(docs, model).select(
        "doc_id",
        *held_out,
        "lang_pred",
        "score",
        *aliased_columns(languages="array_join(mixture.lang, ',')"),
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the default model. ``source_bytes`` counts the bytes its pieces span."""
    return round_trip_pieces(
        read_corpus_table(spark, data_dir, "documents"), read_model(spark)
    ).select(
        "doc_id",
        *aliased_columns(
            n_tokens="bigint(size(ids))",
            ids_sha256="sha2(packed_ids, 256)",
            decoded_sha256="sha2(decoded, 256)",
            source_bytes="bigint(element_at(offsets, -1) - offsets[0])",
        ),
    )
