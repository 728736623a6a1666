"""Format conversations as training windows that fit a token budget.

Windows contain whole turns. Each starts with the conversation's system turn and repeats a few turns of history, and
the loss mask covers an assistant turn only in the window where it first appears. Long conversations are processed in
sections of a fixed number of turns, each with a copy of the context it needs, so no task holds one entirely in memory.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appvitals.llm import chat_template as template
from appvitals.llm.columns import text_or_empty
from appvitals.llm.tasks import arrow_schema, map_slices, prepare_tasks
from appvitals.llm.tokens import broadcast_encoder
from appvitals.operators.skew import find_hot_keys
from appvitals.workspace import materialized

_TURNS_PER_BUCKET = 4096
_MIN_RANGE_PARTITIONS = 128
_MAX_LONG = 2**63 - 1
_SPANS_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("history", "start", "end")])
)
_WINDOW_BATCH_SIZE = 512
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, "
    "n_windows bigint"
)
_WINDOW_OR_DIGEST_SCHEMA = (
    "conv_id bigint, first_turn bigint, repeated_turns int, text string, "
    f"loss_spans array<struct<start: int, end: int>>, digest struct<{_DIGEST_SCHEMA}>"
)


@dataclass(frozen=True)
class TokenBudget:
    """Token limit for a window and limits on its repeated history. Each control string counts as one token.

    A new window also starts after every ``section_turns`` turns.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    section_turns: int = 512

    def spans(
        self, token_counts: list[int], num_pinned: int, start: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(history_start, start, end)`` turn indices for each window, given per-turn token counts.

        A window contains the first ``num_pinned`` turns, then ``history_start:end``. Turns from ``start`` on are new.
        """
        prefix_sums = [0, *accumulate(token_counts)]
        available_tokens = self.tokens - 1 - prefix_sums[num_pinned]
        while start < len(token_counts):
            first_new = max(start, num_pinned)
            min_end = min(first_new + 1, len(token_counts))
            history_budget = min(
                self.history_tokens,
                available_tokens - (prefix_sums[min_end] - prefix_sums[first_new]),
            )
            history_start = min(
                first_new,
                max(
                    num_pinned,
                    first_new - self.history_turns,
                    bisect_left(prefix_sums, prefix_sums[first_new] - history_budget),
                ),
            )
            end = max(
                min_end,
                bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
                - 1,
            )
            yield history_start, start, end
            start = end


def format_conversations(
    turns_df: DataFrame,
    budget: TokenBudget = TokenBudget(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Return one row per window of ``turns_df`` (``conv_id``, ``turn``, ``role``, ``text``; other columns are ignored).

    Output columns are ``conv_id``, ``first_turn`` (zero-based position of the first new turn), ``repeated_turns``
    (number of turns before it in the window), ``new_turns``, ``conv_turns`` (total turns in the conversation),
    ``text``, ``loss_spans`` (code point offsets, end exclusive), ``n_tokens`` and ``over_budget``. Turns are never
    truncated: one that does not fit alongside the system turn gets a window flagged ``over_budget``.

    Null texts and roles are treated as empty strings. Turns with duplicate numbers are all kept, ordered by role and
    text; null turn numbers sort last. Rows with a null ``conv_id`` form one conversation. Only a leading system turn
    is pinned to every window. Empty input returns no rows.
    """
    bucketed_df = _bucket_turns(turns_df)
    counted_df = _add_token_counts(bucketed_df, vocabulary)
    offsets_df = _compute_bucket_offsets(bucketed_df)
    # Nearly all conversations fit in one bucket, so their sections can reuse the partitioning from the ranking step.
    sections_df = _build_sections(
        counted_df, offsets_df.filter("is_whole"), budget, ["conversation", "band"]
    ).union(
        _build_sections(
            counted_df, offsets_df.filter(~F.col("is_whole")), budget, ["conversation"]
        )
    )

    @F.arrow_udf("array<struct<history: int, start: int, end: int>>")
    def compute_spans(
        token_counts: pa.Array, num_pinned: pa.Array, start: pa.Array
    ) -> pa.Array:
        spans = map(
            budget.spans,
            token_counts.to_pylist(),
            num_pinned.to_pylist(),
            start.to_pylist(),
        )
        return pa.array(map(list, spans), _SPANS_TYPE)

    def build_window(span: Column) -> Column:
        body = F.slice("turns", span["history"] + 1, span["end"] - span["history"])
        return F.struct(
            F.col("turns")[span["start"]]["place"].alias("first_turn"),
            (span["end"] - span["start"]).alias("new_turns"),
            F.concat(F.slice("turns", 1, F.col("pinned")), body).alias("turns"),
        )

    num_context_turns = F.size(
        F.filter(
            "turns",
            lambda turn: turn["place"] < F.col("section") * budget.section_turns,
        )
    )
    spans_df = sections_df.withColumn(
        "spans",
        compute_spans(F.col("turns.tokens"), F.col("pinned"), num_context_turns),
    )
    windows = spans_df.select(
        "conv_id", "conv_turns", F.inline(F.transform("spans", build_window))
    )
    return windows.select(
        "conv_id",
        "first_turn",
        F.size(
            F.filter("turns", lambda turn: turn["place"] < F.col("first_turn"))
        ).alias("repeated_turns"),
        "new_turns",
        "conv_turns",
        F.concat(F.lit(template.BOS_TOKEN), F.array_join("turns.markup", "")).alias(
            "text"
        ),
        _loss_spans().alias("loss_spans"),
        F.aggregate(
            "turns.tokens", F.lit(1).cast("long"), lambda acc, tokens: acc + tokens
        ).alias("n_tokens"),
    ).withColumn("over_budget", F.col("n_tokens") > budget.tokens)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows and compute a digest per conversation, to verify no text is lost or trained on twice.

    ``turns_sha256`` hashes role, newline, text, newline for every turn, and ``loss_sha256`` hashes the unescaped text
    under the loss mask. A conversation whose windows are contiguous in a partition is hashed map-side, and only its
    digest is shuffled. SHA-256 is sequential, so any other conversation streams through one task in small batches.
    """
    projected_df = windows.select(
        "conv_id",
        "first_turn",
        "repeated_turns",
        "new_turns",
        "conv_turns",
        "text",
        "loss_spans",
    )
    combined_df = _map_conversation_runs(projected_df, _digest_if_complete)
    sorted_df = combined_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_conversation_runs(sorted_df, _finalize_digest).select(
        "conv_id", "digest.*"
    )


def _map_conversation_runs(
    windows: DataFrame, func: Callable[[int | None, Iterator[dict]], Iterable[dict]]
) -> DataFrame:
    """Stream each run of consecutive rows with the same ``conv_id`` through ``func``."""
    prepare_tasks(windows.sparkSession)
    output_schema = arrow_schema(_WINDOW_OR_DIGEST_SCHEMA)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            row
            for conv_id, conv_rows in groupby(rows, itemgetter("conv_id"))
            for row in func(conv_id, conv_rows)
        )
        while chunk := list(islice(results, _WINDOW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, output_schema)

    return windows.mapInArrow(process_partition, _WINDOW_OR_DIGEST_SCHEMA)


def _digest_if_complete(conv_id: int | None, windows: Iterator[dict]) -> Iterable[dict]:
    buffered = sorted(islice(windows, _WINDOW_BATCH_SIZE), key=itemgetter("first_turn"))
    ends = [window["first_turn"] + window["new_turns"] for window in buffered]
    if [0, *ends] == [
        *(window["first_turn"] for window in buffered),
        buffered[0]["conv_turns"],
    ]:
        buffered = [{"conv_id": conv_id, "digest": _compute_digest(buffered)}]
    return chain(buffered, windows)


def _finalize_digest(conv_id: int | None, rows: Iterator[dict]) -> Iterable[dict]:
    """Pass through precomputed digests, which sort first, and compute a digest for any remaining windows.

    Windows that follow a precomputed digest are duplicates and appear as an extra row in the audit.
    """
    for row in rows:
        yield {
            "conv_id": conv_id,
            "digest": row["digest"] or _compute_digest(chain([row], rows)),
        }


def _compute_digest(windows: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        new_turns = template.parse_turns(window["text"])[window["repeated_turns"] :]
        loss_text = "".join(
            template.unescape(window["text"][span["start"] : span["end"]])
            for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(new_turns)
        loss_chars += len(loss_text)
        formatted_chars += len(window["text"])
        n_windows += 1
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_windows": n_windows,
    }


def _bucket_turns(turns_df: DataFrame) -> DataFrame:
    """Normalize turns and assign each a bucket (``band``), a contiguous range of turns that is ranked independently.

    Buckets skewed by duplicate turn numbers are split further along the sort order, which does not affect the result.
    """
    normalized_df = turns_df.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_LONG)).alias("number"),
        F.make_valid_utf8(text_or_empty("role")).alias("role"),
        F.make_valid_utf8(text_or_empty("text")).alias("text"),
    )
    bucket = F.floor(F.col("number") / _TURNS_PER_BUCKET)
    bucket_key = F.xxhash64("conversation", bucket)
    if hot_keys := find_hot_keys(normalized_df.select(bucket_key.alias("key")), "key"):
        unskewed_df = normalized_df.filter(~bucket_key.isin(hot_keys)).withColumn(
            "range", F.lit(0)
        )
        normalized_df = unskewed_df.unionByName(
            _range_partition_turns(normalized_df.filter(bucket_key.isin(hot_keys)))
        )
        bucket = F.struct(bucket.alias("numbers"), "range")
    return normalized_df.withColumn("band", bucket).drop("range")


def _range_partition_turns(turns_df: DataFrame) -> DataFrame:
    """Range-partition turns and record the partition id as ``range``. The input partition id breaks ties on duplicates.

    The result is materialized because range bounds are sampled, and counting and ranking must see the same bounds.
    """
    num_partitions = max(
        _MIN_RANGE_PARTITIONS,
        int(turns_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    sort_cols = "conversation", "number", "role", "text", "split"
    partitioned_df = turns_df.withColumn(
        "split", F.spark_partition_id()
    ).repartitionByRange(num_partitions, *sort_cols)
    return materialized(
        partitioned_df.withColumn("range", F.spark_partition_id()).drop("split")
    )


def _add_token_counts(bucketed_df: DataFrame, vocabulary: str | None) -> DataFrame:
    encoder = broadcast_encoder(bucketed_df.sparkSession, vocabulary)
    has_standard_role = template.is_standard_role(F.col("role"))

    def count_tokens(batch: pa.RecordBatch) -> tuple:
        return *batch.columns[:-1], encoder.value.encode(batch["words"]).value_lengths()

    escaped_text = template.escape(
        F.concat_ws(" ", F.when(~has_standard_role, F.col("role")), "text")
    )
    counted_df = map_slices(
        bucketed_df.withColumn("words", escaped_text),
        count_tokens,
        f"{bucketed_df.schema.toDDL()}, tokens int",
    )
    return counted_df.withColumn(
        "tokens", F.col("tokens") + F.when(has_standard_role, 2).otherwise(3)
    )


def _compute_bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Return each bucket's turn offset (``earlier``) and its conversation's last turn position (``last_place``)."""
    conv_window = Window.partitionBy("conversation")
    count = F.col("count")
    return (
        bucketed_df.groupBy("conversation", "band")
        .count()
        .select(
            "conversation",
            "band",
            (F.sum(count).over(conv_window.orderBy("band")) - count).alias("earlier"),
            (F.sum(count).over(conv_window) - 1).alias("last_place"),
            (F.sum(count).over(conv_window) == count).alias("is_whole"),
        )
    )


def _build_sections(
    counted_df: DataFrame,
    offsets_df: DataFrame,
    budget: TokenBudget,
    group_cols: list[str],
) -> DataFrame:
    """Return one row per section with its ordered ``turns``, preceded by the system turn and repeatable history."""
    rank = F.row_number().over(
        Window.partitionBy("conversation", "band").orderBy("number", "role", "text")
    )
    ranked_df = counted_df.join(offsets_df, ["conversation", "band"]).withColumn(
        "place", F.col("earlier") + rank - 1
    )
    role, position = F.col("role"), F.col("place")
    is_pinned = (position == 0) & (role == template.SYSTEM)
    last_needed_position = F.least(
        F.when(~is_pinned, position + budget.history_turns), "last_place"
    )
    section_ids = F.sequence(
        F.floor(position / budget.section_turns),
        F.floor(last_needed_position / budget.section_turns),
    )
    turn = F.struct(
        "place",
        "tokens",
        F.concat(
            template.opening_delimiter(role), "text", template.closing_delimiter(role)
        ).alias("markup"),
        F.length(template.opening_delimiter(role)).alias("text_start"),
        F.length("text").alias("text_chars"),
        (role == template.ASSISTANT).alias("is_target"),
    )
    exploded_df = ranked_df.withColumn("text", template.escape(F.col("text"))).select(
        *group_cols,
        "last_place",
        F.explode(section_ids).alias("section"),
        is_pinned.cast("int").alias("pinned"),
        turn.alias("turn"),
    )
    sections_df = exploded_df.groupBy(*group_cols, "last_place", "section").agg(
        F.max("pinned").alias("pinned"),
        F.sort_array(F.collect_list("turn")).alias("turns"),
    )
    conv_turns = (F.col("last_place") + 1).alias("conv_turns")
    return sections_df.select(
        F.col("conversation.id").alias("conv_id"),
        conv_turns,
        "section",
        "pinned",
        "turns",
    )


def _loss_spans() -> Column:
    """Return the character spans of the new assistant texts within a window's text."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + turn["text_start"]
        span = F.struct(start.alias("start"), (start + turn["text_chars"]).alias("end"))
        is_new_target = turn["is_target"] & (turn["place"] >= F.col("first_turn"))
        spans = F.when(is_new_target, F.concat(acc["spans"], F.array(span))).otherwise(
            acc["spans"]
        )
        return F.struct(
            (acc["at"] + F.length(turn["markup"])).alias("at"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        "turns",
        F.struct(
            F.lit(len(template.BOS_TOKEN)).alias("at"), empty_spans.alias("spans")
        ),
        accumulate_spans,
    )["spans"]
