"""Format conversations for training, with a loss mask and round-trip validation."""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmpanel.llm.arrays import split_batches
from firmpanel.llm.chat_grammar import INSTRUCT_TEMPLATE, ChatTemplate
from firmpanel.llm.tables import text_or_empty

LOSS_ROLES = ("assistant",)

_RENDERED_SCHEMA = "text string, loss array<struct<start: long, end: long>>"
_BATCH_CHARS = 1 << 20
_ROW_OVERHEAD_CHARS = 256


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    loss_roles: Collection[str] = LOSS_ROLES,
) -> DataFrame:
    """Render each row of ``conv_id``, ``turn``, ``role`` and ``text`` without a shuffle.

    Each turn is rendered, parsed back and compared with its source, with more escaping applied
    until the two match. Returns the same four columns with the rendered ``text``, plus ``loss``:
    the span of the content, in code points, if the role is in ``loss_roles``.

    A null role or text is treated as empty. Other columns are ignored. Empty input returns no rows.
    """

    def render_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            text, turn = template.render(row["role"], row["text"])
            loss = (
                [{"start": turn.start, "end": turn.end}]
                if turn.role in loss_roles
                else []
            )
            yield row | {"text": text, "loss": loss}

    role = F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role")
    keys = (F.col(name).cast("long") for name in ("conv_id", "turn"))
    normalized = turns.select(*keys, role, text_or_empty())
    return _map_rows(
        normalized,
        render_rows,
        f"conv_id long, turn long, role string, {_RENDERED_SCHEMA}",
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    loss_roles: Collection[str] = LOSS_ROLES,
    section_turns: int | None = 4096,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Return each conversation's rendered ``text`` and the spans of its ``loss`` mask.

    Turns are ordered by ``turn``, then by role and rendered text. Duplicate rows are kept. Null
    turn numbers sort last in section 0. Rows with a null ``conv_id`` form one conversation.

    A typical conversation produces one row; very large ones are split to bound memory use. Each
    range of ``section_turns`` turn numbers is a ``section`` that is assembled independently, and a
    ``part`` holds the turns that start in the same ``part_chars``-character range of their section.
    A turn is never split across rows.
    """
    section_index = (
        F.floor(F.greatest("turn", F.lit(0)) / section_turns)
        if section_turns
        else F.lit(0)
    )
    section_window = Window.partitionBy("conv_id", "section")
    turn_window = section_window.orderBy(F.asc_nulls_last("turn"), "role", "text")
    n_chars = F.length("text")
    offset = (
        F.sum(n_chars).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - n_chars
    )
    part_turns = F.col("members")
    return (
        format_turns(turns, template, loss_roles)
        .withColumn("section", section_index.cast("long"))
        .withColumn("offset", offset)
        .groupBy(
            "conv_id", "section", F.floor(F.col("offset") / part_chars).alias("stretch")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "text", "loss"))).alias(
                "members"
            )
        )
        .select(
            "conv_id",
            "section",
            (F.row_number().over(section_window.orderBy("stretch")) - 1)
            .cast("long")
            .alias("part"),
            F.array_join(part_turns["text"], "").alias("text"),
            _concat_loss_spans(part_turns).alias("loss"),
        )
        .sortWithinPartitions("conv_id", "section", "part")
    )


def audit_formatting(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format the conversations, parse them back and compute checksums of the parsed content.

    ``turns_sha256`` covers each parsed role and text, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss mask. Partial digests
    cannot be merged, so each conversation streams through a single task, part by part.
    """

    def compute_checksums(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_digest = hashlib.sha256()
            loss_digest = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in parts:
                formatted_chars += len(part["text"])
                for turn in template.parse(part["text"]):
                    n_turns += 1
                    turns_digest.update(f"{turn.role}\n{turn.text}\n".encode())
                for span in part["loss"]:
                    loss_text = template.unescape(
                        part["text"][span["start"] : span["end"]]
                    )
                    loss_chars += len(loss_text)
                    loss_digest.update(loss_text.encode())
            yield {
                "conv_id": conv_id,
                "n_turns": n_turns,
                "turns_sha256": turns_digest.hexdigest(),
                "loss_chars": loss_chars,
                "loss_sha256": loss_digest.hexdigest(),
                "formatted_chars": formatted_chars,
            }

    return _map_rows(
        format_conversations(turns, template, section_turns=None),
        compute_checksums,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long",
    )


def _concat_loss_spans(turns: Column) -> Column:
    """Concatenate the ``loss`` spans of consecutive turns, relative to the first turn's start."""

    def shift_spans(turn: Column) -> Column:
        shift = turn["offset"] - turns[0]["offset"]
        return F.transform(
            turn["loss"],
            lambda span: F.struct(
                *((span[field] + shift).alias(field) for field in ("start", "end"))
            ),
        )

    return F.flatten(F.transform(turns, shift_spans))


def _chunk_rows(rows: Iterable[dict], target_chars: int) -> Iterator[list[dict]]:
    """Yield chunks of consecutive rows, ending each once its text reaches ``target_chars``."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += len(row["text"]) if "text" in row else _ROW_OVERHEAD_CHARS
        if size >= target_chars:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform``, in Arrow batches of bounded size."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
        for chunk in _chunk_rows(transform(rows), _BATCH_CHARS):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return df.mapInArrow(map_partition, schema_ddl)
