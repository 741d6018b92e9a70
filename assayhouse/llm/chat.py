"""Tokenize conversations into input ids and a loss mask.

Each conversation is rendered in full and encoded once, so its tokens exactly match what the model will see. Rendering
records the character spans to train on, and encoding returns the token offsets. Both are sorted, so two binary
searches per turn find the tokens to include in the loss.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.llm.common.columns import text_or_empty
from assayhouse.llm.common.joins import broadcast_if_fits
from assayhouse.llm.common.offset_tokenizers import load_tokenizer
from assayhouse.llm.common.tokenizer_files import read_tokenizer
from assayhouse.llm.common.workers import map_batches
from assayhouse.storage.scratch import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
TURNS_PER_PART = 1024

_CONVERSATIONS_PER_BATCH = 256
_FORMATTED_SCHEMA = "text string, input_ids array<int>, loss_mask array<boolean>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``. Each marker is one token.

    To prevent injection, control strings (markers, ``other_controls`` and the tokenizer's special tokens) in roles and
    text are escaped by inserting ``escape_mark`` after their first character. A literal ``escape_mark`` is doubled.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    other_controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    escape_mark: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_turn_end: bool = False


class ChatFormat:
    """A chat template paired with a tokenizer loaded from the contents of a rank file or JSON file."""

    def __init__(self, template: ChatTemplate, tokenizer_file: bytes):
        self._template = template
        markers = (template.turn_start, template.role_end, template.turn_end)
        self._tokenizer = load_tokenizer(tokenizer_file, markers)

        controls = sorted({*self._tokenizer.special_tokens, *template.other_controls})
        if len(template.escape_mark) != 1 or any(
            len(c) < 2 or template.escape_mark in c for c in controls
        ):
            raise ValueError(
                "the escape mark must be one character, and control strings at least two others"
            )
        mark = re.escape(template.escape_mark)
        self._to_escape = re.compile(
            "|".join(
                [mark, *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)]
            )
        )
        self._escaped = re.compile(f"{mark}({mark}?)")
        self._turn = re.compile("(.*?)".join(map(re.escape, markers)), re.DOTALL)

    def escape(self, text: str) -> str:
        """Escape all control strings and escape marks in the text."""
        return self._to_escape.sub(
            lambda match: match[0] + self._template.escape_mark, text
        )

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return self._escaped.sub(r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns and return the text with the (start, end) character spans to train on."""
        template = self._template
        segments = []
        spans = []
        length = 0
        for role, text in turns:
            header = template.turn_start + self.escape(role) + template.role_end
            body = self.escape(text)
            start = length + len(header)
            length = start + len(body) + len(template.turn_end)
            if role in template.trained_roles:
                spans.append(
                    (start, length if template.train_turn_end else start + len(body))
                )
            segments += header, body, template.turn_end
        return "".join(segments), spans

    def encode(
        self, text: str, spans: Sequence[tuple[int, int]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of rendered text and a loss mask that is true for tokens overlapping a span."""
        input_ids, token_starts, token_ends = self._tokenizer.encode(text)
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        loss_mask = np.zeros(len(input_ids), bool)
        for start, stop in zip(
            np.searchsorted(token_ends, starts, "right"),
            np.searchsorted(token_starts, ends),
        ):
            loss_mask[start:stop] = True
        return input_ids, loss_mask

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Parse rendered text back into (role, text) turns."""
        return [
            (self.unescape(role), self.unescape(body))
            for role, body in self._turn.findall(text)
        ]

    def trained_text(self, input_ids: np.ndarray, loss_mask: np.ndarray) -> str:
        """Decode and unescape the tokens selected by the loss mask."""
        return self.unescape(self._tokenizer.decode(input_ids[loss_mask]))


@lru_cache(maxsize=2)
def chat_format(template: ChatTemplate, tokenizer_file: bytes) -> ChatFormat:
    """Return the ``ChatFormat`` for a template and tokenizer, cached per process."""
    return ChatFormat(template, tokenizer_file)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    *,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return conv_id, part, n_parts, text, input_ids and loss_mask for ``turns_df`` (conv_id, turn, role, text).

    A conversation normally produces one row. To avoid collecting a very long one in a single task, each range of
    ``turns_per_part`` turn numbers forms a separate ``part``. Parts end on a marker token, so concatenating them
    reproduces the full conversation.

    Null roles and text become empty strings, and rows with a null conv_id form one conversation. Rows are ordered by
    turn, with nulls at the end of part 0, then by role and text. Duplicate rows are kept as repeated turns. Other
    columns are ignored.

    ``tokenizer_path`` points to a ``.tiktoken`` rank file or a JSON tokenizer. The latter is several times slower.
    """
    tokenizer_file = turns_df.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path, DEFAULT_TOKENIZER)
    )

    def format_batches(batches):
        formatter = chat_format(template, tokenizer_file.value)
        for batch in batches:
            for offset in range(0, len(batch), _CONVERSATIONS_PER_BATCH):
                yield _format_batch(
                    formatter, batch.slice(offset, _CONVERSATIONS_PER_BATCH)
                )

    part = F.coalesce(F.expr(f"turn div {turns_per_part:d}"), F.lit(0)).alias("part")
    turn_struct = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    part_counts_df = turns_df.groupBy(F.col("conv_id").alias("split_id")).agg(
        F.count_distinct(part).alias("n_parts")
    )
    multipart_df = broadcast_if_fits(
        materialize(part_counts_df.filter("n_parts > 1")), 48
    )
    parts_df = (
        turns_df.groupBy("conv_id", part)
        .agg(F.sort_array(F.collect_list(turn_struct)).alias("turns"))
        .join(multipart_df, F.col("conv_id").eqNullSafe(F.col("split_id")), "left")
        .select(
            "conv_id", "part", F.coalesce("n_parts", F.lit(1)).alias("n_parts"), "turns"
        )
    )
    return map_batches(
        parts_df,
        format_batches,
        f"{parts_df.drop('turns').schema.toDDL()}, {_FORMATTED_SCHEMA}",
    )


def _format_batch(formatter: ChatFormat, batch: pa.RecordBatch) -> pa.RecordBatch:
    rendered = [
        formatter.render((turn["role"], turn["text"]) for turn in turns)
        for turns in batch["turns"].to_pylist()
    ]
    input_ids, loss_masks = zip(
        *(formatter.encode(text, spans) for text, spans in rendered)
    )
    return (
        batch.drop_columns("turns")
        .append_column("text", pa.array([text for text, _ in rendered]))
        .append_column("input_ids", pa.array(input_ids, pa.list_(pa.int32())))
        .append_column("loss_mask", pa.array(loss_masks, pa.list_(pa.bool_())))
    )
