"""Chat examples by prefix and target: every assistant turn is an example of its own.

The example of an assistant turn has all turns before it as context, and only its reply is trained
on. Examples of one conversation share their context, so the formatted conversation is kept once,
one row per turn, and an example is a range of it: the text from 0 to ``end``, trainable from
``loss_start`` to ``loss_end``. The size of the result is that of the input, however long a
conversation gets. ``example_texts`` writes the examples out in full, and ``read_back`` reads what is
trained on from those.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# What follows "<" or "[" in the control strings of common chat templates, this one included. Inside
# texts a backslash is put between; one that is there already gets another, so nothing is ambiguous.
_CONTROL = r"(?=\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
_PLAIN = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_SEGMENT = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escaped(text: Column) -> Column:
    """The text with its control strings made harmless; ``unescaped`` gives it back."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescaped(text: str) -> str:
    return _PLAIN.sub(r"\1\2", text)


def format_examples(turns: DataFrame) -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, text), formatted.

    Columns: conv_id, position (from 0, by turn, then role and text), text (the formatted turn),
    start and end in the formatted conversation, example (number of the example whose reply this is,
    null unless an assistant turn), loss_start and loss_end. Offsets count code points. A null text
    or role is empty; repeated rows are turns of their own. Other columns are ignored.
    """
    role, text = escaped(F.col("role")), escaped(F.col("text"))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("body"),
        F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END)).alias("formatted"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reply = F.col("role") == "assistant"
    length = F.char_length("formatted").cast("long")
    placed = rows.select(
        "conv_id", "body", "formatted", reply.alias("reply"), length.alias("length"),
        (F.row_number().over(order) - 1).alias("position"),
        F.sum(length).over(so_far).alias("end"),
        (F.sum(reply.cast("long")).over(so_far) - 1).alias("example"))
    loss_end = F.col("end") - len(END)
    return placed.select(
        "conv_id", "position", F.col("formatted").alias("text"), (F.col("end") - F.col("length")).alias("start"), "end",
        F.when(F.col("reply"), F.col("example")).alias("example"),
        F.when(F.col("reply"), loss_end - F.char_length("body")).alias("loss_start"),
        F.when(F.col("reply"), loss_end).alias("loss_end"))


def example_texts(formatted: DataFrame) -> DataFrame:
    """Every example in full: conv_id, example, text, loss_start, loss_end.

    The texts of a conversation grow with the square of its turns.
    """
    replies = formatted.where("example is not null").select("conv_id", "example", "loss_start", "loss_end", F.col("position").alias("last"))
    turns = formatted.select("conv_id", "position", "text")
    parts = replies.join(turns, "conv_id").where("position <= last")
    return parts.groupBy("conv_id", "example", "loss_start", "loss_end").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "text"))), lambda x: x["text"]), "").alias("text"))


_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_examples", pa.int64()), ("example_chars", pa.int64()),
                      ("example_turns", pa.int64())])


class _Reader:
    """Reads one conversation back from its formatted turns and the replies of its examples, each in order."""

    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = self.n_examples = self.example_chars = self.example_turns = 0

    def add(self, row: dict) -> None:
        if row["example_chars"] is None:
            for role, text in _SEGMENT.findall(row["text"]):
                self.turns.update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                self.n_turns += 1
            self.chars += len(row["text"])
        else:
            reply = unescaped(row["text"])
            self.loss.update(reply.encode())
            self.loss_chars += len(reply)
            self.n_examples += 1
            self.example_chars += row["example_chars"]
            self.example_turns += row["example_turns"]

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars,
                self.n_examples, self.example_chars, self.example_turns)


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read from ``format_examples``: turns and trainable text as digests.

    turns_sha256 covers role, newline, text, newline of each turn; loss_sha256 all text that is
    trained on, in order, cut from the examples written out in full. example_chars and example_turns are
    the length of those and the turns in them. Turns and replies are streamed, so the digests of a
    conversation of any length need the memory of one batch; its longest example is held as one text.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, done = None, []
        emit = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), _DIGESTS.types)], schema=_DIGESTS)
        for batch in batches:
            for row in batch.to_pylist():
                if reader is None or row["conv_id"] != reader.conv_id:
                    if reader:
                        done.append(reader.row())
                    reader = _Reader(row["conv_id"])
                reader.add(row)
            if done:
                yield emit()
                done.clear()
        if reader:
            done.append(reader.row())
            yield emit()

    replies = example_texts(formatted).select(
        "conv_id", F.col("example").alias("position"), F.substring("text", F.col("loss_start").cast("int") + 1, (F.col("loss_end") - F.col("loss_start")).cast("int")).alias("text"),
        F.char_length("text").cast("long").alias("example_chars"), F.regexp_count("text", F.lit(re.escape(TURN))).cast("long").alias("example_turns"))
    parts = formatted.select("conv_id", "position", "text").unionByName(replies, allowMissingColumns=True)
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", F.col("example_chars").isNotNull(), "position")
    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                      "formatted_chars long, n_examples long, example_chars long, example_turns long")
