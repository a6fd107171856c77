"""Conversations rebuilt from event logs and rendered with a chat template."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: An event opens a message with its text, adds to it, replaces it, or starts it anew.
KINDS = ("message", "delta", "edit", "regenerate")

_TURNS = "conv_id long, position long, role string, rendered string, loss_start int, loss_end int"


def escape(text: str) -> str:
    """Put one more backslash between every < and |, so that no text holds a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn of the template, and where the text that a model learns to write starts and ends."""
    head, body = f"{START}{_escape_role(role)}\n", escape(text)
    learnt = role == "assistant"
    return head + body + END, len(head) if learnt else 0, len(head) + len(body) if learnt else 0


def parse(rendered: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role, _, body = rendered[len(START) : -len(END)].partition("\n")
    return _unescape_role(role), unescape(body)


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold events sorted by conversation, message and sequence; only the open message is held."""
    at: tuple | None = None
    position, role, parts = 0, "", []
    for batch in batches:
        out = []
        for conv, message, kind, who, text in zip(batch["conv_id"], batch["message"], batch["kind"], batch["role"], batch["text"]):
            conv = None if pd.isna(conv) else int(conv)
            message = None if pd.isna(message) else int(message)
            if kind == "message" or at != (conv, message):
                if at is not None:
                    out.append((at[0], position, role, *render(role, "".join(parts))))
                position = position + 1 if at is not None and at[0] == conv else 0
                at, role, parts = (conv, message), who or "", []
            if kind != "delta":
                parts = []
            parts.append(text or "")
        yield pd.DataFrame(out, columns=["conv_id", "position", "role", "rendered", "loss_start", "loss_end"]).astype({"conv_id": "Int64"})
    if at is not None:
        row = (at[0], position, role, *render(role, "".join(parts)))
        yield pd.DataFrame([row], columns=["conv_id", "position", "role", "rendered", "loss_start", "loss_end"]).astype({"conv_id": "Int64"})


def format_conversations(events: DataFrame) -> DataFrame:
    """Rebuild final messages from events and render them, one row per turn.

    ``events`` hold conv_id, message (its place in the conversation), sequence,
    kind (see KINDS), role and text. A message takes its role from its first
    event. Several ``message`` events at one place are turns of their own, in
    order of role and text. Events are dealt out by conversation, sorted, and folded as they
    stream by, so a conversation of any length needs the memory of one message.

    The concatenated ``rendered`` turns are the formatted conversation.
    loss_start and loss_end bound the assistant's text within the turn, both
    0 for other roles. Control strings in texts and roles are escaped, and
    ``parse`` gives back what went in. Null texts and roles are empty, and
    rows without a conv_id form one conversation.
    """
    order = ["conv_id", "message", "sequence", "role", "text"]
    return (events.select("conv_id", "message", "sequence", "kind", "role", "text").repartition("conv_id")
            .sortWithinPartitions(*order).mapInPandas(_fold, _TURNS))


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    at, open_one = object(), None

    def closed() -> list[tuple]:
        return [] if open_one is None else [(at, open_one[0], open_one[1].hexdigest(), open_one[2], open_one[3].hexdigest(), open_one[4])]

    for batch in batches:
        out = []
        for conv, rendered, start, end in zip(batch["conv_id"], batch["rendered"], batch["loss_start"], batch["loss_end"]):
            conv = None if pd.isna(conv) else int(conv)
            if open_one is None or conv != at:
                out += closed()
                at, open_one = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = parse(rendered)
            learnt = unescape(rendered[start:end])
            open_one[0] += 1
            open_one[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            open_one[2] += len(learnt)
            open_one[3].update(learnt.encode("utf-8", "surrogatepass"))
            open_one[4] += len(rendered)
        yield pd.DataFrame(out, columns=columns).astype({"conv_id": "Int64"})
    yield pd.DataFrame(closed(), columns=columns).astype({"conv_id": "Int64"})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Read formatted turns back: number of turns, digests of all turns and of the text under the loss mask."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInPandas(_read_back, schema)


def events_of(turns: DataFrame) -> DataFrame:
    """Whole turns as events: every row of (conv_id, turn, role, text) is a message of its own."""
    return turns.select("conv_id", F.col("turn").alias("message"), F.lit(0).alias("sequence"), F.lit("message").alias("kind"), "role", "text")
