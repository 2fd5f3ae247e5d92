"""Chat formatting with shared prefixes written once.

Conversations that begin with the same turns form a prefix tree. The tree is
written depth-first into packs of bounded length: each turn once per pack, with
the position its first character has in its own conversation, and the intervals of
the pack that hold its earlier turns, which are all that it may attend to. A
conversation is read back by following those intervals.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelift.session import ship_package

START, END = "<|im_start|>", "<|im_end|>\n"
PACK_CHARS = 100_000

PACK_SCHEMA = (
    "text string, segments array<struct<start: long, end: long, position: long, ancestors: array<struct<start: long, end: long>>, "
    "loss: struct<start: long, end: long>, conversation: string>>"
)


def escape_text(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``, so no text can hold a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape_text(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """Keep a role on its line, by writing line feeds as ``\\n`` and backslashes twice."""
    return escape_text(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape_text(role))


def gather_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, its turns in order, and a digest of what they say.

    Null roles and texts are empty. Rows are ordered by turn (null first), ties by
    role and text; repeated rows are turns of their own. Rows with a null conv_id
    form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    gathered = rows.select("conv_id", "turn", "role", "text").groupBy("conv_id").agg(turns.alias("turns"))
    return gathered.withColumn("conversation", F.sha2(F.to_json("turns"), 256))


def pack_conversations(conversations: DataFrame, pack_chars: int = PACK_CHARS) -> DataFrame:
    """Format the distinct conversations as packs (text, segments).

    Sorting by the turns' hashes puts conversations with common first turns side by
    side, so each one adds only the turns it doesn't share with the one before.
    A pack ends with the conversation that fills it; the next pack writes a shared
    beginning again, and so do tasks, so a very common first turn is dealt out to
    many tasks. An empty table gives no packs.
    """
    ship_package(conversations.sparkSession)
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    distinct = conversations.select("conversation", "turns").dropDuplicates(["conversation"]).withColumn("path", path)
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = distinct.repartitionByRange(parts, "path", "conversation").sortWithinPartitions("path", "conversation")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("text", pa.string()), ("segments", pa.list_(pa.struct([
            ("start", pa.int64()), ("end", pa.int64()), ("position", pa.int64()),
            ("ancestors", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("loss", pa.struct([("start", pa.int64()), ("end", pa.int64())])), ("conversation", pa.string())])))])
        for text, segments in write_packs((row for batch in batches for row in batch.to_pylist()), pack_chars):
            yield pa.RecordBatch.from_pylist([{"text": text, "segments": segments}], schema=schema)

    return ordered.select("conversation", "turns").mapInArrow(pack, PACK_SCHEMA)


def write_packs(conversations: Iterator[dict], pack_chars: int) -> Iterator[tuple[str, list[dict]]]:
    """Write conversations that come in depth-first order; see ``pack_conversations``."""
    pieces, segments, length = [], [], 0
    branch: list[tuple[dict, dict]] = []  # the turns of the last conversation, with their segments
    for conversation in conversations:
        turns = conversation["turns"]
        shared = 0
        while shared < min(len(branch), len(turns)) and branch[shared][0] == turns[shared]:
            shared += 1
        del branch[shared:]
        for turn in turns[shared:]:
            head = f"{START}{escape_role(turn['role'])}\n"
            body = escape_text(turn["text"])
            before = branch[-1][1] if branch else None
            content = length + len(head)
            segment = {
                "start": length, "end": content + len(body) + len(END),
                "position": before["position"] + before["end"] - before["start"] if before else 0,
                "ancestors": [{"start": s["start"], "end": s["end"]} for _, s in branch],
                "loss": {"start": content, "end": content + len(body)} if turn["role"] == "assistant" else None,
                "conversation": None,
            }
            pieces += [head, body, END]
            length = segment["end"]
            segments.append(segment)
            branch.append((turn, segment))
        segments[-1]["conversation"] = conversation["conversation"]
        if length >= pack_chars:
            yield "".join(pieces), segments
            pieces, segments, length, branch = [], [], 0, []
    if segments:
        yield "".join(pieces), segments


def read_conversation(text: str, segment: dict, by_start: dict[int, dict]) -> dict:
    """Read back the conversation that ends with a segment, and digest its turns and the text under the loss mask."""
    turns, learned = hashlib.sha256(), hashlib.sha256()
    loss_chars = formatted = 0
    for span in [*segment["ancestors"], segment]:
        part = text[span["start"]:span["end"]]
        role, _, body = part[len(START):-len(END)].partition("\n")
        turns.update(f"{unescape_role(role)}\n{unescape_text(body)}\n".encode())
        formatted += len(part)
        if loss := by_start[span["start"]]["loss"]:
            target = unescape_text(text[loss["start"]:loss["end"]])
            learned.update(target.encode())
            loss_chars += len(target)
    return {"conversation": segment["conversation"], "n_turns": len(segment["ancestors"]) + 1, "turns_sha256": turns.hexdigest(),
            "loss_chars": loss_chars, "loss_sha256": learned.hexdigest(), "formatted_chars": formatted}


def digest_packs(packs: DataFrame) -> DataFrame:
    """Read every conversation back from the packs: its number of turns, digests and lengths."""
    ship_package(packs.sparkSession)
    schema = ("conversation string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.schema([("conversation", pa.string()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        for batch in batches:
            for pack in batch.to_pylist():
                by_start = {s["start"]: s for s in pack["segments"]}
                read = [read_conversation(pack["text"], s, by_start) for s in pack["segments"] if s["conversation"]]
                yield pa.RecordBatch.from_pylist(read, schema=fields)

    return packs.mapInArrow(digest, schema)


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text), read them back and report each one."""
    conversations = gather_conversations(rows)
    digests = digest_packs(pack_conversations(conversations))
    return conversations.select("conv_id", "conversation").join(digests, "conversation").drop("conversation")
