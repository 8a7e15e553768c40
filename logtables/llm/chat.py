"""Chat formatting: records of many layouts to one sequence of marked turns, with a loss mask.

A layout is recognised by a fingerprint of its nested field paths, which
selects a declarative mapping to canonical turns (role and text). The template
marks each turn with control strings; where a text holds such a string itself
it is escaped, so that the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role:string,text:string>>"


def listed(field: str, role: str, text: str) -> str:
    return f"transform({field}, m -> struct(m.{role} AS role, m.{text} AS text))"


def asked(*parts: str, answer: str, system: str | None = None) -> str:
    """Turns of a record with a question in one or more fields and an answer in another; absent parts are left out."""
    question = f"concat_ws('\\n\\n', {', '.join(f"nullif({p}, '')" for p in parts)})"
    turns = f"struct('user' AS role, {question} AS text), struct('assistant' AS role, {answer} AS text)"
    first = f"if({system} IS NULL, array(), array(struct('system' AS role, {system} AS text)))" if system else "array()"
    return f"concat(cast({first} AS {TURNS}), array({turns}))"


#: Known layouts: the field paths that make them up, and the SQL expression of their turns.
LAYOUTS = [
    (["messages.role", "messages.content"], listed("messages", "role", "content")),
    (["messages.role", "messages.text"], listed("messages", "role", "text")),
    (["conversations.from", "conversations.value"], listed("conversations", "from", "value")),
    (["prompt", "response"], asked("prompt", answer="response")),
    (["prompt", "completion"], asked("prompt", answer="completion")),
    (["question", "answer"], asked("question", answer="answer")),
    (["instruction", "output"], asked("instruction", answer="output")),
    (["instruction", "input", "output"], asked("instruction", "input", answer="output")),
    (["system", "prompt", "response"], asked("prompt", answer="response", system="system")),
]

#: Names that other datasets use for the three roles.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS}
KNOWN_PATHS = {path for paths, _ in LAYOUTS for path in paths}


def field_paths(schema: T.StructType, above: str = "") -> list[str]:
    """Dotted paths of a schema's leaves, through arrays and structs."""
    paths = []
    for field in schema.fields:
        kind = field.dataType.elementType if isinstance(field.dataType, T.ArrayType) else field.dataType
        path = above + field.name
        paths += field_paths(kind, path + ".") if isinstance(kind, T.StructType) else [path]
    return paths


def canonical_turns(records: DataFrame) -> Column:
    """The turns of records as an array of (role, text), by the mapping that their schema's fingerprint selects.

    Fields that no layout knows do not count. Null roles and texts become empty
    ones, and a null list of messages no turns. An unknown layout is an error.
    """
    paths = [p for p in field_paths(records.schema) if p in KNOWN_PATHS]
    mapping = MAPPINGS.get(fingerprint(paths))
    if mapping is None:
        raise ValueError(f"no mapping for records with the fields {sorted(paths)}")
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    turns = F.coalesce(F.expr(mapping).cast(TURNS), F.array().cast(TURNS))
    return F.transform(
        turns,
        lambda t: F.struct(
            F.coalesce(names[t["role"]], t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
        ),
    )


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left in a text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chat(records: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to records of any known layout.

    Each turn reads ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
    line break. ``loss_spans`` holds (start, length) in code points of each
    assistant text, the only parts that a model should learn to write.
    """
    pieces = F.transform(
        canonical_turns(records),
        lambda t: F.struct(
            (t["role"] == "assistant").alias("learned"),
            F.concat(F.lit(START), escape(t["role"]), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
        ),
    )
    tail = f"{END}\n"
    spans = F.aggregate(
        "_pieces",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<learned:boolean,start:int,length:int>>").alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["head"]) + F.length(p["body"]) + len(tail)).alias("at"),
            F.concat(
                done["spans"],
                F.array(
                    F.struct(
                        p["learned"].alias("learned"),
                        (done["at"] + F.length(p["head"])).alias("start"),
                        F.length(p["body"]).alias("length"),
                    )
                ),
            ).alias("spans"),
        ),
        lambda done: F.transform(
            F.filter(done["spans"], lambda s: s["learned"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))
        ),
    )
    kept = [c for c in records.columns if c not in ("formatted", "loss_spans", "_pieces")]
    return (
        records.withColumn("_pieces", pieces)
        .withColumn("loss_spans", spans)
        .withColumn("formatted", F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(tail))), ""))
        .select(*kept, "formatted", "loss_spans")
    )


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted text, read back as an array of (role, text)."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.filter(F.split(column, r"<\|im_start\|>"), lambda b: b != "")
    return F.transform(
        blocks,
        lambda b: F.struct(
            unescape(F.substring_index(b, "\n", 1)).alias("role"),
            unescape(F.substr(b, F.instr(b, "\n") + 1, F.length(b) - F.instr(b, "\n") - len(END) - 1)).alias("text"),
        ),
    )


def loss_text(formatted: str, spans: str) -> Column:
    """All text under the loss mask, unescaped and in order, with nothing between its parts."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(F.col(formatted), s["start"] + 1, s["length"]))), "")


def gathered_turns(rows: DataFrame) -> DataFrame:
    """One record (conv_id, messages) per conversation from (conv_id, turn, role, text) rows, in the order of turns.

    Rows that repeat a turn are all kept, ordered by role and text; null turns come first.
    """
    turn = F.struct("turn", "role", "text")
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("messages"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn, and report what reading the output back gives.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars.
    """
    chats = format_chat(gathered_turns(rows)).withColumn("turns", read_turns("formatted"))
    chats = chats.withColumn("loss", loss_text("formatted", "loss_spans"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
