"""Formats conversations for training, with the parts that count towards the loss.

A template states each role's marks, whether the role's text is learned, and which
roles may follow. A finite-state machine over the roles checks the order of the turns
while segments of text are emitted, each with its loss flag. The template's own marks are
broken up inside texts by an escape that ``parse`` undoes, so no text can pose as a turn.

Cases: a null text is empty; a null role is the empty role. A role that the template does not
know is written by name between general marks, is not learned, and makes the order invalid.
Conversations in a wrong order are formatted like others, with ``valid`` false. Turns that share
a number go by role and text; null numbers come first. Rows without a conversation id form one
conversation. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEMPLATE = {
    "begin": "<s>",
    "roles": {
        "system": {"before": "[SYSTEM]", "after": "[/SYSTEM]", "learn": False, "next": ["user"]},
        "user": {"before": "[INST]", "after": "[/INST]", "learn": False, "next": ["assistant"]},
        "assistant": {"before": "[ANSWER]", "after": "</s>", "learn": True, "next": ["user"]},
    },
    "other": {"before": "[ROLE]", "between": "[/ROLE]", "after": "[/TURN]"},
    "first": ["system", "user"],
    "last": ["assistant"],
}


class Template:
    """Writes and reads conversations by a declarative template."""

    def __init__(self, spec: dict):
        self.spec = spec
        marks = {spec["begin"], *spec["other"].values()}
        for role in spec["roles"].values():
            marks |= {role["before"], role["after"]}
        any_mark = "|".join(map(re.escape, sorted(marks, key=len, reverse=True)))
        self._mark = re.compile(any_mark)
        self._inside = re.compile(f"(?=(?:{any_mark})).", re.S)

    def escape(self, text: str) -> str:
        """Doubles backslashes and puts one after the first character of every mark."""
        return self._inside.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, turns: list[tuple[str, str]]) -> tuple[list[tuple[str, bool]], bool]:
        """The text segments with their loss flags, and whether the roles are in a valid order."""
        out, allowed, valid, role = [(self.spec["begin"], False)], self.spec["first"], True, None
        for role, text in turns:
            valid = valid and role in allowed
            rule = self.spec["roles"].get(role)
            if rule:
                out += [(rule["before"], False), (self.escape(text), rule["learn"]), (rule["after"], False)]
                allowed = rule["next"]
            else:
                other = self.spec["other"]
                out += [(other["before"] + self.escape(role) + other["between"], False), (self.escape(text), False), (other["after"], False)]
        return out, valid and role in self.spec["last"]

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) turns of a formatted conversation."""
        opens = {rule["before"]: role for role, rule in self.spec["roles"].items()}
        turns, role, at = [], None, 0
        for mark in self._mark.finditer(formatted):
            inner = self.unescape(formatted[at : mark.start()])
            if mark[0] in opens:
                role = opens[mark[0]]
            elif mark[0] == self.spec["other"]["between"]:
                role = inner
            elif mark[0] not in (self.spec["begin"], self.spec["other"]["before"]):
                turns.append((role, inner))
            at = mark.end()
        return turns


def format_conversations(rows: DataFrame, spec: dict = TEMPLATE) -> DataFrame:
    """One row per conversation: (conv_id, formatted, loss, valid).

    ``loss`` has the (start, end) of each learned segment in ``formatted``, in characters.
    """
    schema = "conv_id long, formatted string, loss array<struct<start:int,end:int>>, valid boolean"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = Template(spec)
        kinds = [pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.bool_()]
        for batch in batches:
            out = []
            for conv_id, turns in zip(*(c.to_pylist() for c in batch.columns)):
                segments, valid = template.segments([(t["role"], t["text"]) for t in turns])
                at, loss = 0, []
                for text, learn in segments:
                    if learn:
                        loss.append({"start": at, "end": at + len(text)})
                    at += len(text)
                out.append((conv_id, "".join(text for text, _ in segments), loss, valid))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["conv_id", "formatted", "loss", "valid"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).mapInArrow(write, schema)


def read_conversations(formatted: DataFrame, spec: dict = TEMPLATE) -> DataFrame:
    """The turns and the learned text of formatted conversations: (conv_id, turns, learned, valid, formatted)."""
    schema = "array<struct<role:string,text:string>>"

    def turns(texts: pa.Array) -> pa.Array:
        template = Template(spec)
        parsed = [[{"role": r, "text": t} for r, t in template.parse(x)] for x in texts.to_pylist()]
        return pa.array(parsed, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    def learned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cut = lambda text, own: "".join(Template.unescape(text[s["start"] : s["end"]]) for s in own)
        return pa.array([cut(text, own) for text, own in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    return formatted.select(
        "conv_id", F.arrow_udf(turns, schema)("formatted").alias("turns"), F.arrow_udf(learned, "string")("formatted", "loss").alias("learned"), "valid", "formatted"
    )
