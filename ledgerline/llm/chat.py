"""Formatting conversations as token sequences with a loss mask.

Each text is encoded by itself and set between reserved ids, which lie above the tokenizer's
vocabulary, so no text can produce one. The loss mask is the difference of two running
counts: openings and endings of assistant turns. Control strings that occur inside a text are
escaped, so the sequence can also be rendered as plain text and read back without doubt.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from ledgerline.llm.grams import map_texts

#: Control strings; the n-th stands for the n-th id above the vocabulary.
CONTROLS = ("<s>", "[SYS]", "[/SYS]", "[INST]", "[/INST]", "[ANS]", "</s>", "[ROLE]", "[TURN]", "[/TURN]")
BEGIN, ANSWER, ANSWER_END, ROLE, TURN, TURN_END = (CONTROLS.index(x) for x in ("<s>", "[ANS]", "</s>", "[ROLE]", "[TURN]", "[/TURN]"))
#: (opening, ending) of the roles that have their own; others are named in the sequence.
ROLES = {"system": (1, 2), "user": (3, 4), "assistant": (ANSWER, ANSWER_END)}
#: A longer conversation goes on in further parts, cut between turns.
PART_TOKENS = 1_000_000

_CONTROL = "(/?(?:s>|(?:SYS|INST|ANS|ROLE|TURN)\\]))"
_PLAIN = re.compile(r"([<\[])(~*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])~(~*)" + _CONTROL)


def escape(text: str) -> str:
    """``text`` without control strings: each gets a ``~`` after its bracket, or one more."""
    return _PLAIN.sub(r"\1~\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


_tokenizers: dict[str, Tokenizer] = {}


def _tokenizer(path: str) -> Tokenizer:
    """One for each file and Python worker; its special tokens are plain text in a text."""
    if path not in _tokenizers:
        _tokenizers[path] = Tokenizer.from_file(path)
        _tokenizers[path].encode_special_tokens = True
    return _tokenizers[path]


def loss_mask(ids: np.ndarray, vocabulary: int) -> np.ndarray:
    """True for the tokens between an assistant turn's opening and its ending."""
    opened = np.cumsum(ids == vocabulary + ANSWER) - (ids == vocabulary + ANSWER)
    return opened > np.cumsum(ids == vocabulary + ANSWER_END)


def format_conversations(
    df: DataFrame, key: str, turn: str, role: str, text: str, tokenizer: str
) -> DataFrame:
    """(``key``, part, ids, loss_mask) of every conversation, its rows in order of ``turn``.

    Null texts and roles count as empty. Rows of the same turn are ordered by role and
    tokens, a null turn comes first. ``tokenizer`` is the file of a byte-level tokenizer,
    which gives every text back exactly.
    """
    vocabulary = _tokenizer(tokenizer).get_vocab_size()

    def encode(texts: pa.Array) -> list:
        found = _tokenizer(tokenizer).encode_batch([escape(x or "") for x in texts.to_pylist()], add_special_tokens=False)
        return [pa.array([x.ids for x in found], pa.list_(pa.int32()))]

    source = df.select(F.col(key).alias("_key"), F.col(turn).alias("_turn"), F.coalesce(role, F.lit("")).alias("_role"), F.col(text).alias("_words"))
    ids = StructType([StructField("_ids", ArrayType(IntegerType()))])
    encoded = map_texts(source, "_words", ["_key", "_turn", "_role"], ids, encode)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizer(tokenizer)
        now, part, held = None, 0, []

        def sequence() -> pa.RecordBatch:
            tokens = np.array(held, np.int32)
            rows = [[now], [part], [tokens], [loss_mask(tokens, vocabulary)]]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(rows, kinds, strict=True)], names=["_key", "part", "ids", "loss_mask"])

        kinds = []
        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.list_(pa.int32()), pa.list_(pa.bool_())]
            for name, who, content in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3), strict=True):
                if held and (name != now or len(held) >= PART_TOKENS):
                    yield sequence()
                    part = part + 1 if name == now else 0
                    held = []
                now = name
                if not held and not part:
                    held = [vocabulary + BEGIN]
                begin, end = ROLES.get(who, (TURN, TURN_END))
                if who not in ROLES:
                    held += [vocabulary + ROLE, *known.encode(escape(who), add_special_tokens=False).ids]
                held += [vocabulary + begin, *content.values.to_pylist(), vocabulary + end]
        if held:
            yield sequence()

    schema = StructType(
        [
            StructField("_key", df.schema[key].dataType),
            StructField("part", LongType()),
            StructField("ids", ArrayType(IntegerType())),
            StructField("loss_mask", ArrayType(BooleanType())),
        ]
    )
    ordered = encoded.repartition("_key").sortWithinPartitions("_key", "_turn", "_role", "_ids")
    return ordered.mapInArrow(assemble, schema).withColumnRenamed("_key", key)


def read_turns(ids: np.ndarray, known: Tokenizer) -> Iterator[tuple[str, str]]:
    """(role, text) of the turns in a part."""
    vocabulary = known.get_vocab_size()
    names = {begin: role for role, (begin, _) in ROLES.items()}
    marks = np.flatnonzero(ids >= vocabulary)
    role = ""
    for a, b in zip(marks, marks[1:], strict=False):
        control = int(ids[a]) - vocabulary
        if control == ROLE or control == TURN or control in names:
            text = unescape(known.decode(ids[a + 1 : b].tolist(), skip_special_tokens=False))
            if control == ROLE:
                role = text
            else:
                yield names.get(control, role), text


def render(ids: np.ndarray, known: Tokenizer) -> str:
    """The sequence as text, with its control strings."""
    vocabulary = known.get_vocab_size()
    marks = np.flatnonzero(ids >= vocabulary).tolist()
    parts = []
    for a, b in zip([-1, *marks], [*marks, len(ids)], strict=True):
        parts.append(CONTROLS[int(ids[a]) - vocabulary] if a >= 0 else "")
        parts.append(known.decode(ids[a + 1 : b].tolist(), skip_special_tokens=False))
    return "".join(parts)


def masked_texts(ids: np.ndarray, mask: np.ndarray, known: Tokenizer) -> Iterator[str]:
    """The texts that the loss counts, unescaped."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False]))))
    for a, b in zip(edge[::2], edge[1::2], strict=True):
        yield unescape(known.decode(ids[a:b].tolist(), skip_special_tokens=False))


DIGESTS = StructType(
    [
        StructField("n_turns", LongType()),
        StructField("turns_sha256", StringType()),
        StructField("loss_chars", LongType()),
        StructField("loss_sha256", StringType()),
        StructField("formatted_chars", LongType()),
    ]
)


def digests(formatted: DataFrame, key: str, tokenizer: str) -> DataFrame:
    """What formatted conversations hold, read back from their tokens: for audits.

    Turns and their SHA-256 (role, newline, text, newline for each), characters and SHA-256 of
    the text under the loss mask, and characters of the rendered conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizer(tokenizer)
        schema, state = None, None

        def row() -> pa.RecordBatch:
            values = [state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, schema, strict=True)], names=["_key", *DIGESTS.names])

        for batch in batches:
            schema = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for i, name in enumerate(batch.column(0).to_pylist()):
                if state is None or name != state[0]:
                    if state is not None:
                        yield row()
                    state = [name, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = batch.column(1)[i].values.to_numpy()
                mask = batch.column(2)[i].values.to_numpy(zero_copy_only=False)
                for role, text in read_turns(ids, known):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for text in masked_texts(ids, mask, known):
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(render(ids, known))
        if state is not None:
            yield row()

    ordered = (
        formatted.select(F.col(key).alias("_key"), "part", "ids", "loss_mask")
        .repartition("_key")
        .sortWithinPartitions("_key", "part")
        .select("_key", "ids", "loss_mask")
    )
    schema = StructType([StructField("_key", formatted.schema[key].dataType), *DIGESTS])
    return ordered.mapInArrow(run, schema).withColumnRenamed("_key", key)
