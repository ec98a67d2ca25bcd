"""Conversations as token ids with a loss mask on the assistant's words.

A conversation is rendered whole, turn after turn, and encoded once.  The
spans of the assistant's texts and the spans of the tokens are both sorted, so
a binary search gives the tokens of each text.  Markers are single tokens that
nothing else can produce, so no token reaches across the border of a text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm.byte_pair import default_tokenizer_file
from tickframe.llm.tables import bound_batches

ROLE, TEXT, END = MARKERS = ["<|role|>", "<|text|>", "<|end|>"]
TRAINED_ROLE = "assistant"
PIECE_CHARS = 1 << 20
FORMATTED = "conv_id long, piece int, n_turns long, token_ids binary, loss_mask binary"

_tokenizers: dict[str, Tokenizer] = {}


def escaped(text: str) -> str:
    """No ``<|`` is left: each gets a backslash, and one more if it had some."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def chat_tokenizer(vocabulary: str) -> Tokenizer:
    """The vocabulary with the markers as further special tokens, once per process."""
    if vocabulary not in _tokenizers:
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.add_special_tokens(MARKERS)
        _tokenizers[vocabulary] = tokenizer
    return _tokenizers[vocabulary]


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The rendered conversation and the spans of the texts to train on."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{ROLE}{escaped(role)}{TEXT}", escaped(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def encode_turns(turns: list[tuple[str, str]], tokenizer: Tokenizer) -> tuple[bytes, bytes]:
    """(token ids, mask): 32-bit ids, and one byte a token, 1 where it is trained on."""
    text, spans = render(turns)
    encoding = tokenizer.encode(text, add_special_tokens=False)
    mask = np.zeros(len(encoding.ids), dtype=np.uint8)
    if spans:
        starts, ends = np.array(encoding.offsets).T
        first = np.searchsorted(ends, [a for a, _ in spans], side="right")
        last = np.searchsorted(starts, [b for _, b in spans], side="left")
        for a, b in zip(first.tolist(), last.tolist()):
            mask[a:b] = 1
    return np.array(encoding.ids, dtype="<u4").tobytes(), mask.tobytes()


def _ordered(turns: DataFrame) -> DataFrame:
    bound_batches(turns.sparkSession)
    return (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))


def _shared_vocabulary(turns: DataFrame, tokenizer_file: str | None) -> Broadcast[str]:
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as f:
        return turns.sparkSession.sparkContext.broadcast(f.read())


def _formatter(shared: Broadcast[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(shared.value)
        done: list[tuple] = []
        piece: list[tuple[str, str]] = []
        current, size, number = None, 0, 0

        def rows() -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)],
                                              ["conv_id", "piece", "n_turns", "token_ids", "loss_mask"])

        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if piece and (conv != current or size > PIECE_CHARS):
                    done.append((current, number, len(piece), *encode_turns(piece, tokenizer)))
                    piece, size, number = [], 0, number + 1 if conv == current else 0
                current = conv
                piece.append((role or "", text or ""))
                size += len(text or "")
            if done:
                yield rows()
                done = []
        if piece:
            done.append((current, number, len(piece), *encode_turns(piece, tokenizer)))
            yield rows()

    return run


def format_conversations(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(conv_id, piece, n_turns, token_ids, loss_mask) of every conversation.

    Needs columns ``conv_id``, ``turn``, ``role`` and ``text``.  Turns follow
    ``turn``, nulls first; equal turns follow role and text.  A null role or
    text counts as empty, and rows with a null conv_id form one conversation.
    A conversation of over a million characters comes as several rows of whole
    turns, so that memory stays bounded; joined in the order of ``piece``, from
    0, their ids and masks are those of the whole.
    """
    return _ordered(turns).mapInArrow(_formatter(_shared_vocabulary(turns, tokenizer_file)), FORMATTED)


class _Digest:
    """What can be read back from a conversation's tokens, piece by piece."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, ids: np.ndarray, mask: np.ndarray, tokenizer: Tokenizer) -> None:
        text = tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        self.chars += len(text)
        for turn in text.split(END)[:-1]:
            role, _, words = turn.removeprefix(ROLE).partition(TEXT)
            self.turns.update(f"{unescaped(role)}\n{unescaped(words)}\n".encode())
            self.n_turns += 1
        edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            words = unescaped(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False))
            self.loss.update(words.encode())
            self.loss_chars += len(words)

    def row(self, conv: int | None) -> tuple:
        return conv, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _reader(shared: Broadcast[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(shared.value)
        names = [c.split()[0] for c in DIGESTS.split(", ")]
        kinds = [pa.string() if c.endswith("string") else pa.int64() for c in DIGESTS.split(", ")]
        digest, current, done = None, None, []
        for batch in batches:
            for conv, ids, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "token_ids", "loss_mask"))):
                if digest is not None and conv != current:
                    done.append(digest.row(current))
                    digest = None
                digest, current = digest or _Digest(), conv
                digest.add(np.frombuffer(ids, dtype="<u4"), np.frombuffer(mask, dtype=np.int8), tokenizer)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
                done = []
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(digest.row(current), kinds)], names)

    return run


def read_back(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Format all conversations and read them back from their tokens and masks alone.

    One row of digests per conversation.  Both steps run in one pass, since the
    second needs the pieces of a conversation in the order of the first.
    """
    shared = _shared_vocabulary(turns, tokenizer_file)
    form, read = _formatter(shared), _reader(shared)
    return _ordered(turns).mapInArrow(lambda batches: read(form(batches)), DIGESTS)
