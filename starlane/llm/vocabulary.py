"""Public SentencePiece vocabularies: read once by the driver, sent to tasks as plain data."""

from __future__ import annotations

import os
from typing import NamedTuple

from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"  # stands for a blank in pieces
MODEL_FILE = "piece_bpe_32k.model"


class Vocabulary(NamedTuple):
    """Pieces by id; ``rank`` is the order in which merges apply, for normal pieces only."""

    proto: bytes
    pieces: list[str]
    rank: dict[str, float]
    bytes: list[int]  # id of each byte's own piece


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a model file; by default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as f:
        proto = f.read()
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(proto)
    pieces = [p.piece for p in model.pieces]
    rank = {p.piece: -p.score for p in model.pieces if p.type == p.NORMAL}
    ids = {p: i for i, p in enumerate(pieces)}
    return Vocabulary(proto, pieces, rank, [ids.get(f"<0x{b:02X}>", 0) for b in range(256)])
