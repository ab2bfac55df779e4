"""SentencePiece encoding and decoding as a shortest path through a transducer.

The transducer maps characters to piece ids. It has an arc for every piece and,
for characters that no piece holds, arcs to their bytes. An arc costs 1 where
the piece may follow the one before it, and infinitely much where byte-pair
merging would have joined the two differently. The path of least total cost
(tropical semiring) is then the segmentation that merging gives.

Spaces become the mark that opens a piece, and a text starts with one. No
piece goes on after a space, so each distinct word is composed with the
transducer once.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from focuslens.llm.text_encoder import TextEncoder

MARK = "▁"


class PieceTransducer(TextEncoder):
    """Encoder and decoder for the byte-pair SentencePiece model at ``path``,
    with an identity normaliser, a leading mark and byte fallback."""

    def __init__(self, path: str, most_bytes: int = 200_000_000):
        if SentencePieceNormalizer(model_file=path).normalize("ﬁ  a ") != "▁ﬁ▁▁a▁":
            raise ValueError(f"{path} changes characters or spaces before it splits them")
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        self.bytes = [model.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.pieces = {self.texts[i]: i for i in plain}
        self.rank = {self.texts[i]: -model.get_score(i) for i in plain}
        self.prefixes = {piece[:end] for piece in self.pieces for end in range(1, len(piece) + 1)}
        if any(MARK in piece.lstrip(MARK) for piece in self.pieces):
            raise ValueError(f"{path} has pieces that go on after a space")
        self.outputs = [text.replace(MARK, " ").encode() for text in self.texts]
        for value, i in enumerate(self.bytes):
            self.outputs[i] = bytes([value])
        self.may_follow = lru_cache(1 << 18)(self._may_follow)
        self.most_bytes = most_bytes
        self.forget()

    def forget(self) -> None:
        super().forget()
        self.firsts[""] = -1  # a text that starts with a space starts with a run of marks

    def opened(self, text: str) -> str:
        return " " + text

    def merged(self, text: str) -> list[str]:
        """Join neighbours, the best-ranked piece first, while any can be joined."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == np.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: str, right: str) -> bool:
        return self.merged(left + right) == [left, right]

    def arcs(self, word: str, start: int) -> list[str]:
        """The pieces that can be read from ``start``, the shortest first; a character without a piece stands alone."""
        found, end = [], start + 1
        while end <= len(word) and (part := word[start:end]) in self.prefixes:
            if part in self.pieces:
                found.append(part)
            end += 1
        return found if found and len(found[0]) == 1 else [word[start], *found]

    def path(self, word: str) -> list[str]:
        """The pieces of least total cost. Just one path to each place has a finite cost, so a search along the longest
        arcs first meets no place twice and ends with the first path through the word."""
        pieces, at, choices = [], 0, [self.arcs(word, 0)]
        while at < len(word):
            while not choices[-1]:
                choices.pop()
                at -= len(pieces.pop())
            piece = choices[-1].pop()
            if not pieces or self.may_follow(pieces[-1], piece):
                pieces.append(piece)
                at += len(piece)
                choices.append(self.arcs(word, at) if at < len(word) else [])
        return pieces

    def encode_new(self) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = [], [0]
        for word in self.new:
            for part in re.findall(f"{MARK}+[^{MARK}]*", word.replace(" ", MARK)):
                for piece in self.path(part):
                    known = self.pieces.get(piece)
                    ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
            ends.append(len(ids))
        return np.array(ids, np.uint32), np.diff(ends)

    def decode(self, ids: list[int]) -> str:
        """The text of encoded ids."""
        return b"".join(map(self.outputs.__getitem__, ids))[1:].decode(errors="replace")


@lru_cache(maxsize=1)
def shared_transducer(path: str) -> PieceTransducer:
    """The transducer that all tasks of a Python worker use in turn."""
    return PieceTransducer(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_ids, ids, ids_crc32, same_text) for every row of ``docs``;
    ``same_text`` says whether decoding gives the text back.

    A null or empty text has no ids. Null and repeated doc_ids are passed on.
    Other columns are not read.
    """
    def encode(batches):
        transducer = shared_transducer(model)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [x or "" for x in part.column("text").to_pylist()]
                ids, offsets = transducer.encode(texts)
                places = list(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
                values = ids.tolist()
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32))),
                    pa.array([zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in places], pa.int64()),
                    pa.array([transducer.decode(values[a:b]) == text for text, (a, b) in zip(texts, places, strict=True)])],
                    ["doc_id", "n_ids", "ids", "ids_crc32", "same_text"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_ids long, ids array<int>, ids_crc32 long, same_text boolean")
