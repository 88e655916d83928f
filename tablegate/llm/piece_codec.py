"""SentencePiece encoding and decoding on the tokenizers library.

The model file is read directly.  Its normalisation, its word marker and its
pieces, as unigram scores or as merges, and its byte fallback are rebuilt as a
tokenizer of the tokenizers library, which encodes batches in several threads.
Where no piece spans two words, each word is encoded once and then looked up.
Every newly encoded word is compared with the ids of the sentencepiece library;
these count where the two differ.

Defined cases: a null or empty text has no ids; repeated rows get equal ids; an
empty table gives no rows.  Decoding gives the text back, except that a literal
word marker (U+2581) becomes a space.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType
from tokenizers import Regex, Tokenizer, models, normalizers

from tablegate.llm.common import read_table
from tablegate.llm.sentencepiece_model import BPE, BYTE, NORMAL, UNKNOWN, USER_DEFINED, PieceModel, parse_model
from tablegate.llm.tokens import tokenizer_file

MARK = "▁"
CACHED_WORDS = 500_000
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def build_tokenizer(model: PieceModel, normalize: bool = True) -> Tokenizer:
    """A tokenizer with the ids of ``model``; without ``normalize`` for texts whose spaces are marked already."""
    ids = {piece: k for k, (piece, _, _) in enumerate(model.pieces)}
    unknown = next(k for k, p in enumerate(model.pieces) if p[2] == UNKNOWN)
    if model.algorithm == BPE:
        scored = {p: score for p, score, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
        merges = [(-score, ids[p[:k]], ids[p[k:]], p[:k], p[k:]) for p, score in scored.items()
                  for k in range(1, len(p)) if p[:k] in scored and p[k:] in scored]
        tokenizer = Tokenizer(models.BPE(ids, [m[3:] for m in sorted(merges)], unk_token=model.pieces[unknown][0],
                                         fuse_unk=True, byte_fallback=model.byte_fallback))
    else:
        tokenizer = Tokenizer(models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback))
    if normalize:
        steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
        if model.trim_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(" ")] if model.dummy_prefix else []
        tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    return tokenizer


class PieceCodec:
    """Encoder and decoder of one model file."""

    def __init__(self, data: bytes):
        self.model = parse_model(data)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=data)
        # Words can be encoded apart if nothing is normalised and no piece goes on after the end of a word.
        spans = any(MARK in p.lstrip(MARK) for p, _, kind in self.model.pieces if kind in (NORMAL, USER_DEFINED))
        self.by_word = self.model.dummy_prefix and not (spans or self.model.charsmap or self.model.trim_spaces)
        self.tokenizer = build_tokenizer(self.model, normalize=not self.by_word)
        self.differing = 0
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._bytes = [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind not in (NORMAL, USER_DEFINED, UNKNOWN)
                       else p.replace(MARK, " ").encode() for p, _, kind in self.model.pieces]

    def _checked(self, inputs: list[str], texts: list[str]) -> list[bytes]:
        """Ids of ``inputs``; ``texts`` are what the sentencepiece library is to encode for comparison."""
        out = []
        expected = self.library.encode(texts, num_threads=1)
        for found, ids in zip(self.tokenizer.encode_batch_fast(inputs, add_special_tokens=False), expected, strict=True):
            if found.ids and not ids:  # a marker alone, which no text of its own gives
                ids = found.ids
            self.differing += found.ids != ids
            out.append(array("i", ids).tobytes())
        return out

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        texts = list(texts)
        if not self.by_word:
            return self._checked(texts, texts)
        split = []
        for text in texts:
            marked = MARK + text.replace(" ", MARK) if text else ""
            if "  " in text or text[:1] == " " or MARK in text:
                split.append(_WORD.findall(marked))
            else:
                split.append([MARK + w for w in text.split(" ")] if text else [])
        if len(self._words) > CACHED_WORDS:
            self._older, self._words = self._words, {}
        new = []
        for word in set().union(*split).difference(self._words):
            if (ids := self._older.get(word)) is None:
                new.append(word)
            else:
                self._words[word] = ids
        self._words.update(zip(new, self._checked(new, [w[1:].replace(MARK, " ") for w in new]), strict=True))
        return [b"".join(map(self._words.__getitem__, words)) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


@lru_cache(maxsize=2)
def _codec(path: str) -> PieceCodec:
    with open(path, "rb") as file:
        return PieceCodec(file.read())


def encode_pieces(text: Column | str, path: str, batch: int = 500) -> Column:
    """SentencePiece ids of a text by the model file at ``path``."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(column: pa.Array) -> pa.Array:
        codec, found = _codec(path), []
        for at in range(0, len(column), batch):
            found += codec.encode(t or "" for t in column[at : at + batch].to_pylist())
        offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return encode(text)


def decode_pieces(ids: Column | str, path: str) -> Column:
    """Text of a list of SentencePiece ids; null for null."""

    @F.arrow_udf(StringType())
    def decode(column: pa.Array) -> pa.Array:
        codec = _codec(path)
        return pa.array([None if x is None or not x.is_valid else codec.decode(x.values.to_numpy()) for x in column], pa.string())

    return decode(ids)


def encode_documents(spark: SparkSession, source_dir: str, model_file: str = "piece_bpe_32k.model") -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    path = tokenizer_file(model_file)
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", encode_pieces("text", path).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       (decode_pieces("ids", path) == F.coalesce("text", F.lit(""))).alias("restored"), "ids")
