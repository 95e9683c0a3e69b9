"""Loaders for public tokenizer files, which are read on the driver and shipped to the executors.

Both formats are lossless, so a token's offset can be derived from the preceding tokens.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Byte-level BPE splits text with this pattern before applying merges.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Adjacent characters that never share a pre-token: non-whitespace followed by whitespace,
# an alphanumeric followed by a non-alphanumeric, or a letter followed by a digit.
_SAFE_SPLIT_PATTERN = re.compile(
    r"\S[ \t\r\n]|[^\W_][\x00-/:-@\[-`{-\x7f、。，]|[A-Za-z][0-9]"
)


class Vocabulary(ABC):
    """Base tokenizer. ``tokens`` holds the bytes of each token id, and ``lead`` the prefix added to a text."""

    tokens: list[bytes]
    lead = ""

    @staticmethod
    def load(file: str) -> "Vocabulary":
        """Load a ``.json`` or ``.model`` file. A bare filename is looked up in ``TOKENIZER_DIR``, if set."""
        path = (
            Path(file)
            if os.sep in file
            else Path(os.environ.get("TOKENIZER_DIR", ""), file)
        )
        class_by_suffix = {".json": BytePairVocabulary, ".model": PieceVocabulary}
        if path.suffix not in class_by_suffix:
            raise ValueError(f"{file} is neither a .json nor a .model file")
        return class_by_suffix[path.suffix](path.read_bytes())

    @abstractmethod
    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids, without BOS or EOS tokens."""

    @abstractmethod
    def always_splits(self, pair: str) -> bool:
        """Return whether ordinary text can always be split between two characters and encoded separately."""

    @cached_property
    def characters(self) -> np.ndarray:
        """The number of characters that start in each token, indexed by token id."""
        continuation_bytes = bytes(range(0x80, 0xC0))
        return np.array(
            [len(token.translate(None, continuation_bytes)) for token in self.tokens]
        )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """A mask of the token ids that represent raw bytes rather than complete characters."""
        return np.array(
            [token.decode(errors="ignore").encode() != token for token in self.tokens]
        )


class BytePairVocabulary(Vocabulary):
    """A byte-level BPE tokenizer in ``tokenizers`` format. Special strings in a text encode as special tokens.

    Encoding uses ``tiktoken``, which produces the same ids in a third of the time.
    """

    def __init__(self, content: bytes):
        self._content = content
        spec = json.loads(content)
        if not self._is_plain(spec):
            raise ValueError(
                "Only plain byte-level BPE with ids in merge order is supported"
            )
        # The file stores printable bytes as themselves, and the rest (including space) as code points from 256 up.
        escaped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(escaped_bytes, start=256))
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        token_to_id = ranks | {
            token.encode(): token_id for token, token_id in special_tokens.items()
        }
        self.tokens = sorted(token_to_id, key=token_to_id.get)
        self._merger = tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._merger.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # Fall back to tokenizers: a million consecutive spaces overflow tiktoken's regex stack.
            tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return np.array(
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            )

    def always_splits(self, pair: str) -> bool:
        return _SAFE_SPLIT_PATTERN.fullmatch(pair) is not None

    @staticmethod
    def _is_plain(spec: dict) -> bool:
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            spec["normalizer"]
            or model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
        ):
            return False
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        unsupported = [
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        ]
        unsupported += [
            pre_tokenizer["add_prefix_space"],
            not pre_tokenizer.get("use_regex", True),
            merge_ids != sorted(merge_ids),
        ]
        return not any(unsupported)


class PieceVocabulary(Vocabulary):
    """A lossless SentencePiece model: it has byte fallback and normalizes only spaces.

    ``pieces`` maps each normal piece, with space markers replaced by spaces, to its id and score.
    """

    lead = " "

    def __init__(self, content: bytes):
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=content
        )
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        probe = " ﬁ  Ａ\t"
        is_lossless = processor.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARKER
        )
        if not is_lossless or not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError(
                "Only SentencePiece models with byte fallback and no normaliser are supported"
            )
        ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(SPACE_MARKER, " ") for piece in processor.id_to_piece(ids)
        ]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        is_normal = ~np.any([check(ids) for check in special_checks], axis=0)
        scores = processor.get_score(ids)
        self.pieces = {
            pieces[token_id]: (token_id, scores[token_id])
            for token_id in ids
            if is_normal[token_id]
        }
        self.tokens = [
            piece.encode() if is_normal[token_id] else b""
            for token_id, piece in enumerate(pieces)
        ]
        self.tokens[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        for byte, token_id in enumerate(self.byte_ids):
            self.tokens[token_id] = bytes([byte])
        self.is_fallback = np.isin(ids, self.byte_ids)

    @cached_property
    def joined_bytes(self) -> np.ndarray:
        """A 256x256 mask of the byte pairs that can be adjacent within a piece or a character."""
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.pieces), np.uint8
        )
        adjacency = np.zeros((256, 256), bool)
        adjacency[piece_bytes[:-1], piece_bytes[1:]] = True
        adjacency[:, 0x80:0xC0] = True
        return adjacency

    def encode(self, text: str) -> np.ndarray:
        return self._processor.encode_as_numpy(text)

    def always_splits(self, pair: str) -> bool:
        left, right = pair.replace(SPACE_MARKER, " ")
        return not self.joined_bytes[left.encode()[-1], right.encode()[0]]
