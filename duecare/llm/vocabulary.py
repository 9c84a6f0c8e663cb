"""Load byte-level BPE vocabularies and apply their merges to tokenize a byte sequence."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

_TOMBSTONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to token ids, with the BPE merge rules.

    ``ranks`` maps each mergeable pair, keyed by ``left << 32 | right``, to its merge rank.
    ``results`` maps each rank to the id of the merged token.
    """

    ids: dict[bytes, int]
    byte_ids: list[int]
    ranks: dict[int, int]
    results: list[int]
    special_tokens: list[str]

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load one base64 token and rank per line. Pairs merge if they concatenate to a token."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        ranks = {
            ids[token[:split]] << 32 | ids[token[split:]]: rank
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        }
        vocabulary = cls(
            ids, _byte_ids(ids), ranks, list(range(max(ids.values()) + 1)), []
        )
        if any(
            vocabulary.merge(token) != [rank] for token, rank in ids.items() if token
        ):
            raise ValueError(f"{path} has tokens that no merges lead to")
        return vocabulary

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> Vocabulary:
        """Load a Hugging Face ``tokenizers`` JSON file. Only plain byte-level BPE is supported."""
        config = json.loads(Path(path).read_bytes())
        _require_plain_byte_bpe(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        special_tokens = [token["content"] for token in config["added_tokens"]]
        ids = {
            bytes(map(byte_decoder.__getitem__, token)): token_id
            for token, token_id in vocab.items()
            if token not in special_tokens
        }
        ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        merged_ids = [vocab[left + right] for left, right in merges]
        return cls(ids, _byte_ids(ids), ranks, merged_ids, special_tokens)

    def merge(self, data: bytes) -> list[int]:
        """Tokenize ``data`` by repeatedly merging the lowest-ranked pair, leftmost on ties."""
        get_rank = self.ranks.get
        merged_ids = self.results
        length = len(data)
        tokens = [*map(self.byte_ids.__getitem__, data), _TOMBSTONE]
        ranks = [get_rank(left << 32 | right) for left, right in pairwise(tokens)]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        while heap:
            rank, pos = heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos, left = next_pos[pos], prev_pos[pos]
            token = tokens[pos] = merged_ids[rank]
            tokens[removed_pos], ranks[removed_pos] = _TOMBSTONE, None
            right = next_pos[pos] = next_pos[removed_pos]
            prev_pos[right] = pos
            rank = ranks[pos] = get_rank(token << 32 | tokens[right])
            if rank is not None:
                heappush(heap, (rank, pos))
            if left >= 0:
                rank = ranks[left] = get_rank(tokens[left] << 32 | token)
                if rank is not None:
                    heappush(heap, (rank, left))
        return [token for token in tokens if token != _TOMBSTONE]


def tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def _byte_ids(ids: dict[bytes, int]) -> list[int]:
    return [ids[bytes([byte])] for byte in range(256)]


def _build_byte_decoder() -> dict[str, int]:
    """Map JSON vocabulary characters to bytes. Space and non-printable bytes start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without normalizer or prefix space is supported"
        )
