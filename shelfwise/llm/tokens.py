"""Token ids from a tokenizer file, as arrays.

A byte-level BPE file is run by tiktoken, which gives the same ids as the
tokenizers library several times faster; any other file is run by tokenizers.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable

import numpy as np

BYTE_BPE_FILE = "byte_bpe_50k.json"
# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE)


@functools.cache
def load_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids (uint32), without added special ids.

    Strings of special tokens inside a text become their ids, as the
    tokenizers library does by default.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ranks = _byte_ranks(spec)
    if ranks is None:
        return _plain_encoder(path)
    import tiktoken

    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {token: rank for token, rank in ranks.items() if rank not in special.values()}
    encoding = tiktoken.Encoding(
        os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern gives up on a run of a million blanks
            return _plain_encoder(path)(text)

    return encode


@functools.cache
def _plain_encoder(path: str) -> Callable[[str], np.ndarray]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Tokens as bytes with their ids, or None if ids don't follow the merges."""
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    plain = (
        split.get("type") == "ByteLevel"
        and split.get("use_regex")
        and not split.get("add_prefix_space")
        and spec.get("normalizer") is None
        and model["type"] == "BPE"
        and all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in spec["added_tokens"])
    )
    if not plain:
        return None
    # Printable bytes stand for themselves, the others for characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocab = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(vocab.get(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
        return None
    own = {t["content"] for t in spec["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in vocab.items() if t not in own}
