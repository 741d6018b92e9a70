"""Tokenizers that also return token offsets, measured in code points with exclusive ends."""

from base64 import b64decode
from collections.abc import Sequence

import numpy as np
import tiktoken
from tokenizers import AddedToken, Tokenizer

END_OF_TEXT = "<|endoftext|>"

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, symbols and whitespace. Consuming whitespace
# in blocks first does not change the matches and keeps very long runs from overflowing the regex engine's stack.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{4096})*\s+(?!\S)|\s+"


class RankTokenizer:
    """Byte-level BPE tokenizer from a ``.tiktoken`` file. ``END_OF_TEXT`` and the markers get ids after the last rank.

    Tokenization is lossless, so offsets are cumulative sums of the token lengths.
    """

    def __init__(self, content: bytes, markers: Sequence[str]):
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self.special_tokens = list(dict.fromkeys([END_OF_TEXT, *markers]))
        special_ids = {
            token: token_id
            for token_id, token in enumerate(
                self.special_tokens, max(ranks.values()) + 1
            )
        }
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )

        self._chars_begun, self._begins_inside_char = np.zeros(
            (2, self._encoding.n_vocab), np.int64
        )
        for token, token_id in [
            *ranks.items(),
            *((token.encode(), token_id) for token, token_id in special_ids.items()),
        ]:
            is_continuation = [byte >> 6 == 2 for byte in token]
            self._chars_begun[token_id], self._begins_inside_char[token_id] = (
                is_continuation.count(False),
                any(is_continuation[:1]),
            )

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, start offsets and end offsets. A character split across tokens is included in each span."""
        ids = np.array(self._encoding.encode(text, allowed_special="all"), np.int32)
        char_counts = self._chars_begun[ids]
        ends = char_counts.cumsum()
        return ids, ends - char_counts - self._begins_inside_char[ids], ends

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        return self._encoding.decode(ids.tolist())


class JsonTokenizer:
    """Tokenizer loaded from a Hugging Face ``tokenizers`` JSON file, with the markers added as special tokens."""

    def __init__(self, content: bytes, markers: Sequence[str]):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A post-processor may trim whitespace from the offsets, leaving whitespace-only tokens outside any turn.
        self._tokenizer.post_processor = None
        self._tokenizer.add_special_tokens(
            [AddedToken(marker, normalized=False) for marker in markers]
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.special_tokens = [token.content for token in added_tokens if token.special]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, start offsets and end offsets."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return (
            np.array(encoding.ids, np.int32),
            *np.array(encoding.offsets, np.int64).reshape(-1, 2).T,
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def load_tokenizer(
    content: bytes, markers: Sequence[str]
) -> RankTokenizer | JsonTokenizer:
    """Load a tokenizer from JSON or ``.tiktoken`` file contents. Each of the ``markers`` becomes a single token."""
    return (JsonTokenizer if content.lstrip().startswith(b"{") else RankTokenizer)(
        content, markers
    )
