"""Byte-level BPE encoding and decoding that processes each shared prefix only once.

Removing the last token of an encoding yields the encoding of the remaining prefix, so a word's
encoding can be reconstructed from the last token of each of its prefixes. That token is the only
suffix of the prefix that is compatible with the preceding token, meaning BPE encodes their
concatenation as the same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization",
2023). Each task builds a trie of its distinct words and computes these last tokens in a
depth-first traversal.
"""

import json
import math
import os
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from swipebeat.llm.word_arrays import (
    SPACE,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
    utf8_bytes,
)
from swipebeat.llm.workers import map_chunks

# Byte-level pre-tokenizer regex; L, N and S are placeholders for letters, numbers and whitespace.
WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

_CHUNK_BYTES = 3 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class WordTrie:
    """A trie of distinct, non-empty words, stored as a list of branches in depth-first order.

    Words are inserted in byte order, so each branches off the previous word's path. Branch ``i``
    holds the length of their common prefix and the remaining suffix, and ends word ``order[i]``.
    """

    def __init__(self, words: pa.Array):
        self.order = np.asarray(pc.sort_indices(words))
        sorted_words = utf8_bytes(words.take(self.order))
        prefix_lengths = self._shared_lengths(sorted_words)
        self.branches = [
            (length, word[length:])
            for length, word in zip(prefix_lengths, sorted_words, strict=True)
        ]
        self.depth = max(map(len, sorted_words), default=0)

    @staticmethod
    def _shared_lengths(words: Sequence[bytes]) -> list[int]:
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        prev_lengths = np.repeat(np.concatenate([[0], lengths])[:-1], lengths)
        depths = concat_ranges(np.zeros_like(lengths), lengths)
        is_mismatch = (depths >= prev_lengths) | (
            data != data[np.arange(len(data)) - prev_lengths]
        )
        cumulative_mismatches = lengths_to_offsets(is_mismatch)
        in_common_prefix = cumulative_mismatches[1:] == np.repeat(
            cumulative_mismatches[offsets[:-1]], lengths
        )
        return sum_segments(in_common_prefix, offsets).tolist()


class _BoundedCache(dict):
    """A dict that memoizes ``compute`` and evicts all entries when it reaches ``LIMIT``."""

    LIMIT = 400_000

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: int) -> object:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class MergeRules:
    """BPE merge rules, indexed to find the last token of each successive prefix.

    ``merges`` contains ``(left, right, merged)`` token ids in priority order.
    """

    def __init__(
        self, token_bytes: Mapping[int, bytes], merges: Iterable[tuple[int, int, int]]
    ):
        self._born = {
            token: -1 for token, piece in token_bytes.items() if len(piece) == 1
        }
        if len(self._born) != 256:
            raise ValueError("every byte needs a token of its own")
        self._parts: dict[int, tuple[int, int]] = {}
        self._ranks: dict[tuple[int, int], int] = {}
        seen_tokens = set(self._born)
        for rank, (left, right, merged) in enumerate(merges):
            if merged in seen_tokens or not seen_tokens.issuperset((left, right)):
                raise ValueError(
                    "each merge must make a new token from two earlier ones"
                )
            seen_tokens.add(merged)
            # Skip unreachable merges, which a higher-priority merge always preempts.
            if (
                left in self._born
                and right in self._born
                and self._stay_apart(left << 32 | right)
            ):
                self._born[merged], self._parts[merged] = rank, (left, right)
                self._ranks[left, right] = rank

        # As in Aho-Corasick, a state is the longest suffix of the input that is a token prefix.
        self._tokens = {token_bytes[token]: token for token in self._born}
        self._starts = sorted(
            {s[:end] for s in self._tokens for end in range(len(s) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._starts)}
        self._steps, self._pairs = _BoundedCache(self._step), _BoundedCache(
            self._stay_apart
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. ``words`` must be distinct."""
        trie = WordTrie(words)
        transitions = self._steps
        is_compatible = self._pairs
        # For each node on the current path: its state, last token and that token's start offset.
        states, last_tokens, token_starts = ([0] * (trie.depth + 1) for _ in range(3))
        reversed_ids, reversed_offsets = [], [0]
        for depth, suffix in trie.branches:
            state = states[depth]
            for byte in suffix:
                depth += 1
                state, candidates = transitions[state << 8 | byte]
                for token, length in candidates:
                    if (
                        length == depth
                        or is_compatible[last_tokens[depth - length] << 32 | token]
                    ):
                        break
                states[depth], last_tokens[depth], token_starts[depth] = (
                    state,
                    token,
                    depth - length,
                )
            while depth:
                reversed_ids.append(last_tokens[depth])
                depth = token_starts[depth]
            reversed_offsets.append(len(reversed_ids))
        offsets = len(reversed_ids) - np.array(reversed_offsets[::-1], np.int32)
        last_word_first = pa.ListArray.from_arrays(
            offsets, pa.array(reversed_ids[::-1], pa.int32())
        )
        return last_word_first.take(np.argsort(trie.order[::-1]))

    def _step(self, state_and_byte: int) -> tuple[int, list[tuple[int, int]]]:
        """Return the next state and the ``(token, length)`` matches ending here, longest first."""
        state, byte = divmod(state_and_byte, 256)
        consumed = self._starts[state] + bytes([byte])
        suffixes = [
            consumed[start:]
            for start in range(len(consumed))
            if consumed[start:] in self._states
        ]
        matches = [
            (self._tokens[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._tokens
        ]
        return self._states[suffixes[0]], matches

    def _stay_apart(self, pair: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to exactly those two tokens.

        Undoes their merges in reverse rank order and checks whether the two subtokens at the
        boundary would have merged before either was consumed. Equal ranks merge left to right.
        """
        left, right = divmod(pair, 1 << 32)
        left_parent_rank = right_parent_rank = math.inf
        while True:
            rank = self._ranks.get((left, right), math.inf)
            if rank < left_parent_rank and rank <= right_parent_rank:
                return False
            if self._born[left] > self._born[right]:
                left_parent_rank = self._born[left]
                left = self._parts[left][1]
            elif right in self._parts:
                right_parent_rank = self._born[right]
                right = self._parts[right][0]
            else:
                return True


class ByteBpe:
    """A byte-level BPE tokenizer that produces the same ids as the ``tokenizers`` library.

    ``description`` is that library's parsed JSON config. Added tokens in a text map to their own
    ids. No special tokens are inserted, and truncation and padding are not applied.
    """

    def __init__(self, description: dict):
        _validate_tokenizer_config(description)
        model = description["model"]
        char_to_byte = _build_byte_alphabet()
        vocab = model["vocab"]
        self._added = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        token_bytes = {
            token: bytes(map(char_to_byte.get, piece))
            for piece, token in vocab.items()
            if piece not in self._added
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = MergeRules(
            token_bytes, ((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs)
        )

        token_bytes |= {
            token: content.encode() for content, token in self._added.items()
        }
        # The last entry is an empty sentinel for out-of-vocabulary ids.
        self._spellings = pa.array(
            [token_bytes.get(n, b"") for n in range(max(token_bytes) + 2)]
        )

        char_classes = {
            "L": _get_char_class_ranges(r"\p{L}"),
            "N": _get_char_class_ranges(r"\p{N}"),
            "S": _get_char_class_ranges(r"\s"),
        }
        class_patterns = {
            name: "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
            for name, runs in char_classes.items()
        }
        self._word = re.compile(WORD_PATTERN.format(**class_patterns))
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_token = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._may_end_space = np.isin(
            range(256), [c.encode()[-1] for c in "".join(char_classes["S"])]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        """Load a tokenizer from its JSON file. Only the driver needs access to the file."""
        return cls(json.loads(Path(path).read_bytes()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        chunks, text_offsets = self._chunks(texts)
        words, chunk_offsets = self._words(chunks.dictionary)
        added_indices = pc.index_in(
            words.dictionary, pa.array(self._added, pa.string())
        )
        added_ids = pa.array(
            [[token] for token in self._added.values()], pa.list_(pa.int32())
        )
        word_ids = pc.coalesce(
            added_ids.take(added_indices), self._rules.encode(words.dictionary)
        )
        chunk_ids = _concat_lists(word_ids.take(words.indices), chunk_offsets)
        return _concat_lists(chunk_ids.take(chunks.indices), text_offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Invalid UTF-8 becomes replacement characters."""
        unknown_id = len(self._spellings) - 1
        flat_ids = np.asarray(ids.flatten().fill_null(-1))
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(np.asarray(ids.value_lengths().fill_null(0)))
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return pa.array(
            [text.decode(errors="replace") for text in utf8_bytes(joined)], pa.string()
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded chunks and return them with per-text offsets.

        Splits before spaces that follow non-whitespace, since no word spans such a boundary.
        """
        encoded = utf8_bytes(texts)
        joined = b"".join(encoded)
        data = np.frombuffer(joined, np.uint8)
        text_starts = lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data == SPACE)
        is_boundary[space_positions] = ~self._may_end_space[data[space_positions - 1]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        return chunks.dictionary_encode(), np.searchsorted(boundaries, text_starts)

    def _words(self, chunks: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split chunks into dictionary-encoded words and added tokens, with per-chunk offsets."""
        words = []
        offsets = [0]
        find_words = self._word.findall
        has_added_tokens = any(
            pc.any(pc.match_substring(chunks, token)).as_py() for token in self._added
        )
        for encoded in utf8_bytes(chunks):
            chunk = encoded.decode(errors="replace")
            if has_added_tokens:
                for i, part in enumerate(self._added_token.split(chunk)):
                    words += [part] if i % 2 else find_words(part)
            else:
                words += find_words(chunk)
            offsets.append(len(words))
        return pa.array(words, pa.string()).dictionary_encode(), np.array(offsets)


def encode_texts(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize the full ``text`` of each row into ``token_ids``, preserving duplicate rows.

    Null or empty text yields no tokens. An existing ``token_ids`` column is overwritten.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)
    ids = map_chunks(
        col("text"),
        lambda texts: broadcast_tokenizer.value.encode(texts),
        "array<int>",
        _CHUNK_BYTES,
    )
    return documents.withColumn("token_ids", ids)


def decode_tokens(encoded: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's ``token_ids`` into ``decoded``, overwriting that column if it exists.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    broadcast_tokenizer = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    texts = map_chunks(
        col("token_ids"), lambda ids: broadcast_tokenizer.value.decode(ids), "string"
    )
    return encoded.withColumn("decoded", texts)


def round_trip(documents: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Apply the equivalent of ``encode_texts`` then ``decode_tokens`` in one Python UDF pass."""
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_tokenizer.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_tokenizer.value.decode(ids)], ["ids", "text"]
        )

    result = map_chunks(
        col("text"), encode_and_decode, "ids array<int>, text string", _CHUNK_BYTES
    )
    return documents.withColumns(
        {"token_ids": result["ids"], "decoded": result["text"]}
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each slice ``lists[offsets[i]:offsets[i + 1]]`` into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Printable, non-space bytes represent themselves; the rest use code points from 256 upwards.
    """
    spare_code_points = count(256)
    is_visible = [chr(byte).isprintable() and byte != SPACE for byte in range(256)]
    return {
        chr(byte if is_visible[byte] else next(spare_code_points)): byte
        for byte in range(256)
    }


@cache
def _get_char_class_ranges(character_class: str) -> list[str]:
    """Return the contiguous character runs in a class, per the ``tokenizers`` Unicode version."""
    first_planes = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x40000))))
    splitter = pre_tokenizers.Split(Regex(f"[^{character_class}]+"), "removed")
    return [run for run, _ in splitter.pre_tokenize_str(first_planes)]


def _validate_tokenizer_config(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = description["added_tokens"]
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or any(map(model.get, unsupported_options))
        or description["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
            for t in added_tokens
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, without a normaliser or affixes, is supported"
        )
