"""Vectorised byte-level BPE tokenization for vocabularies in the ``tokenizers`` JSON format."""

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from starloom.llm import arrays
from starloom.llm.merges import MergeTable

# The word-splitting regex of the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Python and `tokenizers` may use different Unicode versions. Outside Latin, Cyrillic, common
# punctuation and the basic CJK ideographs, fall back to the library to normalise and split.
_UNSTABLE_CHAR_PATTERN = r"[^\x00-\u024f\u0400-\u045f\u2010-\u2027\u4e00-\u9fa5]"
_ASCII_SPACE = list(b" \t\n\v\f\r")
# In UTF-8, all non-ASCII whitespace starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_REMEMBERED_PHRASES = 600_000
_PHRASES_PER_BATCH = 16_000


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise one from U+0100 onwards."""
    fallback_codes = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte if is_visible else next(fallback_codes))
        for byte, is_visible in enumerate(visible)
    ]


class PreTokenizer:
    """Splits text into special tokens and normalised words. Merges never cross these boundaries."""

    def __init__(self, config: dict):
        added_tokens = config["added_tokens"]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            any(map(token.get, flags)) or re.search(r"\s", token["content"])
            for token in added_tokens
        ):
            raise ValueError("Added tokens must be plain strings without white space.")
        special_patterns = sorted(
            (re.escape(token["content"]) for token in added_tokens),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._unusual = re.compile(
            "|".join([_UNSTABLE_CHAR_PATTERN, *special_patterns])
        )
        self._folds = config["normalizer"] is not None
        self._words = regex.compile(self._word_pattern(config))
        fallback_config = config | {
            "added_tokens": [],
            "model": {"vocab": {}, "merges": []},
        }
        self._library = tokenizers.Tokenizer.from_str(json.dumps(fallback_config))
        self._bytes = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}

    @staticmethod
    def _word_pattern(config: dict) -> str:
        match config["normalizer"], config["pre_tokenizer"]:
            case None, {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }:
                return _BYTE_LEVEL_PATTERN
            case {"normalizers": steps}, {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            } if steps == _LOWERCASE_NORMALIZERS and not any(
                " " in w for w in regex.findall(pattern, "a a . 1")
            ):
                return pattern
        raise ValueError(
            "Only byte-level BPE, plain or over lower-cased words, is supported."
        )

    def __call__(self, text: str) -> list[str]:
        if self._unusual.search(text):
            parts = enumerate(self._specials.split(text))
            return [
                w
                for i, part in parts
                for w in ([part] if i % 2 else self._by_library(part))
            ]
        if self._folds:
            text = unicodedata.normalize("NFC", text).lower()
        return self._words.findall(text)

    def _by_library(self, text: str) -> list[str]:
        if self._folds:
            text = self._library.normalizer.normalize_str(text)
        words = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [
            word.translate(self._bytes).encode("latin-1").decode() for word, _ in words
        ]


class Tokenizer:
    """Produces the same ids as ``tokenizers`` without added special tokens, truncation or padding.

    Texts are split into phrases at whitespace that no word spans. Most phrases recur, so their
    token ids are stored in a bounded cache.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(f"{path} does not hold a plain BPE model.")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        )
        self.merges = MergeTable(*merges.reshape(-1, 3).T, size=max(vocab.values()) + 1)
        self._split = PreTokenizer(config)
        self._symbol = np.array([vocab[char] for char in bytes_to_unicode()])
        self._last_symbol = np.array(
            [vocab[char + suffix] for char in bytes_to_unicode()]
        )
        self._specials = pa.array(list(added_tokens), pa.string())
        self._special_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
        )
        self._spellings = self._spell(vocab, suffix, added_tokens)
        non_start_bytes = [
            *_ASCII_SPACE,
            *_MULTIBYTE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in added_tokens),
        ]
        self._starts_word = ~np.isin(np.arange(256), non_start_bytes)
        self._phrases, self._phrase_ids = (
            pa.array([], pa.binary()),
            self._special_ids[:0],
        )

    @staticmethod
    def _spell(
        vocab: dict[str, int], suffix: str, added_tokens: dict[str, int]
    ) -> pa.Array:
        """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
        byte_decoder = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        token_bytes = [b""] * (max([*vocab.values(), *added_tokens.values()]) + 2)
        for token, token_id in vocab.items():
            if suffix and token.endswith(suffix):
                token = token.removesuffix(suffix) + " "
            token_bytes[token_id] = token.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        for content, token_id in added_tokens.items():
            token_bytes[token_id] = content.encode()
        return pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> arrays.Ragged:
        """Encode each text as token ids. Special tokens in the text map to their own ids."""
        data, offsets = arrays.flat_bytes(texts)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        precedes_word = self._starts_word[data[spaces + 1]] & ~is_boundary[spaces + 1]
        is_boundary[spaces[precedes_word]] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._recall(arrays.to_binary_array(data, boundaries))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, byte_offsets = arrays.flat_bytes(token_bytes)
        contents = arrays.to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )

    def symbols(self, words: pa.Array) -> arrays.Ragged:
        """Convert words to their initial single-byte tokens, before any merges."""
        data, offsets = arrays.flat_bytes(words)
        symbols = self._symbol[data]
        symbols[offsets[1:] - 1] = self._last_symbol[data[offsets[1:] - 1]]
        return symbols, offsets

    def _recall(self, phrases: pa.Array) -> pa.Array:
        # Frequent phrases tend to appear early, so evict the newest cache entries.
        n_cached = len(self._phrases)
        n_cached = (
            n_cached
            if n_cached <= _REMEMBERED_PHRASES
            else _REMEMBERED_PHRASES * 3 // 4
        )
        dict_array = pc.dictionary_encode(
            pa.concat_arrays([self._phrases[:n_cached], phrases])
        )
        new_ids = [
            self._encode_phrases(
                dict_array.dictionary[start : start + _PHRASES_PER_BATCH]
            )
            for start in range(n_cached, len(dict_array.dictionary), _PHRASES_PER_BATCH)
        ]
        ids = pa.concat_arrays([self._phrase_ids[:n_cached], *new_ids])
        self._phrases, self._phrase_ids = dict_array.dictionary, ids
        return ids.take(dict_array.indices[n_cached:])

    def _encode_phrases(self, phrases: pa.Array) -> pa.Array:
        strings = phrases.cast(pa.string()).to_numpy(zero_copy_only=False)
        words = pa.array(list(map(self._split, strings)), pa.list_(pa.string()))
        n_special = len(self._specials)
        dict_array = pc.dictionary_encode(
            pa.concat_arrays([self._specials, words.values])
        )
        tokens, offsets = self.merges.encode(
            *self.symbols(dict_array.dictionary[n_special:])
        )
        ids_by_word = [
            self._special_ids,
            arrays.to_list_array(tokens.astype(np.int32), offsets),
        ]
        ids = pa.concat_arrays(ids_by_word).take(dict_array.indices[n_special:])
        return arrays.to_list_array(
            ids.values, ids.offsets.to_numpy()[words.offsets.to_numpy()]
        )
