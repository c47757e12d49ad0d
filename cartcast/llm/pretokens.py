"""Pre-tokenization: split texts into the words within which BPE merges are applied."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Mapping
from functools import cached_property, partial

import pyarrow as pa
import regex
from tokenizers import Tokenizer

from cartcast.llm.ragged import RaggedArray

# The implicit split pattern of a "ByteLevel" pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_PATTERN = re.compile(r"[^\x00-ȟ]")


class PreTokenizer:
    """Applies the pre-merge steps of a ``tokenizer.json``: special tokens, normaliser and split.

    Python and the tokenizers library use different Unicode versions and disagree on some recent
    characters. The rare texts with a character added after Unicode 3.2 are therefore normalised
    and split by that library, and all others by the faster ``regex`` module.
    """

    def __init__(self, spec: Mapping):
        added = spec["added_tokens"]
        if any(
            token[key] for token in added for key in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                "Added tokens that strip spaces or need word bounds are not supported"
            )
        if spec["normalizer"] and any(token["normalized"] for token in added):
            raise ValueError(
                "Added tokens that are matched after normalising are not supported"
            )
        self.specials = sorted(
            (token["content"] for token in added), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self.specials)) or '(?!)'})"
        )
        self._normalizer = spec["normalizer"]
        self._steps = [
            _build_normaliser(s)
            for s in _flatten_steps(spec["normalizer"], "normalizers")
        ]
        self._pattern = regex.compile(get_split_pattern(spec["pre_tokenizer"]))

    def split(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Split and dictionary-encode texts, returning their word ids and the distinct words' bytes.

        The lowest ids are reserved for ``specials``, followed by the ids of the distinct words.
        """
        # Prefix special tokens with an invalid UTF-8 byte so they cannot collide with regular words.
        prefixed = {text: b"\xff" + text.encode() for text in self.specials}
        words: list[str | bytes] = list(prefixed.values())
        word_counts = []
        for text in texts.to_pylist():
            start = len(words)
            for i, segment in enumerate(self._special.split(text)):
                words += [prefixed[segment]] if i % 2 else self._words(segment)
            word_counts.append(len(words) - start)
        encoded = pa.array(words, pa.large_binary()).dictionary_encode()
        word_ids = RaggedArray.of_lengths(
            encoded.indices.to_numpy()[len(prefixed) :], word_counts
        )
        return word_ids, RaggedArray.of_bytes(encoded.dictionary[len(prefixed) :])

    def _words(self, text: str) -> list[str]:
        if has_post_unicode_3_2_chars(text):
            if self._library.normalizer:
                text = self._library.normalizer.normalize_str(text)
            return [
                word for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
            ]
        for step in self._steps:
            text = step(text)
        # Releasing the GIL on every match would account for a third of the runtime.
        return self._pattern.findall(text, concurrent=False)

    @cached_property
    def _library(self) -> Tokenizer:
        """A tokenizer with an empty vocabulary, used only for normalising and splitting."""
        pattern = {"Regex": self._pattern.pattern}
        split = {
            "type": "Split",
            "pattern": pattern,
            "behavior": "Removed",
            "invert": True,
        }
        model = {"type": "BPE", "vocab": {}, "merges": []}
        spec = {"normalizer": self._normalizer, "pre_tokenizer": split, "model": model}
        return Tokenizer.from_str(json.dumps(spec))


def has_post_unicode_3_2_chars(text: str) -> bool:
    """Return whether the text contains a character that is unassigned in Unicode 3.2."""
    non_latin_chars = () if text.isascii() else set(_NON_LATIN_PATTERN.findall(text))
    return any(unicodedata.ucd_3_2_0.category(char) == "Cn" for char in non_latin_chars)


def _flatten_steps(step: Mapping | None, children_key: str) -> list[Mapping]:
    if not step:
        return []
    if step["type"] != "Sequence":
        return [step]
    return [
        leaf
        for child in step[children_key]
        for leaf in _flatten_steps(child, children_key)
    ]


def _build_normaliser(step: Mapping) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # The tokenizers library lower-cases per character, so it never produces a final sigma.
        return lambda text: text.replace("Σ", "σ").lower()
    if step["type"] == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        replacement = step["content"].replace("\\", r"\\")
        return partial(regex.compile(pattern).sub, replacement, concurrent=False)
    raise ValueError(f"The normaliser {step['type']} is not supported")


def get_split_pattern(pre_tokenizer: Mapping | None) -> str:
    """Return the regex pattern that matches words for the given pre-tokenizer config."""
    match _flatten_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"The pre-tokenizer {pre_tokenizer} is not supported")
