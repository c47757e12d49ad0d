"""Cheap, noisy toxicity labeling functions: word lists, regexes and lexicons mined from labels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartcast.llm.terms import NUM_TERM_KINDS, STEM_BYTES, Lexicon, HashedTerms

# Common abusive English words, by category.
WORD_LISTS = {
    "stupidity": "cretin dumb dumbass fool idiot idiotic idiots imbecile moron morons stupid",
    "contempt": "clown garbage loser losers pathetic scum scumbag trash useless worthless",
    "disgust": "disgusting filth filthy repulsive revolting subhuman vermin vile",
    "profanity": "asshole bastard bitch bullshit crap fuck fucking shit",
    "violence": "choke kill murder slaughter stab strangle",
}

# Phrases and typing styles associated with abuse, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such |just |nothing but )(?:a|an)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b",
    "masked_word": r"[a-z][*#@$%]{2,3}[a-z]",
    "shouting": r"[A-Z]{4,} [A-Z]{4,}!",
}

_MINED_WORD_GROUPS = 6
# Require at least one hit per this many words, so that long texts are not flagged by chance.
_WORDS_PER_HIT = 1000
_WORDS_PER_DENSE_HIT = 150


@dataclass(frozen=True)
class LabelingFunctions:
    """A set of labeling functions, each of which either flags a text or abstains.

    Attributes:
        mined: Terms learned from labels, covering languages that the word lists do not. Its words
            are hash-partitioned across several functions, its stems form one function per length,
            and a final function flags texts with a high density of its terms.
        word_lists: Space-separated word lists, with one function per entry.
        patterns: Regular expressions, with one function per entry.
    """

    mined: Lexicon = field(default_factory=lambda: Lexicon.of_words([]))
    word_lists: Mapping[str, str] = field(default_factory=WORD_LISTS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        """The labeling function names, in the column order of :meth:`vote`."""
        word_names = (f"mined_words_{bucket}" for bucket in range(_MINED_WORD_GROUPS))
        stem_names = (f"mined_stems_{length}" for length in STEM_BYTES)
        return [
            *self.word_lists,
            *self.patterns,
            *word_names,
            *stem_names,
            "mined_density",
        ]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix with one row per text and one column per labeling function."""
        terms = HashedTerms.of(texts)
        word_hashes = terms.hashes[:, 0]
        is_mined = self.mined.entries(terms) >= 0
        buckets = word_hashes % _MINED_WORD_GROUPS
        hashed_word_lists = (
            Lexicon.of_words([word_list]).terms
            for word_list in self.word_lists.values()
        )
        hits = [
            *(
                terms.count(np.isin(word_hashes, hashes))
                for hashes in hashed_word_lists
            ),
            *(
                pc.count_substring_regex(texts, pattern).to_numpy()
                for pattern in self.patterns.values()
            ),
            *(
                terms.count(is_mined[:, 0] & (buckets == i))
                for i in range(_MINED_WORD_GROUPS)
            ),
            *(terms.count(is_mined[:, kind]) for kind in range(1, NUM_TERM_KINDS)),
        ]
        n_words = np.maximum(terms.words.lengths, 1)
        mined_hits = terms.count(is_mined.any(axis=1))
        is_dense = (mined_hits - 1) * _WORDS_PER_DENSE_HIT >= n_words
        return np.column_stack(
            [*(count * _WORDS_PER_HIT >= n_words for count in hits), is_dense]
        )
