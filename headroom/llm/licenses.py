"""Detect license notices in free text, using fuzzy matching to tolerate typos and OCR errors."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import accumulate, pairwise

import ahocorasick
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from headroom.llm.texts import apply_text_udf, tokenize_words

# License names and opening phrases, mapped to their license labels.
CORE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = CORE_NOTICES | {
    "all rights reserved": "all-rights-reserved",
    "boost software license": "boost",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "free and unencumbered software": "unlicense",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}

_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SCAN_RESULT_TYPE = """struct<n_words: long, notices: array<struct<
    first_word: long, start: long, end: long, phrase: string, label: string, edits: int>>>"""


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, chars_per_edit: int = 10
) -> DataFrame:
    """Add `n_words` and `notices`, the fuzzy matches of the license phrases in each text.

    Matching ignores ASCII case, punctuation and whitespace. A match covers whole words and allows one
    insertion, deletion or substitution per `chars_per_edit` characters of the phrase. Each match has
    `first_word`, `start` and `end` character offsets into the original text, the `phrase`, its
    `label` and the number of `edits`. Overlapping matches of the same phrase are resolved by lowest
    edit distance, then earliest position.

    Null or empty texts have no words or notices. Rows are processed independently, with no shuffle.
    """
    scanned = docs.withColumn(
        "notices",
        apply_text_udf(NoticeFinder(notices, chars_per_edit), _SCAN_RESULT_TYPE),
    )
    return scanned.withColumns(
        {name: col("notices")[name] for name in ("n_words", "notices")}
    )


class NoticeFinder:
    """Fuzzy matcher that verifies only exact seed hits: k edits leave at least one of a phrase's k + 1 seeds intact."""

    def __init__(self, notices: Mapping[str, str], chars_per_edit: int) -> None:
        self.labels = {
            b" ".join(tokenize_words(phrase.encode())).decode(): label
            for phrase, label in notices.items()
        }
        if not self.labels or "" in self.labels or chars_per_edit < 2:
            raise ValueError(
                "give at least one phrase, a word in each, and two or more characters per edit"
            )
        self.edits = {phrase: len(phrase) // chars_per_edit for phrase in self.labels}

    @cached_property
    def _seeds(self) -> ahocorasick.Automaton:
        """Aho-Corasick automaton mapping each seed to its phrases and the offset of its last character in each."""
        seed_index = defaultdict(list)
        for phrase, max_edits in self.edits.items():
            for start, end in pairwise(
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                seed_index[phrase[start:end]].append((phrase, end - 1))
        automaton = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            automaton.add_word(seed, postings)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _patterns(self) -> dict[str, list[regex.Pattern]]:
        """Fuzzy regex patterns for each phrase, indexed by the number of edits allowed."""
        return {
            phrase: [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={allowed}}}")
                for allowed in range(max_edits + 1)
            ]
            for phrase, max_edits in self.edits.items()
        }

    def __call__(self, text: bytes) -> tuple[int, list[tuple]]:
        words = tokenize_words(text)
        normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
        candidates = {
            (phrase, pos - offset)
            for pos, postings in self._seeds.iter(normalized)
            for phrase, offset in postings
        }
        matches = {
            match
            for phrase, start in candidates
            for match in self._verify(normalized, phrase, start)
        }
        if not matches:
            return len(words), []

        word_starts = accumulate(
            (len(word) + 1 for word in normalized[1:-1].split(" ")), initial=1
        )
        word_index_by_offset = {start: i for i, start in enumerate(word_starts)}
        spans = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
        matched_words, notices = defaultdict(set), []
        for edits, start, end, phrase in sorted(matches):
            word_range = range(
                word_index_by_offset[start], word_index_by_offset[end + 1]
            )
            if matched_words[phrase].isdisjoint(word_range):
                matched_words[phrase].update(word_range)
                first, last = word_range[0], word_range[-1]
                notices.append(
                    (
                        first,
                        spans[first][0],
                        spans[last][1],
                        phrase,
                        self.labels[phrase],
                        edits,
                    )
                )
        return len(words), sorted(notices)

    def _verify(
        self, normalized: str, phrase: str, expected_start: int
    ) -> Iterator[tuple[int, int, int, str]]:
        """Yield whole-word matches and their edit distances near the position implied by a seed hit."""
        max_edits = self.edits[phrase]

        def find_nearby_spaces(pos: int) -> list[int]:
            return [
                i
                for i in range(
                    max(0, pos - max_edits), min(len(normalized), pos + max_edits + 1)
                )
                if normalized[i] == " "
            ]

        for leading_space in find_nearby_spaces(expected_start - 1):
            for end in find_nearby_spaces(expected_start + len(phrase)):
                for edits, pattern in enumerate(self._patterns[phrase]):
                    if pattern.fullmatch(normalized[leading_space + 1 : end]):
                        yield edits, leading_space + 1, end, phrase
                        break
