"""Parse a message into its unquoted body and its quoted lines."""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass

_WHITESPACE = " \t\n\x0b\x0c\r"
_CODE_FENCE = "```"
_ATTRIBUTION = "wrote:"

_LINE_END = re.compile(r"\r?\n")
_QUOTE_PREFIX = re.compile(r"(?:\s*>+(?!\S))*", re.ASCII)
_WHOLE_SENTENCES = re.compile(r".*[.!?](?= )")
_WORD = re.compile(r"\S+", re.ASCII)
_NORMALIZED_WORD = re.compile(r"\w+")


def parse_message(text: str) -> tuple[str, list[tuple[int, str]]]:
    """Return a message's trimmed, unquoted body and a (level, text) pair for each quoted line.

    Leading tokens consisting only of ``>`` mark a quote, and the number of ``>`` characters is its
    nesting level. Lines in fenced code blocks are never quotes. An attribution sentence ending in
    "wrote:" directly above a quote is removed.
    """
    body_lines = []
    quotes = []
    in_code_block = False
    prev_is_body = False
    for line in _LINE_END.split(text):
        in_code_block ^= line.startswith(_CODE_FENCE)
        prefix = "" if in_code_block else _QUOTE_PREFIX.match(line)[0]
        if prefix:
            if prev_is_body and body_lines[-1].endswith(_ATTRIBUTION):
                leading_sentences = _WHOLE_SENTENCES.match(body_lines.pop())
                body_lines += [leading_sentences[0]] if leading_sentences else []
            quotes.append((prefix.count(">"), line[len(prefix) :]))
        else:
            body_lines.append(line)
        prev_is_body = not prefix
    return "\n".join(body_lines).strip(_WHITESPACE), quotes


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching quoted lines word by word against earlier messages.

    Only lines with at least ``least_words`` words are matched. Whitespace differences are always
    ignored. If ``folded`` is set, so are case, punctuation and Unicode normalisation form.
    """

    least_words: int = 3
    folded: bool = True

    def words(self, text: str) -> tuple[str, ...]:
        """Tokenise text into normalised words."""
        if self.folded:
            return tuple(
                _NORMALIZED_WORD.findall(unicodedata.normalize("NFKC", text).casefold())
            )
        return tuple(_WORD.findall(text))

    def parsed(self, text: str) -> tuple[str, tuple[str, ...], list[tuple[str, ...]]]:
        """Return a message's unquoted body, the body's words and the directly quoted passages.

        Nested quotes are ignored because they come from the parent message rather than this one.
        """
        body, quotes = parse_message(text)
        direct_quotes = (self.words(line) for level, line in quotes if level == 1)
        return (
            body,
            self.words(body),
            [words for words in direct_quotes if len(words) >= self.least_words],
        )
