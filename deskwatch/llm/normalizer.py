"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

from deskwatch.llm.words import expand_ranges

_SPACE_BYTE = ord(" ")
SPACE_MARKER = "▁".encode()


@dataclass(frozen=True)
class CharacterMap:
    """A model's compiled replacement rules: a double-array trie over bytes, and null-terminated replacements."""

    units: np.ndarray
    replacements: np.ndarray
    terminators: np.ndarray

    @classmethod
    def of(cls, compiled: bytes) -> CharacterMap:
        """Parse a four-byte trie size followed by the trie and the replacements. Empty input means no rules."""
        end = 4 + int.from_bytes(compiled[:4], "little")
        replacements = np.frombuffer(compiled[end:], np.uint8)
        units = np.frombuffer(compiled[4:end], "<u4").astype(np.int64)
        return cls(units, replacements, np.flatnonzero(replacements == 0))

    def _children(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's child base index, to be XORed with a label. Bit 9 scales the offset in the higher bits."""
        units = self.units[nodes]
        return nodes ^ (units >> 10 << 8 * (units >> 9 & 1))

    def longest_prefixes(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the longest match's byte length (0 if none), replacement offset and replacement size for each start.

        Trie traversal is vectorised across all start offsets, advancing one byte per iteration.
        """
        consumed, offsets, sizes = np.zeros((3, len(starts)), np.int64)
        active = np.arange(len(starts) if len(self.units) else 0)
        nodes, depth = np.zeros_like(active), 0
        while len(active):
            positions = starts[active] + depth
            labels = source.take(positions, mode="clip")
            nodes = self._children(nodes) ^ labels
            depth = depth + 1
            # A unit stores its label in the low byte. Bit 8 marks the end of a rule; bit 31 marks a rule's value.
            is_match = (positions < len(source)) & (
                self.units[nodes] & 0x800000FF == labels
            )
            active, nodes = active[is_match], nodes[is_match]
            is_terminal = self.units[nodes] >> 8 & 1 == 1
            matched = active[is_terminal]
            values = self.units[self._children(nodes[is_terminal])] & 0x7FFFFFFF
            consumed[matched], offsets[matched] = depth, values
            sizes[matched] = (
                self.terminators[np.searchsorted(self.terminators, values)] - values
            )
        return consumed, offsets, sizes


@dataclass(frozen=True)
class Normalizer:
    """A model's normalisation settings. ``protected`` matches user-defined symbols, which are exempt from the rules."""

    rules: CharacterMap
    protected: re.Pattern | None
    add_blank: bool
    blank_as_suffix: bool
    collapse_blanks: bool
    mark_blanks: bool

    def _replace(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the longest matching rule at each position, left to right, leaving unmatched characters unchanged.

        Returns the output bytes, plus the source offset and output size of each step.
        """
        source = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(source & 0xC0 != 0x80)
        widths = np.diff(starts, append=len(source))
        consumed, offsets, sizes = self.rules.longest_prefixes(source, starts)
        if not consumed.any() and not self.protected:
            return source, starts, widths
        unchanged = consumed == 0
        offsets = np.where(unchanged, starts, len(source) + offsets)
        consumed = np.where(unchanged, widths, consumed)
        sizes = np.where(unchanged, widths, sizes)
        for symbol in self.protected.finditer(text) if self.protected else ():
            i = np.searchsorted(starts, symbol.start())
            consumed[i], offsets[i], sizes[i] = (
                len(symbol[1]),
                symbol.start(),
                len(symbol[1]),
            )
        # Skip matches that start inside an earlier match. Only multi-character matches can cause such overlaps.
        next_index = 0
        applied = np.ones(len(starts), bool)
        for i in np.flatnonzero(consumed > widths).tolist():
            if i >= next_index:
                next_index = np.searchsorted(starts, starts[i] + consumed[i])
                applied[i + 1 : next_index] = False
        output = np.append(source, self.rules.replacements)[
            expand_ranges(offsets[applied], sizes[applied])
        ]
        return output, starts[applied], sizes[applied]

    def _collapse(
        self, output: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop a replacement's leading spaces if it starts the text or follows another space."""
        last_non_space = np.maximum.accumulate(
            np.where(output != _SPACE_BYTE, np.arange(len(output)), -2)
        )
        keep_mask = last_non_space >= np.searchsorted(offsets, offsets) - 1
        return output[keep_mask], offsets[keep_mask]

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised UTF-8 text and the offset in ``text`` of each output byte, plus an end offset."""
        output, starts, sizes = self._replace(text)
        offsets = np.repeat(starts, sizes)
        start = 0
        end = len(text)
        if self.collapse_blanks:
            is_single_space = (sizes == 1) & np.isin(
                starts, offsets[output == _SPACE_BYTE]
            )
            start = starts[~is_single_space].min(initial=end)
            output, offsets = self._collapse(output, offsets)
        if start == end:
            return b"", np.array([end])
        space = SPACE_MARKER if self.mark_blanks else b" "
        normalized = output.tobytes().replace(b" ", space)
        offsets = np.repeat(offsets, np.where(output == _SPACE_BYTE, len(space), 1))
        if self.add_blank and not self.blank_as_suffix:
            normalized = space + normalized
            offsets = np.append([start] * len(space), offsets)
        size = len(normalized)
        while self.collapse_blanks and normalized.endswith(space, 0, size):
            size -= len(space)
            end = offsets[size]
        suffix = space if self.add_blank and self.blank_as_suffix else b""
        return normalized[:size] + suffix, np.append(
            offsets[:size], [end] * (len(suffix) + 1)
        )
