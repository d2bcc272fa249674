"""Removing runs of lines that repeat across a corpus, with DataFrame functions alone.

Texts are cut into *chunks* where a rolling hash over their lines' hashes has a local minimum (Bjørner, Blass and
Gurevich, 2010). A cut depends only on the lines around it, so pasted text is cut alike wherever it stands, and its
inner chunks are equal. The chunks at its two ends may take in neighbouring lines. What they leave behind is found
through *passages*: the lines that some 50 consecutive words touch, which are also the same wherever they stand.

Both kinds of *span* travel as fingerprints. Only those that are to go are fetched and compared byte for byte.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskwatch.errors import ConfigurationError
from deskwatch.llm.rows import (
    columns_except,
    document_key,
    join_by_document,
    unique_column_name,
)
from deskwatch.operators.frames import materialize
from deskwatch.operators.joins import salted_join

# A line break before a line that is not blank. Blank lines thus travel with the line above them.
_LINE_START = r"\n(?=[ \t\x0B\f\r]*+[^\n])"
# What a span adds to the size of a lookup.
_SPAN_BYTES = 48


def _evaluate_once(value: Column, build: Callable[[Column], Column]) -> Column:
    """``build(value)``, with the value computed once even if it is used inside a loop over an array."""
    return F.transform(F.array(value), build)[0]


def _rotate_left(bits: Column, by: int) -> Column:
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by))


def _prefix_sums(numbers: Column) -> Column:
    """Each number plus all before it, in steps that double their reach (Hillis and Steele, 1986)."""

    def widened(sums: Column, reach: Column) -> Column:
        return F.transform(
            sums,
            lambda total, at: total + F.coalesce(F.get(sums, at - reach), F.lit(0)),
        )

    steps = F.sequence(F.lit(0), F.log2(F.size(numbers)).cast("int"))
    return F.aggregate(
        F.transform(steps, lambda step: F.pow(2, step).cast("int")), numbers, widened
    )


def _split_lines(text: Column | str) -> Column:
    return F.split(text, _LINE_START)


def _strip_blank_lines(lines: Column) -> Column:
    """The lines without the blank ones that travel with them."""
    return F.transform(lines, lambda line: F.substring_index(line, "\n", 1))


def _hash_lines(lines: Column) -> Column:
    return F.transform(_strip_blank_lines(lines), lambda line: F.xxhash64(line))


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _slice_by_span(by_line: Column, span: Column) -> Column:
    return F.transform(
        F.sequence(span["start"], span["end"] - 1), lambda line: by_line[line]
    )


@dataclass(frozen=True)
class Chunking:
    """Where texts are cut.

    Each line break has a cyclic-polynomial hash of the ``window`` lines around it. A text is cut where that hash is
    smaller than at the ``horizon`` breaks on either side. Chunks so have more than ``horizon`` lines, and
    ``2 * horizon + 1`` on average. Equal lines give equal hashes and no minimum; there, and in any other long
    stretch, a cut is made every ``max_lines`` lines.

    A repeated run of lines with at least ``passage_words`` words is found whole, wherever the cuts fall.
    """

    window: int = 2
    horizon: int = 1
    max_lines: int = 12
    passage_words: int = 50

    def __post_init__(self):
        if not (1 <= self.window <= 64 and 1 <= self.horizon < self.max_lines):
            raise ConfigurationError(
                "Chunking needs a window of 1 to 64 lines and 1 <= horizon < max_lines."
            )
        if self.passage_words < 1:
            raise ConfigurationError("A passage needs at least one word.")

    def _rolling_hashes(self, line_hashes: Column) -> Column:
        """At position ``i``, the hash of the break before line ``i``."""

        def at_break(_: Column, line: Column) -> Column:
            first = line - self.window // 2
            around = (
                F.coalesce(F.get(line_hashes, first + step), F.lit(0))
                for step in range(self.window)
            )
            terms = [
                _rotate_left(line_hash, step) for step, line_hash in enumerate(around)
            ]
            return reduce(lambda total, term: total.bitwiseXOR(term), terms)

        return F.transform(line_hashes, at_break)

    def _minima(self, hashes: Column) -> Column:
        """Line 0, and the lines that follow a local minimum and leave a whole chunk before and after."""

        def begins_chunk(line: Column) -> Column:
            others = (step for step in range(-self.horizon, self.horizon + 1) if step)
            is_least = reduce(
                and_,
                (F.get(hashes, line) < F.get(hashes, line + step) for step in others),
            )
            return (line == 0) | (
                line.between(self.horizon + 1, F.size(hashes) - self.horizon - 1)
                & is_least
            )

        return F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), begins_chunk)

    def chunk_spans(self, line_hashes: Column) -> Column:
        """The ``start`` and exclusive ``end`` of each chunk, from the hashes of a text's lines."""
        n_lines = F.size(line_hashes)

        def between(
            starts: Column, build: Callable[[Column, Column], Column]
        ) -> Column:
            def stretches(known: Column) -> Column:
                return F.transform(
                    known,
                    lambda start, at: build(
                        start, F.nvl(F.get(known, at + 1), n_lines)
                    ),
                )

            return _evaluate_once(starts, stretches)

        def regular_cuts(start: Column, end: Column) -> Column:
            return F.sequence(
                start, F.greatest(start, end - self.horizon - 1), F.lit(self.max_lines)
            )

        minima = _evaluate_once(self._rolling_hashes(line_hashes), self._minima)
        return between(F.flatten(between(minima, regular_cuts)), _span)

    def passage_spans(self, line_words: Column) -> Column:
        """The ``start`` and exclusive ``end`` of each passage, at most two per line, from the lines' word counts."""
        width = self.passage_words

        def touched(counts: Column) -> Column:
            line_of_word = F.flatten(
                F.transform(counts, lambda words, line: F.array_repeat(line, words))
            )
            # Sliding along the words, a passage changes its lines only where its first or last word opens one.
            openers = _evaluate_once(
                _prefix_sums(counts),
                lambda ends: F.array_union(
                    F.array_prepend(ends, 0),
                    F.transform(ends, lambda end: end - width + 1),
                ),
            )

            def spans(line_of: Column) -> Column:
                fitting = F.filter(
                    openers, lambda word: word.between(0, F.size(line_of) - width)
                )
                return F.transform(
                    fitting,
                    lambda word: _span(line_of[word], line_of[word + width - 1] + 1),
                )

            return _evaluate_once(line_of_word, spans)

        # Once a line fills a passage, its further words give no other spans.
        return _evaluate_once(
            F.transform(line_words, lambda words: F.least(words, F.lit(width))), touched
        )

    def chunks(self, text: Column | str) -> Column:
        """A text as an array of chunks, each an array of lines. Joining all by line breaks restores the text."""

        def cut(lines: Column) -> Column:
            return F.transform(
                _evaluate_once(_hash_lines(lines), self.chunk_spans),
                lambda span: _slice_by_span(lines, span),
            )

        return _evaluate_once(_split_lines(text), cut)


def _owner_key() -> Column:
    """A document in few bytes, since each of its spans carries it. Sorts by id with nulls last, then by hash."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        "doc_id",
        F.xxhash64("text").alias("hash"),
    ).alias("owner")


def _aggregate_by_document(rows: DataFrame, finding: Column) -> DataFrame:
    """Aggregate the rows of each ``owner`` under its ``document`` key."""
    found = rows.groupBy("owner.doc_id", "owner.hash").agg(finding)
    return found.withColumn("document", document_key(F.col("hash"))).drop(
        "doc_id", "hash"
    )


def _span_table(docs: DataFrame, chunking: Chunking) -> DataFrame:
    """``(owner, start, end, is_passage, fingerprint)`` of every passage, and of every chunk of several lines."""
    hashes, words = F.col("hashes"), F.col("words")

    def measures(lines: Column) -> Column:
        counts = F.transform(lines, lambda line: F.regexp_count(line, F.lit(r"\S+")))
        return F.struct(_hash_lines(lines).alias("hashes"), counts.alias("words"))

    def fingerprinted(spans: Column, is_passage: bool) -> Column:
        def describe(span: Column) -> Column:
            fingerprint = F.xxhash64(F.lit(is_passage), _slice_by_span(hashes, span))
            return span.withField("is_passage", F.lit(is_passage)).withField(
                "fingerprint", fingerprint
            )

        return F.transform(spans, describe)

    def without_opening(span: Column) -> Column:
        """Blank lines that open a text have no line above them, and belong to no span."""
        return _span(
            F.greatest(span["start"], (words[0] == 0).cast("int")), span["end"]
        )

    chunks = F.transform(chunking.chunk_spans(hashes), without_opening)
    chunks = F.filter(chunks, lambda span: span["end"] - span["start"] > 1)
    spans = F.concat(
        fingerprinted(chunks, False), fingerprinted(chunking.passage_spans(words), True)
    )
    owned = docs.select(_owner_key(), "text")
    measured = owned.select(
        "owner", F.inline(F.array(_evaluate_once(_split_lines("text"), measures)))
    )
    return materialize(measured.select("owner", spans.alias("spans"))).select(
        "owner", F.inline("spans")
    )


def _span_sort_key() -> Column:
    """Where a span stands, in the order that decides which occurrence is the first."""
    return F.struct("owner", "start", "end")


def _explode_span_lines() -> Column:
    return F.explode(F.sequence("start", F.col("end") - 1)).alias("line")


def _find_candidate_spans(spans: DataFrame) -> DataFrame:
    """``(fingerprint, owner, start, end)`` of the spans that are to go, and of their first occurrences.

    A line goes with its chunk if it can, and otherwise with one passage. Though passages overlap, the bytes to
    compare are thus about those that are removed.
    """
    tallies = spans.groupBy("fingerprint").agg(
        F.min(_span_sort_key()).alias("first"), F.count("*").alias("uses")
    )
    repeated = tallies.where(F.col("uses") > 1).drop("uses")
    later = salted_join(spans, repeated, "fingerprint").where(
        _span_sort_key() != F.col("first")
    )
    claim = F.struct("is_passage", "start", "end", "fingerprint", "first").alias(
        "claim"
    )
    claims = later.select("owner", claim, _explode_span_lines())
    chosen = (
        claims.groupBy("owner", "line")
        .agg(F.min("claim").alias("claim"))
        .select("owner", "claim.*")
    )
    return materialize(
        chosen.select(
            "fingerprint", F.inline(F.array(_span_sort_key(), "first"))
        ).distinct()
    )


def _verify_duplicates(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """The suspects that equal an earlier one byte for byte."""

    def with_bytes(lines: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: span.withField(
                "bytes", F.array_join(_slice_by_span(lines, span), "\n")
            ),
        )

    wanted = _aggregate_by_document(
        suspects, F.collect_list(F.struct("fingerprint", "start", "end")).alias("spans")
    )
    holders = join_by_document(
        docs.select("doc_id", "text"), wanted, "inner", _SPAN_BYTES * F.size("spans")
    )
    owned = holders.select(_owner_key(), "text", "spans")
    fetched = owned.select(
        "owner",
        F.inline(_evaluate_once(_strip_blank_lines(_split_lines("text")), with_bytes)),
    )
    # Grouping by the bytes is the comparison. It is pre-aggregated, so a chunk found everywhere burdens no task.
    originals = fetched.groupBy("fingerprint", "bytes").agg(
        F.min(_span_sort_key()).alias("first")
    )
    return suspects.subtract(originals.select("fingerprint", "first.*"))


def remove_repeated_chunks(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Remove from ``text`` the chunks and passages that occurred before; add ``n_lines_removed``, ``n_chars_removed``.

    The first occurrence stays: the one with the smallest ``doc_id`` (nulls last), then the earliest in its text. No
    line thus vanishes from the corpus. Different texts under one id are put in order by a hash. Repeated rows are
    one document and get the same result. Blank lines are neither compared nor counted, and go with the line above.
    A single line goes by itself only if it is as long as a passage. Null and empty texts stay as they are, and a
    text that loses all its lines becomes empty, but for blank lines that opened it.
    """
    name = unique_column_name(docs, "removed")
    copies = _verify_duplicates(
        docs, _find_candidate_spans(_span_table(docs, chunking))
    )
    findings = _aggregate_by_document(
        copies.select("owner", _explode_span_lines()), F.collect_set("line").alias(name)
    )
    removed = F.col(name)

    def remainder(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(kept, lambda number: lines[number]), "\n")

    marked = join_by_document(docs, findings, "left", value_bytes=4 * F.size(removed))
    text = F.when(removed.isNull(), F.col("text")).otherwise(
        _evaluate_once(_split_lines("text"), remainder)
    )
    length = F.when(removed.isNull(), 0).otherwise(F.length("text")).cast("long")
    result = F.struct(
        text.alias("text"),
        F.coalesce(F.array_size(removed), F.lit(0))
        .cast("long")
        .alias("n_lines_removed"),
        length.alias("n_chars_removed"),
    )
    # As the output of a generator, the text is not rebuilt for each filter that uses it.
    others = columns_except(marked, "text", "n_lines_removed", "n_chars_removed")
    rewritten = marked.select(*others, F.inline(F.array(result)))
    return rewritten.withColumn(
        "n_chars_removed", F.col("n_chars_removed") - length
    ).drop(name)
