"""Column expressions for building ticket text and splitting it into words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point with the Unicode property White_Space.
_WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Placeholders for a missing resolution summary and for a ticket with no text.
UNRESOLVED_SUMMARY = "unresolved"
NO_TEXT = "no text available"

# Maximum sequence length for the text encoders.
TOKEN_LIMIT = 128


def concat_messages() -> Column:
    """Concatenate the initial message, first reply and resolution summary, separated by single spaces."""
    return F.concat_ws(
        " ",
        F.coalesce("initial_message", F.lit("")),
        F.coalesce("agent_first_reply", F.lit("")),
        F.coalesce("resolution_summary", F.lit(UNRESOLVED_SUMMARY)),
    )


def build_ticket_text() -> Column:
    """Build the encoder input by trimming the concatenated messages, falling back to ``NO_TEXT`` if empty."""
    trimmed = F.btrim(concat_messages(), F.lit(WHITESPACE))
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(NO_TEXT))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)
