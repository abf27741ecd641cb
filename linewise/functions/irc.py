"""Column expressions over raw IRC chat lines.

All of these are built-in Spark SQL expressions (regex, ``instr``,
``substring``, ``split``), so they run inside whole-stage codegen and never
leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A chat message: ':' author '!' ident-and-host ' PRIVMSG #' channel ' :' body.
# The author is non-empty without '!' or space, the ident/host run has no
# space, the channel is non-empty without space, and the body is everything
# after ' :' (including a trailing carriage return, hence DOTALL and no '$').
MESSAGE_PATTERN = r"(?s)^:([^! ]+)![^ ]* PRIVMSG #([^ ]+) :(.*)"

# Text that marks a line as addressed to a channel, before the channel name.
CHANNEL_MARKER = "PRIVMSG #"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_message(line: str | Column = "line") -> Column:
    """True when the whole line is a well-formed channel message."""
    return col_of(line).rlike(MESSAGE_PATTERN)


def message_author(line: str | Column = "line") -> Column:
    return F.regexp_extract(col_of(line), MESSAGE_PATTERN, 1)


def message_channel(line: str | Column = "line") -> Column:
    return F.regexp_extract(col_of(line), MESSAGE_PATTERN, 2)


def message_body(line: str | Column = "line") -> Column:
    return F.regexp_extract(col_of(line), MESSAGE_PATTERN, 3)


def loose_author_ok(line: str | Column = "line") -> Column:
    """The lenient author rule holds: there is a '!' after the first ':'.

    The first ':' may be absent, in which case the author starts at the
    beginning of the line.
    """
    c = col_of(line)
    bang = F.instr(c, "!")
    colon = F.instr(c, ":")
    return (bang > 0) & (bang > colon)


def loose_author(line: str | Column = "line") -> Column:
    """Text strictly between the first ':' (or line start) and the first '!'.

    Null where :func:`loose_author_ok` is false.
    """
    c = col_of(line)
    bang = F.instr(c, "!")
    colon = F.instr(c, ":")
    return F.when(
        (bang > 0) & (bang > colon),
        F.substring(c, colon + 1, bang - colon - 1),
    )


def contains_channel(line: str | Column, channel: str | Column) -> Column:
    """Substring channel match: the line contains 'PRIVMSG #' + channel anywhere."""
    return F.contains(col_of(line), F.concat(F.lit(CHANNEL_MARKER), col_of(channel)))


def protocol_command(line: str | Column = "line") -> Column:
    """The IRC command word of a line.

    A leading '@' tag block is dropped through the first space, then a leading
    ':' prefix through the next space; the command is what remains up to the
    next space. Empty when nothing remains.
    """
    c = col_of(line)
    no_tags = F.regexp_replace(c, r"(?s)^@[^ ]*(?: |\z)", "")
    no_prefix = F.regexp_replace(no_tags, r"(?s)^:[^ ]*(?: |\z)", "")
    return F.regexp_extract(no_prefix, r"^([^ ]*)", 1)


def tokens(text: str | Column = "line") -> Column:
    """Array of the pieces of ``text`` split at single spaces, empty pieces dropped.

    Nothing is trimmed or folded: tabs, carriage returns and non-breaking
    spaces stay inside tokens.
    """
    return F.filter(F.split(col_of(text), " "), lambda t: t != "")
