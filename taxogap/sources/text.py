"""Delimited-text options that keep every value unchanged on a round trip.

Nothing is trimmed; a value holding the separator, a quote or a line break is
quoted with doubled inner quotes; an empty string is written as ``""`` and a
null as an empty field, and both read back as written.
"""

from __future__ import annotations


def write_options(sep: str, header: bool) -> dict:
    return {
        "sep": sep,
        "header": "true" if header else "false",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
        "lineSep": "\n",
    }


def read_options(sep: str, header: bool) -> dict:
    opts = write_options(sep, header)
    # An unquoted empty field is null; "" stays an empty string. NUL never
    # occurs in the reports, so it serves as the null marker for reading.
    opts.update({"multiLine": "true", "nullValue": "\u0000", "mode": "FAILFAST"})
    return opts
