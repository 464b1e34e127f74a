"""Default screening criteria.

The constants below are the rules the gap analyses were designed around; every
screen takes them as defaults and accepts other values.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Interpretation flag set when only a rank above the publisher's name matched.
HIGHER_RANK_FLAG = "TAXON_MATCH_HIGHERRANK"

# Interpreted kingdoms that are screened.
KEEP_KINGDOMS = ("Animalia", "Plantae", "Fungi")

# Kinds of record excluded from the screen (fossils and material samples).
EXCLUDED_BASES = ("FOSSIL_SPECIMEN", "MATERIAL_SAMPLE")

# A "reasonable looking" name starts with two ASCII words of at least four
# characters separated by one space; the second word must end at the end of
# the text or at a character that is not a letter, digit, mark or underscore.
def binomial_pattern(min_length: int = 4) -> str:
    return rf"^\w{{{min_length},}} \w{{{min_length},}}(?:$|[^\p{{L}}\p{{Nd}}\p{{Mn}}_])"


BINOMIAL_PATTERN = binomial_pattern()

# Exclusion list of the candidate screen, in its original order. Each entry is an unescaped regular expression, so "." matches any
# character and "\ssp" is white space followed by "sp".
NAME_EXCLUSION_PATTERNS = (
    "BOLD",
    "gen.",
    "Mystery mystery",
    "Sonus naturalis",
    "sp.",
    "SDJB",
    "\\ssp",
    "VOB",
    "indet",
    "uncultured ",
    "environmental sample",
    "INCERTAE",
    "Unplaced",
    "Unknown",
)

# Exclusion terms of the family reports, matched as literal text ("\ssp" is a
# backslash followed by "ssp").
REPORT_EXCLUSION_TERMS = ("BOLD", "gen.", "sp.", "SDJB", "\\ssp", "VOB")

# Exclusion terms of the release snapshots, matched as literal text.
SNAPSHOT_EXCLUSION_TERMS = (
    "BOLD",
    "gen.",
    "sp.",
    "SDJB",
    "\\ssp",
    "VOB",
    "indet",
    "uncultured ",
    "environmental sample",
)

# A candidate group needs strictly more records than this.
MIN_RECORDS_EXCLUSIVE = 10

# Parser verdicts that make a candidate a wanted name.
ACCEPTED_NAME_TYPES = ("SCIENTIFIC", "INFORMAL")

# The seven major ranks; a rank's level is its position, SPECIES = 1 ... KINGDOM = 7.
MAJOR_RANKS = ("SPECIES", "GENUS", "FAMILY", "ORDER", "CLASS", "PHYLUM", "KINGDOM")

# Every verdict a name parser may give.
NAME_TYPES = ("SCIENTIFIC", "INFORMAL", "DOUBTFUL", "HYBRID", "VIRUS", "OTU", "PLACEHOLDER", "NO_NAME")


def distinct_in_order(values) -> tuple:
    """Drop repeated entries, keeping the first occurrence of each."""
    return tuple(dict.fromkeys(values))


@dataclass(frozen=True)
class Screen:
    """Record tests of the candidate-name screen.

    ``literal_exclusions`` switches the exclusion list from regular
    expressions to literal substrings. ``publisher_rank`` is the rank concept a
    record's verbatim rank must map to; ``None`` selects records whose
    publisher left the rank empty instead. ``above_genus`` drops interpreted
    ranks containing GENUS or SPECIES.
    """

    flag: str = HIGHER_RANK_FLAG
    kingdoms: tuple = KEEP_KINGDOMS
    excluded_bases: tuple = EXCLUDED_BASES
    binomial_pattern: str = BINOMIAL_PATTERN
    exclusions: tuple = NAME_EXCLUSION_PATTERNS
    literal_exclusions: bool = False
    publisher_rank: str | None = "SPECIES"
    above_genus: bool = True
    min_records_exclusive: int = MIN_RECORDS_EXCLUSIVE

    def with_(self, **changes) -> "Screen":
        return replace(self, **changes)


DEFAULT_SCREEN = Screen()
