"""A rule cascade that gives a verbatim name a name type.

It stands in for an external scientific-name parser where none is available.
The first rule that holds wins:

1. OTU          contains ``BOLD:``, or ``OTU`` followed by an optional
                underscore or space and a digit.
2. VIRUS        a word ends in ``virus``, ``viroid`` or ``phage``.
3. PLACEHOLDER  starts with ``Unknown``, ``Unplaced`` or ``Incertae``, in any case.
4. HYBRID       a word after the first is exactly ``x`` or ``×``.
5. INFORMAL     starts with an upper-case letter followed by lower-case
                letters, and a later word is exactly ``cf.``, ``aff.``,
                ``nr.`` or ``sp.``.
6. SCIENTIFIC   starts with an upper-case letter, one or more lower-case
                letters, one space and a lower-case letter.
7. UNPARSED     anything else.

Letters are Unicode letters, words are separated by white space, and every
test except rule 3 is case-sensitive. The rules are plain regular
expressions, so the cascade runs as one JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (type, Java regular expression) in the order the cascade tries them.
NAME_TYPE_RULES = (
    ("OTU", r"BOLD:|OTU[_ ]?[0-9]"),
    ("VIRUS", r"(?:virus|viroid|phage)(?=\s|$)"),
    ("PLACEHOLDER", r"^(?i:unknown|unplaced|incertae)"),
    ("HYBRID", r"\S\s+(?:x|×)(?=\s|$)"),
    ("INFORMAL", r"^\p{Lu}\p{Ll}+.*\s(?:cf|aff|nr|sp)\.(?=\s|$)"),
    ("SCIENTIFIC", r"^\p{Lu}\p{Ll}+ \p{Ll}"),
)
FALLBACK_TYPE = "UNPARSED"


def name_type(name="v_scientificname") -> Column:
    """Name type of each value by the rule cascade; null for a null name."""
    name = F.col(name) if isinstance(name, str) else name
    expr = None
    for type_, pattern in NAME_TYPE_RULES:
        cond = name.rlike("(?s)" + pattern) if type_ == "INFORMAL" else name.rlike(pattern)
        expr = F.when(cond, F.lit(type_)) if expr is None else expr.when(cond, F.lit(type_))
    return F.when(name.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(FALLBACK_TYPE)))
