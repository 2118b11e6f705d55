"""Label normalising: trim Unicode white space and title-case runs of letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end, Unicode-aware (covers tabs and no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"
# A maximal run of letters, or a maximal run of anything else.
_RUNS = r"\p{L}+|\P{L}+"
# Plain labels: ASCII words (letters only, or only '&') joined by single spaces, with
# nothing at either end.  For these, ``initcap`` already gives the title case.
_PLAIN = r"^[A-Za-z]+(?: (?:[A-Za-z]+|&))*\z"


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    A new word starts after any non-letter, so ``e-wallet`` becomes ``E-Wallet`` and
    ``2nd`` becomes ``2Nd``; characters that are not letters are kept as they are.
    ``initcap`` alone only starts words after spaces, so the text is cut into runs of
    letters and non-letters, each run is capitalised, and the runs are joined again.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 0)
    return F.when(c.isNotNull(), F.array_join(F.transform(runs, F.initcap), ""))


def normalize_label(col: Column | str) -> Column:
    """Trim, then title-case: the spelling every label variant is mapped to.

    Most labels are plain ASCII words; those take ``initcap`` directly, which gives
    the same result as the general path and is many times cheaper than the Unicode
    regular expressions and array functions the general path needs.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_PLAIN), F.initcap(c)).otherwise(title_case(strip_unicode(c)))
