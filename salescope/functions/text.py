"""Text normalisation for matching product names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_name(name: Column | str) -> Column:
    """Lower-case by Unicode rules (locale-independent); NULL becomes ''.

    Spaces, padding, no-break spaces and accents are kept, so two names
    match only when they differ in case alone. Applying it twice changes
    nothing.
    """
    col = F.col(name) if isinstance(name, str) else name
    return F.coalesce(F.lower(col), F.lit(""))
