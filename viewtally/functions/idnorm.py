"""A canonical form of video ids, to find ids that name the same video in different spellings.

Spark has no Unicode normalisation function, so this one step runs as an Arrow-batched pandas
UDF; callers apply it to distinct ids only, never per view. The UDF is built inside a function
so that it is shipped to the workers by value and needs only the standard library there.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters that render as nothing: zero-width space, non-joiner, joiner, word joiner, BOM.
INVISIBLE_PATTERN = "[​‌‍⁠﻿]"


def canonical_id_text(value: str | None) -> str | None:
    """NFKC form, case-folded, invisible characters removed, outer white space trimmed."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    return re.sub(INVISIBLE_PATTERN, "", folded).strip()


def _canonical_udf():
    pattern = re.compile(INVISIBLE_PATTERN)

    def canonical(ids):
        def one(value):
            if value is None:
                return None
            return pattern.sub("", unicodedata.normalize("NFKC", value).casefold()).strip()
        return ids.map(one)

    return F.pandas_udf(canonical, StringType())


def canonical_id(col: Column) -> Column:
    """Canonical form of a video id column (see ``canonical_id_text``)."""
    return _canonical_udf()(col)
