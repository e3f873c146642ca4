"""Row fingerprints used to detect changed content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a fingerprint, and the separator between
# fields.  Both are part of the stored hash format and must not change.
NULL_TOKEN = "<null>"
FIELD_SEPARATOR = "||"


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Lower-case SHA-256 hex of the columns, in order, as text.

    Each value is cast to text (doubles print in Java's shortest round-trip
    form such as ``280.0`` or ``1.0E7``), NULL is written ``<null>`` and the
    fields are joined by ``||``.  A NULL and the literal text ``<null>``
    therefore hash alike, as do values that move a ``|`` across a field edge;
    case and spacing always matter.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)) for c in columns]
    return F.sha2(F.concat_ws(FIELD_SEPARATOR, *parts), 256)
