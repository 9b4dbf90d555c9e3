"""Text expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_label(cols: Sequence, sep: str = "-") -> Column:
    """Cast and join values, as in ``1-female``; any NULL part makes the label NULL (unlike ``concat_ws``)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def changed(a, b) -> Column:
    """NULL-safe inequality: NULL differs from any text; case and blanks matter."""
    return ~_col(a).eqNullSafe(_col(b))


def with_audit_stamp(df, at_col: str = "changed_at", by_col: str = "changed_by", at=None, by=None):
    """Stamp rows with the current timestamp and user, or with the given values (for reproducible runs)."""
    stamp_at = F.lit(at).cast("timestamp_ntz") if at is not None else F.localtimestamp()
    stamp_by = F.lit(by) if by is not None else F.current_user()
    return df.withColumns({at_col: stamp_at, by_col: stamp_by})
