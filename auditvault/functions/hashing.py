"""Hash keys and change fingerprints of the vault.

A hash key is the lowercase hex MD5 of the business-key values written as
text, NULL written as the null token, joined by the separator.  Nothing is
trimmed or case-folded.  With the defaults ('-' and '') the keys
('a-b', 'c') and ('a', 'b-c') hash alike, as do NULL and ''; choose another
separator or null token where such keys can occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEPARATOR = "-"
DEFAULT_NULL_TOKEN = ""


def _as_text(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def sha256(text: Column) -> Column:
    """Lowercase hex SHA-256, a ``digest`` for vaults that may not use MD5."""
    return F.sha2(text, 256)


def hash_key(
    *cols: str | Column, sep: str = DEFAULT_SEPARATOR, null_token: str = DEFAULT_NULL_TOKEN, digest: Callable[[Column], Column] = F.md5
) -> Column:
    """Hash key of one or more columns, in the given order; MD5 unless ``digest`` is another function."""
    if not cols:
        raise ValueError("hash_key needs at least one column")
    parts = [F.coalesce(_as_text(c), F.lit(null_token)) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws(sep, *parts)
    return digest(text)


def with_hash_keys(df, spec: dict[str, list[str]], sep: str = DEFAULT_SEPARATOR, null_token: str = DEFAULT_NULL_TOKEN):
    """Add one hash-key column per entry of ``spec`` (output name -> key columns, in order)."""
    return df.withColumns({name: hash_key(*cols, sep=sep, null_token=null_token) for name, cols in spec.items()})
