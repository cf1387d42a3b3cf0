"""Term extraction and feature hashing for keyword search.

Terms are the pieces of the lower-cased text split at every single space.  Nothing else
separates terms: punctuation stays attached, and doubled, leading or trailing spaces give
empty-string terms.  An empty text has one empty term; a NULL text has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def terms(text: Column) -> Column:
    """Array of the text's terms (NULL for NULL text)."""
    return F.split(F.lower(text), " ", -1)


def normalize_keyword(keyword: str | None) -> str | None:
    """Keywords are lower-cased but neither trimmed nor split."""
    return None if keyword is None else keyword.lower()


def md5_bucket(term: Column, num_features: int) -> Column:
    """Feature bucket of a term: the first 8 hex digits of MD5(term) as unsigned, mod n."""
    head = F.conv(F.substring(F.md5(term), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(int(num_features)).cast("bigint"))


def smoothed_idf(n_docs: Column, doc_freq: Column) -> Column:
    """ln((N + 1) / (df + 1)), the smoothed inverse document frequency."""
    return F.log((n_docs + F.lit(1.0)) / (doc_freq + F.lit(1.0)))
