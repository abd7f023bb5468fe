"""Text normalisation helpers.

Spark has no Unicode normalisation function, so these run as Arrow-batched
pandas UDFs: one small per-value step (normalise, lower-case, split) inside
otherwise JVM-side plans.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WORD = re.compile(r"[^\W_]+")


def _nfc_title(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


def _nfkc_words(s):
    if s is None:
        return None
    return _WORD.findall(unicodedata.normalize("NFKC", s).lower())


@F.pandas_udf(T.StringType())
def normalize_title(titles: pd.Series) -> pd.Series:
    """NFC, lower-cased, runs of white space made one space, ends trimmed."""
    return titles.map(_nfc_title)


@F.pandas_udf(T.ArrayType(T.StringType()))
def word_tokens(texts: pd.Series) -> pd.Series:
    """NFKC, lower-cased, split on every character that is not a letter or digit."""
    return texts.map(_nfkc_words)


def shingle_set(size: int = 3):
    """Pandas UDF: the set of a text's word shingles as 64-bit hashes, and a digest of that set.

    Words are NFKC, lower-cased runs of letters and digits; shingles are runs of
    ``size`` words. Texts with fewer than ``size`` words get NULL.
    """

    def one(text):
        words = _nfkc_words(text) or []
        if len(words) < size:
            return None, None
        grams = {" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}
        hashes = np.unique(np.fromiter((xxhash.xxh64_intdigest(g) for g in grams), dtype=np.uint64, count=len(grams)))
        return hashes.view(np.int64), xxhash.xxh128_hexdigest(hashes.tobytes())

    @F.pandas_udf("shingles array<bigint>, digest string")
    def shingled(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["shingles", "digest"])

    return shingled
