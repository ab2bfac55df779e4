"""Dense-vector expressions over array<double> columns.

Higher-order array functions keep the work in the JVM; the hash embedding
also has an Arrow-batched form, since hashing every token inside
interpreted array lambdas is the slowest step of the embedding job.  Helpers that reuse an intermediate array take and return a
DataFrame so the intermediate is computed once per row: Catalyst does not
inline a non-trivial column into a projection that reads it more than once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from focuslens import config as C


def hash_counts(text: Column, dim: int = C.HASH_DIM) -> Column:
    """Signed token counts of the lower-cased text's [a-z0-9_]+ tokens.

    For each token, with h the SHA-256 digest of its UTF-8 bytes, the slot is
    (h[0] + 256·h[1]) mod dim and the sign is + when h[2] is even.
    """
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([a-z0-9_]+)"), 1)
    digests = F.transform(tokens, lambda t: F.sha2(t, 256))

    def slot(h):
        b0 = F.conv(F.substring(h, 1, 2), 16, 10).cast("int")
        b1 = F.conv(F.substring(h, 3, 2), 16, 10).cast("int")
        b2 = F.conv(F.substring(h, 5, 2), 16, 10).cast("int")
        return F.struct(F.pmod(b0 + b1 * 256, F.lit(dim)).alias("i"),
                        F.when(b2 % 2 == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("s"))

    # One fold over the tokens: each digest is computed once, and each step
    # adds the token's sign at its slot of the running vector.
    return F.aggregate(F.transform(digests, slot), zeros(dim),
                       lambda acc, p: F.transform(acc, lambda x, j: F.when(j == p["i"], x + p["s"]).otherwise(x)))


def with_hash_embedding(df: DataFrame, text: str, out: str, dim: int = C.HASH_DIM,
                        vectorized: bool = True) -> DataFrame:
    """Add ``out``: the L2-normalised signed feature-hash vector of ``text``.

    ``vectorized`` hashes Arrow batches in a pandas UDF (token digests are
    memoised per batch, and tokens repeat heavily); otherwise the whole
    computation runs as JVM higher-order functions.  Both give the same
    vectors.
    """
    if vectorized:
        return df.withColumn(out, hash_embed_batch(dim)(F.col(text)))
    return with_normalized(df.withColumn(out, hash_counts(F.col(text), dim)), out, out)


def hash_embed_batch(dim: int = C.HASH_DIM):
    """Pandas UDF: a batch of texts → their hash vectors.

    The function is self-contained (standard library and NumPy only), so
    Python workers need nothing from this package.
    """
    @F.pandas_udf(ArrayType(DoubleType()))
    def embed(texts: pd.Series) -> pd.Series:
        import hashlib as _h
        import re as _re

        import numpy as _np
        import pandas as _pd

        token = _re.compile(r"[a-z0-9_]+")
        cache: dict = {}
        out = []
        for text in texts:
            v = _np.zeros(dim)
            for tok in token.findall((text or "").lower()):
                slot = cache.get(tok)
                if slot is None:
                    h = _h.sha256(tok.encode("utf-8")).digest()
                    slot = cache[tok] = ((h[0] + 256 * h[1]) % dim, 1.0 if h[2] % 2 == 0 else -1.0)
                v[slot[0]] += slot[1]
            n = float(_np.sqrt((v * v).sum()))
            out.append(v / n if n > 0 else v)
        return _pd.Series(out)

    return embed


def with_normalized(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out`` = ``col`` divided by its Euclidean norm; zero stays zero."""
    n = f"_{out}_norm"
    df = df.withColumn(n, norm(F.col(col)))
    v = F.col(col)
    return (df.withColumn(out, F.when(F.col(n) > 0, F.transform(v, lambda x: x / F.col(n)))
                          .otherwise(F.transform(v, lambda x: x * 0.0)))
            .drop(n))


def norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def round_elements(v: Column, places: int) -> Column:
    return F.transform(v, lambda x: F.round(x, places))


def zeros(dim: int = C.HASH_DIM) -> Column:
    return F.array_repeat(F.lit(0.0), dim)
