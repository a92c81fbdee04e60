"""The call store's salt: a 32-bit string hash computed with Spark expressions.

The salt must match the existing store layout, whose writer used the classic
31-multiplier string hash over UTF-16 code units with 32-bit wrap-around.
Spark's own ``hash`` is a different function, so the hash is built here from
``encode``/``aggregate`` and 64-bit arithmetic masked to 32 bits. Each hash is
evaluated once per row: the bucket is derived from the unsigned XOR in a
separate projection, so no branch re-evaluates the hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MASK32 = 0xFFFFFFFF
_TWO31 = 2**31
_TWO32 = 2**32


def java_string_hash_u32(text: Column) -> Column:
    """h = 31*h + unit over the UTF-16 code units of ``text``, as an unsigned 32-bit value (BIGINT)."""
    hexed = F.hex(F.encode(text, "UTF-16BE"))
    units = F.transform(
        F.sequence(F.lit(0), (F.length(hexed) / 4 - 1).cast("int")),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("bigint"),
    )
    return F.aggregate(
        F.when(F.length(hexed) > 0, units).otherwise(F.array().cast("array<bigint>")),
        F.lit(0).cast("bigint"),
        lambda h, u: (h * 31 + u).bitwiseAND(F.lit(_MASK32)),
    )


def fixed_length_hash_u32(text: Column, n: int) -> Column:
    """The same unsigned hash for a string of exactly ``n`` UTF-16 units, unrolled.

    Strings of another length, or holding surrogate pairs, fall back to the
    general form, which only they pay for.
    """
    h = F.lit(0).cast("bigint")
    for i in range(n):
        h = h * 31 + F.ascii(F.substring(text, i + 1, 1)).cast("bigint")
    bmp_only = F.octet_length(F.encode(text, "UTF-16BE")) == F.lit(2 * n)
    return F.when((F.length(text) == n) & bmp_only, h.bitwiseAND(F.lit(_MASK32))).otherwise(
        java_string_hash_u32(text))


def java_string_hash(text: Column) -> Column:
    """The same hash as a signed 32-bit value (BIGINT)."""
    return (java_string_hash_u32(text) + F.lit(_TWO31)).bitwiseAND(F.lit(_MASK32)) - F.lit(_TWO31)


def bucket_of_xor(x_unsigned: Column, buckets: int) -> Column:
    """Bucket from the unsigned XOR: 32-bit |x| (the minimum stays negative) mod ``buckets``, dividend's sign."""
    return (F.when(x_unsigned == F.lit(_TWO31), F.lit(-(_TWO31 % buckets)))
             .when(x_unsigned < F.lit(_TWO31), x_unsigned % F.lit(buckets))
             .otherwise((F.lit(_TWO32) - x_unsigned) % F.lit(buckets))).cast("int")


def with_salt_bucket(df: DataFrame, telephone: str, month: str, out: str = "bucket", buckets: int = 6) -> DataFrame:
    """Add the salt bucket of each phone's month to ``df`` as column ``out``.

    x = hash(last four characters of the phone) XOR hash(yyyyMM); the bucket is
    |x| mod ``buckets`` with 32-bit absolute value and a remainder that takes
    the dividend's sign. Null or shorter-than-four phones go to bucket 0.
    """
    tel, mon = F.col(telephone), F.col(month)
    x = fixed_length_hash_u32(F.substring(tel, -4, 4), 4).bitwiseXOR(fixed_length_hash_u32(mon, 6))
    short = tel.isNull() | (F.length(tel) < 4) | mon.isNull()
    staged = df.withColumn("_salt_x", F.when(~short, x))
    return staged.withColumn(out, F.coalesce(bucket_of_xor(F.col("_salt_x"), buckets), F.lit(0))).drop("_salt_x")


def salt_bucket(telephone: Column, month: Column, buckets: int = 6) -> Column:
    """Column form of the salt bucket, for use inside a single expression."""
    x = java_string_hash_u32(F.substring(telephone, -4, 4)).bitwiseXOR(java_string_hash_u32(month))
    short = telephone.isNull() | (F.length(telephone) < 4) | month.isNull()
    return F.when(short, F.lit(0)).otherwise(bucket_of_xor(x, buckets))
