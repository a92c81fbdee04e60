"""Column expressions shared by the jobs; all of them stay inside the JVM."""

from rollwise.functions.parsing import (
    digits_timestamp_ntz,
    is_blank,
    strict_timestamp_ntz,
    strip_chars,
    epoch_seconds_to_ntz,
    int_or_null,
    long_or_null,
)
from rollwise.functions.hashing import java_string_hash, salt_bucket, with_salt_bucket
from rollwise.functions.ranking import top_k_per_group, latest_per_key, rank_rows

__all__ = [
    "is_blank", "strict_timestamp_ntz", "strip_chars", "epoch_seconds_to_ntz",
    "int_or_null", "long_or_null", "java_string_hash", "salt_bucket", "with_salt_bucket",
    "digits_timestamp_ntz",
    "top_k_per_group", "latest_per_key", "rank_rows",
]
