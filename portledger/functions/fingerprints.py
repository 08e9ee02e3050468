"""Fingerprints for detecting duplicate lines and files without shuffling their full contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from portledger.schema import FIELD_TYPES

LINE_KEY = ("line_hash_1", "line_hash_2")


def file_digest(content: Column) -> Column:
    """Return the SHA-256 digest of a file's bytes."""
    return F.unhex(F.sha2(content, 256))


def line_key_columns() -> dict[str, Column]:
    """Build the `LINE_KEY` columns, which match when all sixteen fields are equal, including nulls.

    Uses two 64-bit hashes with different seeds: across a trillion lines, the probability of any
    collision on both is about one in 10^15. A cryptographic digest would triple the cost of a scan.
    """
    fields = [F.col(name).cast(data_type) for name, data_type in FIELD_TYPES.items()]
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    inputs = [*fields, *(field.isNull() for field in fields)]
    return dict(
        zip(LINE_KEY, (F.xxhash64(*inputs), F.xxhash64(F.lit(1), *reversed(inputs))))
    )
