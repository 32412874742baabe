"""Helper column expressions for login events."""

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, regexp_substr, size, when

from sshsift.functions.log_syntax import WORD


def is_failure() -> Column:
    return col("status") == "failure"


def is_success() -> Column:
    return col("status") == "success"


def single_element_or_null(array: Column | str) -> Column:
    """Return the array's element if it has exactly one, otherwise null."""
    return when(size(array) == 1, get(array, 0))


def key_fingerprint() -> Column:
    """Extract the trailing key fingerprint from a public key login; null for other events."""
    fingerprint = regexp_substr("raw", lit(rf"(?<= )SHA256:{WORD}\z"))
    return when(col("auth_method") == "publickey", fingerprint)
