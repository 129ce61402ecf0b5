"""Helpers for object keys, folders and store URLs. Keys are treated literally and never decoded or trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    substr,
    substring_index,
    when,
)

_STORE_URL_PATTERN = r"(?s)\Astore://([^/]+)/(.*)\z"

# Values that are safe to use as a partition directory name on any file system.
_SAFE_LABEL_PATTERN = r"\A(?!__HIVE_DEFAULT_PARTITION__|[~ ])[ -~]{1,64}(?<! )\z"


def key_basename(key: Column, delimiter: str = "/") -> Column:
    """Return the part of the key after its last delimiter."""
    return substring_index(key, delimiter, -1)


def key_dirname(key: Column, delimiter: str = "/") -> Column:
    """Return the key up to and including its last delimiter, or an empty string if it has none."""
    return left(key, length(key) - length(key_basename(key, delimiter)))


def parent_folder(path: Column) -> Column:
    """Return the parent of a file or folder: ``a/`` for both ``a/b`` and ``a/b/``."""
    return regexp_extract(path, r"(?s)\A(.*/).", 1)


def ensure_trailing_delimiter(path: Column, delimiter: str = "/") -> Column:
    """Append the delimiter if it is missing, so that the prefix ``a`` does not match ``ab/x``."""
    return when(path.endswith(delimiter), path).otherwise(concat(path, lit(delimiter)))


def strip_prefix(text: Column, prefix: Column) -> Column:
    """Remove ``prefix`` from ``text``, which is assumed to start with it."""
    return substr(text, length(prefix) + 1)


def url_bucket(url: Column) -> Column:
    """Extract the bucket from ``store://bucket/key``. Return null for any other format."""
    return when(
        url.rlike(_STORE_URL_PATTERN), regexp_extract(url, _STORE_URL_PATTERN, 1)
    )


def url_key(url: Column) -> Column:
    """Extract the key from ``store://bucket/key``, including any ``?`` or ``#``. Return null for any other format."""
    return when(
        url.rlike(_STORE_URL_PATTERN), regexp_extract(url, _STORE_URL_PATTERN, 2)
    )


def partition_label(value: Column) -> Column:
    """Return a partition directory name for any string: the value itself if it is safe, otherwise its hash."""
    return when(value.rlike(_SAFE_LABEL_PATTERN), value).otherwise(
        concat(lit("~"), sha2(value, 256))
    )
