"""Surrogate keys of detail rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def detail_key(name: Column, oid: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of the field name followed by the document key.

    No separator and no normalization: case, white space and Unicode are hashed as sent.
    """
    return F.md5(F.concat(name, oid))
