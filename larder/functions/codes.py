"""Decoding dimension codes into labels with literal maps."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_map(mapping: dict) -> Column:
    """A literal ``map<string,string>`` column built from a Python dict."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def decode(code: Column, mapping: dict) -> Column:
    """The label of a code; unknown codes pass through unchanged, null stays null.

    Codes are compared as text, exactly, so ``' 1'`` is not ``'1'``."""
    text = code.cast("string")
    return F.coalesce(F.try_element_at(code_map(mapping), text), text)


def is_known(code: Column, mapping: dict) -> Column:
    """True when the code is in the mapping (never null)."""
    return F.coalesce(code.cast("string").isin(list(mapping)), F.lit(False))
