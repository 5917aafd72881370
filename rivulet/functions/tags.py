"""Open key/value tags stored as JSON object text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_MAP = "map<string,string>"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def parse_tags(text: Column) -> Column:
    """JSON object text as a string map; NULL for NULL text and for anything but one object.

    The parser stops at the end of the first value. To rule out text after it, the text is read
    twice, as the only element of an array and as a field with another one behind it: nothing but white
    space can follow an object and fit both.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{TAG_MAP}>", strict)
    field = F.from_json(F.concat(F.lit('{"tags":'), text, F.lit(',"end":1}')), f"tags {TAG_MAP}, `end` int", strict)
    return F.when((F.size(listed) == 1) & (field["end"] == 1), listed[0])


def tag(tags: Column, key: str) -> Column:
    """The value of ``key`` (exact case), NULL when absent."""
    return F.try_element_at(tags, F.lit(key))


def ascii_lower(c: Column) -> Column:
    """Fold only the ASCII letters A-Z to lower case."""
    return F.translate(c, _UPPER, _LOWER)
