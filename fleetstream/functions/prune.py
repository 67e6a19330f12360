"""Removal of the unused top-level members of a report body."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Feed fields no output carries; matched case-sensitively at the top level.
UNUSED_FEED_FIELDS = ("Speed", "qrcode", "Batery", "rangeEstimated")


class _Number(str):
    """A JSON number kept as its original spelling."""


class _Members(list):
    """The (name, value) members of a JSON object, in order, repeats kept."""


def _text(value) -> str:
    """JSON of a scalar; half of a surrogate pair, which UTF-8 cannot hold, stays an escape."""
    out = json.dumps(value, ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", out)


def _render(value) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, _Members):
        return "{" + ",".join(_text(k) + ":" + _render(v) for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_render(v) for v in value) + "]"
    return _text(value)


def _pairs(pairs):
    return _Members(pairs)


def prune_text(text: str | None, names=UNUSED_FEED_FIELDS) -> str | None:
    """Compact JSON of an object without top-level members named in `names`."""
    if text is None:
        return None
    try:
        members = json.loads(text, object_pairs_hook=_pairs, parse_float=_Number, parse_int=_Number)
    except ValueError:
        return None
    if not isinstance(members, _Members):
        return None
    return _render(_Members((k, v) for k, v in members if k not in names))


@F.pandas_udf(T.StringType())
def drop_top_level_members(texts: pd.Series) -> pd.Series:
    return texts.map(prune_text)
