"""Flattening JSON tag lists into one row per record and tag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tagtrends.functions.tags import INVALID, VALID, TagSource, classify_tags, is_whole_array, parse_json

_PARSED = "_tags"


def with_tags(df: DataFrame, source: TagSource, name: str = _PARSED) -> DataFrame:
    """Adds the parsed ``(status, tags)`` struct of ``source`` as ``name``.

    The JSON text is parsed once in its own projection; the optimizer keeps
    that projection separate because the parse is expensive and referenced
    several times by the classification.
    """
    text = F.col(source.column)
    pj, pl = f"{name}_json", f"{name}_whole"
    staged = df.withColumns({pj: parse_json(source, text), pl: is_whole_array(text)})
    classified = staged.withColumn(name, classify_tags(source, text, F.col(pj), F.col(pl)))
    return classified.drop(pj, pl)


def observe_invalid(
    df: DataFrame,
    source: TagSource,
    parsed: str = _PARSED,
    observation: Observation | None = None,
) -> tuple[DataFrame, Observation]:
    """Counts records whose tag text is invalid, as a side metric of ``df``.

    The count is gathered by the first action that runs over the returned
    DataFrame (no extra pass over the data); read it with
    ``observation.get["invalid_records"]`` afterwards.
    """
    obs = observation or Observation(f"invalid_{source.column}")
    counted = df.observe(
        obs,
        F.count_if(F.col(parsed)["status"] == INVALID).alias("invalid_records"),
        F.count(F.lit(1)).alias("records"),
    )
    return counted, obs


def explode_tags(df: DataFrame, keep: Sequence[str], parsed: str = _PARSED) -> DataFrame:
    """One row per element of the valid tag lists of ``df``.

    Records without tags, and records whose tag text is invalid, give no rows;
    repeated records and repeated elements each give their own row.
    """
    valid = df.filter(F.col(parsed)["status"] == VALID)
    return valid.select(*keep, F.inline(F.col(parsed)["tags"]))


def flatten_tags(df: DataFrame, source: TagSource, keep: Sequence[str]) -> DataFrame:
    """Parse ``source`` and return ``keep`` columns plus the tag fields."""
    return explode_tags(with_tags(df, source), keep)
