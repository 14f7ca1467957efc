"""Dataset run settings from a TOML file.

A file may hold these sections; a missing key takes the library's default::

    context_max_chars = 12000     # characters of ticket context a model sees

    [quality]                     # grading
    score_threshold = 70
    temperature = 0.0
    max_tokens = 512

    [qa]                          # question-and-answer writing
    temperature = 0.1
    max_tokens = 6144

    [retrieval]
    top_k = 3                     # documentation chunks given with a ticket
"""

from __future__ import annotations

import tomllib

from pyspark.sql import SparkSession

from deskqa.operators.prompts import QA_PARAMS, QUALITY_PARAMS, StageParams
from deskqa.operators.replies import QUALITY_THRESHOLD
from deskqa.plans.generate import DatasetConfig
from deskqa.sources.rule_files import read_text

# Context size where a file names none.
DEFAULT_CONTEXT_CHARS = 12_000
# Accepted keys and the types of their values.
KEYS = {
    "": {"context_max_chars": int},
    "quality": {"score_threshold": int, "temperature": float, "max_tokens": int},
    "qa": {"temperature": float, "max_tokens": int},
    "retrieval": {"top_k": int},
}


def parse_settings(text: str) -> DatasetConfig:
    """Settings from TOML text; unknown keys, wrong types and values out of range are errors."""
    try:
        found = tomllib.loads(text)
    except tomllib.TOMLDecodeError as e:
        raise ValueError(f"not a TOML file: {e}") from e
    sections = {"": {k: v for k, v in found.items() if not isinstance(v, dict)},
                **{k: v for k, v in found.items() if isinstance(v, dict)}}
    for section, values in sections.items():
        for key, value in values.items():
            wanted = KEYS.get(section, {}).get(key)
            name = f"{section}.{key}".lstrip(".")
            if wanted is None:
                raise ValueError(f"unknown setting: {name}")
            if isinstance(value, bool) or not isinstance(value, (int, wanted)):
                raise ValueError(f"{name} must be of type {wanted.__name__}")

    def stage(section: str, shipped: StageParams) -> StageParams:
        values = sections.get(section, {})
        return StageParams(float(values.get("temperature", shipped.temperature)),
                           values.get("max_tokens", shipped.max_tokens))

    config = DatasetConfig(
        context_chars=sections[""].get("context_max_chars", DEFAULT_CONTEXT_CHARS),
        threshold=sections.get("quality", {}).get("score_threshold", QUALITY_THRESHOLD),
        quality=stage("quality", QUALITY_PARAMS), qa=stage("qa", QA_PARAMS),
        top_k=sections.get("retrieval", {}).get("top_k", 3))
    config.validate()
    return config


def read_settings(spark: SparkSession, path: str) -> DatasetConfig:
    """Settings of a TOML file on any file system that Spark reads."""
    return parse_settings(read_text(spark, path))
