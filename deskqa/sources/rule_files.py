"""Rejection rules from the TOML files that users edit.

One file per rule set, named for it.  Each section is a table, each list a
key; the states to keep stand under ``allowed_states``, the cutoff under
``min_opened_date`` as one text::

    [date]
    min_opened_date = "2020-01-01"
    [state]
    allowed_states = ["closed", "resolved"]
    [categories]
    rejected = ["Spam"]
"""

from __future__ import annotations

import logging
import tomllib

from pyspark.sql import DataFrame, SparkSession

from deskqa.functions.text import WHITESPACE
from deskqa.operators.rules import DEFAULT_STATES, KNOWN_LISTS, blocking_problems

LOG = logging.getLogger(__name__)
ENTRY_SCHEMA = "rule_set string, section string, list string, value string"
STATES_KEY = "allowed_states"
CASED_SECTION = "auto_generated"


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of one small file on any file system that Spark reads."""
    return spark.read.text(path, wholetext=True).first().value


def parse_rule_file(name: str, text: str) -> tuple[list[tuple], set[str]]:
    """Rule entries of one file, or the problems for which it is refused."""
    try:
        tables = tomllib.loads(text)
    except tomllib.TOMLDecodeError:
        return [], {"not_toml"}
    entries = [(name, "state", "allowed", v) for v in sorted(DEFAULT_STATES)
               if STATES_KEY not in tables.get("state", {})]
    for section, table in tables.items():
        if not isinstance(table, dict):
            return [], {"unknown_section"}
        for key, found in table.items():
            wanted = "allowed" if (section, key) == ("state", STATES_KEY) else key
            if (section, wanted) not in KNOWN_LISTS:
                return [], {"unknown_section"}
            texts = [str(v).strip(WHITESPACE) for v in (found if isinstance(found, list) else [found])]
            values = {v if section == CASED_SECTION else v.lower() for v in texts if v}
            entries += [(name, section, wanted, v) for v in sorted(values) or [None]]
    problems = blocking_problems(entries).get(name, set())
    return ([] if problems else entries), problems


def read_rule_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rule entries of every ``*.toml`` file in a folder, in the form of a rule table.

    A file with a blocking problem is reported in the log and gives no
    rows; the others still load.
    """
    files = spark.read.option("pathGlobFilter", "*.toml").text(folder, wholetext=True).select(
        "value", "_metadata.file_name").collect()
    entries = []
    for file in files:
        found, problems = parse_rule_file(file.file_name.removesuffix(".toml"), file.value)
        if problems:
            LOG.warning("rule file %s refused: %s", file.file_name, ", ".join(sorted(problems)))
        entries += found
    return spark.createDataFrame(entries, ENTRY_SCHEMA)
