"""Finding the texts that hold any of a long list of values.

A value is held where it stands free: with no letter or digit directly before
or after it.  Wherever that is so, each run of letters and digits inside the
value is a whole run of the text too.  So values and texts are joined on
runs, not compared each with each: a value is looked up by its longest run.
Most user names are one run, and the join already finds them; only for
values with other characters, the texts that hold their run are searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters and decimal digits of any script.
LETTER_OR_DIGIT = r"[\p{L}\p{Nd}]"


def _runs(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"{LETTER_OR_DIGIT}++"), 0))


def comparable_values(values: DataFrame, column: str) -> DataFrame:
    """``(value, run)``: the distinct values in lower case without blanks around them, each with its longest run.

    NULL and values without a letter or digit are left out.
    """
    longest = F.array_max(F.transform(_runs("value"), lambda run: F.struct(F.length(run), run.alias("run"))))["run"]
    return (values.select(F.trim(F.lower(column)).alias("value")).distinct()
            .withColumn("run", longest).filter("run is not null"))


def _stands_free() -> Column:
    quoted = F.concat(F.lit(r"\Q"), F.replace(F.col("value"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp_like("text", F.concat(F.lit(f"(?<!{LETTER_OR_DIGIT})"), quoted, F.lit(f"(?!{LETTER_OR_DIGIT})")))


def texts_with_values(values: DataFrame, texts: DataFrame) -> DataFrame:
    """``(value, source, id)`` for every value of ``comparable_values`` and text that holds it.

    ``texts`` has the columns source, id and text; source and id name a text.
    """
    lowered = texts.select("source", "id", F.lower("text").alias("text"))
    runs = lowered.select("source", "id", F.explode(_runs("text")).alias("run"))
    held = runs.join(values, "run")
    plain = held.filter("value = run").select("value", "source", "id")
    searched = (held.filter("value <> run").select("value", "source", "id").join(lowered, ["source", "id"])
                .filter(_stands_free()).select("value", "source", "id"))
    return plain.unionByName(searched).distinct()
