"""Fill-in-the-middle training texts, cut and rearranged by one regular expression.

A text is a run of units, each a word with the white space before it. Hashes of
the document's id choose how many units the prefix and the middle take. These
counts become quantifiers of a pattern made for the row, whose single match
captures prefix, middle and suffix. The counted groups are possessive: they never
step back, so a text of millions of units needs neither a deep stack nor a retry.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.common import whole_text

#: A word with the white space before it, or the white space that ends a text.
UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
#: What marks the start of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")


def _check(markers: tuple[str, str, str]) -> None:
    """Markers that could overlap might be found in the wrong place when a text is restored."""
    if "" in markers or len(set(markers)) < 3 or any(
            a.endswith(b[:n]) for a in markers for b in markers for n in range(1, len(b))) or any(
            a != b and a in b for a in markers for b in markers):
        raise ValueError(f"markers must not be empty, equal, overlap or contain each other: {markers}")


def _order(markers: tuple[str, str, str], groups: str, form: Column) -> Column:
    """The replacement that puts the captured ``groups`` (prefix, suffix, middle) behind their markers."""
    p, s, m = (re.sub(r"([\\$])", r"\\\1", marker) + f"${group}" for marker, group in zip(markers, groups))
    return F.when(form == "spm", s + p + m).otherwise(p + s + m)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80,
                   markers: tuple[str, str, str] = MARKERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange ``percent`` of the documents so that their middle comes last.

    Returns one row per input row: the id, ``n`` (units of the text), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``. The form is ``spm``
    (suffix, prefix, middle) for ``spm_percent`` of the rearranged texts, ``psm``
    for the others and ``plain`` for texts that stay as they are, whose
    ``prefix_chars`` and ``middle_chars`` are null. Null and empty texts, and
    those that hold a marker, are plain; a null text gives an empty output. The
    parts may be empty. A null id is hashed as an empty string, and rows that
    repeat an id are cut by the same hashes. An empty table gives an empty result;
    other columns are not read.
    """
    _check(markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    marked = [F.contains("text", F.lit(m)) for m in markers]
    form = (F.when((F.col("text") == "") | marked[0] | marked[1] | marked[2] | (h[2] % 100 >= percent), "plain")
            .when(h[3] % 100 < spm_percent, "spm").otherwise("psm"))
    cuts = [h[i] % (F.col("n") + 1) for i in range(2)]
    pattern = F.concat(F.lit(rf"(?s)\A((?:{UNIT}){{"), F.least(*cuts), F.lit(rf"}}+)((?:{UNIT}){{"),
                       F.greatest(*cuts) - F.least(*cuts), F.lit(r"}+)(.*)\z"))
    arranged = F.regexp_replace("text", pattern, _order(markers, "132", F.col("form")))
    p, s, m = (F.locate(marker, F.col("output")) for marker in markers)
    prefix_end = F.when(F.col("form") == "psm", s).otherwise(m)
    cut = F.col("form") != "plain"
    return (docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"), digest.alias("digest"))
            .withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("bigint"))
            .withColumn("form", form)
            .withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(arranged))
            .select(F.col("id").alias(id_col), "n", "form",
                    F.when(cut, prefix_end - p - len(markers[0])).cast("bigint").alias("prefix_chars"),
                    F.when(cut, F.length("output") + 1 - m - len(markers[2])).cast("bigint").alias("middle_chars"),
                    "output"))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` turned into ``output`` in the given form."""
    p, s, m = map(re.escape, markers)
    return (F.when(form == "spm", F.regexp_replace(output, rf"(?s)\A{s}(.*){p}(.*){m}(.*)\z", "$2$3$1"))
            .when(form == "psm", F.regexp_replace(output, rf"(?s)\A{p}(.*){s}(.*){m}(.*)\z", "$1$3$2"))
            .otherwise(output))
