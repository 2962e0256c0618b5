"""Fill-in-the-middle examples: a text cut into prefix, middle and suffix, and put back in another order.

The units of a text (its lines, unless told otherwise) are counted first. A
pattern made for the row then takes the first a units, the next b - a and the
rest in a single match. Its counted groups are possessive, so matching neither
backtracks nor recurses, however many units a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its newline, or the last one without.
LINE = r"[^\n]*+\n|[^\n]++"
#: What stands before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")


def _check(marks: tuple[str, str, str]) -> None:
    """Refuses marks that could arise where a mark and text meet."""
    for one in marks:
        for other in marks:
            if not one or (one != other and one in other) or any(one.endswith(other[:k]) for k in range(1, len(other))):
                raise ValueError(f"marks must not be empty, overlap or hold each other: {one!r}, {other!r}")


def _number(digest: Column, nth: int) -> Column:
    """The nth group of eight hex digits, from 1 on."""
    return F.conv(F.substring(digest, 8 * nth - 7, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, unit: str = LINE, marks: tuple[str, str, str] = MARKS, seed: int = 7, percent: int = 100, suffix_first: int = 50,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per input row: the id, ``output``, ``form``, ``n`` units, ``prefix_chars`` and ``middle_chars``.

    ``unit`` is a pattern without capturing groups whose matches follow each
    other without gaps. ``percent`` of the texts are cut, of which
    ``suffix_first`` percent get the form spm (suffix, prefix, middle), the
    others psm. Cuts and forms follow from ``seed`` and the id alone.

    Form plain is the text itself: where it isn't chosen, is empty or null, or
    holds a mark. Rows with the same id are cut by the same numbers, a null id
    counts as an empty one. Other columns are ignored, whatever their names; an
    empty table gives no rows.
    """
    _check(marks)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    name = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.sha2(F.concat(F.lit(f"{seed}:"), name), 256).alias("digest"), F.regexp_count(text, F.lit(unit)).cast("long").alias("n"))
    one, other = (_number(F.col("digest"), k) % (F.col("n") + 1) for k in (1, 2))
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (_number(F.col("digest"), 3) % 100 >= percent)
    form = F.when(plain, "plain").when(_number(F.col("digest"), 4) % 100 < suffix_first, "spm").otherwise("psm")
    cut = rows.select("id", "text", "n", form.alias("form"), F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))

    taken = lambda count: F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"\A"), taken(F.col("a")), taken(F.col("b") - F.col("a")), F.lit(r"((?s:.*+))\z"))
    prefix, suffix, middle = (_quoted(m) for m in marks)
    order = F.when(F.col("form") == "psm", f"{prefix}$1{suffix}$3{middle}$2").otherwise(f"{suffix}$3{prefix}$1{middle}$2")
    told = cut.select("id", "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order)).alias("output"))

    at = {m: F.locate(m, F.col("output")) for m in marks}
    prefix_ends = F.when(F.col("form") == "psm", at[marks[1]]).when(F.col("form") == "spm", at[marks[2]])
    chars = {
        "prefix_chars": prefix_ends - at[marks[0]] - len(marks[0]),
        "middle_chars": F.when(F.col("form") != "plain", F.length("output") - at[marks[2]] + 1 - len(marks[2])),
    }
    return told.select(F.col("id").alias(id_column), "output", "form", "n", *(c.cast("long").alias(name) for name, c in chars.items()))


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output was made of."""
    prefix, suffix, middle = (rf"\Q{m}\E" for m in marks)
    part = "((?s:.*))"
    psm = F.regexp_replace(output, rf"\A{prefix}{part}{suffix}{part}{middle}{part}\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"\A{suffix}{part}{prefix}{part}{middle}{part}\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def _quoted(mark: str) -> str:
    """A mark as it stands in a replacement."""
    return mark.replace("\\", r"\\").replace("$", r"\$")
