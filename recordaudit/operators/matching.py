"""Find staff already on record who may be the person behind a new employee id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordaudit.functions.text import trimmed_lower

#: Names may be this many single-character edits apart.
MOST_EDITS = 2
REASONS = ("same_id", "same_pan", "same_email", "similar_name")


def plain_name(name: str) -> Column:
    """The words of a name in small letters, sorted and joined by spaces; null without letters."""
    words = F.array_sort(F.regexp_extract_all(F.lower(name), F.lit(r"(\p{L}+)")))
    return F.when(F.size(words) > 0, F.array_join(words, " "))


def _part(length: Column, i: int) -> tuple[Column, Column]:
    """Start (from 1) and size of the i-th of the parts into which a name of some length is cut."""
    start = F.floor(length * i / (MOST_EDITS + 1)).cast("int")
    return start + 1, F.floor(length * (i + 1) / (MOST_EDITS + 1)).cast("int") - start


def similar_names(new: DataFrame, staff: DataFrame) -> DataFrame:
    """(new_id, staff_id) with the same birth date and names at most MOST_EDITS edits apart.

    Edits leave one of MOST_EDITS + 1 parts of a name whole, moved by that many places
    at most. So names are joined on such parts, not on the birth date alone, which a
    placeholder date would turn into all pairs; the distance is then measured.
    Of all whole parts, the first with no more edits before it than parts moves by at
    most i places, and by the edits left over counted from the name's end, so few
    places are tried. The names grow by their parts after the last shuffle, where
    adaptive execution takes them for small; the hint keeps it from a broadcast.
    """
    named = [
        t.select(F.col("employee_id").alias(id_), "date_of_birth", plain_name("full_name").alias(name))
        .where(F.col(name).isNotNull() & F.col("date_of_birth").isNotNull()).distinct()
        for t, id_, name in ((new, "new_id", "new_name"), (staff, "staff_id", "staff_name"))
    ]
    length = F.length("staff_name")
    parts = F.array(*[F.struct(length.alias("length"), F.lit(i).alias("i"), F.col("staff_name").substr(*_part(length, i)).alias("text"))
                      for i in range(MOST_EDITS + 1)])
    wanted = []
    for more in range(-MOST_EDITS, MOST_EDITS + 1):
        other = F.length("new_name") + more
        for i in range(MOST_EDITS + 1):
            start, size = _part(other, i)
            after = MOST_EDITS - i
            shifts = range(max(-i, -more - after), min(i, -more + after) + 1)
            wanted += [F.when((other > 0) & (start + shift > 0), F.struct(
                other.alias("length"), F.lit(i).alias("i"), F.col("new_name").substr(start + shift, size).alias("text"))) for shift in shifts]
    keys = ["date_of_birth", "length", "i", "text"]
    ours = named[0].select("*", F.inline(F.array_distinct(F.array_compact(F.array(*wanted)))))
    pairs = ours.join(named[1].select("*", F.inline(parts)).hint("merge"), keys)
    return pairs.where(F.levenshtein("new_name", "staff_name") <= MOST_EDITS).select("new_id", "staff_id").distinct()


def same_person_candidates(new: DataFrame, staff: DataFrame) -> DataFrame:
    """One row per new employee and staff id that may be one person, with the reasons that speak for it.

    Ids, tax ids and e-mails agree without spaces at both ends and without the
    case of A-Z. Any row of a staff id may give a reason.
    """
    found = similar_names(new, staff).withColumn("reason", F.lit("similar_name"))
    for reason, column in (("same_id", "employee_id"), ("same_pan", "pan_number"), ("same_email", "email")):
        value = trimmed_lower(column)
        usable = value.contains("@") if column == "email" else value != ""
        ours, theirs = (t.where(usable).select(F.col("employee_id").alias(id_), value.alias("value")).distinct()
                        for t, id_ in ((new, "new_id"), (staff, "staff_id")))
        found = found.union(ours.join(theirs, "value").select("new_id", "staff_id", F.lit(reason)))
    return found.groupBy("new_id", "staff_id").agg(*[F.bool_or(F.col("reason") == r).alias(r) for r in REASONS])
