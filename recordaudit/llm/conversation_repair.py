"""Repair the structure of conversations at the least cost, with long ones worked out in parallel chunks.

Turns are sorted by conversation and turn number into partitions, so a
conversation of any length is spread over many tasks; its stretch in one partition
is a chunk. The cheapest edits (see ``turn_edits``) need the costs behind each
chunk, which the next chunk has yet to work out. All chunks therefore start from
speculative cost vectors. Fix-up passes run them again from the vectors that came
out in front of other chunks, until none comes out that differs from those tried by
more than a constant; there are thirty such vectors at most. Stitching them from
the last chunk to the first gives the true costs, along which the edits are traced.

A turn is blank if it has no visible character, a duplicate if its role and text
stand earlier in the conversation, and truncated if its last visible character is
not one of ``.!?``; the first fault that applies counts. Blank and duplicate turns
must go, which changes nothing for the others, so these never enter the chunks.

Turns with an equal turn number are ordered by role and text; those without a number
come first. Null roles and texts count as empty. Rows without a conv_id belong to no
conversation and are left out. Further columns are ignored, and an empty table
gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordaudit.llm.turn_edits import DELETE, END, INSERT, REROLE, BREAKS_OFF, edits_of, insertions_behind, level, trace, vectors
from recordaudit.session import job_folder

VISIBLE = r"[^\x20\x09-\x0D]"
WHOLE_END = r"[.!?][\x20\x09-\x0D]*\z"
LEGAL_PAIRS = ("su", "ua", "au")
ANSWERS = "conv_id {}, part bigint, behind array<int>, front array<int>, exits array<int>"


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns in order, stored: ``pos`` rises through each conversation, and ``part`` tells its partition.

    Copies of a row are told apart when partitions are dealt, so even a crowd of them is spread.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(text, 256)
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), digest.alias("digest"), F.monotonically_increasing_id().alias("copy")
    )
    order = ["conv_id", "turn", "role", "digest", "copy"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    symbol = F.when(F.col("text").rlike(WHOLE_END), initial).otherwise(F.upper(initial))
    path = job_folder(spark, "ordered_turns")
    rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("copy").select(
        "*", F.monotonically_increasing_id().alias("pos"), F.spark_partition_id().cast("long").alias("part"),
        symbol.alias("symbol"), (~F.col("text").rlike(VISIBLE)).alias("blank"),
    ).write.parquet(path)
    return spark.read.parquet(path)


def _answers(chunks: Iterator[pa.RecordBatch], ends: list[tuple[int, ...]]) -> Iterator[pa.RecordBatch]:
    """Per chunk and cost vector behind it: the vector in front, and the state behind from each state in front."""
    for batch in chunks:
        rows = []
        for conv, part, turns in zip(*(c.to_pylist() for c in batch.columns)):
            known = None
            for end in ends:
                costs = vectors(turns, end, known)
                known = known or costs
                rows.append((conv, part, end, level(costs[0]), [trace(turns, costs, state)[1] for state in range(4)]))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (batch.schema[0].type, pa.int64(), *[pa.list_(pa.int32())] * 3))]
        if rows:
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "behind", "front", "exits"])


def _stitched(answers: pd.DataFrame) -> pd.DataFrame:
    """The true cost vector behind each chunk of a conversation, and the state in front of it."""
    known = {(part, tuple(b)): (tuple(f), e) for part, b, f, e in zip(answers.part, answers.behind, answers.front, answers.exits)}
    parts, behind, state, rows = sorted(set(answers.part)), {}, 0, []
    vector = END
    for part in reversed(parts):
        behind[part] = vector
        vector = known[part, vector][0]
    for part in parts:
        rows.append((answers.conv_id.iloc[0], part, behind[part], state, part == parts[-1]))
        state = int(known[part, behind[part]][1][state])
    return pd.DataFrame(rows, columns=["conv_id", "part", "behind", "state", "last"])


def chunk_borders(chunks: DataFrame) -> DataFrame:
    """(conv_id, part, behind, state, last) for the chunks of conversations that have several.

    A conversation has at most one chunk per partition, so both the chunks that run
    again and the rows stitched for one conversation are bounded by the number of partitions.
    """
    several = chunks.groupBy("conv_id").count().where("count > 1")
    shared = chunks.join(several, "conv_id", "left_semi").select("conv_id", "part", "turns").checkpoint()
    kind = dict(chunks.dtypes)["conv_id"]
    tried, ends, answers = {END}, [END], None
    while ends:
        found = shared.mapInArrow(lambda batches, ends=ends: _answers(batches, ends), ANSWERS.format(kind)).checkpoint()
        answers = found if answers is None else answers.union(found)
        ends = sorted({tuple(r.front) for r in found.select("front").distinct().collect()} - tried)
        tried |= set(ends)
    schema = f"conv_id {kind}, part bigint, behind array<int>, state int, last boolean"
    return answers.groupBy("conv_id").applyInPandas(_stitched, schema)


def _edits(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per chunk, the edits of its turns and, behind the last chunk of a conversation, what is missing there."""
    for batch in chunks:
        edits, missing = [], []
        for turns, behind, state, last in zip(*(batch[c].to_pylist() for c in ("turns", "behind", "state", "last"))):
            found, state = edits_of(turns, tuple(behind), state)
            edits.append(found)
            missing.append(insertions_behind(state) if last else "")
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["places"], pa.array(edits, pa.list_(pa.string())), pa.array(missing, pa.string())],
            ["conv_id", "places", "edits", "missing"],
        )


def with_edits(ordered: DataFrame) -> DataFrame:
    """Every ordered turn with ``fault`` and ``edits``, and a further row per conversation that lacks turns at its end.

    Edits are the letters of ``turn_edits.trace``. The further row has no turn, role or text.
    """
    alike = ordered.where("not blank").groupBy("conv_id", "role", "digest")
    live = alike.agg(F.min(F.struct("pos", "part", "symbol")).alias("first")).select("conv_id", "first.*")
    turns = live.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("pos", "symbol"))).alias("t"))
    chunks = turns.select("conv_id", "part", F.col("t.pos").alias("places"), F.array_join("t.symbol", "").alias("turns")).checkpoint()
    whole = {"behind": F.array(*[F.lit(c) for c in END]), "state": F.lit(0), "last": F.lit(True)}
    placed = chunks.join(chunk_borders(chunks), ["conv_id", "part"], "left").withColumns({c: F.coalesce(c, v) for c, v in whole.items()})
    kind = dict(chunks.dtypes)["conv_id"]
    found = placed.mapInArrow(_edits, f"conv_id {kind}, places array<bigint>, edits array<string>, missing string").checkpoint()
    per_turn = found.select(F.inline(F.arrays_zip(F.col("places").alias("pos"), F.col("edits").alias("edits"))))
    fault = (
        F.when(F.col("blank"), "blank").when(F.col("edits").isNull(), "duplicate")
        .when(F.col("symbol") != F.lower("symbol"), "truncated")
    )
    turns = ordered.join(per_turn, "pos", "left").select(
        "conv_id", "pos", "part", "turn", "role", "text", fault.alias("fault"), F.coalesce("edits", F.lit("D")).alias("edits")
    )
    behind = found.where("missing <> ''").select("conv_id", F.lit(2**63 - 1).alias("pos"), F.lit(2**63 - 1).alias("part"), F.col("missing").alias("edits"))
    return turns.unionByName(behind, allowMissingColumns=True)


def repaired_turns(edited: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: (conv_id, pos, step, edit, turn, role, text), ordered by pos and step.

    ``edit`` is K for a turn kept as it was, R for one with a new role and I for an inserted one without text.
    """
    steps = edited.select("*", F.posexplode(F.split("edits", "")).alias("step", "letter")).where("letter not in ('', 'D')")
    made = F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant").otherwise(F.col("role"))
    inserted = F.col("letter").isin("u", "a")
    return steps.select(
        "conv_id", "pos", "step", F.translate("letter", "uaUA", "IIRR").alias("edit"), F.when(~inserted, F.col("turn")).alias("turn"),
        made.alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, which come in order; no conversation is held as a whole."""
    name, running = None, None
    for batch in batches:
        done = []
        for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if running and conv == name:
                running.update(b"\n")
            else:
                if running:
                    done.append((name, running.hexdigest()))
                name, running = conv, hashlib.sha256()
            running.update(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((batch["conv_id"].type, pa.string()))], ["conv_id", "repaired_sha256"])
        kind = batch["conv_id"].type
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([name], kind), pa.array([running.hexdigest()])], ["conv_id", "repaired_sha256"])


def illegal_pairs(ordered: DataFrame) -> DataFrame:
    """(conv_id, illegal): neighbouring turns whose role initials may not follow each other.

    Pairs are formed within partitions; those across a border come from the first and last turn of each.
    """
    turn = ordered.select("part", "pos", F.struct("conv_id", F.substring("role", 1, 1).alias("i")).alias("t"))
    within = turn.select("t", F.lag("t").over(Window.partitionBy("part").orderBy("pos")).alias("before"))
    ends = turn.groupBy("part").agg(F.min_by("t", "pos").alias("t"), F.max_by("t", "pos").alias("end"))
    across = ends.select("t", F.lag("end").over(Window.orderBy("part")).alias("before"))
    pairs = within.union(across).where("t.conv_id = before.conv_id")
    return pairs.groupBy("t.conv_id").agg(F.count_if(~F.concat("before.i", "t.i").isin(*LEGAL_PAIRS)).alias("illegal"))


def repair_summary(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and audit of its cheapest repair, and a digest of the result.

    ``gaps`` counts missing turn numbers between the smallest and largest, and
    ``illegal`` neighbouring turns whose roles may not follow each other. ``audit``
    holds the edits in order: K, R, D and I.
    """
    ordered = ordered_turns(turns)
    edited = with_edits(ordered).checkpoint()
    numbers = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    audit = F.translate("edits", "uaUA", "IIRR")
    stays = (F.col("fault") == "truncated") & ~F.col("edits").endswith("D")
    cost = F.length(audit) - F.length(F.translate(audit, "IR", "")), F.length(audit) - F.length(F.translate(audit, "D", ""))
    assert INSERT == REROLE == BREAKS_OFF
    # Texts of edits are joined per partition first, so that a long conversation reaches one task in few pieces.
    pieces = edited.groupBy("conv_id", "part").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("pos", audit.alias("a"))))["a"], "").alias("audit"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.sum(INSERT * (cost[0] + F.when(stays, 1).otherwise(0)) + DELETE * cost[1]).alias("cost"),
    )
    found = pieces.groupBy("conv_id").agg(
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated", "cost")],
        F.array_join(F.array_sort(F.collect_list(F.struct("part", "audit")))["audit"], "").alias("audit"),
    )
    lines = repaired_turns(edited).select("conv_id", "pos", "step", F.concat_ws(":", "role", "text").alias("line"))
    in_order = lines.repartition("conv_id").sortWithinPartitions("conv_id", "pos", "step")
    digests = in_order.mapInArrow(_digests, f"conv_id {dict(turns.dtypes)['conv_id']}, repaired_sha256 string")
    joined = found.join(numbers, "conv_id").join(illegal_pairs(ordered), "conv_id", "left").join(digests, "conv_id", "left")
    return joined.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", F.coalesce("illegal", F.lit(0)).alias("illegal"), "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
